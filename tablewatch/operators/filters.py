"""Row filters and column arrangement used by the monitors and the extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.dates import days_before, in_days, to_date_value


def project_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Select columns in the given order."""
    return df.select(*names)


def tag_rows(df: DataFrame, **columns) -> DataFrame:
    """Add named constant or derived columns (a value that is not a Column becomes a literal)."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in columns.items()})


def move_column_last(df: DataFrame, name: str = "report_status") -> DataFrame:
    """Move one column to the end, keeping the others in order; a missing name is an error."""
    if name not in df.columns:
        raise ValueError(f"column {name!r} not found in {df.columns}")
    return df.select(*[c for c in df.columns if c != name], name)


def filter_as_of(df: DataFrame, as_of: dt.date | str, column: str = "count_date") -> DataFrame:
    """Keep rows dated ``as_of``."""
    return df.where(F.col(column) == F.lit(to_date_value(as_of)))


def filter_previous_day(df: DataFrame, column: str, as_of: dt.date | str) -> DataFrame:
    """Keep rows whose date, timestamp or date string falls on ``as_of - 1``."""
    day = days_before(as_of, 1)
    return df.where(in_days(F.col(column), df.schema[column].dataType, day, day))


def filter_lookback(df: DataFrame, column: str, as_of: dt.date | str, days_lookback: int = 180) -> DataFrame:
    """Keep rows dated from ``as_of - days_lookback`` to ``as_of``, both ends included."""
    first = days_before(as_of, days_lookback)
    return df.where(in_days(F.col(column), df.schema[column].dataType, first, as_of))
