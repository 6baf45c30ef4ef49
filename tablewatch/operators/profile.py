"""Table profiles: row counts, rule pass ratios and date coverage.

Each profile is a single global aggregate, so a table is scanned once and the
partial results of every task are merged in one tiny final step.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewatch.functions.columns import quote_identifier, rule_indicator
from tablewatch.functions.rules import account_rules

#: A sketch of distinct values has two to this power registers.
SKETCH_BITS = 12


def total_count() -> Column:
    """All rows, whatever any rule says; 0 for an empty table."""
    return F.count(F.lit(1))


def condition_ratio(predicate: Column) -> Column:
    """Share of all rows where ``predicate`` is true (false and NULL fail); 0.0 when empty."""
    return F.coalesce(F.avg(rule_indicator(predicate).cast("double")), F.lit(0.0))


def rule_profile(table: DataFrame, predicate: Column) -> DataFrame:
    """One row: ``record_count`` and ``condition_ratio`` from one scan of ``table``."""
    return table.agg(total_count().alias("record_count"), condition_ratio(predicate).alias("condition_ratio"))


def multi_rule_profile(table: DataFrame, rules: dict[str, Column], suffix: str = "_ratio") -> DataFrame:
    """One row with the row count and one pass ratio per named rule, in one pass."""
    return table.agg(
        total_count().alias("record_count"),
        *[condition_ratio(rule).alias(f"{name}{suffix}") for name, rule in rules.items()],
    )


def account_rule_profile(accounts: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Share of account rows passing each of the seven account rules (all rows, repeats included)."""
    return multi_rule_profile(accounts, account_rules(as_of))


def _column_figures(field: T.StructField) -> Column:
    """The aggregates of one column, as a struct."""
    value, kind = F.col(quote_identifier(field.name)), field.dataType
    number, text = isinstance(kind, T.NumericType), isinstance(kind, (T.StringType, T.CharType, T.VarcharType))
    date = isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType))
    # maps can't be hashed, their entries can
    hashed = F.xxhash64(F.array_sort(F.map_entries(value)) if isinstance(kind, T.MapType) else value)

    def extreme(found: Column, wanted: bool, data_type: str) -> Column:
        return (found if wanted else F.lit(None)).cast(data_type)

    return F.struct(
        F.lit(field.name).alias("column_name"),
        total_count().alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        (F.count_if(F.trim(value) == "") if text else F.lit(None).cast("bigint")).alias("blank_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), hashed), F.lit(SKETCH_BITS))).alias("distinct_count"),
        extreme(F.min(value), number, "double").alias("smallest_number"),
        extreme(F.max(value), number, "double").alias("largest_number"),
        extreme(F.min(value), date, "date").alias("earliest_date"),
        extreme(F.max(value), date, "date").alias("latest_date"),
    )


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, blank texts, distinct values and extremes, from one scan.

    ``distinct_count`` is an estimate with a standard error below 2%; all else is exact.  Figures
    that a column's type doesn't have are NULL: ``blank_count`` but for text, numbers but for
    numeric columns, dates but for dates and timestamps.
    """
    figures = table.agg(*(_column_figures(field).alias(f"c{n}") for n, field in enumerate(table.schema.fields)))
    return figures.select(F.inline(F.array(*figures.columns)))


def date_coverage(table: DataFrame, date: str = "event_date") -> DataFrame:
    """First date, last date and row count; NULL, NULL and 0 for an empty table."""
    return table.agg(
        F.min(date).alias("earliest_date"),
        F.max(date).alias("latest_date"),
        F.count(F.lit(1)).alias("total_records"),
    )


def union_counts(frames: list[DataFrame]) -> DataFrame | None:
    """``UNION ALL`` by column name, duplicates kept; ``None`` when there is nothing to union."""
    if not frames:
        return None
    return reduce(DataFrame.unionByName, frames)
