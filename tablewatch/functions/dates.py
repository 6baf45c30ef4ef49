"""Date helpers shared by the monitors and the extract.

All of them return Spark Columns, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A readable date string: optional blanks, a yyyy-MM-dd date, then nothing or a
# blank / 'T' followed by anything (a time of day, a zone, ...).
LEADING_DATE_PATTERN = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T].*)?$"


def to_date_value(value: dt.date | str) -> dt.date:
    """Accept a ``datetime.date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def run_time(spark: SparkSession) -> str:
    """The present second on the session's clock, as text in the session's time zone."""
    return spark.range(1).select(F.date_trunc("SECOND", F.current_timestamp()).cast("string")).first()[0]


def run_date(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The date of a run: ``as_of``, or today in the session's time zone."""
    return to_date_value(run_time(spark)[:10] if as_of is None else as_of)


def days_before(day: dt.date | str, n: int) -> dt.date:
    """``day`` minus ``n`` whole days, resolved on the driver as a constant."""
    return to_date_value(day) - dt.timedelta(days=n)


def leading_date(text: Column) -> Column:
    """Date of a loosely formatted string, or NULL when it has none.

    After trimming blanks the string must begin with a real calendar date
    ``yyyy-MM-dd``, alone or followed by a blank or ``T`` and anything.
    Slashes, words, empty strings and impossible dates such as 2025-02-30
    give NULL instead of failing the job.
    """
    head = F.regexp_extract(F.trim(text), LEADING_DATE_PATTERN, 1)
    return F.try_to_date(head, "yyyy-MM-dd")


def date_of(col: Column, data_type: T.DataType) -> Column:
    """Calendar date of a date, timestamp or date-string column."""
    if isinstance(data_type, T.DateType):
        return col
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(col)
    if isinstance(data_type, T.StringType):
        return leading_date(col)
    raise TypeError(f"cannot take a date from a column of type {data_type.simpleString()}")


def _day_start(day: dt.date, data_type: T.DataType) -> Column:
    text = F.lit(f"{day.isoformat()} 00:00:00")
    if isinstance(data_type, T.TimestampNTZType):
        return text.cast("timestamp_ntz")
    return text.cast("timestamp")


def on_day(col: Column, data_type: T.DataType, day: dt.date | str) -> Column:
    """Predicate: the value falls on ``day``.

    Date and timestamp columns get a plain comparison or a half-open range so
    the predicate reaches the Parquet scan as a pushed filter; strings are parsed
    with :func:`leading_date` where a pushed range of text lets them through.
    """
    return in_days(col, data_type, day, day)


def in_days(col: Column, data_type: T.DataType, first: dt.date | str, last: dt.date | str) -> Column:
    """Predicate: the value's date lies from ``first`` to ``last``, both included."""
    first, last = to_date_value(first), to_date_value(last)
    if isinstance(data_type, T.DateType):
        if first == last:
            return col == F.lit(first)
        return (col >= F.lit(first)) & (col <= F.lit(last))
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        after = last + dt.timedelta(days=1)
        return (col >= _day_start(first, data_type)) & (col < _day_start(after, data_type))
    if not isinstance(data_type, T.StringType):
        raise TypeError(f"a {data_type.simpleString()} column holds no dates")
    # text that begins with a date sorts as its date does, so a plain range can skip row groups; text with blanks
    # in front sorts before "!" and has to be parsed in any case
    after = last + dt.timedelta(days=1)
    near = ((col >= first.isoformat()) & (col < after.isoformat())) | ((col >= " ") & (col < "!"))
    return near & leading_date(col).between(F.lit(first), F.lit(last))


def month_key(day: Column) -> Column:
    """``yyyy-MM`` of a date: the storage partition of the histories."""
    return F.date_format(day, "yyyy-MM")


def month_start(day: Column) -> Column:
    """Midnight on the first day of the month, as a zone-free timestamp."""
    return F.trunc(day, "month").cast("timestamp_ntz")


def day_spine(spark, first: dt.date | str, last: dt.date | str, name: str = "date"):
    """One row per day from ``first`` to ``last`` (both included); none if first > last."""
    first, last = to_date_value(first), to_date_value(last)
    n_days = max((last - first).days + 1, 0)
    return spark.range(n_days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))
