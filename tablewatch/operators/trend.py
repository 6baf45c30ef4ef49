"""Volume trends over a count history.

A history holds one row per monitored table (a *series*, keyed by
``schema_name`` and ``table_name``) and day.  The trend report compares the
count on the report day with a trailing baseline: the mean of the up to seven
rows before each row, rounded to 2 decimals.

A series may hold a large share of all rows, for example after many reruns.  A series of
more than ``CHUNK_ROWS`` rows is therefore cut between days into chunks of about that size,
with the last rows of earlier chunks carried in, so that no task has to hold it whole.
Averages over days, peaks and dates come from aggregates that Spark combines before the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.columns import percent_of_average
from tablewatch.functions.dates import to_date_value

SERIES_KEYS = ("schema_name", "table_name")
TRAILING_ROWS = 7
#: Rows of one series that one task puts in order; days stay whole.
CHUNK_ROWS = 1_000_000


def _day_chunks(history: DataFrame, keys, date: str, chunk_rows: int) -> DataFrame | None:
    """The chunk of every day of a series; None if each series fits into one."""
    days = history.groupBy(*keys, date).agg(F.count(F.lit(1)).alias("_day_rows"))
    largest = days.groupBy(*keys).agg(F.sum("_day_rows").alias("rows")).agg(F.max("rows")).first()[0] or 0
    if largest <= chunk_rows:
        return None
    earlier = Window.partitionBy(*keys).orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_day_rows").over(earlier), F.lit(0))
    return days.select(*keys, date, F.floor(before / chunk_rows).alias("_chunk"))


def _row_averages(history: DataFrame, keys, date: str, value: str, length: int, order, digits: int, name: str, chunk_rows: int) -> DataFrame:
    chunks = _day_chunks(history, keys, date, chunk_rows)
    if chunks is None:
        in_series = Window.partitionBy(*keys).orderBy(*order)
        average = F.avg(F.col(value).cast("double")).over(in_series.rowsBetween(-length, -1))
        return history.select("*", F.row_number().over(in_series).alias("_place"), F.round(average, digits).alias(name))
    return _chunk_averages(history.join(chunks, [*keys, date]), history.columns, keys, value, length, order, digits, name)


def _chunk_averages(rows: DataFrame, columns, keys, value: str, length: int, order, digits: int, name: str) -> DataFrame:
    chunk = [*keys, "_chunk"]
    newest_first = Window.partitionBy(*chunk).orderBy(*[F.desc(c) for c in order])
    tails = (
        rows.select(*chunk, F.col(value).cast("double").alias("_value"), F.row_number().over(newest_first).alias("_place"))
        .where(F.col("_place") <= length)
        .groupBy(*chunk)
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("_place")).alias("place"), "_value"))).alias("_tail"))
    )
    # every chunk holds a row at least, so as many chunks as rows are enough
    chunks_before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(-length, -1)
    carried = tails.select(*chunk, F.flatten(F.collect_list(F.col("_tail._value")).over(chunks_before)).alias("_carried"))

    in_chunk = Window.partitionBy(*chunk).orderBy(*order)
    own = in_chunk.rowsBetween(-length, -1)
    # rows near the start of a chunk take the rest of their frame from earlier chunks
    lacking = F.greatest(F.lit(length + 1) - F.col("_place"), F.lit(0))
    earlier = F.slice("_carried", F.greatest(F.size("_carried") + 1 - lacking, F.lit(1)), lacking)
    total = F.aggregate("_earlier", F.coalesce("_sum", F.lit(0.0)), lambda so_far, x: so_far + x)
    average = F.try_divide(total, F.col("_rows") + F.size("_earlier"))
    return (
        rows.join(carried, chunk)
        .withColumns(
            {
                "_place": F.row_number().over(in_chunk),
                "_sum": F.sum(F.col(value).cast("double")).over(own),
                "_rows": F.count(value).over(own),
            }
        )
        .withColumn("_earlier", F.filter(earlier, lambda x: x.isNotNull()))
        .select(*columns, "_place", F.round(average, digits).alias(name))
    )


def _day_averages(history: DataFrame, keys, date: str, value: str, length: int, digits: int, name: str) -> DataFrame:
    per_day = history.groupBy(*keys, date).agg(F.sum(F.col(value).cast("double")).alias("_sum"), F.count(value).alias("_rows"))
    days_before = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date))).rangeBetween(-length, -1)
    average = F.try_divide(F.sum("_sum").over(days_before), F.sum("_rows").over(days_before))
    averages = per_day.select(*keys, date, F.round(average, digits).alias(name))
    return history.join(averages, [*keys, date]).select(*history.columns, F.lit(0).alias("_place"), name)


def _trailed(
    history: DataFrame,
    keys=SERIES_KEYS,
    date: str = "count_date",
    value: str = "record_count",
    frame: str = "rows",
    length: int = TRAILING_ROWS,
    name: str = "trailing_7_day_avg",
    order: tuple[str, ...] | None = None,
    digits: int = 2,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """History rows with their trailing average and ``_place``, which orders the rows of one day."""
    if frame == "days":
        return _day_averages(history, keys, date, value, length, digits, name)
    if frame == "rows":
        order = order or (date, value, *(c for c in ("condition_date",) if c in history.columns))
        return _row_averages(history, keys, date, value, length, order, digits, name, chunk_rows)
    raise ValueError(f"frame must be 'rows' or 'days', not {frame!r}")


def trailing_average(history: DataFrame, **options) -> DataFrame:
    """Add the rounded trailing average of ``value`` to every history row.

    ``frame="rows"`` orders a series by date, then value (or by ``order``), and takes the
    ``length`` rows just before the current one; repeated rows count separately, so gaps
    stretch the window.  ``frame="days"`` takes every row dated 1 to ``length`` calendar
    days earlier, so gaps shrink it.  The first row of a series (or a row with nothing in
    its frame) gets NULL.  Keys and dates must not be NULL.  Other options: ``keys``,
    ``date``, ``value``, ``name``, ``digits`` and ``chunk_rows``.
    """
    return _trailed(history, **options).drop("_place")


def trailing_average_series(history: DataFrame) -> DataFrame:
    """Every history row with its trailing seven-row average, for charting."""
    return trailing_average(history).select(
        "schema_name", "table_name", "count_date", "record_count", "trailing_7_day_avg"
    )


def trend_report(
    history: DataFrame,
    as_of: dt.date | str,
    report_lag_days: int = 1,
    baseline: str = "peak",
    frame: str = "rows",
    include_stale: bool = False,
    age: str | None = None,
    with_condition_date: bool = True,
) -> DataFrame:
    """Compare each series' count on the report day with its trailing baseline.

    The report day is ``as_of - report_lag_days`` (1 for the day monitor, which
    counts yesterday; 0 for the rule monitor).  History after the report day is
    ignored, so a past report can be rebuilt.

    ``baseline="peak"`` reports the series' largest trailing average in its
    whole history (the monitors' long-standing definition); ``"latest"`` the
    report row's own trailing average (for a stale series, its newest row's).  ``days_since_last_count`` counts from
    ``as_of`` back to the series' earliest row (``age="oldest"``) or newest row
    (``age="newest"``).  With ``include_stale`` every series that has history
    but no row on the report day gets one row with a NULL count; the age then
    defaults to ``"newest"``.  ``percent_of_average`` divides by the rounded
    baseline and is NULL for a zero or NULL baseline.
    """
    if baseline not in ("peak", "latest"):
        raise ValueError(f"baseline must be 'peak' or 'latest', not {baseline!r}")
    age = age or ("newest" if include_stale else "oldest")
    if age not in ("oldest", "newest"):
        raise ValueError(f"age must be 'oldest' or 'newest', not {age!r}")
    as_of = to_date_value(as_of)
    report_day = as_of - dt.timedelta(days=report_lag_days)

    scoped = history.where(F.col("count_date") <= F.lit(report_day))
    trailed = _trailed(scoped, frame=frame)
    series = trailed.groupBy(*SERIES_KEYS).agg(
        F.max("trailing_7_day_avg").alias("peak_avg"),
        F.max_by("trailing_7_day_avg", F.struct("count_date", "_place")).alias("newest_avg"),
        F.min("count_date").alias("first_count_date"),
        F.max("count_date").alias("last_count_date"),
    )
    # the peak needs no average of the day's own rows
    day_rows = (trailed if baseline == "latest" else scoped).where(F.col("count_date") == F.lit(report_day))
    rows = day_rows.drop("count_date").join(series, [*SERIES_KEYS], "right" if include_stale else "inner")

    count_col = F.col("record_count")
    if baseline == "peak":
        base_col = F.col("peak_avg")
    elif include_stale:
        base_col = F.when(F.col("last_count_date") < F.lit(report_day), F.col("newest_avg")).otherwise(F.col("trailing_7_day_avg"))
    else:
        base_col = F.col("trailing_7_day_avg")
    start_col = F.col("first_count_date") if age == "oldest" else F.col("last_count_date")

    cols = [
        F.col("schema_name"),
        F.col("table_name"),
        count_col.cast("bigint").alias("record_count"),
        base_col.alias("latest_7_day_avg"),
        percent_of_average(count_col, base_col).alias("percent_of_average"),
        F.datediff(F.lit(as_of), start_col).alias("days_since_last_count"),
    ]
    if with_condition_date:
        cols.append(F.col("condition_date"))
    return rows.select(*cols)


def volume_trend_report(history: DataFrame, as_of, **options) -> DataFrame:
    """Day-monitor trend report for run date ``as_of`` (report day ``as_of - 1``), in table order."""
    return trend_report(history, as_of, report_lag_days=1, **options).orderBy(*SERIES_KEYS)


def rule_trend_report(history: DataFrame, as_of, **options) -> DataFrame:
    """Rule-monitor trend report: the report day is ``as_of`` itself; no condition date."""
    return trend_report(
        history, as_of, report_lag_days=0, with_condition_date=False, **options
    ).orderBy(*SERIES_KEYS)


def rule_ratio_trend(history: DataFrame, as_of) -> DataFrame:
    """Share of rows passing each table's rule on ``as_of`` against its trailing average, in table order.

    ``trailing_ratio`` is the mean of the up to seven profiles before the row, and
    ``ratio_drift`` the row's ratio less that mean: negative when fewer rows pass than before.
    """
    day = to_date_value(as_of)
    trailed = trailing_average(
        history.where(F.col("count_date") <= F.lit(day)),
        value="condition_ratio",
        order=("count_date", "record_count", "condition_ratio"),
        name="trailing_ratio",
        digits=6,
    )
    drift = F.round(F.col("condition_ratio") - F.col("trailing_ratio"), 6)
    return (
        trailed.where(F.col("count_date") == F.lit(day))
        .select(*SERIES_KEYS, "record_count", "condition_ratio", "trailing_ratio", drift.alias("ratio_drift"))
        .orderBy(*SERIES_KEYS)
    )


def history_summary(history: DataFrame, as_of, report_lag_days: int = 1) -> DataFrame:
    """Per series up to the report day: peak baseline, oldest and newest ages, length."""
    as_of = to_date_value(as_of)
    report_day = as_of - dt.timedelta(days=report_lag_days)
    scoped = trailing_average(history.where(F.col("count_date") <= F.lit(report_day)))
    return scoped.groupBy(*SERIES_KEYS).agg(
        F.max("trailing_7_day_avg").alias("latest_7_day_avg"),
        F.datediff(F.lit(as_of), F.min("count_date")).alias("days_since_last_count"),
        F.datediff(F.lit(as_of), F.max("count_date")).alias("days_since_newest_count"),
        F.max("count_date").alias("last_count_date"),
        F.count(F.lit(1)).alias("history_rows"),
    )


def trend_report_backfill(history: DataFrame) -> DataFrame:
    """Every past day's report row at once, as it looked on run date ``count_date + 1``.

    The baseline of a row dated d is the largest trailing average among the
    series' rows dated on or before d: a running maximum over one row per day.
    """
    days = trailing_average(history).groupBy(*SERIES_KEYS, "count_date").agg(F.max("trailing_7_day_avg").alias("day_peak"))
    so_far = Window.partitionBy(*SERIES_KEYS).orderBy("count_date").rowsBetween(Window.unboundedPreceding, 0)
    peaks = days.select(
        *SERIES_KEYS,
        "count_date",
        F.max("day_peak").over(so_far).alias("latest_7_day_avg"),
        F.min("count_date").over(so_far).alias("first_count_date"),
    )
    staged = history.join(peaks, [*SERIES_KEYS, "count_date"])
    return staged.select(
        "schema_name",
        "table_name",
        "count_date",
        "record_count",
        "latest_7_day_avg",
        percent_of_average(F.col("record_count"), F.col("latest_7_day_avg")).alias("percent_of_average"),
        F.datediff(F.date_add(F.col("count_date"), 1), F.col("first_count_date")).alias("days_since_last_count"),
    )


def history_key_audit(history: DataFrame) -> DataFrame:
    """History keys (series and day) recorded more than once, with their spread of counts.

    Counting distinct values is done as a two-level aggregation (key and count,
    then key), which Spark pre-aggregates on the map side.
    """
    keys = [*SERIES_KEYS, "count_date"]
    per_value = history.groupBy(*keys, "record_count").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy(*keys)
        .agg(
            F.sum("n").alias("row_count"),
            F.count("record_count").alias("distinct_counts"),
            F.min("record_count").alias("min_count"),
            F.max("record_count").alias("max_count"),
        )
        .where(F.col("row_count") > 1)
    )
