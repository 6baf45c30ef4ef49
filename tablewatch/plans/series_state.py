"""Daily trend reports from a small stored state instead of the whole history.

The state holds one row per series: its last seven rows, its peak trailing average, its
first and last dates, and how many rows each month had.  A run reads only the history rows
dated after the state.  Rows that came later for days the state covers, as backfills and
reruns bring them, show in the number of rows of their month; the series they belong to are
then built anew from the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewatch.functions.columns import percent_of_average
from tablewatch.functions.dates import to_date_value
from tablewatch.operators.trend import SERIES_KEYS, TRAILING_ROWS, trailing_average
from tablewatch.sources.catalog import replace_external_table, table_exists, table_scan

ROW_ORDER = ("count_date", "record_count", "condition_date")
STATE_COLUMNS = [*SERIES_KEYS, "state_date", "first_count_date", "last_count_date", "peak_avg", "month_rows", "last_rows"]


def _summary(rows: DataFrame, day: dt.date) -> DataFrame:
    """State of the series in ``rows``; rows whose ``is_new`` is false only lead up to the others."""
    keys = list(SERIES_KEYS)
    averaged = trailing_average(rows)
    newest_first = Window.partitionBy(*keys).orderBy(*(F.desc(column) for column in ROW_ORDER))
    last_rows = (
        rows.withColumn("place", F.row_number().over(newest_first))
        .where(F.col("place") <= TRAILING_ROWS)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*ROW_ORDER))).alias("last_rows"))
    )
    months = (
        averaged.where("is_new")
        .groupBy(*keys, F.date_format("count_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max("trailing_7_day_avg").alias("peak"), F.min("count_date").alias("first"), F.max("count_date").alias("last"))
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first_count_date"),
            F.max("last").alias("last_count_date"),
            F.max("peak").alias("peak_avg"),
            F.map_from_entries(F.collect_list(F.struct("month", "rows"))).alias("month_rows"),
        )
    )
    return months.join(last_rows, keys).withColumn("state_date", F.lit(day)).select(*STATE_COLUMNS)


def series_state(history: DataFrame, day: dt.date | str) -> DataFrame:
    """The state after ``day``, from all history rows up to that day."""
    day = to_date_value(day)
    rows = history.where(F.col("count_date") <= F.lit(day)).select(*SERIES_KEYS, *ROW_ORDER, F.lit(True).alias("is_new"))
    return _summary(rows, day)


def changed_series(history: DataFrame, state: DataFrame, state_date: dt.date) -> DataFrame:
    """Series that have gained or lost rows on days the state covers.

    Rows per month come from the files' footers where ``month`` is a partition column; only
    months whose number has changed, and the month of the state itself, are read.
    """
    known = state.select(*SERIES_KEYS, F.explode("month_rows").alias("month", "known"))
    last_month = f"{state_date:%Y-%m}"
    totals = history.groupBy("month").agg(F.count(F.lit(1)).alias("rows")).where(F.col("month") <= last_month)
    before = known.groupBy("month").agg(F.sum("known").alias("known"))
    differs = ~F.col("rows").eqNullSafe(F.col("known")) | (F.col("month") == last_month)
    # one name for each month of the calendar
    months = [row.month for row in totals.join(before, "month", "full").where(differs).select("month").collect()]
    rows = history.where(F.col("month").isin(months) & (F.col("count_date") <= F.lit(state_date)))
    found = rows.groupBy(*SERIES_KEYS, "month").agg(F.count(F.lit(1)).alias("rows"))
    compared = found.join(known.where(F.col("month").isin(months)), [*SERIES_KEYS, "month"], "full")
    return compared.where(~F.col("rows").eqNullSafe(F.col("known"))).select(*SERIES_KEYS).distinct()


def advance_state(history: DataFrame, state: DataFrame, day: dt.date | str, changed: DataFrame | None = None) -> DataFrame:
    """Bring a state forward to ``day``; equals ``series_state(history, day)``.

    ``changed`` names the series to build anew; by default those that ``changed_series``
    finds.  Name them if rows were swapped one for one, which no count shows.  A state can't
    go back in time: one later than ``day`` is built anew too.
    """
    day, keys = to_date_value(day), list(SERIES_KEYS)
    state_date = state.agg(F.max("state_date")).first()[0]
    if state_date is None or state_date > day:
        return series_state(history, day)
    changed = (changed_series(history, state, state_date) if changed is None else changed.select(*keys).distinct()).checkpoint()
    later = (F.col("month") >= f"{state_date:%Y-%m}") & F.col("count_date").between(F.lit(state_date + dt.timedelta(days=1)), F.lit(day))
    added = history.where(later).join(changed, keys, "left_anti").select(*keys, *ROW_ORDER, F.lit(True).alias("is_new"))
    kept = state.join(changed, keys, "left_anti")
    touched = kept.join(added.select(*keys).distinct(), keys, "left_semi")
    lead = touched.select(*keys, F.inline("last_rows")).withColumn("is_new", F.lit(False))
    news = _summary(lead.unionByName(added), day).select(*keys, F.struct(*STATE_COLUMNS[len(keys) :]).alias("new"))
    none = F.create_map().cast("map<string,bigint>")
    add = F.map_zip_with(
        F.coalesce("month_rows", none), F.coalesce("new.month_rows", none), lambda _, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )
    merged = kept.join(news, keys, "full").select(
        *keys,
        F.lit(day).alias("state_date"),
        F.least("first_count_date", "new.first_count_date").alias("first_count_date"),
        F.greatest("last_count_date", "new.last_count_date").alias("last_count_date"),
        F.greatest("peak_avg", "new.peak_avg").alias("peak_avg"),
        add.alias("month_rows"),
        F.coalesce("new.last_rows", "last_rows").alias("last_rows"),
    )
    return merged.unionByName(series_state(history.join(changed, keys, "left_semi"), day))


def refresh_state(spark: SparkSession, history: DataFrame, state_table: str, location: str, day: dt.date | str) -> DataFrame:
    """Bring the stored state forward to ``day``, save it as a new version, and return it."""
    known = table_exists(spark, state_table)
    state = advance_state(history, table_scan(spark, state_table), day) if known else series_state(history, day)
    replace_external_table(state, state_table, location)
    return table_scan(spark, state_table)


def trend_report_from_state(history: DataFrame, state: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The day monitor's trend report (peak baseline), in table order; reads only the report day of the history.

    ``state`` must be that of the report day, ``as_of - 1``.
    """
    as_of = to_date_value(as_of)
    day = as_of - dt.timedelta(days=1)
    rows = history.where((F.col("month") == f"{day:%Y-%m}") & (F.col("count_date") == F.lit(day)))
    series = state.where(F.col("state_date") == F.lit(day)).select(*SERIES_KEYS, "peak_avg", "first_count_date")
    return (
        rows.join(series, list(SERIES_KEYS))
        .select(
            *SERIES_KEYS,
            "record_count",
            F.col("peak_avg").alias("latest_7_day_avg"),
            percent_of_average(F.col("record_count"), F.col("peak_avg")).alias("percent_of_average"),
            F.datediff(F.lit(as_of), "first_count_date").alias("days_since_last_count"),
            "condition_date",
        )
        .orderBy(*SERIES_KEYS)
    )
