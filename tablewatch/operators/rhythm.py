"""Daily counts judged by the rhythm of the week: past incidents and the counts to expect.

Many tables get few rows at weekends.  Here each day is compared with the same weekday of
the weeks before, so that quiet weekends are no incidents and are forecast as such.  Reruns
first collapse to one count a day; what follows handles one row per table and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.dates import days_before, to_date_value

SERIES = ["schema_name", "table_name"]
#: Normal days of the same weekday that make a baseline.
BASELINE_DAYS = 4
#: Days that the rhythm of a week is learned from, and the last of them that set the level.
RHYTHM_DAYS, LEVEL_DAYS = 56, 14


def daily_counts(history: DataFrame) -> DataFrame:
    """One row per series and day: its largest ``record_count``, so repeated rows change nothing."""
    return history.groupBy(*SERIES, "count_date").agg(F.max("record_count").alias("day_count"))


def _judged(days: Column) -> Column:
    """Each day of one weekday, in order, with its missing rows; null for a normal day."""

    def judge(so_far: Column, day: Column) -> Column:
        normal = so_far["normal"]
        total = F.aggregate(normal, F.lit(0).cast("bigint"), lambda a, b: a + b)
        low = day["day_count"] * 2 * F.size(normal) < total
        extended = F.concat(normal, F.array(day["day_count"]))
        missing = F.when(low, total / F.size(normal) - day["day_count"])
        return F.struct(
            F.when(low, normal).otherwise(F.slice(extended, F.greatest(F.size(extended) - BASELINE_DAYS + 1, F.lit(1)), BASELINE_DAYS)).alias("normal"),
            F.concat(so_far["days"], F.array(F.struct(day["count_date"].alias("count_date"), missing.alias("missing")))).alias("days"),
        )

    start = F.struct(
        F.array().cast("array<bigint>").alias("normal"),
        F.array().cast("array<struct<count_date:date,missing:double>>").alias("days"),
    )
    return F.aggregate(days, start, judge, lambda end: end["days"])


def volume_incident_log(history: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every run of low days before ``as_of`` per series, with its length and missing rows.

    A day is low if its count is below half the mean of the up to four latest normal days of
    the same weekday.  Low days don't enter later baselines, so a long outage stays one.  Days
    without a row neither break a run nor count; a run that holds the series' last day is
    ``ongoing``.
    """
    by_weekday = (
        daily_counts(history.where(F.col("count_date") < F.lit(to_date_value(as_of))))
        .groupBy(*SERIES, F.weekday("count_date"))
        .agg(F.sort_array(F.collect_list(F.struct("count_date", "day_count"))).alias("days"))
    )
    series = Window.partitionBy(*SERIES)
    return (
        by_weekday.select(*SERIES, F.inline(_judged(F.col("days"))))
        # the normal days passed so far are the same for all days of a run
        .withColumn("passed", F.count_if(F.col("missing").isNull()).over(series.orderBy("count_date")))
        .withColumn("last_date", F.max("count_date").over(series))
        .where(F.col("missing").isNotNull())
        .groupBy(*SERIES, "passed", "last_date")
        .agg(
            F.min("count_date").alias("start_date"),
            F.max("count_date").alias("end_date"),
            F.count("*").cast("int").alias("low_days"),
            F.sum("missing").alias("missing_rows"),
        )
        .select(*SERIES, "start_date", "end_date", "low_days", "missing_rows", (F.col("end_date") == F.col("last_date")).alias("ongoing"))
    )


def volume_forecast(history: DataFrame, as_of: dt.date | str, days: int = 7) -> DataFrame:
    """Expected counts of the ``days`` days from ``as_of`` on, for series counted in the week before.

    A weekday's share is the median of its counts against the median of all, over eight weeks.
    The level is the median count of the last two weeks with these shares taken out, so single
    spikes and outages move neither.  Weekdays not seen yet get the level itself, and a series
    that is mostly zero gets the mean of its last seven counted days.
    """
    as_of = to_date_value(as_of)
    recent = F.col("count_date").between(F.lit(days_before(as_of, RHYTHM_DAYS)), F.lit(days_before(as_of, 1)))
    series, weekday = Window.partitionBy(*SERIES), F.weekday("count_date")
    learned = (
        daily_counts(history.where(recent))
        .withColumn("weekday", weekday)
        .withColumn("place", F.row_number().over(series.orderBy(F.desc("count_date"))))
        .withColumn("share", F.try_divide("day_count", F.median("day_count").over(series)))
        .withColumn("share", F.median("share").over(Window.partitionBy(*SERIES, "weekday")))
        .groupBy(*SERIES)
        .agg(
            F.max("count_date").alias("last_date"),
            F.median(F.when(F.col("count_date") >= F.lit(days_before(as_of, LEVEL_DAYS)), F.try_divide("day_count", "share"))).alias("level"),
            F.avg(F.when(F.col("place") <= 7, F.col("day_count"))).alias("mean"),
            F.map_from_entries(F.collect_set(F.when(F.col("share").isNotNull(), F.struct("weekday", "share")))).alias("shares"),
        )
        .where(F.col("last_date") >= F.lit(days_before(as_of, 7)))
    )
    coming = learned.withColumn("forecast_date", F.explode(F.sequence(F.lit(as_of), F.lit(days_before(as_of, 1 - days)))))
    share = F.coalesce(F.try_element_at("shares", F.weekday("forecast_date")), F.lit(1.0))
    return coming.select(*SERIES, "forecast_date", F.coalesce(F.col("level") * share, "mean").alias("expected_count"))
