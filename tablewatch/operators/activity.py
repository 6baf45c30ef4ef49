"""Daily activity series: distinct parties and features per day, and their peaks.

The distinct counts are exact by default.  Spark plans several distinct
aggregates as an ``Expand`` followed by a map-side pre-aggregation on
(day, value), so a single very active party (a service account) collapses to
one row per task before any shuffle.  ``daily_distinct_approx`` swaps in
HyperLogLog++ sketches for one shuffle of fixed-size buffers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.dates import day_spine, in_days, to_date_value

MEASURES = ("unique_party_count", "unique_feature_count")
# Text before the value in the caption of each measure's peak.
CAPTIONS = {"unique_party_count": "Max Party IDs: ", "unique_feature_count": "Max Features: "}


def _dated(activity: DataFrame, ts: str) -> DataFrame:
    return activity.where(F.col(ts).isNotNull()).withColumn("date", F.to_date(F.col(ts)))


def daily_distinct(
    activity: DataFrame, ts: str = "event_ts", party: str = "party_id", feature: str = "feature_name"
) -> DataFrame:
    """One row per calendar day of ``ts`` with distinct non-NULL parties and features.

    Rows without a timestamp are left out; values compare exactly, so case,
    blanks and Unicode spelling keep feature names apart.
    """
    return (
        _dated(activity, ts)
        .groupBy("date")
        .agg(
            F.count_distinct(F.col(party)).alias("unique_party_count"),
            F.count_distinct(F.col(feature)).alias("unique_feature_count"),
        )
    )


def daily_distinct_approx(
    activity: DataFrame,
    ts: str = "event_ts",
    party: str = "party_id",
    feature: str = "feature_name",
    rsd: float = 0.02,
) -> DataFrame:
    """Like :func:`daily_distinct` with HyperLogLog++ estimates (relative std. error ``rsd``)."""
    return (
        _dated(activity, ts)
        .groupBy("date")
        .agg(
            F.approx_count_distinct(F.col(party), rsd).alias("unique_party_count"),
            F.approx_count_distinct(F.col(feature), rsd).alias("unique_feature_count"),
        )
    )


def activity_trend(
    activity: DataFrame,
    start_date: dt.date | str,
    end_date: dt.date | str,
    ts: str = "event_ts",
    party: str = "party_id",
    feature: str = "feature_name",
) -> DataFrame:
    """Daily distinct counts for every day from ``start_date`` to ``end_date``, peaks flagged.

    Days without events get counts of 0.  ``party_peak`` and ``feature_peak``
    are true on exactly one day each: the largest count, the earliest day on
    ties.  The log is read once; peaks are found among the daily rows, whose
    number is that of the days in the range.
    """
    first, last = to_date_value(start_date), to_date_value(end_date)
    counts = daily_distinct(activity.where(in_days(F.col(ts), activity.schema[ts].dataType, first, last)), ts, party, feature)
    days = day_spine(activity.sparkSession, first, last, "date")
    filled = days.join(counts, "date", "left").select(
        "date",
        F.coalesce(F.col("unique_party_count"), F.lit(0)).cast("bigint").alias("unique_party_count"),
        F.coalesce(F.col("unique_feature_count"), F.lit(0)).cast("bigint").alias("unique_feature_count"),
    )
    peaks = [F.row_number().over(Window.orderBy(F.desc(m), "date")) == 1 for m in MEASURES]
    return filled.select("date", *MEASURES, peaks[0].alias("party_peak"), peaks[1].alias("feature_peak"))


def series_peaks(trend: DataFrame, measures=MEASURES, date: str = "date") -> DataFrame:
    """Peak value and earliest peak date of each measure; NULL values are skipped."""
    long = trend.unpivot(date, list(measures), "measure", "value").where(F.col("value").isNotNull())
    return long.groupBy("measure").agg(
        F.max("value").cast("bigint").alias("peak_value"),
        F.min_by(F.col(date), F.struct(-F.col("value"), F.col(date))).alias("peak_date"),
    )


def peak_captions(trend: DataFrame) -> DataFrame:
    """The caption a chart prints at the peak of each daily series, such as ``Max Features: 12``."""
    text = F.create_map(*[F.lit(x) for pair in CAPTIONS.items() for x in pair])[F.col("measure")]
    return series_peaks(trend).select("measure", "peak_date", F.concat(text, F.col("peak_value").cast("string")).alias("caption"))


def trailing_week(
    activity: DataFrame,
    start_date: dt.date | str,
    end_date: dt.date | str,
    ts: str = "event_ts",
    party: str = "party_id",
    feature: str = "feature_name",
) -> DataFrame:
    """Distinct parties and features over the seven days up to each day of a range.

    A value seen on a day counts for that day and the next six, or until it is seen again.
    So each (day, value) pair adds one where its stretch begins and takes one off where it
    ends, and the counts are running totals over the days; no row is copied to seven days.
    Rows of the six days before ``start_date`` take part, and days without events get 0.
    """
    first, last = to_date_value(start_date), to_date_value(end_date)
    early = first - dt.timedelta(days=6)
    seen = (
        activity.where(in_days(F.col(ts), activity.schema[ts].dataType, early, last))
        .select(
            F.to_date(F.col(ts)).alias("day"),
            F.explode(
                F.array(
                    F.struct(F.lit("party").alias("kind"), F.col(party).cast("string").alias("value")),
                    F.struct(F.lit("feature").alias("kind"), F.col(feature).cast("string").alias("value")),
                )
            ).alias("seen"),
        )
        .select("day", "seen.kind", "seen.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    again = F.lead("day").over(Window.partitionBy("kind", "value").orderBy("day"))
    stretches = seen.select("kind", "day", F.least(F.date_add("day", 7), again).alias("until"))
    changes = (
        stretches.select("kind", F.explode(F.array(F.struct(F.col("day").alias("date"), F.lit(1).alias("step")), F.struct(F.col("until").alias("date"), F.lit(-1).alias("step")))).alias("change"))
        .groupBy("change.date")
        .agg(*[F.sum(F.when(F.col("kind") == kind, F.col("change.step")).otherwise(0)).alias(kind) for kind in ("party", "feature")])
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        day_spine(activity.sparkSession, early, last, "date")
        .join(changes, "date", "left")
        .select(
            "date",
            F.coalesce(F.sum("party").over(so_far), F.lit(0)).alias("weekly_party_count"),
            F.coalesce(F.sum("feature").over(so_far), F.lit(0)).alias("weekly_feature_count"),
        )
        .where(F.col("date") >= F.lit(first))
    )


def late_arrival_audit(activity: DataFrame, ts: str = "event_ts", loaded: str = "ingested_at") -> DataFrame:
    """Per event day, how many rows were loaded the same day, the next day, later or earlier.

    ``later_rows`` are the rows a once-a-day count of yesterday never sees.
    """
    lag = F.datediff(F.to_date(F.col(loaded)), F.col("event_date"))
    return (
        activity.where(F.col(ts).isNotNull())
        .withColumn("event_date", F.to_date(F.col(ts)))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(lag == 0).alias("same_day_rows"),
            F.count_if(lag == 1).alias("next_day_rows"),
            F.count_if(lag > 1).alias("later_rows"),
            F.count_if(lag < 0).alias("early_rows"),
        )
    )


def party_retention(activity: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Parties by the week (from Monday) of their first event in range, and how many return in each later week.

    Every cohort has a row for each week up to that of ``end``, also without activity.
    """
    first, last = to_date_value(start), to_date_value(end)
    in_range = activity.where(F.col("party_id").isNotNull() & in_days(F.col("event_ts"), activity.schema["event_ts"].dataType, first, last))
    # a party's weeks are no more than the calendar has, however active it is
    weeks = in_range.groupBy("party_id").agg(F.collect_set(F.trunc("event_ts", "week")).alias("weeks"))
    cohort = F.array_min("weeks").alias("cohort_week")
    returned = weeks.select(cohort, F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_parties"))
    sizes = returned.where("week = cohort_week").select("cohort_week", F.col("active_parties").alias("cohort_size"))
    last_week = F.trunc(F.lit(last), "week")
    grid = sizes.withColumn("week", F.explode(F.sequence("cohort_week", last_week, F.expr("INTERVAL 7 DAYS"))))
    active = F.coalesce("active_parties", F.lit(0))
    return grid.join(returned, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "cohort_size",
        active.alias("active_parties"),
        (active / F.col("cohort_size")).alias("retention"),
    )
