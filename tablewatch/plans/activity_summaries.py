"""Distinct parties and features of any period, from small summaries saved per day.

A summary is a sketch of the values of one event day.  Sketches of several days merge into
that of the whole span, in which a party counts once however many days it was active, so
weeks and months need no scan of the activity log.  Merging the same rows again changes
nothing; late rows and replays therefore just join the summaries of their own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "parties binary, features binary, date date"
#: Sketches of 2^12 registers are off by 1.6% on average; counts far below that are all but exact.
SKETCH_BITS = 12


def day_summaries(activity: DataFrame) -> DataFrame:
    """One row per event day with a sketch of its parties and one of its features; undated rows are left out."""
    # a sketch skips empty text, which is a feature name like any other here
    feature = F.concat(F.lit("="), F.col("feature_name"))
    return (
        activity.where(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("date"))
        .agg(F.hll_sketch_agg("party_id", SKETCH_BITS).alias("parties"), F.hll_sketch_agg(feature, SKETCH_BITS).alias("features"))
        .select("parties", "features", "date")
    )


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def _write(summaries: DataFrame, path: str) -> None:
    days = summaries.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    days.partitionBy("date").parquet(path)


def save_summaries(activity: DataFrame, path: str) -> DataFrame:
    """Save the summaries of all event days in ``activity`` and return all that are saved there."""
    _write(day_summaries(activity), path)
    return read_summaries(activity.sparkSession, path)


def add_rows(rows: DataFrame, path: str) -> DataFrame:
    """Merge newly loaded rows into the saved summaries; only the days they are dated on are written."""
    new = day_summaries(rows).checkpoint()
    old = read_summaries(rows.sparkSession, path).join(new.select("date"), "date", "left_semi").select(*new.columns)
    merged = new.unionByName(old).groupBy("date").agg(F.hll_union_agg("parties").alias("parties"), F.hll_union_agg("features").alias("features"))
    _write(merged.select(*new.columns).checkpoint(), path)
    return read_summaries(rows.sparkSession, path)


def period_distinct(summaries: DataFrame) -> DataFrame:
    """Distinct parties and features of every week (from Monday) and month that holds a summary."""
    periods = F.explode(F.array(*(F.struct(F.lit(name).alias("period"), F.trunc("date", name).alias("period_start")) for name in ("week", "month"))))
    return (
        summaries.select("parties", "features", periods.alias("of"))
        .groupBy("of.period", "of.period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("parties")).alias("unique_party_count"),
            F.hll_sketch_estimate(F.hll_union_agg("features")).alias("unique_feature_count"),
        )
    )
