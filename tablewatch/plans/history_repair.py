"""Repair a count history that faulty reruns have filled with repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.dates import month_key
from tablewatch.sources.catalog import refuse_source
from tablewatch.sources.schemas import COUNT_HISTORY_SCHEMA

KEYS = ("schema_name", "table_name", "count_date")


def kept_rows(history: DataFrame) -> DataFrame:
    """One row per table and day, as it stands in the history: the largest count, then the latest condition date.

    Rows that arrive late can only raise a later count of the same day.
    """
    best = F.max(F.struct("record_count", "condition_date", "month")).alias("best")
    return history.groupBy(*KEYS).agg(best).select(*KEYS, "best.*").select(*COUNT_HISTORY_SCHEMA.fieldNames())


def repair_history(history: DataFrame, repaired_path: str, removed_path: str) -> DataFrame:
    """Write the repaired history, partitioned by month, and the removed rows; return the former as saved.

    Both together hold as many rows as ``history``: of exact repeats one stays.  A second
    repair removes nothing.  Neither path may hold the history itself.
    """
    for path in (repaired_path, removed_path):
        refuse_source(history, path)
    rows, kept = history.select(*COUNT_HISTORY_SCHEMA.fieldNames()), kept_rows(history)
    rows.exceptAll(kept).write.parquet(removed_path)
    repaired = kept.withColumn("month", month_key(F.col("count_date")))
    repaired.repartition("month").write.partitionBy("month").parquet(repaired_path)
    return history.sparkSession.read.schema(COUNT_HISTORY_SCHEMA).parquet(repaired_path).select(*COUNT_HISTORY_SCHEMA.fieldNames())
