"""Keep daily activity measures current while activity rows keep arriving.

Both jobs read the activity files as a stream with a declared schema, keep their progress
in a checkpoint location (so a restart resumes without counting any file twice), and upsert
the days a micro-batch touched into a Parquet result table partitioned by day.

Rows for a day may arrive weeks late and must still count, so what has been seen is kept for
good: not in the executors' state but in a table beside the result (``<result>-seen``), with
one folder per micro-batch.  Each batch is reduced to its distinct (day, kind, value) first,
so a very active account is one row, and compared only with earlier values of its own days.

A batch that is replayed after a failure replaces its own folder and writes the same days
with the same totals, so the result is exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from tablewatch.sources.schemas import ACTIVITY_LOG_SCHEMA

DAILY_DISTINCT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("unique_party_count", T.LongType()),
        T.StructField("unique_feature_count", T.LongType()),
    ]
)

DAY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("count_date", T.DateType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("distinct_events", T.LongType()),
    ]
)


# Values seen: ``rows`` of the batch that hold the value, and whether no earlier batch had it.
SEEN_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("is_first", T.BooleanType()),
        T.StructField("batch", T.LongType()),
    ]
)


def activity_stream(
    spark: SparkSession,
    source_dir: str,
    file_pattern: str | None = None,
    schema: T.StructType = ACTIVITY_LOG_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Activity files under ``source_dir`` as a stream.

    ``file_pattern`` keeps the files, or folders of part files, whose name matches it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # braces make a plain name a pattern too, so that a single file can be streamed
    return reader.parquet(f"{source_dir}/{{{file_pattern}}}" if file_pattern else source_dir)


def party_and_feature_values(activity: DataFrame, ts: str = "event_ts") -> DataFrame:
    """The acting party and the feature of every dated row: date, kind, value."""
    pair = F.explode(
        F.array(
            F.struct(F.lit("party").alias("kind"), F.col("party_id").cast("string").alias("value")),
            F.struct(F.lit("feature").alias("kind"), F.col("feature_name").alias("value")),
        )
    ).alias("pair")
    return activity.where(F.col(ts).isNotNull()).select(F.to_date(F.col(ts)).alias("date"), pair).select("date", "pair.*")


def event_values(activity: DataFrame, ts: str = "event_ts") -> DataFrame:
    """The event id of every dated row: date, kind, value."""
    return activity.where(F.col(ts).isNotNull()).select(
        F.to_date(F.col(ts)).alias("date"), F.lit("event").alias("kind"), F.col("event_id").cast("string").alias("value")
    )


def _first_of(kind: str) -> Column:
    return F.count_if(F.col("is_first") & F.col("value").isNotNull() & (F.col("kind") == kind))


def _fold_batch(output_path: str, day_column: str, totals: Callable[[], list[Column]]):
    """Add a batch's values to those seen, then bring the totals of its days up to date."""
    seen_path = f"{output_path}-seen"

    def fold(batch: DataFrame, batch_id: int) -> None:
        # the batch is read once, for its days and for its values
        values = batch.groupBy("date", "kind", "value").agg(F.count(F.lit(1)).alias("rows")).persist()
        try:
            add(batch.sparkSession, values, batch_id)
        finally:
            values.unpersist()

    def add(spark: SparkSession, values: DataFrame, batch_id: int) -> None:
        days = [row.date for row in values.select("date").distinct().collect()]  # bounded by the calendar
        if not days:
            return
        seen = read_result(spark, seen_path, SEEN_SCHEMA).where(F.col("date").isin(days))
        earlier = seen.where(F.col("is_first") & (F.col("batch") < batch_id)).select("date", "kind", "value", F.lit(False).alias("is_first"))
        (
            values.join(earlier, ["date", "kind", "value"], "left")
            .select("date", "kind", "value", "rows", F.coalesce("is_first", F.lit(True)).alias("is_first"))
            .sortWithinPartitions("date")  # lets later batches skip row groups of other days
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .parquet(f"{seen_path}/batch={batch_id}")
        )
        known = read_result(spark, seen_path, SEEN_SCHEMA).where(F.col("date").isin(days) & (F.col("batch") <= batch_id))
        (
            known.groupBy(F.col("date").alias(day_column))
            .agg(*totals())
            .repartition(day_column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day_column)
            .parquet(output_path)
        )

    return fold


def start_day_stream(
    values: DataFrame,
    output_path: str,
    checkpoint_path: str,
    day_column: str,
    totals: Callable[[], list[Column]],
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the totals of every day current in ``output_path``; without ``processing_time`` stop when all is read."""
    writer = values.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(_fold_batch(output_path, day_column, totals))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def distinct_totals() -> list[Column]:
    return [_first_of("party").alias("unique_party_count"), _first_of("feature").alias("unique_feature_count")]


def event_totals() -> list[Column]:
    return [F.sum("rows").alias("record_count"), _first_of("event").alias("distinct_events")]


def read_result(spark: SparkSession, output_path: str, schema: T.StructType) -> DataFrame:
    """The result table as it stands, columns in schema order (empty before the first write)."""
    try:
        return spark.read.schema(schema).parquet(output_path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_daily_distinct_stream(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint_path: str,
    file_pattern: str | None = None,
) -> DataFrame:
    """Process everything available, then return the daily distinct result table."""
    values = party_and_feature_values(activity_stream(spark, source_dir, file_pattern))
    query = start_day_stream(values, output_path, checkpoint_path, "date", distinct_totals)
    query.awaitTermination()
    return read_result(spark, output_path, DAILY_DISTINCT_SCHEMA)


def run_day_counts_stream(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint_path: str,
    file_pattern: str | None = None,
) -> DataFrame:
    """Process everything available, then return the per-day row and distinct-event counts."""
    values = event_values(activity_stream(spark, source_dir, file_pattern))
    query = start_day_stream(values, output_path, checkpoint_path, "count_date", event_totals)
    query.awaitTermination()
    return read_result(spark, output_path, DAY_COUNTS_SCHEMA)
