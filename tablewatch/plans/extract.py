"""Lookback extracts of a sales source, with coverage checks and a quarantine.

The source's ``event_date`` is text as loaded.  A row has a date when, after
trimming blanks, the text begins with a real calendar date ``yyyy-MM-dd``
(alone or followed by a blank or ``T`` and anything).  Rows without one are
never silently dropped: they can be set aside in a quarantine next to the
extract and are counted by the source coverage report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.dates import days_before, in_days, leading_date, month_start, run_time, to_date_value
from tablewatch.sources.catalog import location_contains, refuse_source, replace_external_table, table_location, table_scan
from tablewatch.sources.footers import footer_coverage

OUTCOMES = ("extracted", "older", "newer", "undated")


def _timestamp_literal(run_ts: dt.datetime | str):
    text = run_ts.isoformat(sep=" ") if isinstance(run_ts, dt.datetime) else str(run_ts)
    return F.lit(text).cast("timestamp")


def lookback_rows(
    source: DataFrame,
    as_of: dt.date | str,
    days_lookback: int = 180,
    run_ts: dt.datetime | str | None = None,
    date_column: str = "event_date",
) -> DataFrame:
    """Source rows dated from ``as_of - days_lookback`` to ``as_of`` (both included), with audit columns.

    ``processing_time`` is ``run_ts`` on every row (resolved once; the session's
    clock when omitted) and ``month_partition`` is midnight on the first of the
    row's month, without time zone.
    """
    as_of = to_date_value(as_of)
    run_ts = run_ts if run_ts is not None else run_time(source.sparkSession)
    text = F.col(date_column)
    return (
        source.where(in_days(text, source.schema[date_column].dataType, days_before(as_of, days_lookback), as_of))
        .withColumn("_day", leading_date(text))
        .select(
            F.col("_day").alias("event_date"),
            "region",
            "sales",
            "quantity",
            _timestamp_literal(run_ts).alias("processing_time"),
            month_start(F.col("_day")).alias("month_partition"),
        )
    )


def lookback_extract(
    spark: SparkSession,
    source: DataFrame | str,
    target_table: str,
    target_path: str,
    as_of: dt.date | str,
    days_lookback: int = 180,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Extract the last ``days_lookback`` days of sales and replace the target table.

    ``source`` is a DataFrame or the name of a catalog table.  Each extract is a new version
    of the target, unpartitioned, under ``target_path``; if it fails, the last one stays.  A target path, or an existing target table, that
    is (or lies inside) the source is rejected before anything is dropped.
    Returns the saved table, so a rerun returns exactly what was written.
    """
    name = source if isinstance(source, str) else None
    source = table_scan(spark, source) if name else source
    for path in filter(None, (target_path, table_location(spark, target_table))):
        refuse_source(source, path, name)
    rows = lookback_rows(source, as_of, days_lookback, run_ts)
    replace_external_table(rows, target_table, target_path)
    return table_scan(spark, target_table)


def extract_with_coverage(
    spark: SparkSession,
    source: DataFrame | str,
    target_table: str,
    target_path: str,
    as_of: dt.date | str,
    days_lookback: int = 180,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Run the lookback extract, then summarise the saved table (first date, last date, rows) from its files' footers."""
    lookback_extract(spark, source, target_table, target_path, as_of, days_lookback, run_ts)
    coverage = footer_coverage(spark, table_location(spark, target_table), "event_date")
    return spark.createDataFrame([coverage], "earliest_date date, latest_date date, total_records bigint")


def undated_rows(source: DataFrame, date_column: str = "event_date") -> DataFrame:
    """Source rows whose date text cannot be read, every column unchanged."""
    return source.where(leading_date(F.col(date_column)).isNull())


def extract_quarantine(
    spark: SparkSession, source: DataFrame, quarantine_path: str, date_column: str = "event_date", source_table: str | None = None
) -> DataFrame:
    """Write the rows without a readable date beside the extract and return them as saved.

    A quarantine that would overwrite the source is rejected before anything is written.
    """
    refuse_source(source, quarantine_path, source_table)
    undated_rows(source, date_column).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(source.schema).parquet(quarantine_path)


def named_source_extract(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    target_path: str,
    quarantine_path: str,
    as_of: dt.date | str,
    days_lookback: int = 180,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Extract from a catalog table, set its undated rows aside, and account for every source row.

    Returns four rows, one per ``outcome``: ``extracted``, ``older``, ``newer`` and
    ``undated``, each with its row count and first and last date.  Targets that are the
    source are rejected before anything is dropped or written.
    """
    source = table_scan(spark, source_table)
    for path in (target_path, quarantine_path):
        refuse_source(source, path, source_table)
    if location_contains(target_path, quarantine_path) or location_contains(quarantine_path, target_path):
        raise ValueError(f"the extract and its quarantine need places of their own: {target_path!r}, {quarantine_path!r}")
    lookback_extract(spark, source_table, target_table, target_path, as_of, days_lookback, run_ts)
    extract_quarantine(spark, source, quarantine_path, source_table=source_table)

    last, first = to_date_value(as_of), days_before(as_of, days_lookback)
    day = F.col("day")
    outcome = (
        F.when(day.isNull(), "undated").when(day < F.lit(first), "older").when(day > F.lit(last), "newer").otherwise("extracted")
    )
    found = (
        source.select(leading_date(F.col("event_date")).alias("day"))
        .groupBy(outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("day").alias("earliest_date"), F.max("day").alias("latest_date"))
    )
    outcomes = spark.createDataFrame([(name,) for name in OUTCOMES], "outcome string")
    return outcomes.join(found, "outcome", "left").fillna({"row_count": 0})


def current_sales(source: DataFrame) -> DataFrame:
    """The row of each sale that was loaded last; ties go to the largest sales, quantity, date text and region."""
    newest = F.max(F.struct("loaded_at", "sales", "quantity", "event_date", "region")).alias("newest")
    return source.groupBy("sale_id").agg(newest).select("sale_id", "newest.*")


def monthly_region_sales(source: DataFrame, as_of: dt.date | str, days_lookback: int = 180) -> DataFrame:
    """Sales per month and region over the extract's days, resent and corrected sales counted once.

    Regions are compared without case and outer blanks; a missing region is a group of its own.
    """
    day = leading_date(F.col("event_date"))
    return (
        current_sales(source)
        .where(day.between(F.lit(days_before(as_of, days_lookback)), F.lit(to_date_value(as_of))))
        .groupBy(month_start(day).alias("month_partition"), F.lower(F.trim("region")).alias("region"))
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.sum("sales").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


def source_date_coverage(source: DataFrame, date_column: str = "event_date") -> DataFrame:
    """Coverage of the whole source: first and last readable dates, dated and undated rows."""
    day = leading_date(F.col(date_column))
    return source.agg(
        F.min(day).alias("earliest_date"),
        F.max(day).alias("latest_date"),
        F.count(F.lit(1)).alias("total_records"),
        F.count(day).alias("dated_records"),
        F.count_if(day.isNull()).alias("undated_records"),
    )
