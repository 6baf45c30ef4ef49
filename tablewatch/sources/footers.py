"""Counts and extremes of Parquet files from what their footers say, without reading a column.

Spark's newer Parquet source answers a plain count, minimum or maximum that way.  It is off by
default and chosen per session, so the questions are put in a session beside the caller's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.columns import quote_identifier
from tablewatch.operators.profile import date_coverage

#: Sources that keep Spark's older reader; by default Parquet is among them.
OLDER_SOURCES = "avro,csv,json,kafka,orc,text"


def footer_scan(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files as a frame of a session of its own, where aggregates reach the footers."""
    beside = spark.newSession()
    beside.conf.set("spark.sql.sources.useV1SourceList", OLDER_SOURCES)
    beside.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return beside.read.parquet(path)


def footer_coverage(spark: SparkSession, path: str, date: str) -> tuple[dt.date | None, dt.date | None, int]:
    """First date, last date and row count of files that Spark has written; None, None and 0 without rows.

    A footer has no extremes for a row group of nulls alone.  If the column holds nulls, it is
    therefore read after all.
    """
    files, column = footer_scan(spark, path), F.col(quote_identifier(date))
    # without any row group the footers' counts are null
    rows, dated = (n or 0 for n in files.agg(F.count("*"), F.count(column)).first())
    if not dated:
        return None, None, rows
    if dated < rows:
        files = spark.read.parquet(path)
    first, last, _ = date_coverage(files, date).first()
    return first, last, rows
