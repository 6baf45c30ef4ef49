"""Jobs that write never harm their source, and reruns keep the history true."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tablewatch.functions.dates import in_days
from tablewatch.plans import day_monitor, extract, registry
from tablewatch.sources import catalog
from tablewatch.sources.schemas import ACTIVITY_LOG_SCHEMA, COUNT_HISTORY_SCHEMA
from tablewatch.streaming import activity_stream


def sales(spark):
    return spark.sql("SELECT '2026-03-01' AS event_date, 'north' AS region, 1.0D AS sales, 1 AS quantity UNION ALL SELECT 'n/a', 'south', 2.0D, 2")


@pytest.fixture()
def name(spark):
    schema = f"safe_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {schema}")
    return lambda table: f"{schema}.{table}"


def test_extract_refuses_managed_source_table(spark, name, workdir):
    sales(spark).write.saveAsTable(name("sales"))
    with pytest.raises(ValueError):
        extract.lookback_extract(spark, name("sales"), name("sales"), f"{workdir}/out", "2026-03-31")
    assert spark.table(name("sales")).count() == 2


def test_extract_refuses_external_source_table(spark, name, workdir):
    sales(spark).write.option("path", f"{workdir}/source").saveAsTable(name("sales"))
    with pytest.raises(ValueError):
        extract.lookback_extract(spark, name("sales"), name("sales"), f"{workdir}/out", "2026-03-31")
    assert spark.table(name("sales")).count() == 2


def test_quarantine_refuses_source_path(spark, workdir):
    sales(spark).write.parquet(f"{workdir}/source")
    source = spark.read.parquet(f"{workdir}/source")
    with pytest.raises(ValueError):
        extract.extract_quarantine(spark, source, f"{workdir}/source")
    assert spark.read.parquet(f"{workdir}/source").count() == 2


def test_history_survives_lost_catalog_entry(spark, name, workdir):
    history, place = name("history"), f"{workdir}/it's history"
    catalog.ensure_table(spark, history, COUNT_HISTORY_SCHEMA, ["month"], place)
    day = dt.date(2026, 3, 1)
    row = spark.createDataFrame([("s", "t", 5, day, day, "2026-03")], COUNT_HISTORY_SCHEMA)
    catalog.append_partitioned(row, history)
    spark.sql(f"DROP TABLE {history}")
    catalog.ensure_table(spark, history, COUNT_HISTORY_SCHEMA, ["month"], place)
    assert spark.table(history).count() == 1


def test_reversed_backfill_appends_nothing(spark, name):
    rows = day_monitor.backfill_day_counts(spark, spark.range(0), name("history"), "2026-03-05", "2026-03-01")
    assert rows.count() == 0


def test_registry_is_replaced_whole_in_dynamic_mode(spark, name, workdir):
    spark.sql("SELECT DATE'2026-01-01' AS day").write.saveAsTable(name("watched"))
    schema, table = name("watched").split(".")
    entries = spark.createDataFrame([(schema, table, "day")], "schema_name string, table_name string, condition_column string")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for day in ("2026-03-01", "2026-03-02"):
            kept = registry.sync_registry(spark, entries, name("registry"), day, f"{workdir}/registry")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [row.last_updated for row in kept.collect()] == [dt.date(2026, 3, 2)]
    moved = registry.sync_registry(spark, entries, name("registry"), "2026-03-03", f"{workdir}/elsewhere")
    assert moved.count() == 1 and "elsewhere" in catalog.table_location(spark, name("registry"))


def test_registration_sees_new_files(spark, name, workdir):
    spark.range(3).write.parquet(f"{workdir}/data")
    catalog.register_parquet_table(spark, name("data"), f"{workdir}/data")
    assert spark.table(name("data")).count() == 3
    spark.range(4).write.mode("append").parquet(f"{workdir}/data")
    catalog.register_parquet_table(spark, name("data"), f"{workdir}/data")
    assert spark.table(name("data")).count() == 7


def test_stream_reads_a_folder_of_part_files(spark, workdir):
    fields = {field.name: F.lit(None).cast(field.dataType).alias(field.name) for field in ACTIVITY_LOG_SCHEMA}
    ts = F.lit("2026-03-01 10:00:00").cast(ACTIVITY_LOG_SCHEMA["event_ts"].dataType)
    rows = spark.range(10).select(*(
        {"event_id": F.col("id").alias("event_id"), "party_id": (F.col("id") % 4).alias("party_id"), "event_ts": ts.alias("event_ts")}.get(n, c) for n, c in fields.items()
    ))
    rows.repartition(3).write.parquet(f"{workdir}/in/activity_log.parquet")
    out = activity_stream.run_daily_distinct_stream(spark, f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt", "activity_log.parquet")
    assert [row.unique_party_count for row in out.collect()] == [4]


def test_number_columns_hold_no_dates(spark):
    field = spark.range(1).schema["id"]
    with pytest.raises(TypeError):
        in_days(F.col("id"), field.dataType, "2026-03-01", "2026-03-01")
