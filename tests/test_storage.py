"""Registry, histories and extracts in a fresh catalog location per test."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tablewatch.plans import day_monitor, extract, registry, rule_monitor
from tablewatch.sources.catalog import save_as_external_table
from tablewatch.sources.schemas import COUNT_HISTORY_SCHEMA, REGISTRY_SCHEMA, SALE_EVENTS_SCHEMA

AS_OF = dt.date(2024, 2, 4)
DAY = dt.date(2024, 2, 3)


@pytest.fixture()
def db(spark, workdir):
    name = f"w{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{workdir}/{name}.db'")
    return name


@pytest.fixture()
def tables(spark, db, workdir):
    ts = spark.createDataFrame(
        [(dt.datetime(2024, 2, 3, 1),), (dt.datetime(2024, 2, 3, 23, 59),), (dt.datetime(2024, 2, 4),), (None,)],
        "t timestamp_ntz",
    )
    save_as_external_table(ts, f"{db}.clicks", f"{workdir}/clicks")
    strings = spark.createDataFrame([(" 2024-02-03 ",), ("2024/02/03",), ("2024-02-03T09",)], "d string")
    save_as_external_table(strings, f"{db}.loads", f"{workdir}/loads")
    empty = spark.createDataFrame([], "day date")
    save_as_external_table(empty, f"{db}.quiet", f"{workdir}/quiet")
    return db


def entries(spark, db, names):
    cols = {"clicks": "t", "loads": "d", "quiet": "day"}
    rows = [(db, n, cols[n], dt.date(2020, 1, 1)) for n in names]
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def test_day_snapshot_counts_and_zero(spark, tables):
    got = {r["table_name"]: r for r in day_monitor.daily_volume_snapshot(spark, entries(spark, tables, ["clicks", "loads", "quiet"]), AS_OF).collect()}
    assert {k: v["record_count"] for k, v in got.items()} == {"clicks": 2, "loads": 2, "quiet": 0}
    assert got["clicks"]["count_date"] == DAY and got["clicks"]["month"] == "2024-02"


def test_registry_validation(spark, tables):
    reg = entries(spark, tables, ["clicks", "loads"])
    conflict = reg.unionByName(reg.withColumn("condition_column", F.lit("other")).limit(1))
    with pytest.raises(registry.RegistryError):
        registry.registry_entries(conflict)
    with pytest.raises(registry.RegistryError):
        registry.registry_entries(reg.withColumn("condition_column", F.lit(None).cast("string")))
    assert len(registry.registry_entries(reg.unionByName(reg))) == 2


def test_registry_table_check(spark, tables):
    reg = entries(spark, tables, ["clicks"]).unionByName(
        spark.createDataFrame([(tables, "clicks", "nope", None), (tables, "absent", "x", None)], REGISTRY_SCHEMA)
    )
    got = {(r["table_name"], r["condition_column"]): (r["table_exists"], r["column_exists"]) for r in registry.registry_table_check(spark, reg).collect()}
    assert got == {("clicks", "t"): (True, True), ("clicks", "nope"): (True, False), ("absent", "x"): (False, None)}


def test_sync_registry_replaces_whole_table(spark, tables, workdir):
    target = f"{tables}.registry"
    first = registry.sync_registry(spark, entries(spark, tables, ["clicks", "loads"]), target, AS_OF, f"{workdir}/reg")
    assert {r["last_updated"] for r in first.collect()} == {AS_OF}
    again = registry.sync_registry(spark, entries(spark, tables, ["clicks"]), target, AS_OF + dt.timedelta(days=1), f"{workdir}/reg")
    assert [(r["table_name"], r["last_updated"]) for r in again.collect()] == [("clicks", AS_OF + dt.timedelta(days=1))]


def test_record_snapshot_is_idempotent(spark, tables, workdir):
    hist = f"{tables}.history"
    reg = entries(spark, tables, ["clicks", "quiet"])
    first = day_monitor.record_day_snapshot(spark, reg, hist, AS_OF, f"{workdir}/hist")
    assert first.count() == 2
    second = day_monitor.record_day_snapshot(spark, reg, hist, AS_OF)
    assert second.count() == 2
    third = day_monitor.record_day_snapshot(spark, entries(spark, tables, ["clicks", "quiet", "loads"]), hist, AS_OF)
    rows = {r["table_name"]: r["record_count"] for r in third.collect()}
    assert rows == {"clicks": 2, "quiet": 0, "loads": 2}
    assert third.schema == COUNT_HISTORY_SCHEMA


def test_missing_table_fails_before_writing(spark, tables, workdir):
    hist = f"{tables}.history2"
    bad = entries(spark, tables, ["clicks"]).unionByName(
        spark.createDataFrame([(tables, "absent", "x", None)], REGISTRY_SCHEMA)
    )
    with pytest.raises(Exception):
        day_monitor.record_day_snapshot(spark, bad, hist, AS_OF, f"{workdir}/hist2")
    assert not spark.catalog.tableExists(hist)


def test_backfill_fills_only_missing_days(spark, tables, workdir):
    hist = f"{tables}.history3"
    existing = spark.createDataFrame(
        [(tables, "clicks", 99, dt.date(2024, 2, 2), dt.date(2024, 2, 2), "2024-02")], COUNT_HISTORY_SCHEMA
    )
    save_as_external_table(existing, hist, f"{workdir}/hist3", ["month"])
    reg = entries(spark, tables, ["clicks", "loads"])
    added = day_monitor.backfill_day_counts(spark, reg, hist, dt.date(2024, 2, 1), dt.date(2024, 2, 3))
    got = sorted((r["table_name"], r["count_date"].day, r["record_count"]) for r in added.collect())
    assert got == [("clicks", 1, 0), ("clicks", 3, 2), ("loads", 1, 0), ("loads", 2, 0), ("loads", 3, 2)]
    assert day_monitor.backfill_day_counts(spark, reg, hist, dt.date(2024, 2, 1), dt.date(2024, 2, 3)).count() == 0
    assert spark.table(hist).count() == 6


def test_rule_snapshot_and_monitor(spark, tables, workdir):
    rule_set = spark.createDataFrame(
        [(f"{tables}.clicks", "WHERE t IS NOT NULL"), (f"{tables}.clicks", "WHERE t IS NOT NULL"), (f"{tables}.quiet", "day IS NULL")],
        "qualified_name string, predicate string",
    )
    hist = f"{tables}.rules"
    out = rule_monitor.record_rule_snapshot(spark, rule_set, hist, AS_OF, f"{workdir}/rules")
    got = {r["table_name"]: (r["record_count"], r["condition_ratio"]) for r in out.collect()}
    assert got == {"clicks": (4, 0.75), "quiet": (0, 0.0)}
    assert rule_monitor.record_rule_snapshot(spark, rule_set, hist, AS_OF).count() == 2
    report = rule_monitor.rule_monitor_run(spark, rule_set, hist, AS_OF).collect()
    assert [(r["table_name"], r["days_since_last_count"], r["latest_7_day_avg"]) for r in report] == [
        ("clicks", 0, None),
        ("quiet", 0, None),
    ]
    bad = rule_set.unionByName(spark.createDataFrame([(f"{tables}.clicks", "t IS NULL")], rule_set.schema))
    with pytest.raises(rule_monitor.RuleSetError):
        rule_monitor.rule_profile_snapshot(spark, bad, AS_OF)


def test_rule_set_validation_flags(spark):
    rule_set = spark.createDataFrame(
        [("a.b", "WHERE x > 1"), ("a.b", "WHERE x > 1"), ("nodot", "x"), ("a.b.c", "x"), (" a . c ", "where "), ("d.e", "x"), ("d.e", "y")],
        "qualified_name string, predicate string",
    )
    got = {(r["qualified_name"], r["predicate"]): (r["schema_name"], r["table_name"], r["bare_predicate"], r["is_valid"]) for r in rule_monitor.rule_set_validation(rule_set).collect()}
    assert got[("a.b", "WHERE x > 1")] == ("a", "b", "x > 1", True)
    assert got[("nodot", "x")] == (None, None, "x", False)
    assert got[("a.b.c", "x")] == (None, None, "x", False)
    assert got[(" a . c ", "where ")] == ("a", "c", "", False)
    assert got[("d.e", "x")][3] is False and got[("d.e", "y")][3] is False


def sales(spark):
    rows = [
        (1, "2024-02-04", "north", 10.0, 1, dt.datetime(2024, 2, 4)),
        (2, " 2023-08-08 ", "North", None, None, dt.datetime(2024, 2, 4)),
        (3, "2023-08-07", "south", 1.0, 1, dt.datetime(2024, 2, 4)),
        (4, "2024-02-05", "south", 1.0, 1, dt.datetime(2024, 2, 4)),
        (5, "2025-02-30", "west", 1.0, 1, dt.datetime(2024, 2, 4)),
        (6, "n/a", None, 1.0, 1, dt.datetime(2024, 2, 4)),
        (7, None, "east", 1.0, 1, dt.datetime(2024, 2, 4)),
        (1, "2024-02-04", "north", 10.0, 1, dt.datetime(2024, 2, 4)),
    ]
    return spark.createDataFrame(rows, SALE_EVENTS_SCHEMA)


def test_lookback_extract_replaces_and_rejects_source(spark, db, workdir):
    src_path = f"{workdir}/sales"
    sales(spark).write.parquet(src_path)
    source = spark.read.schema(SALE_EVENTS_SCHEMA).parquet(src_path)
    target = f"{db}.extract"
    run_ts = dt.datetime(2024, 2, 4, 6, 0)
    out = extract.lookback_extract(spark, source, target, f"{workdir}/extract", AS_OF, 180, run_ts).collect()
    assert sorted(r["event_date"] for r in out) == [dt.date(2023, 8, 8), AS_OF, AS_OF]
    assert {r["processing_time"] for r in out} == {run_ts}
    assert {r["month_partition"] for r in out} == {dt.datetime(2023, 8, 1), dt.datetime(2024, 2, 1)}
    again = extract.lookback_extract(spark, source, target, f"{workdir}/extract", AS_OF, 180, run_ts)
    assert again.count() == 3
    with pytest.raises(ValueError):
        extract.lookback_extract(spark, source, target, src_path, AS_OF, 180, run_ts)
    assert spark.read.parquet(src_path).count() == 8
    cov = extract.extract_with_coverage(spark, source, target, f"{workdir}/extract", AS_OF, 180, run_ts).collect()[0]
    assert tuple(cov) == (dt.date(2023, 8, 8), AS_OF, 3)


def test_quarantine_and_coverage(spark, workdir):
    source = sales(spark)
    bad = extract.extract_quarantine(spark, source, f"{workdir}/quarantine").collect()
    assert sorted(r["sale_id"] for r in bad) == [5, 6, 7]
    cov = extract.source_date_coverage(source).collect()[0]
    assert tuple(cov) == (dt.date(2023, 8, 7), dt.date(2024, 2, 5), 8, 5, 3)


def test_sync_registry_validates_before_writing(spark, tables, workdir):
    target = f"{tables}.registry_bad"
    bad = entries(spark, tables, ["clicks"]).unionByName(
        spark.createDataFrame([(tables, "clicks", "other", None)], REGISTRY_SCHEMA)
    )
    with pytest.raises(registry.RegistryError):
        registry.sync_registry(spark, bad, target, AS_OF, f"{workdir}/reg_bad")
    assert not spark.catalog.tableExists(target)


def test_condition_column_matches_without_case(spark, tables):
    reg = spark.createDataFrame([(tables, "clicks", "T", None)], REGISTRY_SCHEMA)
    got = day_monitor.daily_volume_snapshot(spark, reg, AS_OF).collect()
    assert [r["record_count"] for r in got] == [2]


def test_extract_rejects_source_location_in_any_spelling(spark, db, workdir):
    src_path = f"{workdir}/sales_src"
    sales(spark).write.parquet(src_path)
    source = spark.read.schema(SALE_EVENTS_SCHEMA).parquet(src_path)
    for target in (f"file://{src_path}", f"{src_path}/", f"{workdir}"):
        with pytest.raises(ValueError):
            extract.lookback_extract(spark, source, f"{db}.bad_extract", target, AS_OF, 180, "2024-02-04 00:00:00")
    assert spark.read.parquet(src_path).count() == 8
