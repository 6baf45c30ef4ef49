"""Jobs that account for rows: repaired histories, named extracts, registry candidates and gaps."""

import datetime as dt
import uuid

import pytest

from tablewatch.plans import extract, history_repair, registry
from tablewatch.sources.schemas import COUNT_HISTORY_SCHEMA, REGISTRY_SCHEMA, SALE_EVENTS_SCHEMA

LOADED = dt.datetime(2026, 3, 1)


def day(n, month=3):
    return dt.date(2026, month, n)


def count(table, date, n, condition=None):
    return ("s", table, n, date, condition or date, f"{date:%Y-%m}")


@pytest.fixture()
def schema(spark):
    name = f"accounts_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_repair_keeps_largest_count_and_sets_the_rest_aside(spark, workdir):
    rows = [count("a", day(1), 5), count("a", day(1), 5), count("a", day(1), 9, day(2)), count("a", day(1), 9), count("A", day(1), 1)]
    history = spark.createDataFrame(rows, COUNT_HISTORY_SCHEMA)
    repaired = history_repair.repair_history(history, f"{workdir}/kept", f"{workdir}/removed")
    assert sorted(map(tuple, repaired.collect())) == [count("A", day(1), 1), count("a", day(1), 9, day(2))]
    removed = spark.read.parquet(f"{workdir}/removed")
    assert sorted(map(tuple, removed.collect())) == sorted([rows[0], rows[1], rows[3]])
    again = history_repair.repair_history(repaired, f"{workdir}/kept2", f"{workdir}/removed2")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, repaired.collect()))
    assert spark.read.parquet(f"{workdir}/removed2").count() == 0


def test_named_extract_accounts_for_every_row(spark, schema, workdir):
    dates = ["2026-03-31", " 2026-03-01 10:00", "2025-10-02", "2025-10-01", "2026-04-01", "2025-02-30", None, "n/a"]
    rows = [(n, text, "north", 1.0, 1, LOADED) for n, text in enumerate(dates)]
    spark.createDataFrame(rows, SALE_EVENTS_SCHEMA).write.saveAsTable(f"{schema}.sales")

    def run(target=f"{schema}.extract", path=f"{workdir}/extract", aside=f"{workdir}/aside"):
        return extract.named_source_extract(spark, f"{schema}.sales", target, path, aside, "2026-03-31", 180, "2026-03-31 00:00:00")

    expected = [
        ("extracted", 3, day(2, 10).replace(year=2025), day(31)),
        ("newer", 1, day(1, 4), day(1, 4)),
        ("older", 1, dt.date(2025, 10, 1), dt.date(2025, 10, 1)),
        ("undated", 3, None, None),
    ]
    for _ in range(2):
        assert sorted(map(tuple, run().collect())) == expected
    assert spark.table(f"{schema}.extract").count() == 3
    assert spark.read.parquet(f"{workdir}/aside").count() == 3
    with pytest.raises(ValueError):
        run(target=f"{schema}.sales")
    with pytest.raises(ValueError):
        run(aside=f"{workdir}/extract/aside")
    assert spark.table(f"{schema}.sales").count() == len(rows)


def test_corrected_sales_count_once(spark):
    later = LOADED + dt.timedelta(days=1)
    rows = [
        (1, "2026-03-01", "North ", 10.0, 1, LOADED),
        (1, "2026-03-01", " north", 7.0, None, later),
        (1, "2026-03-01", " north", 7.0, None, later),
        (2, "2026-03-09T08:00", "NORTH", -2.0, 3, LOADED),
        (3, "2026-02-01", None, None, None, LOADED),
        (4, "2026-03-01", "north", 5.0, 1, LOADED),
        (4, "TBD", "north", 5.0, 1, later),
    ]
    got = extract.monthly_region_sales(spark.createDataFrame(rows, SALE_EVENTS_SCHEMA), "2026-03-31")
    assert sorted(map(tuple, got.collect())) == [
        (dt.datetime(2026, 2, 1), None, 1, None, None),
        (dt.datetime(2026, 3, 1), "north", 2, 5.0, 3),
    ]


def test_gaps_are_ranges_between_counted_days(spark):
    rows = [count("a", day(n), 0) for n in (1, 2, 2, 5)] + [count("other", day(3), 1), count("a", day(20), 1)]
    entries = [("s", t, c, day(1)) for t, c in (("a", "x"), ("a", "y"), ("A", "x"))]
    history, tables = spark.createDataFrame(rows, COUNT_HISTORY_SCHEMA), spark.createDataFrame(entries, REGISTRY_SCHEMA)
    got = registry.coverage_gaps(tables, history, "2026-03-08").collect()
    assert sorted(map(tuple, got)) == [
        ("s", "A", day(1), day(7), 7),
        ("s", "a", day(3), day(4), 2),
        ("s", "a", day(6), day(7), 2),
    ]
    assert registry.coverage_gaps(tables, history, "2026-02-01").count() == 0


def test_candidates_list_every_date_column(spark, schema):
    spark.sql(f"CREATE TABLE {schema}.empty (`made on` date, n int)")
    spark.sql(
        f"CREATE TABLE {schema}.full AS SELECT * FROM VALUES (TIMESTAMP_NTZ'2026-03-01 23:59:59', '2026-03-01'), (NULL, 'x') AS t(at, text)"
    )
    spark.sql(f"CREATE TABLE {schema}.plain (n int)")
    entries = spark.createDataFrame([(schema, "full", "text", day(1))] * 2, REGISTRY_SCHEMA)
    got = registry.registry_candidates(spark, entries, [f"{schema}.{t}" for t in ("empty", "full", "plain")])
    assert sorted(map(tuple, got.collect())) == [
        (schema, "empty", "made on", False, False, 0, None, None),
        (schema, "full", "at", True, False, 1, day(1), day(1)),
    ]
