"""Tables are replaced whole or not at all, and runs at the same time add each day once."""

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tablewatch.functions.dates import in_days, run_date, run_time
from tablewatch.plans import day_monitor, directory_jobs, extract
from tablewatch.sources import catalog, claims

DAY = dt.date(2026, 3, 1)


@pytest.fixture()
def name(spark):
    schema = f"swap_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {schema}")
    return lambda table: f"{schema}.{table}"


def values(frame):
    return sorted(row[0] for row in frame.collect())


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_failed_write_leaves_the_old_rows(spark, name, workdir, partition_by):
    table = name("numbers")
    rows = spark.range(4).withColumn("part", F.col("id") % 2)
    catalog.replace_external_table(rows, table, f"{workdir}/numbers", partition_by)
    reader = spark.table(table)
    # some tasks write their files before the last one fails
    broken = spark.range(0, 40, numPartitions=8).withColumn("part", F.when(F.col("id") == 39, F.raise_error(F.lit("stop"))).otherwise(F.lit(1)).cast("long"))
    with pytest.raises(Exception, match="stop"):
        catalog.replace_external_table(broken, table, f"{workdir}/numbers", partition_by)
    assert values(spark.table(table)) == values(reader) == [0, 1, 2, 3]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_replacement_can_be_undone(spark, name, workdir, partition_by):
    table = name("numbers")
    for size in (2, 3):
        rows = spark.range(size).withColumn("part", F.lit("a"))
        catalog.replace_external_table(rows, table, f"{workdir}/numbers", partition_by)
        assert spark.table(table).count() == size
    assert values(catalog.restore_previous(spark, table)) == [0, 1]
    assert values(catalog.restore_previous(spark, table)) == [0, 1, 2]
    catalog.replace_external_table(spark.range(5).withColumn("more", F.lit(1.5)), table, f"{workdir}/numbers")
    assert spark.table(table).columns == ["id", "more"]


def test_table_without_replacement_has_nothing_to_restore(spark, name, workdir):
    catalog.replace_external_table(spark.range(1), name("one"), f"{workdir}/one")
    with pytest.raises(ValueError):
        catalog.restore_previous(spark, name("one"))


def test_runs_at_the_same_time_add_a_day_once(spark, name, workdir):
    spark.sql(f"SELECT DATE'{DAY}' AS day").write.saveAsTable(name("watched"))
    schema, table = name("watched").split(".")
    entries = [(schema, table, "day")]
    history = name("history")
    day_monitor.ensure_history_table(spark, history, f"{workdir}/history")

    def record(_):
        session = spark.newSession()
        registry = session.createDataFrame(entries, "schema_name string, table_name string, condition_column string")
        day_monitor.record_day_snapshot(session, registry, history, DAY + dt.timedelta(days=1), analyze=False)

    with ThreadPoolExecutor(3) as runs:
        # all runs have started before the first may look at the history
        with claims.claimed(spark, history, [DAY]):
            started = [runs.submit(record, n) for n in range(3)]
            while not all(run.running() for run in started):
                pass
        for run in started:
            run.result(timeout=120)
    spark.catalog.refreshTable(history)
    assert [(row.table_name, row.record_count) for row in spark.table(history).collect()] == [("watched", 1)]


def test_claims_exclude_each_other_and_are_released(spark, name):
    table = name("history")
    with claims.claimed(spark, table, [DAY]):
        with pytest.raises(claims.ClaimError):
            with claims.claimed(spark, table, [DAY], wait_seconds=0):
                pass
        with claims.claimed(spark, table, [DAY + dt.timedelta(days=1)], wait_seconds=0):
            pass
    with claims.claimed(spark, table, [DAY], wait_seconds=0):
        pass


def test_claim_of_a_dead_run_is_taken_over(spark, name):
    table = name("history")
    claim = f"{table}_claim_{DAY:%Y%m%d}"
    assert claims._create(spark, claim, "dead")
    with claims.claimed(spark, table, [DAY], wait_seconds=5, stale_seconds=0):
        owner, _ = claims._holder(spark, claim)
        # a second run that saw the dead owner too can't take this claim away
        claims._move_aside(spark, claim, "dead")
        assert claims._holder(spark, claim)[0] == owner != "dead"


def test_clocks_follow_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = {}
    try:
        for place in ("Pacific/Kiritimati", "Pacific/Niue"):  # 25 hours apart
            spark.conf.set("spark.sql.session.timeZone", place)
            found[place] = run_time(spark), run_date(spark)
            source = spark.createDataFrame([("2026-03-01", "n", 1.0, 1)], "event_date string, region string, sales double, quantity int")
            row = extract.lookback_rows(source, DAY).select(F.timestamp_diff("SECOND", "processing_time", F.current_timestamp())).first()
            assert abs(row[0]) < 120
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found["Pacific/Kiritimati"][1] > found["Pacific/Niue"][1]
    assert run_date(spark, "2026-03-01") == DAY


def test_text_dates_reach_the_scan_and_lose_no_row(spark, workdir):
    texts = ["2026-03-01", " 2026-03-02 ", "  2026-03-01T10", "2026-03-02 23:59", "2026-03-03", "2026-02-28", "2026-03-0", "n/a", "", None, "2026-03-01x", "\t2026-03-01", "2026-03-02Tx"]
    spark.createDataFrame([(text,) for text in texts], "d string").write.parquet(f"{workdir}/texts")
    table = spark.read.parquet(f"{workdir}/texts")
    found = table.where(in_days(F.col("d"), table.schema["d"].dataType, DAY, "2026-03-02"))
    assert {row.d for row in found.collect()} == {"2026-03-01", " 2026-03-02 ", "  2026-03-01T10", "2026-03-02 23:59", "2026-03-02Tx"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(d,2026-03-01)" in plan and "LessThan(d,2026-03-03)" in plan


def test_unreadable_table_is_an_error_not_a_missing_one(spark, workdir):
    spark.createDataFrame([("lake", "sale_events", "event_date")], "schema_name string, table_name string, condition_column string").write.parquet(f"{workdir}/watch_registry.parquet")
    # made-up damage: a folder with a file that is no table
    spark.createDataFrame([("not a table",)], "value string").write.text(f"{workdir}/sale_events.parquet")
    with pytest.raises(Exception):
        directory_jobs.registry_table_check(spark, workdir)
