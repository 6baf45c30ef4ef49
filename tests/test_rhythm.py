"""Incidents and forecasts by the rhythm of the week, and the freshness and columns of monitored tables."""

import datetime as dt
import os
import uuid

import numpy as np
import pandas as pd
import pytest

from tablewatch.operators import profile, rhythm
from tablewatch.plans import directory_jobs as jobs
from tablewatch.plans import registry, rule_monitor
from tablewatch.sources.footers import footer_coverage, footer_scan
from tablewatch.sources.schemas import COUNT_HISTORY_SCHEMA, REGISTRY_SCHEMA, RULE_SET_SCHEMA

START = dt.date(2026, 1, 5)  # a Monday


def history(spark, counts, table="t"):
    rows = []
    for n, count in enumerate(counts):
        day = START + dt.timedelta(days=n)
        if count is not None:
            rows.append(("s", table, count, day, day, f"{day:%Y-%m}"))
    return spark.createDataFrame(rows, COUNT_HISTORY_SCHEMA)


def test_incidents_pass_over_weekends_and_missing_days(spark):
    week = [100, 100, 100, 100, 100, 10, 8]
    counts = week * 4 + [100, 49, None, 0, 50, 10, 3] + week + [20]
    rows = history(spark, counts)
    found = sorted(map(tuple, rhythm.volume_incident_log(rows.unionByName(rows), "2027-01-01").collect()))

    def day(n):
        return START + dt.timedelta(days=n)

    assert found == [
        ("s", "t", day(29), day(31), 2, 151.0, False),
        ("s", "t", day(34), day(34), 1, 5.0, False),
        ("s", "t", day(42), day(42), 1, 80.0, True),
    ]
    assert rhythm.volume_incident_log(rows, START).count() == 0


def test_forecast_knows_weekends_spikes_and_odd_series(spark):
    week = [100, 100, 100, 100, 100, 10, 0]
    regular = history(spark, week * 5 + [100, 9000, 0, 100, 100, 10, 0])
    others = history(spark, [None] * 40 + [30, 50], "young").unionByName(history(spark, [0] * 42, "empty")).unionByName(history(spark, [5] * 30, "ended"))
    found = {}
    for row in rhythm.volume_forecast(regular.unionByName(others), START + dt.timedelta(days=42)).orderBy("forecast_date").collect():
        found.setdefault(row.table_name, []).append(row.expected_count)
    assert found.keys() == {"t", "young", "empty"}
    assert found["t"] == pytest.approx(week)
    assert found["empty"] == [0.0] * 7
    assert len(found["young"]) == 7 and all(30 <= count <= 50 for count in found["young"])


@pytest.mark.parametrize("as_of", ["2025-07-02", "2025-11-05", "2026-03-25"])
def test_forecast_beats_the_plain_mean(spark, data_root, as_of):
    rows = jobs.read_table(spark, os.path.join(data_root, "sf0.01"), "count_history")
    daily = rhythm.daily_counts(rows).toPandas().sort_values("count_date")
    known = daily[daily.count_date < dt.date.fromisoformat(as_of)]
    plain = known.groupby(rhythm.SERIES).day_count.apply(lambda counts: counts.tail(7).mean()).rename("plain").reset_index()
    judged = (
        rhythm.volume_forecast(rows, as_of).toPandas().merge(plain).merge(daily[daily.day_count > 0], left_on=[*rhythm.SERIES, "forecast_date"], right_on=[*rhythm.SERIES, "count_date"])
    )
    errors = pd.DataFrame({name: ((judged[name] - judged.day_count).abs() / judged.day_count).clip(upper=1) for name in ("expected_count", "plain")})
    weekend = errors[pd.to_datetime(judged.forecast_date).dt.dayofweek >= 5].mean()
    assert len(judged) >= 200 and errors.expected_count.mean() <= errors.plain.mean()
    assert weekend.expected_count <= 0.75 * weekend.plain


@pytest.fixture()
def schema(spark):
    name = f"rhythm_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_freshness_compares_age_with_the_longest_pause(spark, schema):
    def table(name, days):
        spark.createDataFrame([(day,) for day in days], "day string").write.saveAsTable(f"{schema}.{name}")

    table("late", ["2026-03-01", " 2026-03-04 10:00", "2026-03-10", "2026-03-10", "2026-04-02", "n/a", None, "2025-01-01"])
    table("once", ["2026-03-31"])
    table("undated", ["2026-02-30"])
    entries = [(schema, "late", "DAY"), (schema, "late", "DAY"), (schema, "once", "day"), (schema, "undated", "day"), (schema, "once", "gone"), (schema, "vanished", "day")]
    rows = spark.createDataFrame([(*entry, START) for entry in entries], REGISTRY_SCHEMA)
    assert {tuple(row)[1:] for row in registry.registry_freshness(spark, rows, "2026-04-01").collect()} == {
        ("late", "DAY", True, dt.date(2026, 3, 10), 22, 6, True),
        ("once", "day", True, dt.date(2026, 3, 31), 1, None, None),
        ("undated", "day", True, None, None, None, None),
        ("once", "gone", False, None, None, None, None),
        ("vanished", "day", False, None, None, None, None),
    }
    assert registry.registry_freshness(spark, rows.limit(0), "2026-04-01").count() == 0


def test_column_profile_equals_pandas(spark, data_root):
    table = jobs.read_table(spark, os.path.join(data_root, "sf0.01"), "member_accounts")
    frame = table.toPandas()
    for row in profile.column_profile(table).collect():
        values = frame[row.column_name]
        assert (row.row_count, row.null_count) == (len(frame), values.isna().sum())
        assert abs(row.distinct_count - values.nunique()) <= 0.1 * values.nunique()
        kind = dict(table.dtypes)[row.column_name]
        assert row.blank_count == ((values.dropna().str.strip(" ") == "").sum() if kind == "string" else None)
        if row.smallest_number is not None:
            assert np.allclose([row.smallest_number, row.largest_number], [float(values.min()), float(values.max())])
        if kind == "date":
            assert (row.earliest_date, row.latest_date) == (values.dropna().min(), values.dropna().max())


def test_column_profile_of_empty_and_nested_columns(spark, schema):
    nested = spark.sql("SELECT map('a', 1) AS `m.x`, array(1) AS a, named_struct('b', 1) AS s, CAST(NULL AS STRING) AS t, TIMESTAMP_NTZ '2026-03-01 23:59:59' AS at")
    nested.write.saveAsTable(f"{schema}.nested")
    nested.limit(0).write.saveAsTable(f"{schema}.nothing")
    rules = spark.createDataFrame([(f"{schema}.nested", ""), (f"{schema}.nested", "a"), (f"{schema}.nothing", "b")], RULE_SET_SCHEMA)
    found = {(row.table_name, row.column_name): tuple(row)[3:] for row in rule_monitor.rule_column_profile(spark, rules).collect()}
    nothing = (None,) * 4
    assert found["nested", "m.x"] == found["nested", "a"] == found["nested", "s"] == (1, 0, None, 1, *nothing)
    assert found["nested", "t"] == (1, 1, 0, 0, *nothing)
    assert found["nested", "at"][-2:] == (dt.date(2026, 3, 1),) * 2
    assert found["nothing", "t"] == (0, 0, 0, 0, *nothing) and len(found) == 10
    with pytest.raises(rule_monitor.RuleSetError):
        rule_monitor.rule_column_profile(spark, spark.createDataFrame([("a.b.c", "x")], RULE_SET_SCHEMA))


def test_footers_answer_like_the_rows(spark, workdir):
    rows = spark.range(1000).selectExpr("date_add(DATE '2026-01-01', CAST(id % 50 AS INT)) AS day", "id")
    span = (dt.date(2026, 1, 1), dt.date(2026, 2, 19))
    cases = {"full": (rows, (*span, 1000)), "none": (rows.where("id < 0"), (None, None, 0))}
    cases["holes"] = (rows.selectExpr("IF(id < 100, day, NULL) AS day"), (*span, 1000))
    cases["nulls"] = (rows.selectExpr("CAST(NULL AS DATE) AS day"), (None, None, 1000))
    for name, (frame, expected) in cases.items():
        frame.write.parquet(f"{workdir}/{name}")
        assert footer_coverage(spark, f"{workdir}/{name}", "day") == expected
    plan = footer_scan(spark, f"{workdir}/full").selectExpr("count(*)", "min(day)", "max(day)")._jdf.queryExecution().toString()
    assert "PushedAggregation: [COUNT(*), MIN(day), MAX(day)]" in plan
