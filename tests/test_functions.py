"""Dates, rules, labels and banners on small built rows, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewatch.functions import columns, dates, rules
from tablewatch.operators import filters, profile, report

AS_OF = dt.date(2024, 2, 4)


def ratio(spark, values, data_type, rule):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", data_type)]))
    return profile.rule_profile(df, rule).collect()[0]["condition_ratio"]


def test_rules_null_handling(spark):
    d = dt.date
    assert ratio(spark, ["active", "inactive", None], T.StringType(), rules.rule_equals("x", "active", "unknown")) == pytest.approx(1 / 3)
    assert ratio(spark, [d(2024, 1, 4), d(2024, 1, 5), d(2024, 2, 5), None], T.DateType(), rules.rule_recent("x", AS_OF, 30)) == 0.5
    assert ratio(spark, [1000.0, 1000.01, None], T.DoubleType(), rules.rule_above("x", 1000)) == pytest.approx(1 / 3)
    assert ratio(spark, [True, False, None], T.BooleanType(), rules.rule_true("x")) == pytest.approx(1 / 3)
    assert ratio(spark, ["A", "C", "a", None], T.StringType(), rules.rule_in_set("x", ["A", "B", "C"], "unknown")) == 0.5
    assert ratio(spark, [AS_OF, d(2024, 2, 3), None], T.DateType(), rules.rule_today_or_null("x", AS_OF)) == pytest.approx(2 / 3)
    assert ratio(spark, [17, 18, 65, 66, None], T.IntegerType(), rules.rule_between("x", 18, 65)) == 0.4


def test_empty_table_profile(spark):
    df = spark.createDataFrame([], "x int")
    row = profile.rule_profile(df, F.col("x") > 1).collect()[0]
    assert (row["record_count"], row["condition_ratio"]) == (0, 0.0)
    cov = profile.date_coverage(spark.createDataFrame([], "event_date date")).collect()[0]
    assert tuple(cov) == (None, None, 0)


def test_strip_where_and_parse(spark):
    df = spark.createDataFrame(
        [("WHERE a > 1",), ("  where  a > 1 ",), ("a > 1",), ("WHEREVER > 1",), ("Where(a > 1)",)], "p string"
    )
    got = [r[0] for r in df.select(rules.strip_where(F.col("p"))).collect()]
    assert got == ["a > 1", "a > 1", "a > 1", "WHEREVER > 1", "(a > 1)"]
    assert rules.bare_predicate_text("  wHeRe x = 1") == "x = 1"


def test_leading_date(spark):
    values = [
        "2025-02-28", " 2025-02-28 ", "2025-02-28 10:00:00", "2025-02-28T10:00", "2025/02/28",
        "2025-02-30", "n/a", "", None, "2025-2-8", "20250-02-28", "2025-02-28x",
    ]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(dates.leading_date(F.col("s"))).collect()]
    day = dt.date(2025, 2, 28)
    assert got == [day, day, day, day, None, None, None, None, None, None, None, None]


def test_day_predicate_on_timestamps_and_strings(spark):
    ts = [
        dt.datetime(2024, 2, 2, 23, 59, 59),
        dt.datetime(2024, 2, 3, 0, 0, 0),
        dt.datetime(2024, 2, 3, 23, 59, 59),
        dt.datetime(2024, 2, 4, 0, 0, 0),
        None,
    ]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    assert filters.filter_previous_day(df, "t", AS_OF).count() == 2
    s = spark.createDataFrame([(" 2024-02-03 ",), ("2024-02-03T01",), ("2024-02-04",), (None,)], "t string")
    assert filters.filter_previous_day(s, "t", AS_OF).count() == 2


def test_lookback_bounds(spark):
    d = dt.date
    df = spark.createDataFrame(
        [(d(2023, 8, 7),), (d(2023, 8, 8),), (d(2024, 2, 4),), (d(2024, 2, 5),), (None,)], "e date"
    )
    got = sorted(r[0] for r in filters.filter_lookback(df, "e", AS_OF, 180).collect())
    assert got == [d(2023, 8, 8), d(2024, 2, 4)]


def test_month_helpers(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    row = df.select(dates.month_key(F.col("d")), dates.month_start(F.col("d"))).collect()[0]
    assert row[0] == "2024-02"
    assert row[1] == dt.datetime(2024, 2, 1)
    assert df.select(dates.month_start(F.col("d"))).schema[0].dataType == T.TimestampNTZType()


def test_percent_and_labels(spark):
    df = spark.createDataFrame(
        [(7, 0.33), (0, 5.0), (5, 0.0), (5, None), (12345000, 1.0), (1, 1.0)], "n long, b double"
    )
    got = df.select(
        columns.percent_of_average(F.col("n"), F.col("b")).alias("p"),
    ).withColumn("label", columns.value_label(F.col("p"))).collect()
    assert [tuple(r) for r in got] == [
        (2121.21, "2121.21%"),
        (0.0, "0.0%"),
        (None, None),
        (None, None),
        (1234500000.0, "1234500000.0%"),
        (100.0, "100.0%"),
    ]


def test_rounding_is_half_up(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (0.125,)], "x double")
    assert [r[0] for r in df.select(columns.round_two(F.col("x"))).collect()] == [1.01, 2.68, 0.13]


def test_qualified_name_and_bar_extent(spark):
    df = spark.createDataFrame([("s", "t", 5, None), (None, "t", 5, 9.5)], "a string, b string, n long, m double")
    got = df.select(
        columns.qualified_name(F.col("a"), F.col("b")), columns.bar_extent(F.col("n"), F.col("m"))
    ).collect()
    assert [tuple(r) for r in got] == [("s.t", 5.0), (None, 9.5)]


def test_status_banner_escapes(spark):
    df = spark.createDataFrame([("x",)], "a string")
    # made-up status text and colours, including characters that must be escaped
    out = report.status_report(df, "<b>&\"'", '#fff"', "red").collect()[0]
    assert "&lt;b&gt;&amp;&quot;&#39;" in out["status_banner"]
    assert '#fff&quot;' in out["status_banner"]
    assert "<b>" not in out["status_banner"]
    assert out["report_status"] == "<b>&\"'"


def test_move_column_last(spark):
    df = spark.createDataFrame([(1, "s", 2)], "a int, report_status string, b int")
    assert filters.move_column_last(df).columns == ["a", "b", "report_status"]
    with pytest.raises(ValueError):
        filters.move_column_last(df.drop("report_status"))


def test_sort_by_percent_puts_nulls_last(spark):
    df = spark.createDataFrame([(120.0,), (None,), (10.0,)], "percent_of_average double")
    assert [r[0] for r in report.sort_by_percent(df).collect()] == [10.0, 120.0, None]


def test_report_head_order_and_limit(spark):
    rows = [("s", f"t{i:03d}", i, float(i)) for i in range(150)] + [("s", "t000", None, None)]
    df = spark.createDataFrame(rows, "schema_name string, table_name string, record_count long, latest_7_day_avg double")
    head = report.report_head(df, 100).collect()
    assert len(head) == 100
    assert head[0]["record_count"] is None and head[1]["record_count"] == 0
    assert head[-1]["table_name"] == "t098"


def test_volume_status_levels(spark):
    rows = [
        ("s", "ok", 100, 100.0, 100.0),
        ("s", "stale", None, 10.0, None),
        ("s", "outage", 0, 10.0, 0.0),
        ("s", "new", 5, None, None),
        ("s", "drop", 10, 100.0, 10.0),
        ("s", "spike", 500, 100.0, 500.0),
    ]
    df = spark.createDataFrame(
        rows, "schema_name string, table_name string, record_count long, latest_7_day_avg double, percent_of_average double"
    )
    out = report.volume_status(df)
    assert out.columns[-2:] == ["status_banner", "report_status"]
    got = {r["table_name"]: r for r in out.collect()}
    assert {k: v["report_status"] for k, v in got.items()} == {k: k for k in got}
    assert report.STATUS_COLOURS["drop"][0] in got["drop"]["status_banner"]
