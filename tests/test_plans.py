"""Physical plans: filters reach the Parquet scan, columns are pruned, shuffles stay few."""

import datetime as dt
import os

from tablewatch.operators import activity, trend
from tablewatch.plans import directory_jobs as jobs
from tablewatch.plans.day_monitor import day_count
from tablewatch.plans.registry import Entry


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_day_count_pushes_timestamp_range_and_prunes(spark, data_root):
    jobs.register_data_dir(spark, folder(data_root))
    text = plan(day_count(spark, Entry("shared", "orders", "o_orderdate"), dt.date(1996, 1, 2)))
    assert "GreaterThanOrEqual(o_orderdate,1996-01-02T00:00)" in text
    assert "LessThan(o_orderdate," in text
    assert "ReadSchema: struct<o_orderdate:timestamp_ntz>" in text


def test_day_count_pushes_date_equality(spark, data_root):
    jobs.register_data_dir(spark, folder(data_root))
    text = plan(day_count(spark, Entry("lake", "member_accounts", "created_date"), dt.date(2026, 3, 31)))
    assert "EqualTo(created_date,2026-03-31)" in text


def test_trend_report_reads_only_needed_columns(spark, data_root):
    history = jobs.read_table(spark, folder(data_root), "count_history")
    text = plan(trend.trend_report(history, jobs.DAY_MONITOR_AS_OF))
    schemas = [part.split("\n")[0] for part in text.split("ReadSchema:")[1:]]
    assert schemas and not any("month" in schema for schema in schemas)


def test_approx_distinct_is_one_shuffle_without_expand(spark, data_root):
    log = jobs.read_table(spark, folder(data_root), "activity_log")
    text = plan(activity.daily_distinct_approx(log))
    assert "Expand" not in text
    assert text.count("Exchange") == 1


def test_activity_trend_reads_its_log_once(spark, data_root):
    log = jobs.read_table(spark, folder(data_root), "activity_log")
    text = plan(activity.activity_trend(log, dt.date(2025, 6, 1), dt.date(2025, 6, 30)))
    assert text.count("FileScan parquet") == 1


def test_activity_window_is_pushed_to_scan(spark, data_root):
    log = jobs.read_table(spark, folder(data_root), "activity_log")
    text = plan(activity.activity_trend(log, dt.date(2025, 6, 1), dt.date(2025, 6, 30)))
    assert "GreaterThanOrEqual(event_ts,2025-06-01T00:00)" in text
