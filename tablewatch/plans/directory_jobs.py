"""Ready-to-run jobs over a directory holding one Parquet file per table.

Each function takes a SparkSession and the directory, reads the tables it
needs (``<directory>/<table>.parquet``) with their declared schemas, and runs
one job with the data set's own run dates as defaults.  Jobs that address
tables by name first register the directory's files in the session catalog:
this data set's own tables under schema ``lake``, the shared tables
under ``shared``.  Jobs that write put their output in a new folder under the
cluster's shared checkpoint directory unless told otherwise.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewatch.operators import activity, profile, report, rhythm, trend
from tablewatch.plans import activity_summaries, day_monitor, extract, history_repair, registry, rule_monitor, sales_changes, series_state
from tablewatch.sources.catalog import register_parquet_table, shared_scratch_dir
from tablewatch.sources.schemas import (
    ACTIVITY_LOG_SCHEMA,
    COUNT_HISTORY_SCHEMA,
    MEMBER_ACCOUNTS_SCHEMA,
    REGISTRY_SCHEMA,
    RULE_HISTORY_SCHEMA,
    RULE_SET_SCHEMA,
    SALE_EVENTS_SCHEMA,
)
from tablewatch.streaming import activity_stream

# Run dates of the data set: the day monitor runs on 2026-04-01 and counts
# 2026-03-31; the rule monitor, the extract and the account profile run on
# 2026-03-31; activity spans 2025-04-01 to 2026-03-31.
DAY_MONITOR_AS_OF = dt.date(2026, 4, 1)
FORECAST_AS_OF = dt.date(2026, 3, 25)
REPORT_AS_OF = dt.date(2026, 3, 31)
ACTIVITY_START = dt.date(2025, 4, 1)
ACTIVITY_END = dt.date(2026, 3, 31)
EXTRACT_RUN_TS = dt.datetime(2026, 3, 31, 0, 0, 0)
BACKFILL_START = dt.date(2026, 3, 1)
BACKFILL_END = dt.date(2026, 3, 31)

# Status shown on the status report: text, border colour, text colour.
STATUS_TEXT = "Volume <low> & late"
STATUS_BORDER = "#d9534f"
STATUS_COLOUR = "#a94442"

# Tables of this data set (schema ``lake``) and the shared tables (schema ``shared``).
LAKE_TABLES = (
    "watch_registry",
    "rule_set",
    "fleet_registry",
    "count_history",
    "rule_history",
    "sale_events",
    "activity_log",
    "member_accounts",
)
SHARED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)

DECLARED = {
    "watch_registry": REGISTRY_SCHEMA,
    "rule_set": RULE_SET_SCHEMA,
    "fleet_registry": REGISTRY_SCHEMA,
    "count_history": COUNT_HISTORY_SCHEMA,
    "rule_history": RULE_HISTORY_SCHEMA,
    "sale_events": SALE_EVENTS_SCHEMA,
    "activity_log": ACTIVITY_LOG_SCHEMA,
    "member_accounts": MEMBER_ACCOUNTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the directory, with its declared schema when it has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))


def register_data_dir(spark: SparkSession, data_dir: str, overrides: dict[str, str] | None = None) -> None:
    """Register the directory's tables as ``lake.*`` and ``shared.*`` external tables.

    ``overrides`` maps a qualified name to another location (for a writable
    copy).  Tables without a path are skipped; one that is there but
    can't be read is an error.
    """
    overrides = overrides or {}
    for schema_name, names in (("lake", LAKE_TABLES), ("shared", SHARED_TABLES)):
        for name in names:
            qualified = f"{schema_name}.{name}"
            try:
                register_parquet_table(spark, qualified, overrides.get(qualified, table_path(data_dir, name)))
            except AnalysisException as err:
                if err.getCondition() != "PATH_NOT_FOUND":
                    raise


# ---- trend reports over the count history -------------------------------------------------


def volume_trend_report(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF) -> DataFrame:
    """Each table's count on the report day against its peak seven-row baseline."""
    return trend.volume_trend_report(read_table(spark, data_dir, "count_history"), as_of)


def volume_trend_from_state(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The trend report of two days in a row, the second from the state that the first has stored; returns the second."""
    out_dir = out_dir or shared_scratch_dir(spark, "series-state")
    history, table = read_table(spark, data_dir, "count_history"), f"metrics.series_state_{uuid.uuid4().hex}"
    for day in (as_of - dt.timedelta(days=2), as_of - dt.timedelta(days=1)):
        state = series_state.refresh_state(spark, history, table, f"{out_dir}/series_state", day)
    return series_state.trend_report_from_state(history, state, as_of)


def volume_trend_latest_baseline(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF) -> DataFrame:
    """Trend report against the newest trailing average instead of the peak."""
    return trend.volume_trend_report(read_table(spark, data_dir, "count_history"), as_of, baseline="latest")


def volume_trend_days_frame(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF) -> DataFrame:
    """Trend report whose trailing window is the seven calendar days before each row."""
    return trend.volume_trend_report(read_table(spark, data_dir, "count_history"), as_of, frame="days")


def volume_trend_with_stale(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF) -> DataFrame:
    """Trend report that also lists tables without a count on the report day."""
    return trend.volume_trend_report(read_table(spark, data_dir, "count_history"), as_of, include_stale=True)


def trailing_average_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-row average of every history row."""
    return trend.trailing_average_series(read_table(spark, data_dir, "count_history"))


def history_summary(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF) -> DataFrame:
    """Per table: peak baseline, oldest and newest ages and history length."""
    return trend.history_summary(read_table(spark, data_dir, "count_history"), as_of)


def trend_report_head(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF, n: int = 100) -> DataFrame:
    """The first ``n`` rows of the trend report in table order."""
    return report.report_head(trend.trend_report(read_table(spark, data_dir, "count_history"), as_of), n)


def trend_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past day's report row as of its own run date."""
    return trend.trend_report_backfill(read_table(spark, data_dir, "count_history"))


def history_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """History keys recorded more than once."""
    return trend.history_key_audit(read_table(spark, data_dir, "count_history"))


def volume_comparison(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF) -> DataFrame:
    """Bar-chart data of the trend report, worst first."""
    rows = trend.trend_report(read_table(spark, data_dir, "count_history"), as_of)
    return report.volume_comparison(rows, "full_table_name")


def status_report(
    spark: SparkSession,
    data_dir: str,
    as_of=DAY_MONITOR_AS_OF,
    status_text: str = STATUS_TEXT,
    border_colour: str = STATUS_BORDER,
    text_colour: str = STATUS_COLOUR,
) -> DataFrame:
    """Trend rows with an HTML status banner and the status column last."""
    rows = trend.volume_trend_report(read_table(spark, data_dir, "count_history"), as_of)
    return report.status_report(rows, status_text, border_colour, text_colour)


def volume_status_report(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF) -> DataFrame:
    """Trend rows, stale tables included, each with a derived status and a matching banner.

    The baseline is the newest one, so that one old spike does not mark a table for good.
    """
    rows = trend.volume_trend_report(read_table(spark, data_dir, "count_history"), as_of, baseline="latest", include_stale=True)
    return report.volume_status(rows)


def volume_incident_log(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF) -> DataFrame:
    """Every past and running volume incident per monitored table."""
    return rhythm.volume_incident_log(read_table(spark, data_dir, "count_history"), as_of)


def volume_forecast(spark: SparkSession, data_dir: str, as_of=FORECAST_AS_OF) -> DataFrame:
    """Expected daily counts of the coming week per monitored table; a week before the history's end, so it can be judged."""
    return rhythm.volume_forecast(read_table(spark, data_dir, "count_history"), as_of)


# ---- rule history -------------------------------------------------------------------------


def rule_trend_report(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each rule-monitored table's total count today against its peak baseline."""
    return trend.rule_trend_report(read_table(spark, data_dir, "rule_history"), as_of)


def rule_trend_latest_baseline(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Rule trend report against the newest trailing average."""
    return trend.rule_trend_report(read_table(spark, data_dir, "rule_history"), as_of, baseline="latest")


def rule_trend_with_stale(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Rule trend report that also lists tables not profiled today."""
    return trend.rule_trend_report(read_table(spark, data_dir, "rule_history"), as_of, include_stale=True)


def rule_volume_comparison(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Bar-chart data of the rule trend report."""
    rows = trend.trend_report(
        read_table(spark, data_dir, "rule_history"), as_of, report_lag_days=0, with_condition_date=False
    )
    return report.volume_comparison(rows, "table_full_name")


def rule_ratio_trend(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Share of rows passing each table's rule today against its trailing average."""
    return trend.rule_ratio_trend(read_table(spark, data_dir, "rule_history"), as_of)


# ---- profiles and rule sets ---------------------------------------------------------------


def account_rule_profile(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Share of account rows passing each of the seven account rules."""
    return profile.account_rule_profile(read_table(spark, data_dir, "member_accounts"), as_of)


def rule_set_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed and checked rule set."""
    return rule_monitor.rule_set_validation(read_table(spark, data_dir, "rule_set"))


def rule_profile_snapshot(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per rule-set table: row count and pass ratio, stamped with the run date."""
    register_data_dir(spark, data_dir)
    return rule_monitor.rule_profile_snapshot(spark, read_table(spark, data_dir, "rule_set"), as_of)


def rule_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and extremes of every column of the rule set's tables."""
    register_data_dir(spark, data_dir)
    return rule_monitor.rule_column_profile(spark, read_table(spark, data_dir, "rule_set"))


# ---- registry and day counts --------------------------------------------------------------


def registry_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each registry entry's table and condition column can be read."""
    register_data_dir(spark, data_dir)
    return registry.registry_table_check(spark, read_table(spark, data_dir, "watch_registry"))


def pending_tables(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF) -> DataFrame:
    """Registry tables not yet counted for the day."""
    return registry.pending_tables(
        spark,
        read_table(spark, data_dir, "watch_registry"),
        read_table(spark, data_dir, "count_history"),
        as_of,
    )


def registry_coverage_gaps(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF) -> DataFrame:
    """Days without a count per table of the fleet, as ranges ready for a backfill."""
    return registry.coverage_gaps(read_table(spark, data_dir, "fleet_registry"), read_table(spark, data_dir, "count_history"), as_of)


def registry_freshness(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF) -> DataFrame:
    """Age of each registered table's newest data, and whether it is overdue."""
    register_data_dir(spark, data_dir)
    return registry.registry_freshness(spark, read_table(spark, data_dir, "watch_registry"), as_of)


def registry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date columns of all the folder's tables, with their coverage and whether they are watched."""
    register_data_dir(spark, data_dir)
    names = [f"lake.{name}" for name in LAKE_TABLES] + [f"shared.{name}" for name in SHARED_TABLES]
    return registry.registry_candidates(spark, read_table(spark, data_dir, "watch_registry"), names)


def history_rerun_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The count history with one row per table and day; removed rows are saved beside it."""
    out_dir = out_dir or shared_scratch_dir(spark, "history-repair")
    return history_repair.repair_history(read_table(spark, data_dir, "count_history"), f"{out_dir}/repaired", f"{out_dir}/removed")


def daily_volume_snapshot(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF) -> DataFrame:
    """Yesterday's row count of every registered table."""
    register_data_dir(spark, data_dir)
    return day_monitor.daily_volume_snapshot(spark, read_table(spark, data_dir, "watch_registry"), as_of)


def sync_registry(
    spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Stamp the configured entries and replace a registry table in ``out_dir``."""
    out_dir = out_dir or shared_scratch_dir(spark, "registry")
    return registry.sync_registry(
        spark, read_table(spark, data_dir, "watch_registry"), "metrics.watch_registry", as_of, f"{out_dir}/watch_registry"
    )


# ---- activity -----------------------------------------------------------------------------


def daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parties and features per day of activity."""
    return activity.daily_distinct(read_table(spark, data_dir, "activity_log"))


def daily_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily distinct parties and features."""
    return activity.daily_distinct_approx(read_table(spark, data_dir, "activity_log"))


def activity_trend(spark: SparkSession, data_dir: str, start=ACTIVITY_START, end=ACTIVITY_END) -> DataFrame:
    """Daily distinct series over a date range with peaks flagged."""
    return activity.activity_trend(read_table(spark, data_dir, "activity_log"), start, end)


def series_peaks(spark: SparkSession, data_dir: str, start=ACTIVITY_START, end=ACTIVITY_END) -> DataFrame:
    """Peak value and date of each daily activity measure."""
    return activity.series_peaks(activity.activity_trend(read_table(spark, data_dir, "activity_log"), start, end))


def activity_peak_captions(spark: SparkSession, data_dir: str, start=ACTIVITY_START, end=ACTIVITY_END) -> DataFrame:
    """The captions the activity chart prints at its peaks."""
    return activity.peak_captions(activity.activity_trend(read_table(spark, data_dir, "activity_log"), start, end))


def activity_trailing_week(spark: SparkSession, data_dir: str, start=ACTIVITY_START, end=ACTIVITY_END) -> DataFrame:
    """Distinct parties and features over the seven days up to each day."""
    return activity.trailing_week(read_table(spark, data_dir, "activity_log"), start, end)


def party_retention(spark: SparkSession, data_dir: str, start=ACTIVITY_START, end=ACTIVITY_END) -> DataFrame:
    """How many parties first seen in each week return in later weeks."""
    return activity.party_retention(read_table(spark, data_dir, "activity_log"), start, end)


def activity_period_distinct(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct parties and features per week and month, from daily summaries saved in ``out_dir``."""
    out_dir = out_dir or shared_scratch_dir(spark, "activity-summaries")
    saved = activity_summaries.save_summaries(read_table(spark, data_dir, "activity_log"), f"{out_dir}/day_summaries")
    return activity_summaries.period_distinct(saved)


def volume_change_breakdown(spark: SparkSession, data_dir: str, as_of=DAY_MONITOR_AS_OF) -> DataFrame:
    """Which regions, channels and features changed yesterday's volume against the week before."""
    tables = {
        "sale_events": (read_table(spark, data_dir, "sale_events"), "event_date", ["region"]),
        "activity_log": (read_table(spark, data_dir, "activity_log"), "event_ts", ["channel", "feature_name"]),
    }
    return report.volume_change_breakdown(tables, as_of)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event day by how late they were loaded."""
    return activity.late_arrival_audit(read_table(spark, data_dir, "activity_log"))


def activity_daily_distinct_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the activity log into a daily distinct table and return it."""
    out_dir = out_dir or shared_scratch_dir(spark, "daily-distinct-stream")
    return activity_stream.run_daily_distinct_stream(
        spark, data_dir, f"{out_dir}/result", f"{out_dir}/checkpoint", "activity_log.parquet"
    )


def activity_day_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the activity log into per-day row and distinct-event counts and return them."""
    out_dir = out_dir or shared_scratch_dir(spark, "day-counts-stream")
    return activity_stream.run_day_counts_stream(
        spark, data_dir, f"{out_dir}/result", f"{out_dir}/checkpoint", "activity_log.parquet"
    )


# ---- extracts -----------------------------------------------------------------------------


def lookback_extract(
    spark: SparkSession,
    data_dir: str,
    as_of=REPORT_AS_OF,
    days_lookback: int = 180,
    run_ts=EXTRACT_RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract the last ``days_lookback`` days of sales into a table in ``out_dir``."""
    out_dir = out_dir or shared_scratch_dir(spark, "extract")
    return extract.lookback_extract(
        spark, read_table(spark, data_dir, "sale_events"), "metrics.sales_extract", f"{out_dir}/sales_extract",
        as_of, days_lookback, run_ts,
    )


def extract_with_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of=REPORT_AS_OF,
    days_lookback: int = 180,
    run_ts=EXTRACT_RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the lookback extract and summarise the saved table."""
    out_dir = out_dir or shared_scratch_dir(spark, "extract")
    return extract.extract_with_coverage(
        spark, read_table(spark, data_dir, "sale_events"), "metrics.sales_extract", f"{out_dir}/sales_extract",
        as_of, days_lookback, run_ts,
    )


def extract_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside the sales rows without a readable date, beside the extract."""
    out_dir = out_dir or shared_scratch_dir(spark, "extract")
    return extract.extract_quarantine(
        spark, read_table(spark, data_dir, "sale_events"), f"{out_dir}/sales_extract_quarantine"
    )


def source_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date coverage of the whole sales source."""
    return extract.source_date_coverage(read_table(spark, data_dir, "sale_events"))


def named_source_extract(
    spark: SparkSession,
    data_dir: str,
    as_of=REPORT_AS_OF,
    days_lookback: int = 180,
    run_ts=EXTRACT_RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract from the catalog table of sales by its name, and account for every source row."""
    out_dir = out_dir or shared_scratch_dir(spark, "extract")
    register_parquet_table(spark, "lake.sale_events", table_path(data_dir, "sale_events"))
    return extract.named_source_extract(
        spark, "lake.sale_events", "metrics.sales_extract", f"{out_dir}/sales_extract",
        f"{out_dir}/sales_extract_quarantine", as_of, days_lookback, run_ts,
    )


def monthly_region_sales(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, days_lookback: int = 180) -> DataFrame:
    """Monthly sales per region over the extract's days, each sale counted once."""
    return extract.monthly_region_sales(read_table(spark, data_dir, "sale_events"), as_of, days_lookback)


def sales_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales that each day's load added or corrected."""
    return sales_changes.sales_change_log(read_table(spark, data_dir, "sale_events"))
