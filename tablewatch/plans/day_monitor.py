"""The day monitor: count yesterday's rows of every registered table and track them.

One run counts, per registry entry, the rows whose condition column falls on
``as_of - 1``, appends the counts that are still missing to a month-partitioned
history, and reports each table against its trailing baseline.

Each table is counted by one global aggregate whose date predicate reaches
the Parquet scan (a pushed range for date and timestamp columns), and the
per-table counts are combined with ``UNION ALL`` into one small frame.  New
counts are checkpointed before they are appended, so a table that is itself
registered (the history counts its own rows) is counted as it was before the
append, and a lost executor never forces a recount from a changed table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.dates import date_of, in_days, to_date_value
from tablewatch.operators.profile import union_counts
from tablewatch.operators.trend import volume_trend_report
from tablewatch.plans.registry import (
    ENTRY_COLUMNS,
    Entry,
    RegistryError,
    check_entries,
    entries_frame,
    pending_frame,
    registry_entries,
    resolve_column,
    sync_registry,
)
from tablewatch.plans.series_state import refresh_state, trend_report_from_state
from tablewatch.sources.catalog import append_partitioned, base_location, ensure_table, refresh_stats, shared_scratch_dir, table_scan
from tablewatch.sources.claims import claimed
from tablewatch.sources.schemas import COUNT_HISTORY_SCHEMA

HISTORY_COLUMNS = [f.name for f in COUNT_HISTORY_SCHEMA.fields]


def _condition_field(table: DataFrame, entry: Entry):
    field = resolve_column(table, entry.condition_column)
    if field is None:
        raise RegistryError(f"{entry.name} has no column {entry.condition_column!r}")
    return field


def day_count(spark: SparkSession, entry: Entry, count_date: dt.date) -> DataFrame:
    """One history row: the rows of ``entry``'s table dated ``count_date`` (0 when none)."""
    table = table_scan(spark, entry.name)
    field = _condition_field(table, entry)
    counted = table.where(in_days(F.col(field.name), field.dataType, count_date, count_date)).agg(
        F.count(F.lit(1)).alias("record_count")
    )
    return counted.select(
        F.lit(entry.schema_name).alias("schema_name"),
        F.lit(entry.table_name).alias("table_name"),
        F.col("record_count"),
        F.lit(count_date).alias("count_date"),
        F.lit(count_date).alias("condition_date"),
        F.lit(count_date.strftime("%Y-%m")).alias("month"),
    )


def snapshot_for(spark: SparkSession, entries: list[Entry], count_date: dt.date) -> DataFrame | None:
    return union_counts([day_count(spark, e, count_date) for e in entries])


def daily_volume_snapshot(spark: SparkSession, registry: DataFrame, as_of: dt.date | str) -> DataFrame:
    """For each registry entry, its rows dated ``as_of - 1`` by the condition column.

    A missing table or condition column fails the run.
    """
    count_date = to_date_value(as_of) - dt.timedelta(days=1)
    entries = registry_entries(registry)
    frame = snapshot_for(spark, entries, count_date)
    if frame is None:
        return spark.createDataFrame([], COUNT_HISTORY_SCHEMA)
    return frame


def ensure_history_table(spark: SparkSession, history_table: str, location: str | None = None) -> DataFrame:
    """Create the typed, month-partitioned count history if absent; return its rows."""
    ensure_table(spark, history_table, COUNT_HISTORY_SCHEMA, ["month"], location)
    return table_scan(spark, history_table)


def _append(spark: SparkSession, rows: DataFrame, history_table: str, analyze: bool) -> DataFrame:
    saved = rows.checkpoint(eager=True)
    append_partitioned(saved.select(*HISTORY_COLUMNS), history_table, "month")
    if analyze:
        refresh_stats(spark, history_table)
    return saved


def record_day_snapshot(
    spark: SparkSession,
    registry: DataFrame,
    history_table: str,
    as_of: dt.date | str,
    location: str | None = None,
    analyze: bool = True,
) -> DataFrame:
    """Append yesterday's counts for registry tables not yet recorded; return the history.

    Safe to rerun: tables already counted for the day are skipped without
    scanning them, and nothing is written when nothing is pending.  Of several runs
    at the same time each table is counted by one.  All tables and columns are
    checked before anything is written.
    """
    count_date = to_date_value(as_of) - dt.timedelta(days=1)
    entries = registry_entries(registry)
    check_entries(spark, entries)
    ensure_history_table(spark, history_table, location)
    with claimed(spark, history_table, [count_date]):
        history = table_scan(spark, history_table)
        pending_rows = pending_frame(entries_frame(spark, entries), history, count_date).collect()
        pending = sorted(Entry(*r) for r in pending_rows)
        if pending:
            _append(spark, snapshot_for(spark, pending, count_date), history_table, analyze)
    return table_scan(spark, history_table)


def backfill_day_counts(
    spark: SparkSession,
    registry: DataFrame,
    history_table: str,
    start_date: dt.date | str,
    end_date: dt.date | str,
    location: str | None = None,
    analyze: bool = True,
) -> DataFrame:
    """Count every registry table for each day in a range that the history lacks.

    Each table with a missing day is scanned once, from its first missing day
    to its last, and grouped by day; the expected (entry, day) grid comes from ``sequence``
    rather than a join, and days without rows get 0.  Returns the rows
    appended; a rerun over the same range, or a range that ends before it
    starts, appends nothing.
    """
    first, last = to_date_value(start_date), to_date_value(end_date)
    if first > last:
        return spark.createDataFrame([], COUNT_HISTORY_SCHEMA)
    entries = registry_entries(registry)
    check_entries(spark, entries)
    ensure_history_table(spark, history_table, location)
    with claimed(spark, history_table, [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]):
        return _fill(spark, entries, history_table, first, last, analyze)


def _fill(spark: SparkSession, entries: list[Entry], history_table: str, first: dt.date, last: dt.date, analyze: bool) -> DataFrame:
    """Append the counts that the history lacks from ``first`` to ``last``, and return them."""
    history = table_scan(spark, history_table)
    keys = ["schema_name", "table_name", "count_date"]
    expected = entries_frame(spark, entries).withColumn(
        "count_date", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    in_months = F.col("month").between(f"{first:%Y-%m}", f"{last:%Y-%m}")
    have = history.where(in_months & F.col("count_date").between(F.lit(first), F.lit(last))).select(*keys)
    missing = expected.join(have, keys, "left_anti").checkpoint(eager=True)
    spans = missing.groupBy(*ENTRY_COLUMNS).agg(F.min("count_date"), F.max("count_date")).collect()
    todo = sorted((Entry(*r[:-2]), *r[-2:]) for r in spans)
    if not todo:
        return spark.createDataFrame([], COUNT_HISTORY_SCHEMA)
    per_day = []
    for e, first_missing, last_missing in todo:
        table = table_scan(spark, e.name)
        field = _condition_field(table, e)
        day = date_of(F.col(field.name), field.dataType)
        per_day.append(
            table.where(in_days(F.col(field.name), field.dataType, first_missing, last_missing))
            .groupBy(day.alias("count_date"))
            .agg(F.count(F.lit(1)).alias("record_count"))
            .select(F.lit(e.schema_name).alias("schema_name"), F.lit(e.table_name).alias("table_name"), "count_date", "record_count")
        )
    counts = union_counts(per_day)
    rows = missing.join(counts, keys, "left").select(
        "schema_name",
        "table_name",
        F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint").alias("record_count"),
        "count_date",
        F.col("count_date").alias("condition_date"),
        F.date_format("count_date", "yyyy-MM").alias("month"),
    )
    return _append(spark, rows, history_table, analyze)


def day_monitor_run(
    spark: SparkSession,
    entries: DataFrame,
    registry_table: str,
    history_table: str,
    as_of: dt.date | str,
    registry_location: str | None = None,
    history_location: str | None = None,
    analyze: bool = True,
    state_table: str | None = None,
    state_location: str | None = None,
) -> DataFrame:
    """Sync the registry, record yesterday's counts, then report each table against its baseline.

    With a ``state_table`` the report comes from a stored state of each series, which is brought
    forward first, instead of the whole history; both give the same rows.
    Validation (entries, tables, columns, the shared folder) happens before anything is written.
    """
    shared_scratch_dir(spark)
    valid = registry_entries(entries)
    check_entries(spark, valid)
    registry = sync_registry(spark, entries, registry_table, as_of, registry_location)
    history = record_day_snapshot(spark, registry, history_table, as_of, history_location, analyze)
    if state_table:
        place = state_location or base_location(spark, state_table)
        state = refresh_state(spark, history, state_table, place, to_date_value(as_of) - dt.timedelta(days=1))
        return trend_report_from_state(history, state, as_of)
    return volume_trend_report(history, as_of)
