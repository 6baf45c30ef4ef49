"""The registry of monitored tables: validation, upkeep, health checks and pending work.

A registry entry names a table (``schema_name``, ``table_name``) and the date or
timestamp column (``condition_column``) that dates its rows.  The registry is
configuration: it holds one row per monitored table and does not grow with the
data, so its validated entries are brought to the driver to build one scan per
table.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewatch.functions.columns import quote_identifier
from tablewatch.functions.dates import date_of, to_date_value
from tablewatch.operators.profile import union_counts
from tablewatch.sources.catalog import (
    base_location,
    ensure_database,
    replace_external_table,
    table_exists,
    table_scan,
)
from tablewatch.sources.schemas import REGISTRY_SCHEMA

CANDIDATE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("schema_name", "table_name", "column_name")]
    + [T.StructField(c, T.BooleanType()) for c in ("table_registered", "column_registered")]
    + [T.StructField("dated_rows", T.LongType())]
    + [T.StructField(c, T.DateType()) for c in ("earliest_date", "latest_date")]
)
ENTRY_COLUMNS = ("schema_name", "table_name", "condition_column")


class Entry(NamedTuple):
    schema_name: str
    table_name: str
    condition_column: str

    @property
    def name(self) -> str:
        return f"{self.schema_name}.{self.table_name}"


class RegistryError(ValueError):
    """The registry cannot be run as configured."""


def registry_entries(registry: DataFrame) -> list[Entry]:
    """Distinct, validated registry entries in (schema, table) order.

    Exact repeats count once.  An entry with a NULL field, or two entries for
    one table with different condition columns, raise :class:`RegistryError`.
    """
    rows = registry.select(*ENTRY_COLUMNS).distinct().collect()
    entries = [Entry(*r) for r in rows]
    missing = [e for e in entries if any(v is None for v in e)]
    if missing:
        raise RegistryError(f"registry entries with NULL fields: {missing}")
    seen: dict[tuple[str, str], str] = {}
    for e in entries:
        key = (e.schema_name, e.table_name)
        if key in seen and seen[key] != e.condition_column:
            raise RegistryError(
                f"{e.name} is registered with two condition columns: {seen[key]!r} and {e.condition_column!r}"
            )
        seen[key] = e.condition_column
    return sorted(entries, key=lambda e: (e.schema_name, e.table_name))


def entries_frame(spark: SparkSession, entries: list[Entry]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ENTRY_COLUMNS])
    return spark.createDataFrame([tuple(e) for e in entries], schema)


def resolve_column(table: DataFrame, column: str) -> T.StructField | None:
    """The table's field named ``column``, compared as the session's catalog compares names."""
    case_sensitive = table.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"
    for field in table.schema.fields:
        if field.name == column or (not case_sensitive and field.name.lower() == column.lower()):
            return field
    return None


def check_entries(spark: SparkSession, entries: list[Entry]) -> None:
    """Fail unless every entry's table and condition column resolve."""
    for e in entries:
        table = table_scan(spark, e.name)
        if resolve_column(table, e.condition_column) is None:
            raise RegistryError(f"{e.name} has no column {e.condition_column!r}")


def sync_registry(
    spark: SparkSession,
    entries: DataFrame,
    registry_table: str,
    as_of: dt.date | str,
    location: str | None = None,
) -> DataFrame:
    """Stamp the configured entries with ``as_of`` and replace the registry table.

    Entries are validated before anything is written; the table is created if
    absent, replaced whole by a new version under ``location`` and partitioned by
    ``last_updated``.  Returns the registry as read back.
    """
    day = to_date_value(as_of)
    valid = registry_entries(entries)
    ensure_database(spark, registry_table)
    stamped = spark.createDataFrame([(*e, day) for e in valid], REGISTRY_SCHEMA)
    place = location or base_location(spark, registry_table)
    replace_external_table(stamped.coalesce(1), registry_table, place, ["last_updated"])
    return table_scan(spark, registry_table)


def registry_table_check(spark: SparkSession, registry: DataFrame) -> DataFrame:
    """For each distinct entry: does its table resolve, and does it have the condition column?

    ``column_exists`` is NULL when the table is missing.  A table that exists
    but cannot be read is an error, not a missing table.
    """
    rows = registry.select(*ENTRY_COLUMNS).distinct().collect()
    out = []
    for schema_name, table_name, column in rows:
        name = f"{schema_name}.{table_name}"
        exists = table_exists(spark, name)
        has_column = None
        if exists:
            has_column = resolve_column(table_scan(spark, name), column) is not None
        out.append((schema_name, table_name, column, exists, has_column))
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ENTRY_COLUMNS]
        + [T.StructField("table_exists", T.BooleanType()), T.StructField("column_exists", T.BooleanType())]
    )
    return spark.createDataFrame(out, schema)


def pending_frame(entries: DataFrame, history: DataFrame, count_date: dt.date) -> DataFrame:
    """Entries without a history row for ``count_date`` (a left anti-join on the table key)."""
    on_day = (F.col("month") == f"{count_date:%Y-%m}") & (F.col("count_date") == F.lit(count_date))
    done = history.where(on_day).select("schema_name", "table_name")
    return entries.join(done, ["schema_name", "table_name"], "left_anti")


def pending_tables(spark: SparkSession, registry: DataFrame, history: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Registry entries not yet counted for ``as_of - 1``, so a run scans only what is missing."""
    count_date = to_date_value(as_of) - dt.timedelta(days=1)
    entries = entries_frame(spark, registry_entries(registry))
    return pending_frame(entries, history, count_date)


def coverage_gaps(registry: DataFrame, history: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Runs of days without a count per registry table: gap_start, gap_end and missing_days.

    The span runs from the earliest day of the whole history to ``as_of - 1``.  Each table's
    counted days, with one day before and one after the span, are put in order, and a gap is
    what lies between two neighbours; a table never counted has one gap over the whole span.
    """
    last = to_date_value(as_of) - dt.timedelta(days=1)
    keys = ["schema_name", "table_name"]
    tables = registry.select(*keys).distinct()
    start = history.agg(F.min("count_date").alias("start")).scalar()
    edges = tables.withColumn("start", start).where(F.col("start") <= F.lit(last)).select(
        *keys, F.explode(F.array(F.date_sub("start", 1), F.lit(last + dt.timedelta(days=1)))).alias("count_date")
    )
    counted = history.where(F.col("count_date") <= F.lit(last)).select(*keys, "count_date").distinct()
    days = counted.join(tables, keys, "left_semi").unionByName(edges)
    following = F.lead("count_date").over(Window.partitionBy(*keys).orderBy("count_date"))
    return (
        days.withColumn("following", following)
        .withColumn("missing_days", F.datediff("following", "count_date") - 1)
        .where(F.col("missing_days") > 0)
        .select(*keys, F.date_add("count_date", 1).alias("gap_start"), F.date_sub("following", 1).alias("gap_end"), "missing_days")
    )


def registry_freshness(spark: SparkSession, registry: DataFrame, as_of: dt.date | str, rhythm_days: int = 180) -> DataFrame:
    """How old each entry's newest data is, and whether that is longer than its table ever paused.

    ``longest_gap`` is the most days between two neighbouring dates in the ``rhythm_days`` days up to
    the newest date, and a table is ``overdue`` when its newest date is older than that.  Dates
    from ``as_of`` on don't count.  A missing table or column has ``found`` false; an existing
    table that can't be read fails the run.  Every table is read once, only its date column, and
    collapses to its distinct days before anything is shuffled.
    """
    as_of = F.lit(to_date_value(as_of))
    entries, dated = [], []
    for number, row in enumerate(registry.select(*ENTRY_COLUMNS).distinct().collect()):
        entry, field = Entry(*row), None
        if None not in entry and table_exists(spark, entry.name):
            table = table_scan(spark, entry.name)
            field = resolve_column(table, entry.condition_column)
        if field is not None:
            day = date_of(F.col(quote_identifier(field.name)), field.dataType)
            dated.append(table.select(day.alias("day")).where(F.col("day") < as_of).distinct().withColumn("entry", F.lit(number)))
        entries.append((number, *entry, field is not None))
    days = union_counts(dated) or spark.createDataFrame([], "day date, entry int")
    series = Window.partitionBy("entry")
    ages = (
        days.withColumn("newest_date", F.max("day").over(series))
        .where(F.col("day") >= F.date_sub("newest_date", rhythm_days))
        .withColumn("gap", F.datediff("day", F.lag("day").over(series.orderBy("day"))))
        .groupBy("entry")
        .agg(F.max("day").alias("newest_date"), F.max("gap").alias("longest_gap"))
    )
    age = F.datediff(as_of, "newest_date")
    return (
        spark.createDataFrame(entries, "entry int, schema_name string, table_name string, condition_column string, found boolean")
        .join(ages, "entry", "left")
        .select(*ENTRY_COLUMNS, "found", "newest_date", age.alias("days_since_newest"), "longest_gap", (age > F.col("longest_gap")).alias("overdue"))
    )


def registry_candidates(spark: SparkSession, registry: DataFrame, tables: list[str]) -> DataFrame:
    """Every date or timestamp column of the named catalog tables, with its coverage.

    Shows what the day monitor could watch and which tables nobody watches yet.  Each table
    is read once, and only its date columns.
    """
    found = []
    for name in tables:
        table = table_scan(spark, name)
        columns = [f.name for f in table.schema.fields if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))]
        if not columns:
            continue
        schema_name, table_name = name.split(".")
        quoted = [F.col(quote_identifier(c)) for c in columns]
        figures = table.agg(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(q).alias("dated_rows"),
                F.min(q).cast("date").alias("earliest_date"),
                F.max(q).cast("date").alias("latest_date"),
            ).alias(f"c{n}")
            for n, (c, q) in enumerate(zip(columns, quoted))
        ])
        found.append(
            figures.select(F.explode(F.array(*figures.columns)).alias("c"))
            .select(F.lit(schema_name).alias("schema_name"), F.lit(table_name).alias("table_name"), "c.*")
        )
    rows = union_counts(found)
    if rows is None:
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    names = ["schema_name", "table_name"]
    watched = registry.select(*names).distinct().withColumn("table_registered", F.lit(True))
    columns = registry.select(*names, F.col("condition_column").alias("column_name")).distinct().withColumn("column_registered", F.lit(True))
    flagged = rows.join(watched, names, "left").join(columns, [*names, "column_name"], "left")
    flags = {"table_registered": False, "column_registered": False}
    return flagged.fillna(flags).select(*CANDIDATE_SCHEMA.fieldNames())
