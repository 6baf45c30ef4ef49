"""The rule monitor: per table, the row count and the share of rows passing a rule.

A rule set maps ``schema.table`` to a Spark SQL predicate, optionally led by
``WHERE``.  Profiles are stamped with the run date, appended to a
month-partitioned rule history once per day, and reported against the
trailing baseline of the row counts.  Predicates are trusted configuration and
are parsed by Spark itself; a table is profiled by one aggregate computing
count and ratio in a single scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewatch.functions.dates import to_date_value
from tablewatch.functions.rules import strip_where
from tablewatch.operators.profile import column_profile, rule_profile, union_counts
from tablewatch.operators.trend import rule_trend_report
from tablewatch.sources.catalog import append_partitioned, ensure_table, refresh_stats, table_scan
from tablewatch.sources.claims import claimed
from tablewatch.sources.schemas import RULE_HISTORY_SCHEMA

HISTORY_COLUMNS = [f.name for f in RULE_HISTORY_SCHEMA.fields]
COLUMN_PROFILE_SCHEMA = (
    "schema_name string, table_name string, column_name string, row_count bigint, null_count bigint, blank_count bigint, "
    "distinct_count bigint, smallest_number double, largest_number double, earliest_date date, latest_date date"
)


class RuleSetError(ValueError):
    """The rule set has entries that cannot run."""


def rule_set_validation(rule_set: DataFrame) -> DataFrame:
    """Split names, strip the WHERE keyword and flag entries that cannot run.

    One row per distinct entry.  A name splits when it has exactly one dot and
    two non-empty parts (blanks trimmed).  An entry is valid when its name
    splits, its bare predicate is not empty and no other distinct entry names
    the same table.
    """
    entries = rule_set.select("qualified_name", "predicate").distinct()
    parts = F.split(F.col("qualified_name"), r"\.", -1)
    splits = (
        (F.size(parts) == 2)
        & (F.trim(F.get(parts, 0)) != F.lit(""))
        & (F.trim(F.get(parts, 1)) != F.lit(""))
    )
    named = entries.select(
        "qualified_name",
        "predicate",
        F.when(splits, F.trim(F.get(parts, 0))).alias("schema_name"),
        F.when(splits, F.trim(F.get(parts, 1))).alias("table_name"),
        strip_where(F.col("predicate")).alias("bare_predicate"),
    )
    same_table = F.count(F.lit(1)).over(Window.partitionBy("schema_name", "table_name"))
    return named.withColumn(
        "is_valid",
        F.coalesce(
            F.col("schema_name").isNotNull() & (F.col("bare_predicate") != F.lit("")) & (same_table == 1),
            F.lit(False),
        ),
    )


def validated_rules(rule_set: DataFrame) -> list[tuple[str, str, str]]:
    """(schema, table, bare predicate) of every entry; any invalid entry fails the job.

    The rule set is configuration, one row per monitored table, so it is
    brought to the driver to build one profile per table.
    """
    rows = rule_set_validation(rule_set).collect()
    bad = [(r["qualified_name"], r["predicate"]) for r in rows if not r["is_valid"]]
    if bad:
        raise RuleSetError(f"rule set entries that cannot run: {bad}")
    return sorted((r["schema_name"], r["table_name"], r["bare_predicate"]) for r in rows)


def _profile_frames(spark: SparkSession, rules, as_of: dt.date) -> list[DataFrame]:
    frames = []
    for schema_name, table_name, predicate in rules:
        table = table_scan(spark, f"{schema_name}.{table_name}")
        profile = rule_profile(table, F.expr(predicate))
        frames.append(
            profile.select(
                F.lit(schema_name).alias("schema_name"),
                F.lit(table_name).alias("table_name"),
                F.col("record_count"),
                F.lit(as_of).alias("count_date"),
                F.col("condition_ratio"),
                F.lit(as_of.strftime("%Y-%m")).alias("month"),
            )
        )
    return frames


def rule_profile_snapshot(spark: SparkSession, rule_set: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per rule-set table: all rows, the share passing its rule, stamped with ``as_of``.

    The whole rule set is validated, and every predicate is analysed, before
    any table is scanned.
    """
    day = to_date_value(as_of)
    frames = _profile_frames(spark, validated_rules(rule_set), day)
    return union_counts(frames) if frames else spark.createDataFrame([], RULE_HISTORY_SCHEMA)


def rule_column_profile(spark: SparkSession, rule_set: DataFrame) -> DataFrame:
    """Profile of every column of the rule set's tables, to write rules and their bounds from.

    Predicates don't matter here, so a table whose rule is still missing or wrong is profiled
    too.  A name that isn't ``schema.table``, or a missing table, fails the run.
    """
    named = rule_set_validation(rule_set).select("qualified_name", "schema_name", "table_name").distinct().collect()
    if bad := [row.qualified_name for row in named if row.schema_name is None]:
        raise RuleSetError(f"not names of tables: {bad}")
    names = ["schema_name", "table_name"]
    profiles = [
        column_profile(table_scan(spark, f"{schema}.{table}")).select(F.lit(schema).alias(names[0]), F.lit(table).alias(names[1]), "*")
        for schema, table in sorted({(row.schema_name, row.table_name) for row in named})
    ]
    return union_counts(profiles) or spark.createDataFrame([], COLUMN_PROFILE_SCHEMA)


def record_rule_snapshot(
    spark: SparkSession,
    rule_set: DataFrame,
    history_table: str,
    as_of: dt.date | str,
    location: str | None = None,
    analyze: bool = True,
) -> DataFrame:
    """Append today's profiles for tables not yet profiled today; return the rule history.

    Running twice equals running once, also at the same time.  New profiles are checkpointed before
    the append, so a rule table that is itself the history is profiled from
    its rows before the append.
    """
    day = to_date_value(as_of)
    rules = validated_rules(rule_set)
    _profile_frames(spark, rules, day)  # fails on a missing table or column before anything is written
    ensure_table(spark, history_table, RULE_HISTORY_SCHEMA, ["month"], location)
    with claimed(spark, history_table, [day]):
        history = table_scan(spark, history_table)
        done = {
            (r["schema_name"], r["table_name"])
            for r in history.where((F.col("month") == f"{day:%Y-%m}") & (F.col("count_date") == F.lit(day)))
            .where(F.col("table_name").isin([rule[1] for rule in rules]))
            .select("schema_name", "table_name")
            .distinct()
            .collect()
        }
        pending = [r for r in rules if (r[0], r[1]) not in done]
        frames = _profile_frames(spark, pending, day)
        if frames:
            saved = union_counts(frames).checkpoint(eager=True)
            append_partitioned(saved.select(*HISTORY_COLUMNS), history_table, "month")
            if analyze:
                refresh_stats(spark, history_table)
    return table_scan(spark, history_table)


def rule_monitor_run(
    spark: SparkSession,
    rule_set: DataFrame,
    history_table: str,
    as_of: dt.date | str,
    location: str | None = None,
    analyze: bool = True,
) -> DataFrame:
    """Profile pending tables, append them, and report each table against its baseline."""
    history = record_rule_snapshot(spark, rule_set, history_table, as_of, location, analyze)
    return rule_trend_report(history, as_of)
