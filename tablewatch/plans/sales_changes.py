"""What each day's load changed in the sales, to bring a stored copy up to date without replacing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.sources.catalog import replace_external_table, table_scan

STATE = ("event_date", "region", "sales", "quantity")


def sales_change_log(source: DataFrame) -> DataFrame:
    """One row per sale and load day that added the sale or changed it, with its new and previous values.

    A sale's values after a day are those of the row loaded last; ties go to the largest sales,
    quantity, date text and region, NULL lowest.  Rows that only repeat them change nothing.
    """
    newest = F.max(F.struct("loaded_at", "sales", "quantity", "event_date", "region"))
    days = source.groupBy("sale_id", F.to_date("loaded_at").alias("load_date")).agg(newest.alias("newest"))
    states = days.select("sale_id", "load_date", F.struct(*(f"newest.{name}" for name in STATE)).alias("state"))
    before = F.lag("state").over(Window.partitionBy("sale_id").orderBy("load_date"))
    changes = states.withColumn("previous", before).where(~F.col("state").eqNullSafe(F.col("previous")))
    return changes.select(
        "sale_id",
        "load_date",
        F.when(F.col("previous").isNull(), "added").otherwise("corrected").alias("change"),
        "state.*",
        *(F.col(f"previous.{name}").alias(f"previous_{name}") for name in STATE),
    )


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Current sales after some days of changes: each changed sale takes its latest values, the others stay."""
    latest = changes.groupBy("sale_id").agg(F.max_by(F.struct(*STATE), "load_date").alias("state"))
    return current.select("sale_id", *STATE).join(latest, "sale_id", "left_anti").unionByName(latest.select("sale_id", "state.*"))


def update_current_sales(changes: DataFrame, table: str, location: str) -> DataFrame:
    """Bring the stored table of current sales up to date from changes alone, and return it."""
    spark = changes.sparkSession
    replace_external_table(apply_changes(table_scan(spark, table), changes), table, location)
    return table_scan(spark, table)
