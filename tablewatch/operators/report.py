"""Report shaping: orderings, the console head, chart data and status banners."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.columns import bar_extent, qualified_name, status_banner, value_label
from tablewatch.functions.dates import date_of, in_days, to_date_value
from tablewatch.operators.filters import move_column_last
from tablewatch.operators.profile import union_counts
from tablewatch.operators.trend import SERIES_KEYS


def sort_by_table(report: DataFrame) -> DataFrame:
    """Ascending by schema and table name."""
    return report.orderBy(*SERIES_KEYS)


def sort_by_percent(report: DataFrame, column: str = "percent_of_average", *then) -> DataFrame:
    """Lowest percentage first, missing percentages last."""
    return report.orderBy(F.col(column).asc_nulls_last(), *then)


def report_head(report: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` report rows in table order (count, then baseline, NULLs first)."""
    return report.orderBy(
        F.col("schema_name").asc_nulls_first(),
        F.col("table_name").asc_nulls_first(),
        F.col("record_count").asc_nulls_first(),
        F.col("latest_7_day_avg").asc_nulls_first(),
    ).limit(n)


def volume_comparison(report: DataFrame, name_column: str = "full_table_name") -> DataFrame:
    """The data behind the count-versus-baseline bar chart, worst percentage first.

    ``bar_extent`` is the larger of count and baseline (the count alone when
    there is no baseline); ``percent_label`` is the percentage as text with a
    ``%`` sign, NULL when there is no percentage.
    """
    shaped = report.select(
        qualified_name(F.col("schema_name"), F.col("table_name")).alias(name_column),
        "record_count",
        "latest_7_day_avg",
        "percent_of_average",
        bar_extent(F.col("record_count"), F.col("latest_7_day_avg")).alias("bar_extent"),
        value_label(F.col("percent_of_average")).alias("percent_label"),
    )
    return shaped.orderBy(
        F.col("percent_of_average").asc_nulls_last(),
        F.col(name_column).asc_nulls_last(),
        F.col("record_count").asc_nulls_last(),
    )


def status_report(report: DataFrame, status_text, border_colour, text_colour) -> DataFrame:
    """Each report row with an escaped HTML status banner, and ``report_status`` moved last.

    The status values may be strings or Columns, so a status can also be
    derived per row by the caller.
    """
    with_status = report.withColumn(
        "report_status", status_text if not isinstance(status_text, str) else F.lit(status_text)
    )
    with_banner = with_status.withColumn(
        "status_banner", status_banner(border_colour, text_colour, F.col("report_status"))
    )
    return move_column_last(with_banner, "report_status")


# Status levels of a trend row and the banner colours (border, text) used for each.
STATUS_COLOURS = {
    "ok": ("#5cb85c", "#3c763d"),
    "new": ("#5bc0de", "#31708f"),
    "stale": ("#f0ad4e", "#8a6d3b"),
    "outage": ("#d9534f", "#a94442"),
    "drop": ("#d9534f", "#a94442"),
    "spike": ("#f0ad4e", "#8a6d3b"),
}


def volume_status(report: DataFrame, low_percent: float = 50.0, high_percent: float = 200.0) -> DataFrame:
    """Derive a status per trend row and attach a matching banner, status last.

    ``stale``: no count on the report day; ``outage``: a count of 0; ``new``: no
    baseline yet; ``drop`` / ``spike``: the percentage of the baseline is below
    ``low_percent`` or above ``high_percent``; otherwise ``ok``.
    """
    count, pct, base = F.col("record_count"), F.col("percent_of_average"), F.col("latest_7_day_avg")
    status = (
        F.when(count.isNull(), F.lit("stale"))
        .when(count == 0, F.lit("outage"))
        .when(base.isNull() | (base == 0), F.lit("new"))
        .when(pct < F.lit(low_percent), F.lit("drop"))
        .when(pct > F.lit(high_percent), F.lit("spike"))
        .otherwise(F.lit("ok"))
    )
    border = F.col("_status_colours")[0]
    text = F.col("_status_colours")[1]
    colours = F.create_map(
        *[x for name, (b, t) in STATUS_COLOURS.items() for x in (F.lit(name), F.array(F.lit(b), F.lit(t)))]
    )
    staged = report.withColumn("report_status", status).withColumn("_status_colours", colours[F.col("report_status")])
    return status_report(staged, F.col("report_status"), border, text).drop("_status_colours")


def volume_change_breakdown(tables: dict[str, tuple[DataFrame, str, list[str]]], as_of: dt.date | str) -> DataFrame:
    """Rows of yesterday and of an average day of the week before, by segment of each column.

    ``tables`` gives for each name a table, its date column, and the columns to break down.
    Segments are compared without case and outer blanks; NULL is one of its own.
    """
    day = to_date_value(as_of) - dt.timedelta(days=1)
    counted = []
    for name, (table, date, columns) in tables.items():
        kind = table.schema[date].dataType
        recent = table.where(in_days(F.col(date), kind, day - dt.timedelta(days=7), day))
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lower(F.trim(c)).alias("segment")) for c in columns))
        rows = recent.select((date_of(F.col(date), kind) == F.lit(day)).alias("is_day"), F.inline(pairs))
        counted.append(
            rows.groupBy(F.lit(name).alias("table_name"), "column_name", "segment").agg(
                F.count_if("is_day").alias("day_count"), (F.count_if(~F.col("is_day")) / 7).alias("week_average")
            )
        )
    return union_counts(counted).withColumn("change", F.col("day_count") - F.col("week_average"))
