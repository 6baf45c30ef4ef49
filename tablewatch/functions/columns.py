"""Scalar Column helpers for names, numbers, labels and HTML banners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value) -> Column:
    """A Column as is; anything else becomes a literal."""
    return value if isinstance(value, Column) else F.lit(value)


def quote_identifier(name: str) -> str:
    """Back-quote one identifier part so any table or column name is safe in SQL."""
    return "`" + name.replace("`", "``") + "`"


def table_identifier(schema_name: str, table_name: str) -> str:
    """``schema.table`` with each part quoted, for ``spark.table``."""
    return f"{quote_identifier(schema_name)}.{quote_identifier(table_name)}"


def qualified_name(schema: Column, table: Column) -> Column:
    """``schema.table``; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(schema, F.lit("."), table)


def null_default(col: Column, default) -> Column:
    """Replace NULL with a default."""
    return F.coalesce(col, as_column(default))


def rule_indicator(predicate: Column) -> Column:
    """1 when the predicate is true, 0 when it is false or NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def round_two(x: Column) -> Column:
    """Round half up to 2 decimals (``round``, not banker's ``bround``)."""
    return F.round(x, 2)


def percent_of_average(count: Column, baseline: Column) -> Column:
    """``round(count / baseline * 100, 2)``; NULL for a zero or NULL baseline.

    The baseline is used as given, so a rounded baseline stays rounded.
    """
    pct = round_two(F.try_divide(count.cast("double"), baseline) * F.lit(100.0))
    return F.when(baseline != F.lit(0.0), pct)


def bar_extent(count: Column, baseline: Column) -> Column:
    """Larger of the count and its baseline; the count when the baseline is NULL."""
    return F.greatest(count.cast("double"), baseline.cast("double"))


def double_text(x: Column) -> Column:
    """A 2-decimal double written as text the way Python prints it: 79.01, 100.0, 1234.5.

    The value goes through ``decimal(38, 2)`` so large values keep plain
    notation, and a second trailing zero is dropped.
    """
    return F.regexp_replace(x.cast("decimal(38,2)").cast("string"), "0$", "")


def value_label(x: Column, suffix: str = "%") -> Column:
    """Text label for a 2-decimal value, such as ``79.01%``; NULL stays NULL."""
    return F.concat(double_text(x), F.lit(suffix))


def html_escape(text: Column) -> Column:
    """Escape & < > " and ' for safe use in HTML text and attribute values."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    return F.replace(out, F.lit("'"), F.lit("&#39;"))


# %1$s is the border colour, %2$s the text colour and %3$s the status text, all escaped.
STATUS_BANNER_TEMPLATE = '<p class="table-status" role="status"><mark style="color:%2$s;background:none;border:1px dashed %1$s">%3$s</mark></p>'


def status_banner(border_colour, text_colour, status_text) -> Column:
    """One escaped HTML status banner per row."""
    return F.format_string(
        STATUS_BANNER_TEMPLATE,
        html_escape(as_column(border_colour)),
        html_escape(as_column(text_colour)),
        html_escape(as_column(status_text)),
    )
