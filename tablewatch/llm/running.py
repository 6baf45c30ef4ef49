"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: Sequence[str], part: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and with each row of its group, in the order of ``part``, then ``order``.

    Only the rows of one part have to meet in a task; what lies before a part comes from
    one sum for each part.  ``group`` and ``part`` must not be null.
    """
    sums = rows.groupBy(*group, part).agg(F.sum(value).alias("_part_sum"))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*group, part, F.coalesce(F.sum("_part_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.withColumn(name, F.sum(value).over(inside)).join(before, [*group, part])
    return totals.withColumn(name, F.col(name) + F.col("_before")).drop("_before")
