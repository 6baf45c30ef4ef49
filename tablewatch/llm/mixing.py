"""Mix sources to target weights by weighted fair queueing.

The words of the mix are dealt to sources by weight; a source that would be repeated
more often than allowed is held at that, and the others share the excess.  The documents
of a source are shuffled, and each gets the virtual time at which it is done if all
sources are served side by side, each at the pace of its target: the words of its source
up to the middle of it, divided by the target, so that the cut rounds to the nearer
document.  A repeat comes one whole source later.  The mix is everything in order of
these times, cut where the words are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.llm.running import running_total

WORD = r"[^\x20\x09-\x0D]+"
#: Parts that a source's shuffled documents and the virtual time are cut into, so that no task holds a whole source.
PARTS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source (columns source, no_source, source_size) its target in words.

    Weights are given in code point order of the source names, no name last, and repeat.
    Sources held at ``most`` times their size are those with the least words for their
    weight, so the level that the others share is the highest that any cut of that order gives.
    """
    place = F.row_number().over(Window.orderBy("no_source", "source")) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    scarce = Window.orderBy(F.col("source_size") / F.col("weight"), "no_source", "source")
    before, rest, everything = scarce.rowsBetween(Window.unboundedPreceding, -1), scarce.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "no_source", F.least(most * F.col("source_size"), level * F.col("weight")).alias("target"))


def _served(documents: DataFrame, columns: Sequence[str], parts: int) -> DataFrame:
    """Rows with the words of their source up to and with them (``served``), in shuffled order."""
    rows = documents.select(
        F.struct(*(F.col(f"`{name}`") for name in columns)).alias("row"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.col("source").isNull().alias("no_source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", F.lit("turn")).alias("turn"),
        F.col("doc_id").alias("key"),
    ).withColumn("part", F.shiftright("turn", 64 - parts.bit_length() + 1))
    return running_total(rows, ["source", "no_source"], "part", ["turn", "key", "size"], "size", "served")


def mix(
    documents: DataFrame, columns: Sequence[str] = ("doc_id",), *, weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5, most: int = 2, parts: int = PARTS,
) -> DataFrame:
    """The given columns of every document, and size, source_size, target, copies and taken.

    ``size`` is the number of words.  ``share`` times all words are mixed; ``copies`` says
    how often the mix has the document (0 to ``most``), ``taken`` is that many times its size.
    A source's taken words differ from its target by about half a document.  A null text has
    no words, null sources are one source, repeated rows are documents of their own, and an
    empty table gives an empty result.  Reruns give the same mix.
    """
    small = _served(documents, [], parts).select("source", "no_source", "part", "size", "turn", "served").checkpoint()
    per_part = small.groupBy("source", "no_source", "part").agg(F.sum("size").alias("part_size"))
    sizes = per_part.groupBy("source", "no_source").agg(F.sum("part_size").alias("source_size"))
    targets = sizes.join(source_targets(sizes, weights, share, most), ["source", "no_source"])
    # one row for each part of a source, so that a large source does not meet in one task
    plan = per_part.drop("part_size").join(targets, ["source", "no_source"]).checkpoint()

    def finish(repeat: Column) -> Column:
        return (F.col("served") - F.col("size") / 2 + repeat * F.col("source_size")) / F.when(F.col("target") > 0, F.col("target"))

    queue = (
        small.where("size > 0")
        .join(plan, ["source", "no_source", "part"])
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
        .select("size", finish(F.col("repeat")).alias("finish"), "turn")
        .where("finish is not null")
        .withColumn("moment", F.floor(F.col("finish") * parts))
    )
    words = small.agg(F.sum("size")).first()[0] or 0
    moments = queue.groupBy("moment").agg(F.sum("size").alias("moment_size"))
    until = F.sum("moment_size").over(Window.orderBy("moment"))
    over = moments.withColumn("until", until).where(F.col("until") > share * words).orderBy("moment").limit(1).first()
    if over is None:
        last = float("inf")
    else:
        in_time = F.sum("size").over(Window.orderBy("finish", "turn")) + (over.until - over.moment_size)
        fits = queue.where(F.col("moment") == over.moment).withColumn("until", in_time).where(F.col("until") <= share * words)
        last = fits.agg(F.max("finish")).first()[0]
        last = over.moment / parts if last is None else last
    copies = sum((F.when(finish(F.lit(n)) <= last, 1).otherwise(0) for n in range(most)), F.lit(0))
    kept = F.when(F.col("size") > 0, copies).otherwise(F.lit(1))
    return (
        _served(documents, columns, parts)
        .join(plan, ["source", "no_source", "part"])
        .select("row.*", "size", "source_size", "target", kept.alias("copies"), (F.col("size") * kept).alias("taken"))
    )
