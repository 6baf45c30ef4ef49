"""Document fingerprints by one-permutation MinHash, in SQL functions alone.

Each shingle of five words is hashed once.  The top bits of the hash pick one of 128 bins,
and a bin keeps its least hash.  An empty bin takes the value of the first filled bin on a
random walk that depends on the bin alone, so equal sets fill equal bins.  Of each bin four
bits are kept, one hexadecimal digit; the likeness of two fingerprints corrects for digits
that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
#: Every round doubles the length of the walk from an empty bin.
WALK_ROUNDS = 9
BLANKS = r"[\x20\x09-\x0D]+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bin(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BIN_BITS)


def shingle_hashes(text: Column, words: int = 5) -> Column:
    """Sorted hashes of all runs of ``words`` words; a shorter text is one run, one without words has the empty run."""

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - words, F.lit(0)))
        return F.transform(starts, lambda at: F.xxhash64(*(F.get(hashes, at + n) for n in range(words))))

    found = F.filter(F.split(text, BLANKS), lambda word: word != "")
    return F.sort_array(_once(F.transform(found, lambda word: F.xxhash64(word)), runs))


def fingerprint(text: Column, words: int = 5) -> Column:
    """128 hexadecimal digits, one for each bin; a null text counts as empty."""
    firsts = _once(
        shingle_hashes(F.coalesce(text, F.lit("")), words),
        lambda hashes: F.filter(hashes, lambda x, at: (at == 0) | (_bin(x) != _bin(F.get(hashes, at - 1)))),
    )

    def fill(least: Column) -> Column:
        by_bin = F.map_from_arrays(F.transform(least, _bin), least)
        bins = _once(by_bin, lambda found: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda n: F.element_at(found, n.cast("bigint"))))
        walked = F.aggregate(
            F.sequence(F.lit(1), F.lit(WALK_ROUNDS)), bins,
            lambda values, step: F.transform(values, lambda x, n: F.coalesce(x, F.get(values, F.pmod(F.xxhash64(n, step), F.lit(BINS)).cast("int")))),
        )
        # hashing with the bin's number keeps two bins that share a value from agreeing together by chance
        digit = lambda x, n: F.hex(F.xxhash64(F.coalesce(x, F.get(least, F.lit(0))), n).bitwiseAND(F.lit(15)))
        return F.array_join(F.transform(walked, digit), "")

    return F.lower(_once(firsts, fill))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles, from 0 to 1."""
    same = F.aggregate(F.sequence(F.lit(1), F.lit(BINS)), F.lit(0), lambda n, at: n + (F.substring(one, at, F.lit(1)) == F.substring(other, at, F.lit(1))).cast("int"))
    return F.greatest((same / BINS - 1 / 16) / (15 / 16), F.lit(0.0))


def edited_likeness(documents: DataFrame, parts: int | None = None) -> DataFrame:
    """How like each document's fingerprint is to that of an edited copy and of the next document.

    The edit replaces the second half of a text (rounded down) by the beginning of the next
    document in doc_id order, after the last the first.  One row per document: doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.

    A null text is empty.  Rows without a doc_id come first; rows that repeat a doc_id follow
    each other by the hash of their text.  A single row is its own next document.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [n / parts for n in range(1, parts)] or [0.5], 20 * parts)).first()[0] or []
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut < F.col("doc_id"))) if cuts else F.lit(0)
    placed = rows.withColumn("part", part)
    in_order = Window.partitionBy("part").orderBy(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))

    # what follows the last document of a part is the first one of the next part: one row for each part
    least = [row[0] for row in placed.groupBy("part").agg(F.min("doc_id")).select("min(doc_id)").collect()]
    heads = placed.where(F.col("doc_id").isin([x for x in least if x is not None]) | F.col("doc_id").isNull())
    heads = heads.withColumn("place", F.row_number().over(in_order)).where("place = 1")
    around = Window.orderBy(F.desc("part"))
    first = F.last(F.struct("text")).over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    after = heads.select("part", F.coalesce(F.lag(F.struct("text")).over(around), first)["text"].alias("head"))

    printed = placed.withColumn("fingerprint", fingerprint(F.col("text")))
    following = printed.withColumn("following", F.lead(F.struct("text", "fingerprint")).over(in_order))
    paired = following.join(after.withColumn("head_print", fingerprint(F.col("head"))), "part").select(
        "doc_id", "text", "fingerprint",
        F.coalesce("following.text", "head").alias("next_text"),
        F.coalesce("following.fingerprint", "head_print").alias("next_print"),
        F.char_length("text").cast("bigint").alias("n_chars"),
    )
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    compared = paired.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return compared.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_print")).alias("near_next"),
    )
