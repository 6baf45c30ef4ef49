"""SimHash near-duplicates with a covering family of bit masks.

A fingerprint has a bit set if more than half of the text's shingle hashes have it set.
Two fingerprints at a small distance are found in tables of masked fingerprints.  The
masks are built so that no choice of up to ``distance`` bits touches all of them: every
bit gets a non-zero code, every mask is a non-zero vector, and the mask holds the bits
whose code has an odd overlap with it.  Few bits span too little to be odd for every
vector, so a pair within the distance is equal under some mask, always.

A bucket with many different fingerprints is split by a further family of masks, which
keeps the guarantee inside the bucket.  After a few families hardly a bit is left in
which members of a bucket can differ, so buckets stay small without dropping anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewatch.llm.components import components

BITS = 64
SEED = 42
#: Different fingerprints that one task compares with each other.
BUCKET = 1024
#: Each family leaves under half of the free bits free; after six, members of a bucket can hardly differ.
FAMILIES = 6
HASHES = 1 << 15


def fingerprint(text: bytes, words: int = 3) -> int:
    """64-bit SimHash of the lower-cased word shingles of a text in UTF-8; 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    first, last = [0, *(ends[:-1] + 1).tolist()], ends[words - 1 :].tolist() or [len(joined)]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(last), HASHES):
        spans = zip(first[at : at + HASHES], last[at : at + HASHES])
        hashes = np.asarray([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(last)).tobytes(), "big", signed=True)


def simhash(text: Column, words: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer; a null text is empty."""

    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(text.as_py() or b"", words) for text in texts], pa.int64())

    return hashed(text.cast("binary"))


def covering_masks(distance: int, family: int = 0) -> list[int]:
    """Signed 64-bit masks, of which any two numbers within ``distance`` bits agree under at least one."""
    vectors = range(1, 2 ** (distance + 1))
    codes = np.random.default_rng(family).permutation(np.resize(np.asarray(vectors), BITS))
    masks = [sum(1 << bit for bit, code in enumerate(codes.tolist()) if (code & vector).bit_count() % 2) for vector in vectors]
    return [mask - (mask >> 63 << 64) for mask in masks]


def _bucket_links(distance: int):
    """Hang members of a bucket on the least member they reach by steps within the distance."""

    @F.arrow_udf("array<struct<node:bigint,root:bigint>>")
    def linked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for buckets in batches:
            found = []
            for bucket in buckets:
                members = np.sort(bucket.values.to_numpy())
                near = np.bitwise_count(members[:, None] ^ members[None, :]) <= distance
                root = np.arange(len(members))
                while True:
                    least = np.where(near, root, len(root)).min(1)
                    if (least == root).all():
                        break
                    root = least
                found.append([{"node": a, "root": b} for a, b in zip(members.tolist(), members[root].tolist()) if a != b])
            yield pa.array(found, pa.list_(pa.struct([("node", pa.int64()), ("root", pa.int64())])))

    return linked


def close_fingerprints(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (node, root) that connect all different fingerprints within the distance, never all pairs of a bucket."""
    rows = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("bucket"))
    found = None
    for family in range(FAMILIES):
        masks = F.array(*(F.struct(F.lit(n).alias("n"), F.lit(mask).alias("bits")) for n, mask in enumerate(covering_masks(distance, family))))
        dealt = rows.select("fingerprint", "bucket", F.explode(masks).alias("mask")).select(
            "fingerprint", F.xxhash64("bucket", "mask.n", F.col("fingerprint").bitwiseAND(F.col("mask.bits"))).alias("bucket")
        )
        sizes = dealt.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
        shared = dealt.join(sizes, "bucket").checkpoint()
        last = family == FAMILIES - 1
        small = shared if last else shared.where(F.col("members") <= BUCKET)
        lists = small.groupBy("bucket").agg(F.collect_list("fingerprint").alias("members"))
        links = lists.select(F.inline(_bucket_links(distance)(F.col("members"))))
        found = links if found is None else found.union(links)
        rows = shared.where(F.col("members") > BUCKET)
        if last or rows.isEmpty():
            return found


def _rooted(different: DataFrame, distance: int) -> DataFrame:
    """Add ``root`` to different fingerprints: the same for all that reach each other over links."""
    roots = components(close_fingerprints(different, distance)).withColumnsRenamed({"node": "fingerprint"})
    return different.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(documents: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked if their fingerprints differ in ``distance`` bits or fewer;
    ``component_id`` is the smallest doc_id that a document reaches over links, itself
    included.  A null text is empty; all texts without words have fingerprint 0.  Rows
    without a doc_id take part but never name a component.  Repeated rows stay, other
    columns are ignored, and an empty table gives an empty result.
    """
    hashed = documents.select("doc_id", simhash(F.col("text"), words).alias("fingerprint")).checkpoint()
    different = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    rooted = _rooted(different, distance)
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    members = rooted.join(named, "root").select("fingerprint", "component_id")
    return hashed.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each component one with the smallest doc_id stays.

    Rows that repeat a doc_id are judged by their own texts, so those with unrelated texts
    may all stay; of exact repeats one stays.  Rows without a doc_id all stay.  A null text is
    empty, and texts without words are near-duplicates of each other.  All columns are
    returned as they were, whatever their names, and an empty table stays empty.
    """
    # each document travels in one column, so its own columns may have any name
    rows = documents.select(F.struct("*").alias("document"), "doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    hashed = rows.select("doc_id", "text_hash", simhash(F.col("text"), words).alias("fingerprint")).checkpoint()
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    rooted = _rooted(hashed.groupBy("fingerprint").agg(F.min(named).alias("least")), distance)
    least = rooted.groupBy("root").agg(F.min("least").alias("least")).where("least is not null")
    # doc_id and text find the row again, so that no task has to hold all rows of a large component
    key = ["doc_id", "text_hash"]
    marked = rows.join(least.select("least.*", F.lit(True).alias("stays")), key, "left").where("stays or doc_id is null")
    numbered = marked.withColumn("repeat", F.row_number().over(Window.partitionBy(*key).orderBy("doc_id")))
    return numbered.where("repeat = 1 or doc_id is null").select("document.*")
