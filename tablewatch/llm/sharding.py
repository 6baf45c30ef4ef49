"""Deal documents to shards of even size so that linked documents share one.

Equal texts are linked.  Shards start as a hash decides.  Then labels spread: in every
round the documents of a group that are not on the group's main shard want to move there,
and a share of them is let in, as large as the room that its quota leaves.  Last, shards
that are over the even size hand on their smallest unlinked documents to the others.

The unit that moves is a piece: up to all copies of one text, but only those of one salt,
so that no group, however large, is held by a task or has to fit into one shard.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.llm.running import running_total

ROW_BYTES = 16
SALTS = 256
ROUNDS = 4
#: Parts of a shard's documents in running totals.
PARTS = 64


def _draw(*columns: str | Column) -> Column:
    """A number from 0 to 1 that only the columns decide."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / (1 << 30)


def _spread_labels(pieces: DataFrame, shards: int, even: float, rounds: int) -> DataFrame:
    """Move linked pieces towards the main shard of their text under each shard's quota."""
    for step in range(rounds):
        held = pieces.groupBy("text_hash", "shard").agg(F.sum("bytes").alias("held"))
        # shards that hold equally much of a text are chosen by hash, so that no shard draws more than others
        most = F.struct("held", F.xxhash64("text_hash", "shard"), "shard")
        main = held.groupBy("text_hash").agg(F.max_by("shard", most).alias("main"), F.sum("held").alias("group_bytes"))
        wishes = pieces.join(main, "text_hash")
        moves = F.col("main") != F.col("shard")
        room = dict.fromkeys(range(shards), even)
        asked = dict.fromkeys(room, 0)
        for row in wishes.groupBy("shard", "main").agg(F.sum("bytes").alias("bytes")).collect():  # at most shards x shards rows
            room[row.shard] -= row.bytes if row.shard == row.main else row.bytes / 2  # about half of those who ask to leave will
            asked[row.main] += row.bytes if row.shard != row.main else 0
        let_in = F.array(*(F.lit(min(1.0, max(0.0, room[n] / asked[n])) if asked[n] else 1.0) for n in range(shards)))
        # a small group moves as one, a large one piece by piece
        draw = F.when(F.col("group_bytes") < even / 8, _draw("text_hash", F.lit(step))).otherwise(_draw("text_hash", "salt", F.lit(step)))
        moved = F.when(moves & (draw < F.get(let_in, F.col("main"))), F.col("main")).otherwise(F.col("shard"))
        pieces = wishes.select("text_hash", "salt", "bytes", moved.alias("shard")).checkpoint()
    return pieces


def _even_out(pieces: DataFrame, shards: int, even: float) -> DataFrame:
    """Take what lies over the even size off each shard, small and unlinked pieces first, and fill the others with it."""
    size_class = (64 - F.log2(F.col("bytes"))).cast("int") * PARTS
    rank = F.when(F.col("linked"), F.lit(0)).otherwise(size_class) + F.pmod(F.xxhash64("text_hash", "salt"), F.lit(PARTS)).cast("int")
    order = ["text_hash", "salt"]
    on_shard = running_total(pieces.withColumn("rank", rank), ["shard"], "rank", order, "bytes", "filled")
    kept = on_shard.withColumn("over", F.col("filled") - F.col("bytes") / 2 > even).checkpoint()
    loads = {row.shard: row.bytes for row in kept.where("not over").groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    gaps = list(accumulate(max(0.0, even - loads.get(n, 0)) for n in range(shards)))
    loose = running_total(kept.where("over").withColumn("all", F.lit(0)), ["all"], "rank", order, "bytes", "line")
    spare = loose.agg(F.sum("bytes")).first()[0] or 1
    spot = (F.col("line") - F.col("bytes") / 2) * (gaps[-1] / spare)
    filled = F.least(F.size(F.filter(F.array(*map(F.lit, gaps)), lambda gap: gap <= spot)), F.lit(shards - 1))
    return kept.where("not over").select(*order, "shard").union(loose.select(*order, filled.alias("shard")))


def shard_documents(documents: DataFrame, shards: int = 40, rounds: int = ROUNDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the bytes of the text and 16 for the row.  The law is ``bytes``: the sizes
    of shards are near equal.  ``slot`` numbers the documents of a shard from 0 without
    gaps.  ``grown_shard`` is null, as this law promises nothing for another shard count.
    A null text is empty.  Repeated rows are documents of their own, other columns are
    ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"),
    ).checkpoint()
    even = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    start = F.pmod(F.xxhash64("text_hash", "salt"), F.lit(shards)).cast("int")
    pieces = rows.groupBy("text_hash", "salt").agg(F.sum("size").alias("bytes")).withColumn("shard", start)
    groups = pieces.groupBy("text_hash").agg(F.count("*").alias("members"))
    pieces = pieces.join(groups, "text_hash").withColumn("linked", F.col("members") > 1).drop("members").checkpoint()
    linked = _spread_labels(pieces.where("linked").drop("linked"), shards, even, rounds).withColumn("linked", F.lit(True))
    placed = _even_out(pieces.where("not linked").unionByName(linked), shards, even)
    dealt = rows.join(placed, ["text_hash", "salt"]).withColumns({"one": F.lit(1), "part": F.pmod(F.xxhash64("doc_id"), F.lit(PARTS * 16))})
    numbered = running_total(dealt, ["shard"], "part", ["doc_id", "text_hash"], "one", "place")
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
