"""Connected components of a table of links, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the least one around that node."""
    both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    moved = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
    return moved.distinct()


def _to_least_below(links: DataFrame) -> DataFrame:
    """Hang a node and all smaller neighbours on the least of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least).distinct()


def _state(links: DataFrame) -> tuple[int, int]:
    """Number of links and a checksum that doesn't depend on their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame) -> DataFrame:
    """Node and root for every node but the roots; the root is the least node of its component.

    ``links`` has the columns node and root, with root < node, in any number and order.
    Chains shorten by half or more with every pass; each pass is checkpointed, so a lost
    executor costs one pass at most.
    """
    links = links.distinct().checkpoint()
    state, before = _state(links), None
    while state != before:
        links = _to_least_below(_to_least_neighbour(links)).checkpoint()
        state, before = _state(links), state
    return links
