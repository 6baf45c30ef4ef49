"""Rank documents for many queries at once by the terms that they share.

A term's weight falls with the number of documents that hold it, and its impact in a
document rises with its occurrences and falls with the document's length.  A score is the
sum of weight times impact over the terms of a query, all in integers.

Each document is folded into a sketch: terms are hashed to slots, and a slot keeps the
largest impact of its terms.  Looking the terms of a query up in the sketches therefore
gives bounds that no score exceeds.  Documents are scored exactly in the order of their
bounds, until the next bound is lower than the worst of the best scores so far; these carry
over from batch to batch of a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.llm.memory import Memory

SLOTS = 4096
#: Documents whose sketches are looked up at once, and documents that are scored between two looks at the next bound.
BATCH, SCORED = 256, 16
#: Bytes of query text that are searched for in one pass over the documents.
QUERY_BYTES = 1 << 20
#: Bytes of terms that a worker remembers.
REMEMBERED = 64 << 20
#: ASCII letters and digits and all other characters stay, A-Z in lower case; the rest parts terms.
SPELLING = bytes(byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)).lower()
NO_ID = np.iinfo(np.int64).max


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8 in order."""
    return bytes(text or b"").translate(SPELLING).split()


@dataclass
class Queries:
    """Queries as places among their different terms: those of query n lie from ``starts[n]`` to the next start."""

    ids: list
    places: dict[bytes, int]
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, rows: list) -> Queries:
        """Rows that share an id are one query; those without terms are none."""
        found: dict = {}
        for query_id, text in rows:
            found.setdefault(query_id, set()).update(terms(text))
        found = {query_id: sorted(words) for query_id, words in found.items() if words}
        places = {word: n for n, word in enumerate(sorted(set().union(*found.values())))}
        lengths = [len(words) for words in found.values()]
        return cls(list(found), places, np.cumsum([0, *lengths], dtype=np.int64), np.asarray([places[w] for words in found.values() for w in words], np.int64))


def _counted(queries: Queries):
    """Documents that hold each term of the queries; term -1 stands for any, and counts all terms too."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(len(queries.places), np.int64), 0, 0
        wanted = queries.places.keys()
        for batch in batches:
            for text in batch.column("text"):
                words = terms(text.as_py())
                documents, total = documents + bool(words), total + len(words)
                holding[[queries.places[word] for word in wanted & set(words)]] += 1
        met = np.flatnonzero(holding)
        columns = [np.concatenate([[-1], met]), np.concatenate([[documents], holding[met]]), np.concatenate([[total], np.zeros(len(met), np.int64)])]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["term", "documents", "terms"])

    return counted


class _Best:
    """The best scores of one query so far; equal scores go to the smaller id."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.size:
            self.least = int(self.scores[-1])


class _Sketcher:
    """Turns documents into sketches and into the impacts of the queries' terms."""

    def __init__(self, queries: Queries, documents: int, total: int):
        self.queries, self.documents, self.total = queries, documents, total
        self.slots = np.asarray([crc32(word) % SLOTS for word in queries.places], np.int64)
        self.memory = Memory(REMEMBERED)
        self.codes = self.memory.share({})

    def code(self, word: bytes) -> int:
        """Place of a query's term; other terms follow by their hash, and those that share it count as one, which can only raise a bound."""
        if (code := self.codes.get(word)) is None:
            code = self.queries.places.get(word, -1)
            code = len(self.slots) + crc32(word) if code < 0 else code
            self.memory.add(150 + len(word))
            self.codes[word] = code
        return code

    def sketches(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Largest impact by slot and document, and impact by term of the queries and document."""
        words = [terms(text) for text in texts]
        lengths = np.asarray([len(found) for found in words], np.int64)
        codes = np.fromiter((self.code(word) for found in words for word in found), np.int64, lengths.sum())
        keys, often = np.unique(np.repeat(np.arange(len(texts)), lengths) << 40 | codes, return_counts=True)
        document, code = keys >> 40, keys & ((1 << 40) - 1)
        size = 50 + 50 * lengths * self.documents // self.total
        impact = 1_000_000_000 * often // (1000 * often + 20 * size[document])
        asked = code < len(self.slots)
        slot = (code - len(self.slots)) % SLOTS
        slot[asked] = self.slots[code[asked]]
        largest = np.zeros((SLOTS, len(texts)), np.int64)
        np.maximum.at(largest, (slot, document), impact)
        exact = np.zeros((len(self.slots), len(texts)), np.int64)
        exact[code[asked], document[asked]] = impact[asked]
        return largest, exact


def _best_of_task(queries: Queries, documents: int, total: int, size: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = _Sketcher(queries, documents, total)
        best = [_Best(size) for _ in queries.ids]
        weights, slots = queries.weights[queries.terms][:, None], sketcher.slots[queries.terms]
        spans = list(zip(queries.starts[:-1], queries.starts[1:]))
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.slice(start, BATCH)
                ids = part.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
                sketch, impacts = sketcher.sketches(part.column("text").to_pylist())
                bounds = np.add.reduceat(sketch[slots] * weights, queries.starts[:-1], axis=0)
                least = np.asarray([found.least for found in best])
                for n in np.flatnonzero((bounds >= least[:, None]).any(1)):
                    found, bound, asked = best[n], bounds[n], queries.terms[slice(*spans[n])]
                    order = np.argsort(-bound)[: np.count_nonzero(bound >= found.least)]
                    for at in range(0, len(order), SCORED):
                        if bound[order[at]] < found.least:
                            break
                        some = order[at : at + SCORED]
                        found.add(queries.weights[asked] @ impacts[np.ix_(asked, some)], ids[some])
        query = np.repeat(np.arange(len(best)), [len(found.ids) for found in best])
        ids, scores = (np.concatenate([getattr(found, name) for found in best]) for name in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["query", "doc_id", "score"])

    return search


def _search(rows: DataFrame, queries: Queries, size: int) -> DataFrame:
    """Best documents of queries that fit in memory: query (its place), rank, doc_id, score."""
    counted = rows.select("text").mapInArrow(_counted(queries), "term bigint, documents bigint, terms bigint")
    # one row for each term of the queries at most
    sums = {term: (documents, total) for term, documents, total in counted.groupBy("term").agg(F.sum("documents"), F.sum("terms")).collect()}
    documents, total = sums.get(-1, (0, 0))
    holding = [sums.get(n, (0, 0))[0] for n in range(len(queries.places))]
    queries.weights = np.asarray([math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holding], np.int64)
    found = rows.mapInArrow(_best_of_task(queries, documents, max(total, 1), size), "query bigint, doc_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= size)


def rank_documents(documents: DataFrame, items: DataFrame, size: int = 50, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``size`` best documents for each item: item_id, rank, doc_id, score.

    Only scores above 0 count; equal scores go to the smaller doc_id, and rows without one
    come last.  Items that share an item_id are one query with the terms of all their texts;
    null texts have no terms.  Repeated documents rank each, other columns are ignored, and
    an empty table of either kind gives an empty result.  Many items are searched for in
    several passes, so that the queries of one pass fit in a task.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    asked = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    passes = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes
    kind = f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}"
    results = spark.createDataFrame([], f"{kind.split(', ')[1]}, rank int, doc_id bigint, score bigint")
    for n in range(passes):
        queries = Queries.of(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).collect())
        if queries.ids:
            names = spark.createDataFrame(list(enumerate(queries.ids)), kind)
            results = results.union(_search(rows, queries, size).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return results
