"""Log-probabilities of whole texts under an n-gram model of the corpus.

The model is a weighted automaton.  Every run of words met in training is a state, a word
that followed it there is an arc with a smoothed log-probability, and a failure arc leads
to the state that has forgotten the oldest word, at a cost.  A text is read once from left
to right: each word follows an arc, after as many failures as it takes.

The model grows with the corpus, so no task ever holds all of it.  Documents are kept in
blocks of bounded size.  Each block sends the n-grams it holds, once each and packed, to
buckets by their hash; a bucket adds up the training counts of all blocks and sends every
block the totals of its own n-grams.  With these a block builds the part of the automaton
that its texts can reach.  An n-gram of any frequency is one entry for each block.

Places within a block or bucket are 32-bit numbers, and arrays go as soon as they have been
used, so that a worker needs about a hundred bytes for each token of a block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewatch.sources.catalog import shared_scratch_dir

ORDER = 2
BLOCK_TOKENS = 1 << 21
BUCKET_TOKENS = 1 << 21
#: Texts are read in stretches of this many tokens side by side; each starts in the state its words before it lead to.
STRETCH = 256
#: Added to every count of single words, one for all unknown words included.
ADDED = 0.1
TOTALS = "block bigint, bucket int, counts binary, words bigint, tokens bigint"


def pack(numbers: np.ndarray) -> bytes:
    """Numbers byte place by byte place, compressed, with the number of bytes in front."""
    places = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T)
    return places.nbytes.to_bytes(8, "little") + pa.compress(places, "zstd", asbytes=True)


def unpack(packed: bytes, kind: str) -> np.ndarray:
    unpacked = pa.decompress(memoryview(packed)[8:], int.from_bytes(packed[:8], "little"), "zstd")
    places = np.frombuffer(unpacked, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


@dataclass
class Grams:
    """The different n-grams of one length in a block, and which of them ends at each token (-1: none)."""

    context: np.ndarray  # the n-gram without its last word, and
    word: np.ndarray  # that word,
    suffix: np.ndarray  # the n-gram without its first word: places among the n-grams one shorter
    key: np.ndarray
    at: np.ndarray


def distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different number stands (one place of several), in rising order, and the rank of every number among them."""
    order = np.argsort(numbers)
    in_order = numbers[order]
    new = np.ones(len(numbers), bool)
    np.not_equal(in_order[1:], in_order[:-1], out=new[1:])
    del in_order
    rank = np.empty(len(numbers), np.int32)
    rank[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return order[new], rank


def _mixed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (context ^ (context >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def block_grams(tokens: np.ndarray, words: np.ndarray, first: np.ndarray, order: int) -> list[Grams]:
    """N-grams of one to ``order`` words; ``first`` marks the tokens that begin a text.

    Keys are 64-bit hashes, odd for single words and even for longer n-grams.
    """
    none = np.zeros(len(words), np.int32)
    found = [Grams(none, np.arange(len(words), dtype=np.int32), none, words | np.uint64(1), tokens.astype(np.int32, copy=False))]
    for _ in range(1, order):
        last = found[-1]
        codes = np.full(len(tokens), -1)
        np.multiply(last.at[:-1], len(words), out=codes[1:], dtype=np.int64)
        codes[1:] += tokens[1:]
        codes[1:][last.at[:-1] < 0] = -1
        codes[first] = -1
        # the first token begins a text, so -1 is always there and comes first
        some, at = distinct(codes)
        some, at = some[1:], np.subtract(at, 1, out=at)
        context, word = (part.astype(np.int32) for part in np.divmod(codes[some], len(words)))
        del codes
        found.append(Grams(context, word, last.at[some], _mixed(last.key[context], words[word]) & ~np.uint64(1), at))
    return found


class BackoffAutomaton:
    """States, arcs and failure arcs for the n-grams of a block, given how often training met each."""

    def __init__(self, grams: list[Grams], counts: list[np.ndarray], tokens: int, words: int):
        self.words = len(counts[0])
        self.known = counts[0] > 0
        self.base = np.log10((counts[0] + ADDED) / (tokens + ADDED * (words + 1)))
        # state 0 has no context; n-grams shorter than the order are the other states
        starts = np.cumsum([0, 1, *map(len, counts[:-1])])
        self.fail, self.fail_weight = np.zeros(starts[-1], np.int64), np.zeros(starts[-1])
        first_targets = (starts[1] + np.arange(self.words) if len(grams) > 1 else np.zeros(self.words)).astype(np.int32)
        arcs, weights, targets, chance = [np.arange(self.words)], [self.base], [first_targets], 10**self.base
        for n in range(1, len(grams)):
            gram, total, met = grams[n], counts[n], counts[n - 1]
            # the less often a context was met, the more weight the shorter one has; half of the followers of a rare context are new
            lent = 2 * met**0.9
            states = slice(starts[n], starts[n] + len(met))
            self.fail[states] = starts[n - 1] + grams[n - 1].suffix if n > 1 else 0
            self.fail_weight[states] = np.log10(np.divide(lent, met + lent, out=np.ones(len(met)), where=met > 0))
            seen = np.flatnonzero(total)
            context = gram.context[seen]
            chance_of_seen = (total[seen] + lent[context] * chance[gram.suffix[seen]]) / (met[context] + lent[context])
            arcs.append((starts[n] + context) * self.words + gram.word[seen])
            weights.append(np.log10(chance_of_seen))
            if n + 1 < len(grams):
                chance = np.zeros(len(total))
                chance[seen] = chance_of_seen
            del chance_of_seen
            targets.append((starts[n + 1] + seen if n + 1 < len(grams) else starts[n] + gram.suffix[seen]).astype(np.int32))
        # contexts rise in each n-gram table and tables follow each other, so arcs are in order
        self.arcs = np.concatenate(arcs)
        del arcs
        self.weights = np.concatenate(weights)
        del weights
        self.targets = np.concatenate(targets)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """New states and log-probabilities after each state has read its word."""
        state, weight, waiting = state.copy(), np.zeros(len(state)), np.arange(len(state))
        while len(waiting):
            wanted = state[waiting] * self.words + word[waiting]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            there = self.arcs[arc] == wanted
            weight[waiting] += np.where(there, self.weights[arc], self.fail_weight[state[waiting]])
            state[waiting] = np.where(there, self.targets[arc], self.fail[state[waiting]])
            waiting = waiting[~there]
        return state, weight

    def read(self, tokens: np.ndarray, lengths: np.ndarray, memory: int) -> np.ndarray:
        """Log-probability of every token of texts that follow each other; a state remembers ``memory`` words."""
        found = np.empty(len(tokens))
        text_start = np.repeat(np.cumsum(lengths) - lengths, -(-lengths // STRETCH))
        stretch = np.arange(len(text_start)) - np.searchsorted(text_start, text_start)
        start = text_start + stretch * STRETCH
        end = np.minimum(start + STRETCH, text_start + np.repeat(lengths, -(-lengths // STRETCH)))
        longest_first = np.argsort(start - end, kind="stable")
        start, end, text_start = start[longest_first], end[longest_first], text_start[longest_first]
        state = np.zeros(len(start), np.int64)
        for back in range(memory, 0, -1):
            later = np.flatnonzero(start - back >= text_start)
            state[later], _ = self.step(state[later], tokens[start[later] - back])
        for n in range(STRETCH):
            still = np.searchsorted(start - end, -n)  # stretches of more than n tokens stand in front
            if not still:
                break
            state, found[start[:still] + n] = self.step(state[:still], tokens[start[:still] + n])
        return found


def _blocks(block_tokens: int):
    """Turn rows of doc_id, learn and text into blocks: word hashes, and tokens as places among them."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)

        def block() -> pa.RecordBatch:
            hashes = np.fromiter((xxh64_intdigest(word) for word in places), np.uint64, len(places))
            columns = [[next(number)], [ids], [learn], [lengths], [pack(hashes)], [pack(np.concatenate(tokens))]]
            kinds = [pa.int64(), pa.list_(id_type), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            names = ["block", "doc_ids", "learn", "lengths", "words", "tokens"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        def empty():
            places: dict[bytes, int] = defaultdict(count().__next__)
            places[b""]  # no word is empty, so this is the end of a text
            return [], [], [], [], places

        ids, learn, lengths, tokens, places = empty()
        held = 0
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, learns, text in zip(*(batch.column(name) for name in ("doc_id", "learn", "text"))):
                words = (text.as_py() or b"").lower().split()
                words.append(b"")
                ids.append(doc_id.as_py())
                learn.append(learns.as_py())
                lengths.append(len(words))
                tokens.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
                held += len(words)
                if held >= block_tokens:
                    yield block()
                    ids, learn, lengths, tokens, places = empty()
                    held = 0
        if held:
            yield block()

    return build


def _rows(batch: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    """One row at a time, as a block is large."""
    for n in range(batch.num_rows):
        yield from batch.slice(n, 1).to_pylist()


def _grams_of(block: dict, order: int) -> tuple[np.ndarray, np.ndarray, list[Grams]]:
    """Tokens, lengths and n-grams of a block, whose packed tokens and words are taken out."""
    tokens, words, lengths = unpack(block.pop("tokens"), "i4"), unpack(block.pop("words"), "u8"), np.asarray(block["lengths"])
    first = np.zeros(len(tokens), bool)
    first[np.cumsum(lengths) - lengths] = True
    return tokens, lengths, block_grams(tokens, words, first, order)


def _by_key(grams: list[Grams]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all n-grams, and their order."""
    keys = np.concatenate([gram.key for gram in grams])
    return keys, np.argsort(keys, kind="stable")


def _met(gram: Grams, learn: np.ndarray) -> np.ndarray:
    """How often training texts hold each n-gram."""
    # tokens that don't count go to a place before the first
    return np.bincount(np.where(learn, gram.at, np.int32(-1)) + np.int32(1), minlength=len(gram.key) + 1)[1:].astype(np.uint32)


def _sent(order: int, buckets: int):
    """The n-grams of each block by bucket: sorted keys as gaps, and how often the block's training texts hold them."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _rows(batch):
                _, lengths, grams = _grams_of(block, order)
                learn = np.repeat(np.asarray(block["learn"]), lengths)
                counts = np.concatenate([_met(gram, learn) for gram in grams])
                keys, by_key = _by_key(grams)
                del grams, learn
                keys, counts = keys[by_key], counts[by_key]
                del by_key
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
                parts = list(zip(starts, [*starts[1:], len(keys)]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket[starts].astype(np.int32)),
                        pa.array([block["block"]] * len(parts), pa.int64()),
                        pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
                        pa.array([pack(counts[a:b]) for a, b in parts], pa.binary()),
                    ],
                    ["bucket", "block", "keys", "counts"],
                )

    return send


def _added(sent: pa.Table) -> pa.Table:
    """Add up one bucket and answer each block; the first row also tells how many words and tokens training met."""
    parts = [np.cumsum(unpack(packed.as_py(), "u8"), dtype=np.uint64) for packed in sent.column("keys")]
    ends = np.cumsum([len(part) for part in parts])
    keys = np.concatenate(parts)
    del parts
    some, place = distinct(keys)
    single = (keys[some] & np.uint64(1)) == 1
    del keys
    totals = np.zeros(len(some), np.uint64)
    for packed, at in zip(sent.column("counts"), np.split(place, ends[:-1])):
        np.add.at(totals, at, unpack(packed.as_py(), "u4").astype(np.uint64))
    answers = (totals[at] for at in np.split(place, ends[:-1]))
    rest = [0] * (len(ends) - 1)
    return pa.table(
        {
            "block": sent.column("block"),
            "bucket": sent.column("bucket"),
            "counts": pa.array([pack(answer) for answer in answers], pa.binary()),
            "words": pa.array([np.count_nonzero(totals[single]), *rest], pa.int64()),
            "tokens": pa.array([int(totals[single].sum()), *rest], pa.int64()),
        }
    )


def _scored(order: int, n_tokens: int, n_words: int):
    """Read the texts of a block with the automaton that its totals make."""

    def score(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        (block,) = blocks.to_pylist()
        tokens, lengths, grams = _grams_of(block, order)
        _, by_key = _by_key(grams)
        counts, start = np.empty(len(by_key)), 0
        for packed in totals.sort_by("bucket").column("counts"):
            part = unpack(packed.as_py(), "u8")
            counts[by_key[start : start + len(part)]] = part
            start += len(part)
        del by_key
        model = BackoffAutomaton(grams, np.split(counts, np.cumsum([len(gram.key) for gram in grams])[:-1]), n_tokens, n_words)
        del grams, counts
        starts = np.cumsum(lengths) - lengths
        return pa.table(
            {
                "doc_id": pa.array(block["doc_ids"], blocks.schema.field("doc_ids").type.value_type),
                "held_out": pa.array([not learned for learned in block["learn"]]),
                "n_tokens": pa.array(lengths, pa.int64()),
                "n_known": pa.array(np.add.reduceat(model.known[tokens], starts, dtype=np.int64)),
                "base_score": pa.array(np.add.reduceat(model.base[tokens], starts)),
                "score": pa.array(np.add.reduceat(model.read(tokens, lengths, order - 1), starts)),
            }
        )

    return score


def score_texts(documents: DataFrame, held_out: Column, order: int = ORDER, block_tokens: int = BLOCK_TOKENS, bucket_tokens: int = BUCKET_TOKENS) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the documents for which ``held_out`` is false.  Tokens are words
    between white space, A-Z in lower case, and one end mark; ``n_known`` counts those that
    training met.  ``score`` is the log10 probability of all tokens, ``base_score`` the same
    without any context.  A null text is empty and scores its end mark.  Repeated rows are
    learned and scored each, other columns are ignored, and an empty table gives an empty
    result.  If nothing is learned, all tokens are unknown.
    """
    spark, folder = documents.sparkSession, shared_scratch_dir(documents.sparkSession, "backoff-lm")
    id_kind = documents.schema["doc_id"].dataType
    rows = documents.select("doc_id", (~held_out).alias("learn"), F.col("text").cast("binary").alias("text"))
    kinds = f"block bigint, doc_ids array<{id_kind.simpleString()}>, learn array<boolean>, lengths array<bigint>, words binary, tokens binary"
    # a block is one large row, and Spark reads thousands of rows of a file at once
    rows.mapInArrow(_blocks(block_tokens), kinds).write.option("maxRecordsPerFile", 1).parquet(f"{folder}/blocks")
    blocks = spark.read.schema(kinds).parquet(f"{folder}/blocks")

    size = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, length: total + length))).first()[0] or 0
    sent = blocks.mapInArrow(_sent(order, 1 + size * order // bucket_tokens), "bucket int, block bigint, keys binary, counts binary")
    sent.groupBy("bucket").applyInArrow(_added, TOTALS).write.parquet(f"{folder}/totals")
    totals = spark.read.schema(TOTALS).parquet(f"{folder}/totals")

    n_words, n_tokens = totals.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    columns = f"doc_id {id_kind.simpleString()}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    scored = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_scored(order, n_tokens, n_words), columns)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
