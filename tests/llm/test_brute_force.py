"""Mixes, shards and fingerprints worked out again in plain Python on small tables.

All texts here are made up for the tests.
"""

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablewatch.llm import minhash, mixing, sharding

WORDS = [f"w{n}" for n in range(400)]
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed, count=80):
    rng = random.Random(seed)
    return [None, "", " \t", "one", "Ä 中文 x 😀", *(" ".join(rng.choices(WORDS, k=rng.choice([2, 5, 30, 300]))) for _ in range(count))]


def shared_out(sizes, weights, total, most):
    """Targets by holding one source after the other at its limit until no other is above."""
    held = {}
    while True:
        free = [name for name in sizes if name not in held]
        left = total - sum(held.values())
        level = left / sum(weights[name] for name in free) if free else 0
        above = [name for name in free if level * weights[name] > most * sizes[name]]
        if not above:
            return held | {name: level * weights[name] for name in free}
        held |= {name: most * sizes[name] for name in above}


@pytest.mark.parametrize("seed, parts", [(1, 4), (2, 64), (3, 1024)])
def test_mix_equals_one_queue(spark, seed, parts):
    rng = random.Random(seed)
    names = ["b", "a", None, "é", "z", ""]
    rows = [(n, text, rng.choices(names, [60, 5, 10, 10, 2, 3])[0]) for n, text in enumerate(texts(seed))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    turns = {row.doc_id: row.turn for row in documents.select("doc_id", F.xxhash64("doc_id", F.lit("turn")).alias("turn")).collect()}
    size = {n: len(SPACED.findall(text or "")) for n, text, _ in rows}
    members = defaultdict(list)
    for n, _, source in sorted(rows, key=lambda row: turns[row[0]]):
        members[source].append(n)
    sizes = {source: sum(size[n] for n in found) for source, found in members.items()}
    weights = dict(zip(sorted(sizes, key=lambda name: (name is None, name or "")), [3, 1, 2] * 2))
    total = 1.5 * sum(sizes.values())
    targets = shared_out(sizes, weights, total, 2)

    queue = []
    for source, found in members.items():
        served = 0
        for n in found:
            for repeat in range(2 if size[n] else 0):
                queue.append(((served + size[n] / 2 + repeat * sizes[source]) / targets[source], turns[n], n))
            served += size[n]
    taken, used = dict.fromkeys(size, 0), 0
    for _, _, n in sorted(queue):
        used += size[n]
        if used > total:
            break
        taken[n] += size[n]

    for row in mixing.mix(documents, parts=parts).collect():
        assert row.target == pytest.approx(targets[rows[row.doc_id][2]])
        assert (row["size"], row.taken) == (size[row.doc_id], taken[row.doc_id])


def test_shards_describe_their_rows(spark):
    rows = list(enumerate(texts(5) + ["copy " * 20] * 30))
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=6).toPandas().set_index("doc_id")
    for n, text in rows:
        data = (text or "").encode()
        assert (found["size"][n], found.text_crc32[n]) == (len(data) + 16, zlib.crc32(data))
    assert len(found) == len(rows) and set(found.shard) <= set(range(6))


def spark_hash(*values):
    """Spark's xxhash64 of texts, longs and (as numpy.int32) ints; None leaves the hash as it is."""
    seed = 42
    for value in values:
        if value is not None:
            data = value.encode() if isinstance(value, str) else int(value).to_bytes(4 if isinstance(value, np.int32) else 8, "little", signed=True)
            seed = xxhash.xxh64_intdigest(data, seed)
    return seed - (1 << 64) if seed >> 63 else seed


def runs(text):
    words = SPACED.findall(text or "")
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}


def brute_fingerprint(text):
    bins = [None] * minhash.BINS
    hashes = sorted(spark_hash(*map(spark_hash, run)) for run in runs(text))
    for hashed in reversed(hashes):
        bins[(hashed % (1 << 64)) >> (64 - minhash.BIN_BITS)] = hashed
    for step in range(1, minhash.WALK_ROUNDS + 1):
        bins = [bins[spark_hash(np.int32(n), np.int32(step)) % minhash.BINS] if x is None else x for n, x in enumerate(bins)]
    return "".join(f"{spark_hash(hashes[0] if x is None else x, np.int32(n)) & 15:x}" for n, x in enumerate(bins))


def test_fingerprints_and_their_likeness(spark):
    rng, pairs = random.Random(9), []
    for text in texts(7, 150):
        words = (text or "").split()
        cut = rng.randint(0, len(words))
        pairs.append((text, " ".join(words[:cut] + rng.choices(WORDS, k=len(words) - cut))))
    frame = spark.createDataFrame(pairs, "one string, other string")
    one, other = minhash.fingerprint(F.col("one")), minhash.fingerprint(F.col("other"))
    errors = []
    for row in frame.select("one", "other", one.alias("a"), other.alias("b")).withColumn("near", minhash.likeness(F.col("a"), F.col("b"))).collect():
        assert (row.a, row.b) == (brute_fingerprint(row.one), brute_fingerprint(row.other))
        a, b = runs(row.one), runs(row.other)
        if min(len(a), len(b)) > 200:  # fewer runs leave bins empty, which blurs the estimate
            errors.append(row.near - len(a & b) / len(a | b))
    assert len(errors) > 20 and np.sqrt(np.mean(np.square(errors))) < 0.06 and abs(np.mean(errors)) < 0.03
