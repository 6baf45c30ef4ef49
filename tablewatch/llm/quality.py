"""Quality classifier: a generalised additive model with pairwise interactions.

Whole texts become a dozen shares and averages.  Each feature is cut into bins, and very
small trees are boosted on one feature after the other, round and round, so that the model
ends as one lookup table for each feature.  Pairs of features whose bins explain most of
what is left get a table of their own.  A score is the sum of the looked-up values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "word_length", "upper", "digit", "mark", "repeated_mark", "bar", "wide", "line_words",
    "repeated_line", "repeated_word", "marked_word", "full_stop", "common_byte",
)
SAMPLE_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1
SMOOTH = 5.0

_MARKS = np.zeros(256, bool)
_MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def text_features(text: bytes) -> list[float]:
    """The features of a whole text in UTF-8, in the order of FEATURES."""
    codes = np.frombuffer(text, np.uint8)
    counts = np.bincount(codes, minlength=256)
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    letters = max(1, len(text) - int(counts[[9, 10, 13, 32]].sum()))
    same = codes[1:] == codes[:-1]
    n = max(1, len(words))
    return [
        np.log1p(len(words)), letters / n, counts[65:91].sum() / letters, counts[48:58].sum() / letters, counts[_MARKS].sum() / letters,
        (same & _MARKS[codes[1:]]).sum() / letters, counts[124] / n, counts[128:].sum() / letters, n / max(1, len(lines)),
        1 - len(set(lines)) / max(1, len(lines)), 1 - len(set(words)) / n, sum(map(_MARKS.__getitem__, (word[-1] for word in words))) / n,
        counts[46] / n, counts.max() / max(1, len(text)),
    ]


def features(text: Column) -> Column:
    """Features of a text column as an array; a null text counts as empty."""

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[float(x) for x in text_features(text or b"")] for text in texts])

    return measured(text.cast("binary"))


@dataclass
class AdditiveModel:
    """``cuts`` and ``tables`` by feature; ``pairs`` with coarser cuts and a two-way table each."""

    base: float
    cuts: list[np.ndarray]
    tables: np.ndarray
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        for table, cuts, column in zip(self.tables, self.cuts, rows.T):
            total += table[np.searchsorted(cuts, column)]
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total += table[np.searchsorted(self.coarse[a], rows[:, a]), np.searchsorted(self.coarse[b], rows[:, b])]
        return 1 / (1 + np.exp(-total))


def _tree(bins: np.ndarray, slope: np.ndarray, bend: np.ndarray, size: int) -> np.ndarray:
    """A tree with up to three leaves on one binned feature, as a value for each bin."""
    up, weight = np.bincount(bins, slope, size), np.bincount(bins, bend, size)

    def cut(a: int, b: int) -> tuple[float, int]:
        left, left_weight = np.cumsum(up[a:b])[:-1], np.cumsum(weight[a:b])[:-1]
        all_, all_weight = up[a:b].sum(), weight[a:b].sum()
        gain = left**2 / (left_weight + SMOOTH) + (all_ - left) ** 2 / (all_weight - left_weight + SMOOTH) - all_**2 / (all_weight + SMOOTH)
        return (float(gain.max()), a + 1 + int(gain.argmax())) if b - a > 1 else (0.0, a)

    first = cut(0, size)[1]
    edges = sorted({0, first, max(cut(0, first), cut(first, size))[1], size})
    values = np.zeros(size)
    for a, b in zip(edges, edges[1:]):
        values[a:b] = up[a:b].sum() / (weight[a:b].sum() + SMOOTH)
    return values


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables of single features in turn, then those of the pairs that explain most of the rest."""

    def binned(size: int) -> tuple[list[np.ndarray], np.ndarray]:
        cuts = [np.unique(np.quantile(column, np.arange(1, size) / size)) for column in rows.T]
        return cuts, np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])

    share = np.clip(labels.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(rows), base)
    (cuts, bins), (coarse, coarse_bins) = binned(BINS), binned(PAIR_BINS)
    tables = np.zeros((len(cuts), BINS))
    for _ in range(ROUNDS):
        for n, column in enumerate(bins):
            chance = 1 / (1 + np.exp(-total))
            step = RATE * _tree(column, labels - chance, chance * (1 - chance), BINS)
            tables[n] += step
            total += step[column]

    def cell_sums(pair: tuple[int, int], values: np.ndarray) -> np.ndarray:
        return np.bincount(coarse_bins[pair[0]] * PAIR_BINS + coarse_bins[pair[1]], values, PAIR_BINS**2)

    chance = 1 / (1 + np.exp(-total))
    explains = lambda pair: (cell_sums(pair, labels - chance) ** 2 / (cell_sums(pair, chance * (1 - chance)) + SMOOTH)).sum()
    pairs = sorted(combinations(range(len(cuts)), 2), key=explains, reverse=True)[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 5):
        for n, pair in enumerate(pairs):
            chance = 1 / (1 + np.exp(-total))
            step = RATE * cell_sums(pair, labels - chance) / (cell_sums(pair, chance * (1 - chance)) + SMOOTH)
            pair_tables[n] += step.reshape(PAIR_BINS, PAIR_BINS)
            total += step[coarse_bins[pair[0]] * PAIR_BINS + coarse_bins[pair[1]]]
    return AdditiveModel(base, cuts, tables, coarse, pairs, pair_tables)


def held_out(doc_id: Column) -> Column:
    """One document in five, chosen by its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Learn ``labels.quality`` from up to ``sample_rows`` labelled documents that are not held out.

    The sample is fixed by the ids.  Without any usable label every text scores one half.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by sample_rows
    sample = known.select(features(F.col("text")).alias("x"), F.col("quality").cast("double").alias("y"), "doc_id").toPandas()
    if sample.empty:
        none = [np.zeros(0)] * len(FEATURES)
        return AdditiveModel(0.0, none, np.zeros((len(FEATURES), BINS)), none, [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    sample = sample.sort_values(["doc_id", "y"])
    return fit(np.stack(sample["x"]), sample["y"].to_numpy())


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Score of a text column from 0 to 1; higher is better."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.asarray([text_features(text or b"") for text in texts], float).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(rows))

    return scored(text.cast("binary"))


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 from ``threshold`` on).

    Only the text counts.  Null and empty texts get the score of an empty text.  Repeated
    rows are scored each, other columns are ignored, and an empty table gives an empty result.
    """
    model = fit_quality(documents, labels)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    return documents.where(quality_score(F.col("text"), fit_quality(documents, labels)) >= threshold)
