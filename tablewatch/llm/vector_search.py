"""Exact top-k search by inner product with a pivot table.

Distances from every vector to a few dozen pivots are computed once.  For a query and a
candidate, each pivot bounds their distance from below (the difference of their distances
to the pivot), and so their inner product from above.  Candidates are evaluated in the
order of that bound, until no bound reaches the k-th best score found.

Vectors are packed in blocks.  Every block of queries meets every block of candidates
once, in a task of its own, and only k matches for each query leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 24
PIVOT_SAMPLE = 2048
BLOCK_ROWS = 4096
STEP = 256
MATCH = "query_id bigint, vec_id bigint, score bigint"


def scaled_vector(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) for each component; null if the vector or a component is null, NaN or infinite."""
    whole = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of equal width; a shorter vector ends in zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    lengths = np.diff(vectors.offsets.to_numpy())
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of the sample that lie far apart: each the farthest from those before."""
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, np.square(sample - sample[chosen[-1]], dtype=float).sum(1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def _pack(vectors: DataFrame, pivots: np.ndarray, width: int) -> DataFrame:
    """Blocks of up to BLOCK_ROWS vectors: their ids, components and distances to the pivots."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                rows = _matrix(part["vector"], width)
                away = np.stack([np.sqrt(np.square(rows - pivot, dtype=float).sum(1)) for pivot in pivots])
                blobs = [part["vec_id"].to_numpy().tobytes(), rows.tobytes(), away.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([blob], pa.binary()) for blob in blobs], ["ids", "rows", "away"])

    return vectors.mapInArrow(pack, "ids binary, rows binary, away binary")


def _unpack(row: dict, side: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{side}_ids"], np.int64)
    return ids, np.frombuffer(row[f"{side}_rows"], np.int64).reshape(len(ids), width), np.frombuffer(row[f"{side}_away"]).reshape(-1, len(ids))


def best_in_block(query: np.ndarray, query_away: np.ndarray, ids: np.ndarray, rows: np.ndarray, norms: np.ndarray, away: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows for one query, ties to the smaller id."""
    apart = np.abs(away - query_away[:, None]).max(0)
    total = norms + float(np.square(query, dtype=float).sum())
    bound = (total - np.square(apart)) / 2 + 1e-9 * total + 1e-6  # covers rounding of the distances
    order = np.argsort(-bound)
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(order), STEP):
        if len(best) == k and bound[order[at]] < best[-1]:
            break
        some = order[at : at + STEP]
        scores = rows[some] @ query
        best_ids, best = np.append(best_ids, ids[some]), np.append(best, scores.astype(np.int64))
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
    return best_ids, best


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = PIVOTS) -> DataFrame:
    """For every query row the k rows with the highest inner product: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; components count as floor(scale * x).  A query
    never matches its own vec_id; ties go to the smaller vec_id; with fewer than k other
    rows all are given.  Rows with a null vec_id, a null vector or a null or non-finite
    component take no part; shorter vectors count as ending in zeros.  Scores must fit 64
    bits.  Other columns are ignored, and an empty table gives an empty result.
    """
    usable = vectors.select("vec_id", scaled_vector(F.col("embedding"), scale).alias("vector"), is_query.alias("asks")).where(
        "vec_id is not null and vector is not null"
    )
    width, peak = usable.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    width = width or 1
    # components this small have exact products and sums as floating point numbers, which are faster
    kind = np.float64 if (peak or 0) ** 2 * width < 2**53 else np.int64
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    points = choose_pivots(_matrix(sample, width), pivots) if len(sample) else np.zeros((1, width), np.int64)

    blocks = _pack(usable.select("vec_id", "vector"), points, width).select(
        *(F.col(name).alias(f"row_{name}") for name in ("ids", "rows", "away")), F.monotonically_increasing_id().alias("place")
    ).checkpoint()
    asked = _pack(usable.where("asks").select("vec_id", "vector"), points, width).select(
        *(F.col(name).alias(f"query_{name}") for name in ("ids", "rows", "away"))
    )
    places = [row.place for row in blocks.select("place").collect()]
    tasks = 4 * max(1, len(places))
    # every block of queries goes to the place of every block of rows
    meetings = asked.withColumn("place", F.explode(F.array(*map(F.lit, places)) if places else F.array().cast("array<bigint>")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, rows, away = _unpack(pair, "row", width)
                rows, norms = rows.astype(kind), np.square(rows, dtype=float).sum(1)
                for query_id, query, query_away in zip(*(x if n < 2 else x.T for n, x in enumerate(_unpack(pair, "query", width)))):
                    others = ids != query_id
                    if others.all():
                        found, scores = best_in_block(query.astype(kind), query_away, ids, rows, norms, away, k)
                    else:
                        found, scores = best_in_block(query.astype(kind), query_away, ids[others], rows[others], norms[others], away[:, others], k)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    matches = meetings.repartition(tasks, "place").join(blocks.repartition(tasks, "place"), "place").mapInArrow(search, MATCH)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
