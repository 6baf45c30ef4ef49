"""Token counts of whole texts, as a SentencePiece model gives them.

Texts are encoded in batches of bounded size, so one very long text cannot make a
batch that outgrows a worker.  A long text is cut at safe boundaries first: a single
space between two characters that are not blanks.  No piece of a model trained with
split-by-white-space reaches over such a space, and the model puts a blank before
every text it is given, which stands for the space the cut took away.  The counts of
the parts therefore add up to the count of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BATCH_CHARS = 1 << 19
PART_CHARS = 1 << 15
#: The model reads U+2581 as a blank too.
SAFE_SPACE = re.compile("(?<=[^ ▁]) (?=[^ ▁])")


@lru_cache(maxsize=4)
def _model(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a text into parts of at least ``part_chars`` characters at safe spaces, which the cuts remove."""
    start = 0
    while len(text) - start > part_chars:
        space = SAFE_SPACE.search(text, start + part_chars)
        if space is None:
            break
        yield text[start : space.start()]
        start = space.end()
    yield text[start:]


def _parts(texts: pa.Array, part_chars: int) -> Iterator[tuple[int, str]]:
    for row, text in enumerate(texts):
        for part in safe_parts(text.as_py() or "", part_chars):
            yield row, part


def count_batch(model: SentencePieceProcessor, texts: pa.Array, batch_chars: int, part_chars: int) -> list[int]:
    """Token counts of one Arrow batch, encoded in groups of about ``batch_chars`` characters."""
    counts = [0] * len(texts)
    parts = _parts(texts, part_chars)
    while first := next(parts, None):
        group, chars = [first], len(first[1])
        while chars < batch_chars and (more := list(islice(parts, 1))):
            group += more
            chars += len(more[0][1])
        for (row, _), ids in zip(group, model.encode([part for _, part in group], num_threads=1), strict=True):
            counts[row] += len(ids)
    return counts


def token_count(text: Column, model_path: str, batch_chars: int = BATCH_CHARS, part_chars: int = PART_CHARS) -> Column:
    """Number of tokens of a text column, without begin or end tokens; a null text has 0."""

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(model_path)
        for texts in batches:
            yield pa.array(count_batch(model, texts, batch_chars, part_chars), pa.int64())

    return counted(text)


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    A null or empty text has 0 bytes and 0 tokens.  Repeated rows are counted each,
    other columns are ignored, and an empty table gives an empty result.
    """
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col("text"), model_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
