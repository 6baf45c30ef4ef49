"""Ready-made jobs over a folder that holds one Parquet table per name.

Every job reads whole tables.  Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names, unless another folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm import backoff_lm, byte_bpe, lexical_search, main_text, minhash, mixing, quality, sharding, simhash, token_align, token_count, token_shards, vector_search
from tablewatch.sources.catalog import shared_scratch_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page: page_id, url, text, n_chars."""
    return main_text.extract_pages(read(spark, sf_dir, "pages"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth vector: query_id, rank, vec_id, score."""
    return vector_search.top_matches(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document: doc_id, n_bytes, n_tokens, over_limit."""
    return token_count.count_tokens(read(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return byte_bpe.token_digests(read(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards and list what they hold: doc_id, start, n_tokens, ids_crc32."""
    folder = shared_scratch_dir(spark, "token-shards")
    return token_shards.shard_listing(read(spark, sf_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document a mix by source weights takes: doc_id, size, source_size, target, taken."""
    return mixing.mix(read(spark, sf_dir, "documents")).drop("copies")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty shards of even size that keep equal texts together: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    return sharding.shard_documents(read(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    return quality.score_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash and group of near-duplicates of every document: doc_id, fingerprint, component_id."""
    return simhash.near_duplicates(read(spark, sf_dir, "documents"))


def edited_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited copy, and how alike they are."""
    return minhash.edited_likeness(read(spark, sf_dir, "documents"))


def text_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is to a model that learns from nine tenths of them: doc_id, held_out, score and counts."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    return backoff_lm.score_texts(read(spark, sf_dir, "documents"), held_out)


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are in all documents."""
    return token_align.align_documents(read(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that share most with every benchmark item: item_id, rank, doc_id, score."""
    return lexical_search.rank_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
