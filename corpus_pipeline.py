"""From raw documents to training tokens in four stages.

Documents of low quality go, one of each group of near-duplicates stays, sources are mixed
to their weights, and what the mix holds is encoded.  Each stage works on all that the one
before has kept, written as Parquet in the shared folder of the cluster, so that the loss
of an executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm.byte_bpe import encode_documents
from tablewatch.llm.mixing import mix
from tablewatch.llm.quality import keep_good
from tablewatch.llm.queries import read, tokenizer_file
from tablewatch.llm.simhash import drop_near_duplicates
from tablewatch.sources.catalog import shared_scratch_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read(spark, sf_dir, "labels"))


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles differ in three bits or fewer."""
    return drop_near_duplicates(docs, words=3, distance=3)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix; one that is taken twice has two rows."""
    # the copies are counted beside the documents, as these may have a column of any name
    counted = mix(docs.select(F.struct("*").alias("document"), "doc_id", "text", "source"), ["document"])
    return counted.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to: doc_id, ids, n_tokens, decoded."""
    return encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", different_documents),
    ("mix", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = read(spark, sf_dir, "documents"), shared_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
