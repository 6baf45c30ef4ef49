"""Token ids of a corpus as shard files with keyed access.

``write_shards`` sorts documents by doc_id over many tasks.  Each task writes one shard:

- ``<name>.ids``: the ids of its documents in order, little-endian, nothing else; 16 bits each if
  the vocabulary allows, else 32;
- ``<name>.idx``: for each document its fingerprint, first id and number of ids, where a
  minimal perfect hash of the doc_id gives the place of the entry.

A table ``manifest`` beside them lists the shards.  Spark commits it last, so files of
failed or repeated task attempts are never read.  The folder may be in any store that
Spark and pyarrow both reach under the same address.
"""

from __future__ import annotations

import io
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tablewatch.llm.byte_bpe import WordMemory, encode_words
from tablewatch.llm.memory import Memory
from tablewatch.llm.perfect_hash import PerfectHash, fingerprint, key_of

MANIFEST = "shard string, first_key bigint, last_key bigint, documents bigint, ids bigint"
READ_IDS = 1 << 20
#: Bytes that a worker may take to remember words.
REMEMBERED = 320 << 20
#: A word of Latin letters, which the split pattern never cuts.
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def id_type(tokenizer: Tokenizer) -> str:
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def _words(path: str) -> tuple[WordMemory, WordMemory]:
    tokenizer = Tokenizer.from_file(path)
    kind = np.dtype(id_type(tokenizer)).char
    merges, level = tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    spelled = {code: level.pre_tokenize_str(chr(code))[0][0] for code in (ord(" "), *range(ord("À"), ord("ɏ") + 1))}

    def encode(text: str) -> bytes:
        if LATIN_WORD.fullmatch(text) and tokenizer.normalizer is None:
            # straight to the merges, which takes half the time
            return array(kind, [token.id for token in merges.tokenize(text.translate(spelled))]).tobytes()
        return array(kind, tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    memory = Memory(REMEMBERED)
    return WordMemory(encode, "", memory), WordMemory(encode, " ", memory)


def encode_text(text: str, tokenizer_file: str) -> bytes:
    """Packed ids of a text by a byte-level BPE tokenizer, which cuts before a space between two words."""
    return encode_words(text, *_words(tokenizer_file))


def _index(keys: list[int | None], lengths: list[int], kind: str) -> bytes:
    """Entries in slot order; later rows of a repeated key and rows without a key follow after the slots."""
    starts = np.cumsum([0, *lengths])[:-1]
    known = np.asarray([key is not None for key in keys], bool)
    prints = fingerprint(np.asarray([key or 0 for key in keys], np.int64))
    first = np.zeros(len(keys), bool)
    first[np.flatnonzero(known)[np.unique(prints[known], return_index=True)[1]]] = True
    table = PerfectHash.build(prints[first])
    order = np.empty(len(keys), np.int64)
    order[table.slots(prints[first])] = np.flatnonzero(first)
    order[first.sum() :] = np.flatnonzero(~first)
    file = io.BytesIO()
    np.savez(
        file, sizes=table.sizes, bits=np.packbits(table.bits), slots=first.sum(), kind=kind, known=known[order],
        fingerprints=prints[order], starts=starts[order], lengths=np.asarray(lengths, np.int64)[order],
    )
    return file.getvalue()


def write_shards(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode whole texts, add ``end_id`` to each and write them in ascending doc_id order.

    ``folder`` must be new.  A null or empty text is written as the end id alone.  Rows
    without a doc_id come first.  Rows that repeat a doc_id are all written, in any order
    among themselves; keyed access gives one of them.  Other columns are ignored, and an
    empty table gives a manifest without shards.
    """
    kind = id_type(Tokenizer.from_file(tokenizer_file))
    end = np.asarray([end_id], kind).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"shard-{uuid.uuid4().hex}"
        store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
        keys: list[int | None] = []
        lengths: list[int] = []
        out = None
        for batch in batches:
            if out is None and len(batch):
                store.create_dir(path.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(f"{path}.ids")
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode_text(text.as_py() or "", tokenizer_file) + end
                keys.append(key.as_py())
                lengths.append(len(ids) // len(end))
                out.write(ids)
        if out is not None:
            out.close()
            with store.open_output_stream(f"{path}.idx") as index:
                index.write(_index(keys, lengths, kind))
            row = {"shard": name, "first_key": keys[0], "last_key": keys[-1], "documents": len(keys), "ids": sum(lengths)}
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("shard", pa.string()), *((n, pa.int64()) for n in list(row)[1:])]))

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def _open(folder: str, shard: str):
    store, path = fs.FileSystem.from_uri(f"{folder}/{shard}")
    with store.open_input_file(f"{path}.idx") as file:
        index = dict(np.load(io.BytesIO(file.read())))
    bits = np.unpackbits(index["bits"], count=int(index["sizes"].sum())).astype(bool)
    index["kind"] = np.dtype(str(index["kind"]))
    return store.open_input_file(f"{path}.ids"), index, PerfectHash(index["sizes"], bits)


def _entries(index: dict, table: PerfectHash, wanted: np.ndarray) -> np.ndarray:
    """The index entry of each key, given by its fingerprint; -1 for a key that the shard does not hold."""
    slots = table.slots(wanted)
    return np.where((slots >= 0) & (index["fingerprints"][slots] == wanted), slots, -1)


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, found by its key; None if no shard holds it."""
    holds = F.lit(doc_id).between(F.coalesce("first_key", F.lit(-(1 << 63))), F.col("last_key"))
    for shard in spark.read.parquet(f"{folder}/manifest").where(holds).collect():
        ids, index, table = _open(folder, shard.shard)
        with ids:
            slot = int(_entries(index, table, fingerprint(np.asarray([doc_id])))[0])
            if slot >= 0:
                size = index["kind"].itemsize
                ids.seek(size * int(index["starts"][slot]))
                return np.frombuffer(ids.read(size * int(index["lengths"][slot])), index["kind"])
    return None


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: doc_id, start (ids of all documents before it), n_tokens, ids (32 bits each).

    Every key is looked up by the shard's hash, and one that is not found is an error.  Only
    later rows of a repeated key and rows without a key are taken as they lie in the index.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                file, index, table = _open(folder, shard["shard"])
                slots = int(index["slots"])
                entries = np.append(_entries(index, table, index["fingerprints"][:slots]), np.arange(slots, len(index["starts"])))
                if (entries < 0).any():
                    raise ValueError(f"{shard['shard']}: the index does not find {(entries < 0).sum()} of its keys")
                order = entries[np.argsort(index["starts"][entries])]
                keys, lengths = key_of(index["fingerprints"])[order], index["lengths"][order]
                starts, known = index["starts"][order], index["known"][order]
                wide = lambda n: np.frombuffer(file.read(index["kind"].itemsize * int(n)), index["kind"]).astype("<u4").tobytes()
                with file:
                    groups = np.flatnonzero(np.diff(starts // READ_IDS, prepend=-1))
                    for a, b in zip(groups, [*groups[1:], len(keys)]):
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(keys[a:b], mask=~known[a:b]), pa.array(starts[a:b] + shard["before"]),
                                pa.array(lengths[a:b]), pa.array([wide(n) for n in lengths[a:b]], pa.binary()),
                            ],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )

    manifest = spark.read.parquet(f"{folder}/manifest")
    in_order = Window.orderBy(F.col("first_key").asc_nulls_first(), "last_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("before", F.coalesce(F.sum("ids").over(in_order), F.lit(0)))
    spread = placed.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def shard_listing(documents: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Write the shards, read them back and give each document's place and a checksum of its ids."""
    write_shards(documents, folder, tokenizer_file)
    return read_shards(documents.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
