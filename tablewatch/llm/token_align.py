"""Align the tokens of two tokenizers that have read the same texts.

``first`` is a byte-level BPE of the tokenizers library and reads a space and the text;
``second`` is a SentencePiece model with byte fallback, which puts that space in front by
itself.  The bytes that the tokens stand for tell where each ends, also inside a character
that several tokens share.  Where tokens of both end together, a group ends.

Both tokenizers always cut before a single space between two words.  Texts are therefore
aligned word by word, and a worker remembers words in a memory of bounded size.  It learns
the new words of many texts together, so that both tokenizers and the search for common
ends run over thousands of words at a time.  The links of a text are saved as packed
numbers, since Spark reads those of thousands of texts at once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewatch.llm.backoff_lm import pack, unpack
from tablewatch.llm.memory import Memory
from tablewatch.sources.catalog import shared_scratch_dir

WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
#: Bytes of words that a worker remembers, and texts whose results it holds at once.
REMEMBERED, BATCH = 160 << 20, 256
#: Characters of texts whose words are learned together, words that tokenizers read as one text, and such texts at once.
READ, JOINED, LEARNED = 1 << 20, 64, 256
#: Printable bytes stand for themselves in byte-level tokens; the others are numbered from 256 on.
PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
PAIR = 1 << 32
Groups = tuple[str, int, int, bytes]
ALIGNED = "struct<groups:string,n_first:bigint,n_second:bigint,links:array<bigint>>"


def _first_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token; none for added tokens that aren't spelled in byte signs."""
    spelled = {chr(byte): byte for byte in PRINTABLE}
    spelled |= {chr(256 + n): byte for n, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
    entries = tokenizer.get_vocab(with_added_tokens=False)
    found = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for entry, token in entries.items():
        if set(entry) <= set(spelled):
            found[token] = bytes(map(spelled.__getitem__, entry))
    return found


def _second_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [bytes([int(piece[3:-1], 16)]) if model.is_byte(n) else piece.replace("▁", " ").encode() for n, piece in enumerate(pieces)]


def _runs(texts: Iterable[str], size: int) -> Iterator[list[str]]:
    """Texts that follow each other, up to so many characters or one longer text."""
    run, held = [], 0
    for text in texts:
        if run and held + len(text) > size:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text)
    if run:
        yield run


class Aligner:
    """Both tokenizers, and the groups of the words that they met."""

    def __init__(self, first_file: str, second_file: str, remembered: int):
        self.first = Tokenizer.from_file(first_file)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = SentencePieceProcessor(model_file=second_file)
        self.first_bytes, self.second_bytes = _first_bytes(self.first), _second_bytes(self.second)
        self.first_sizes, self.second_sizes = (np.array(list(map(len, tokens))) for tokens in (self.first_bytes, self.second_bytes))
        # ids as they stand in groups: inside a run of tokens, at the end of the first's, at the end of the second's
        self.ids = max(len(self.first_bytes), len(self.second_bytes))
        self.written = [f"{n}{mark}" for mark in ",|;" for n in range(self.ids)]
        self.written_sizes = np.array(list(map(len, self.written)))
        self.memory = Memory(remembered)
        self.words: dict[str, Groups | None] = self.memory.share({})
        self.added = 0

    def _groups(self, words: list[str], ids: np.ndarray, other_ids: np.ndarray) -> Iterator[Groups]:
        """Cut the tokens of words that follow each other where both end together.

        For each word: groups as text, tokens of both, and packed links.
        """
        ends, other_ends = np.cumsum(self.first_sizes[ids]), np.cumsum(self.second_sizes[other_ids])
        last, other_last = np.isin(ends, other_ends), np.isin(other_ends, ends)
        # in each group the first's tokens stand before the second's
        group, other_group = np.cumsum(last) - last, np.cumsum(other_last) - other_last
        order = np.argsort(np.concatenate([2 * group, 2 * other_group + 1]), kind="stable")
        signs = np.concatenate([ids + self.ids * last, other_ids + 2 * self.ids * other_last])[order]
        text, text_ends = "".join(map(self.written.__getitem__, signs.tolist())), np.cumsum(self.written_sizes[signs])
        links = (ids[last] * PAIR + other_ids[other_last]).tobytes()

        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        linked, firsts, seconds = (np.searchsorted(found, word_ends, "right") for found in (ends[last], ends, other_ends))
        texts = (text[start : end - 1] for start, end in pairwise([0, *text_ends[firsts + seconds - 1].tolist()]))
        packed = (links[start:end] for start, end in pairwise([0, *(8 * linked).tolist()]))
        return zip(texts, np.diff(firsts, prepend=0).tolist(), np.diff(seconds, prepend=0).tolist(), packed)

    def _keep(self, word: str, groups: Groups | None) -> None:
        self.words[word] = groups
        self.added += 400 + len(word) + (len(groups[0]) + len(groups[3]) if groups else 0)

    def _learn(self, parts: list[list[str]]) -> None:
        """Align words, those of a part as one text, and remember them; None for a word that its tokens don't give back."""
        texts = list(map(" ".join, parts))
        firsts = self.first.encode_batch_fast([f" {text}" for text in texts], add_special_tokens=False)
        words, ids, other_ids, apart = [], [], [], []
        for part, text, first, second in zip(parts, texts, firsts, self.second.encode(texts, num_threads=1)):
            first = first.ids
            if b"".join(map(self.first_bytes.__getitem__, first)) == b"".join(map(self.second_bytes.__getitem__, second)) == b" " + text.encode():
                words += part
                ids += first
                other_ids += second
            elif len(part) > 1:
                apart += ([word] for word in part)
            else:
                self._keep(part[0], None)
        if words:
            for word, groups in zip(words, self._groups(words, np.array(ids), np.array(other_ids))):
                self._keep(word, groups)
        if apart:
            self._learn(apart)

    def learn(self, words: Iterable[str]) -> None:
        """Align words and remember them."""
        inner, outer = [], []
        for word in words:
            # white space at the edge of a text would run into the space between two words
            (inner if len(word.strip()) == len(word) else outer).append(word)
        parts = [*(inner[start : start + JOINED] for start in range(0, len(inner), JOINED)), *([word] for word in outer)]
        for start in range(0, len(parts), LEARNED):
            self._learn(parts[start : start + LEARNED])

    def _text_groups(self, words: list[str]) -> Groups:
        found = list(map(self.words.__getitem__, words))
        if not found or None in found:
            return "", 0, 0, b""
        groups, firsts, seconds, links = zip(*found)
        return ";".join(groups), sum(firsts), sum(seconds), b"".join(links)

    def align_all(self, texts: Iterable[str]) -> Iterator[Groups]:
        for run in _runs(texts, READ):
            # what earlier texts have added may empty the memory, never what these texts add themselves
            self.memory.add(self.added)
            self.added = 0
            words = [WORD_BREAK.split(text) if text else [] for text in run]
            self.learn(set().union(*words).difference(self.words))
            yield from map(self._text_groups, words)

    def align(self, text: str) -> Groups:
        (found,) = self.align_all([text])
        return found


@lru_cache(maxsize=1)
def _aligner(first_file: str, second_file: str, remembered: int) -> Aligner:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks run side by side already
    return Aligner(first_file, second_file, remembered)


def _lists(packed: tuple[bytes, ...]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(links) // 8 for links in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), np.int64))


def aligned(text: Column, first_file: str, second_file: str, remembered: int = REMEMBERED) -> Column:
    """Struct of a text's alignment.

    ``groups`` holds the ids of both tokenizers, as in ``5,6|7;8|9,10``; ``links`` the pairs of
    tokens that end together, each as first id * 2**32 + second id.  A text that is null or
    empty, or that the tokens of either don't give back byte by byte, has no tokens.
    """

    @F.arrow_udf(ALIGNED)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(first_file, second_file, remembered)
        for texts in batches:
            groups, firsts, seconds, links = zip(*aligner.align_all(text.as_py() or "" for text in texts))
            columns = [pa.array(groups, pa.string()), pa.array(firsts, pa.int64()), pa.array(seconds, pa.int64()), _lists(links)]
            yield pa.StructArray.from_arrays(columns, ["groups", "n_first", "n_second", "links"])

    return align(text)


def _digests(first_file: str, second_file: str, remembered: int):
    """As ``aligned``, for rows of doc_id and text, with a digest in place of the groups, and packed links."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(first_file, second_file, remembered)
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.slice(start, BATCH)
                found = ((groups and hashlib.sha256(groups.encode()).hexdigest(), *rest) for groups, *rest in aligner.align_all(text.as_py() or "" for text in part.column("text")))
                digests, firsts, seconds, links = zip(*found)
                numbers = [pa.array(values, pa.int64()) for values in (firsts, seconds, [len(pairs) // 8 for pairs in links])]
                packed = pa.array([pairs and pack(np.frombuffer(pairs, np.int64)) for pairs in links], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *numbers, pa.array(digests, pa.string()), packed], ["doc_id", "n_a", "n_b", "n_links", "groups_sha256", "links"])
        aligner.memory.clear()  # the worker goes on to other steps

    return align


def _unpacked(packed: pa.Array) -> np.ndarray:
    """The links of several texts, one after the other."""
    return np.concatenate([np.zeros(0, np.int64), *(unpack(links, "i8") for links in packed.to_pylist() if links)])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often some texts at a time hold each pair."""
    for batch in batches:
        for start in range(0, len(batch), BATCH):
            found = np.unique(_unpacked(batch.column("links").slice(start, BATCH)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()) for numbers in found], ["pair", "count"])


def pair_counts(links: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a column ``links`` (packed) in order, how often each occurs, and whether no pair of its second id occurs more often.

    Of two tokens that end together one is the end of the other, so there are at most as many
    pairs as both vocabularies have bytes, however large the corpus is.
    """
    counted = links.select("links").mapInArrow(_counted, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    pairs, counts = (counted.column(name).to_numpy().astype(np.int64) for name in ("pair", "count"))
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    second, place = np.unique(pairs % PAIR, return_inverse=True)
    most = np.zeros(len(second), np.int64)
    np.maximum.at(most, place, counts)
    return pairs, counts, counts == most[place]


def _supported(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Add how many links of a text are the best of their second id, and the counts of all its links added up."""

    def support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.slice(start, BATCH)
                places = np.searchsorted(pairs, _unpacked(part.column("links")))
                ends = np.cumsum(np.concatenate([[0], part.column("n_links").to_numpy()]))
                sums = [np.diff(np.concatenate([[0], np.cumsum(values[places], dtype=np.int64)])[ends]) for values in (best, counts)]
                kept = [part.column(name) for name in ("doc_id", "n_a", "n_b", "n_links", "groups_sha256")]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(total, pa.int64()) for total in sums)], ["doc_id", "n_a", "n_b", "n_links", "groups_sha256", "n_best", "count_sum"])

    return support


def align_documents(documents: DataFrame, first_file: str, second_file: str, remembered: int = REMEMBERED) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``groups_sha256`` is a digest of the text that ``aligned`` calls ``groups``; ``n_best`` and
    ``count_sum`` tell how usual the links of a document are in all documents.  Texts without
    tokens (see ``aligned``) have zeros and an empty digest.  Repeated rows are aligned and
    counted each, other columns are ignored, and an empty table gives an empty result.
    """
    spark, folder = documents.sparkSession, shared_scratch_dir(documents.sparkSession, "token-align")
    columns = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_links bigint, groups_sha256 string"
    saved_columns = f"{columns}, links binary"
    documents.select("doc_id", "text").mapInArrow(_digests(first_file, second_file, remembered), saved_columns).write.parquet(folder)
    saved = spark.read.schema(saved_columns).parquet(folder)
    supported = saved.mapInArrow(_supported(*pair_counts(saved)), f"{columns}, n_best bigint, count_sum bigint")
    # every two tokens that end together end a group, so a group has one link
    return supported.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
