"""Byte-level BPE encoding and decoding with a rank file.

A text is cut by the split pattern, and each match becomes the token ids that merging
by rank would give.  Instead of merging, the encoder looks for the one path of
vocabulary entries in which every two neighbours stay apart when merged on their own:
that path is the merge result.  It takes the longest entry at each place, turns to
shorter ones when neighbours don't agree, and steps back from a place that no entry
continues.  A place given up once is never tried again, so the work is linear in the
length.  Bytes are mapped to Latin-1 characters, because the automaton that finds all
entries in a text works on strings.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.memory import Memory

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split pattern always cuts before a space between two characters that are not white space.
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
#: Between such characters a single line feed is a match of its own.
LINE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")
#: Bytes that a worker may take to remember words and pairs of tokens, over all tables together.
REMEMBERED = 192 << 20
END_MARKS = "!$%&*#,.:;?"


class ByteBpe:
    """Encoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], memory: Memory):
        self.memory = memory
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.entries = {rank: token for token, rank in self.ids.items()}
        self.finder = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            self.finder.add_word(token, (len(token), rank))
        self.finder.make_automaton()
        self._apart: dict[tuple[int | None, int], bool] = memory.share({})
        self._shorter: dict[int, int | None] = {}

    def merge(self, piece: str) -> list[str]:
        """Merge single bytes by rank, lowest first and leftmost first; for short pieces."""
        parts = list(piece)
        while len(parts) > 1:
            rank, at = min((self.ids.get(a + b, len(self.ids) + 256), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if parts[at] + parts[at + 1] not in self.ids:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def apart(self, left: int | None, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are when their bytes are merged; remembered."""
        if (known := self._apart.get((left, right))) is None:
            wanted = [self.entries[right]] if left is None else [self.entries[left], self.entries[right]]
            self.memory.add(200)
            known = self._apart[left, right] = self.merge("".join(wanted)) == wanted
        return known

    def shorter(self, token: int) -> int | None:
        """The longest entry that is a proper beginning of this one."""
        if token not in self._shorter:
            text = self.entries[token]
            self._shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)
        return self._shorter[token]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one match of the split pattern, given as Latin-1 characters."""
        if (whole := self.ids.get(piece)) is not None:
            return [whole]
        longest: list[int | None] = [None] * (len(piece) + 1)
        for end, (length, token) in self.finder.iter(piece):
            longest[end - length + 1] = token  # ends rise, so the longest comes last
        path: list[int] = []
        given_up = bytearray(len(piece) + 1)
        at, token = 0, longest[0]
        while at < len(piece):
            last = path[-1] if path else None
            while token is not None and (given_up[at + len(self.entries[token])] or not self.apart(last, token)):
                token = self.shorter(token)
            if token is not None:
                path.append(token)
                at += len(self.entries[token])
                token = longest[at]
            elif path:
                given_up[at] = 1
                left = path.pop()
                at -= len(self.entries[left])
                token = self.shorter(left)
            else:
                raise ValueError("the vocabulary lacks single bytes of the text")
        return path


class WordMemory(dict):
    """Packed ids of words met before; ``lead`` is what stands before a word in its text.

    The split pattern cuts between a letter or digit and the marks at the end of a word,
    so a word and its marks are looked up apart.
    """

    def __init__(self, encode: Callable[[str], bytes], lead: str, memory: Memory):
        self.encode, self.lead, self.memory = encode, lead, memory
        memory.share(self)
        self.marks = lru_cache(maxsize=1 << 12)(encode)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(END_MARKS)
        if len(stem) < len(word) and stem[-1:].isalnum():
            return self[stem] + self.marks(word[len(stem) :])
        packed = self.encode(self.lead + word)
        if len(word) < 64:
            self.memory.add(220 + len(word) + len(packed))
            self[word] = packed
        return packed


def encode_words(text: str, first_words: WordMemory, later_words: WordMemory) -> bytes:
    """The packed ids of a text, word by word."""
    lines = map(WORD_BREAK.split, LINE_BREAK.split(text))
    return first_words["\n"].join([first_words[first] + b"".join(map(later_words.__getitem__, later)) for first, *later in lines])


class TextCoder:
    """Encodes whole texts with a rank file and a split pattern, and decodes ids."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        memory = Memory(remembered)
        self.coder = ByteBpe(ranks, memory)
        self.pattern = regex.compile(pattern)
        self.words = WordMemory(self.encode_part, "", memory), WordMemory(self.encode_part, " ", memory)
        self.tokens = {rank: token for token, rank in ranks.items()}

    def encode_part(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        ids = [i for piece in self.pattern.findall(text) for i in self.coder.encode_piece(piece.encode().decode("latin-1"))]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """As ``encode_part``, remembering words."""
        return encode_words(text, *self.words)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _coder(path: str, pattern: str, remembered: int) -> TextCoder:
    return TextCoder(path, pattern, remembered)


def _encoded(coder: TextCoder, texts: pa.Array) -> pa.ListArray:
    packed = [coder.encode(text.as_py() or "") for text in texts]
    ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), "<i4"))


def _decoded(coder: TextCoder, lists: pa.ListArray) -> pa.Array:
    return pa.array([coder.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in lists], pa.binary())


def decode(ids: Column, rank_file: str, pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED) -> Column:
    """The bytes that a column of token ids stands for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(rank_file, pattern, remembered)
        for lists in batches:
            yield _decoded(coder, lists)

    return decoded(ids)


def encode(text: Column, rank_file: str, pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED) -> Column:
    """Struct of a text column's token ids and the bytes they decode to; a null text has none.

    Both come from one function, so that a task needs one Python worker, not two.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(rank_file, pattern, remembered)
        for texts in batches:
            ids = _encoded(coder, texts)
            yield pa.StructArray.from_arrays([ids, _decoded(coder, ids)], ["ids", "decoded"])

    return encoded(text)


def encode_documents(documents: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED) -> DataFrame:
    """One row per document: doc_id, ids, n_tokens, decoded (the bytes that the ids give back).

    A null or empty text has no ids and decodes to no bytes.  Repeated rows are encoded
    each, other columns are ignored, and an empty table gives an empty result.  Each Python
    worker remembers words in at most ``remembered`` bytes.
    """
    coded = documents.select("doc_id", encode(F.col("text"), rank_file, pattern, remembered).alias("coded"))
    return coded.select("doc_id", "coded.ids", F.size("coded.ids").cast("bigint").alias("n_tokens"), "coded.decoded")


def token_digests(documents: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per document: doc_id, n_tokens, and digests of the ids and of the decoded bytes."""
    return encode_documents(documents, rank_file, pattern).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
