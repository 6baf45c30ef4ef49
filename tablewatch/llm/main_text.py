"""Main text of web pages by a recurrent block labeller.

A page becomes a sequence of text blocks.  Each block is a vector of hashed element names
on its path, hashed words, and a few measures.  A bidirectional LSTM reads the sequence
from both ends and decides for every block whether it belongs to the article, so that a
block is judged by all that stands around it.  The network is small, written in numpy, and
trained on made-up pages whose article is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.page_blocks import PATH_SIZE, Block, bucket, page_blocks
from tablewatch.llm.training_pages import MARK, training_pages

WORD_SIZE, MEASURES = 48, 5
INPUT = PATH_SIZE + WORD_SIZE + MEASURES
HIDDEN = 24
TRAINING_PAGES = 2400
STEPS = 450
BATCH = 32
#: Blocks (padding included) that the network reads at once.
GROUP_BLOCKS = 8192


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row for each block: path names, words, and length, links, full stops, capitals and place."""
    rows = np.zeros((len(blocks), INPUT), np.float32)
    for n, (row, block) in enumerate(zip(rows, blocks)):
        row[:PATH_SIZE] = np.frombuffer(block.path, np.uint8)
        row[bucket(f"last {block.last}" if block.last else "", PATH_SIZE)] = 1
        words = block.text.split()
        counts = np.bincount([bucket(word.lower(), WORD_SIZE) for word in words], minlength=WORD_SIZE)
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = counts / len(words) ** 0.5 / 2
        size = len(block.text)
        row[-MEASURES:] = np.log1p(size) / 5, min(1, block.link_chars / size), block.text.count(".") / len(words), sum(map(str.isupper, words)) / len(words), n / len(blocks)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Weights of both directions and of the output."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.weights = {}
        for way in "fb":
            self.weights[f"in_{way}"] = random.normal(0, INPUT**-0.5, (INPUT, 4 * HIDDEN))
            self.weights[f"re_{way}"] = random.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN))
            self.weights[f"bias_{way}"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        self.weights["out"], self.weights["out_bias"] = random.normal(0, 0.2, 2 * HIDDEN), np.zeros(1)
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def _read(self, x: np.ndarray, there: np.ndarray, way: str, training: bool = False) -> tuple[np.ndarray, list]:
        """States for x (time, page, input), and what training needs; where no block is there, the state stays empty."""
        gates_in = x @ self.weights[f"in_{way}"] + self.weights[f"bias_{way}"]
        states, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        state = cell = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            gates = gates_in[t] + state @ self.weights[f"re_{way}"]
            take, keep, give = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, 1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            before, last = cell, state
            cell = (keep * before + take * new) * there[t]
            bent = np.tanh(cell)
            state = give * bent
            if training:
                kept.append((t, take, keep, give, new, before, last, bent))
            states[t] = state
        return states, kept

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page the chance of every block to belong to the article."""
        found: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((n for n, page in enumerate(pages) if len(page)), key=lambda n: len(pages[n]))
        while order:
            longest = len(pages[order[-1]])
            group = order[-max(1, GROUP_BLOCKS // longest) :]
            del order[-len(group) :]
            x, there = _padded([pages[n] for n in group])
            both = np.concatenate([self._read(x, there, way)[0] for way in "fb"], 2)
            chance = _sigmoid(both @ self.weights["out"] + self.weights["out_bias"])
            for at, n in enumerate(group):
                found[n] = chance[: len(pages[n]), at]
        return found

    def slopes(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over all blocks."""
        read = {way: self._read(x, there, way, training=True) for way in "fb"}
        both = np.concatenate([read[way][0] for way in "fb"], 2)
        error = (_sigmoid(both @ self.weights["out"] + self.weights["out_bias"]) - labels) * there[..., 0] / there.sum()
        slopes = {"out": np.einsum("tp,tph->h", error, both), "out_bias": np.asarray([error.sum()])}
        for n, way in enumerate("fb"):
            from_out = error[..., None] * self.weights["out"][n * HIDDEN : (n + 1) * HIDDEN]
            gates, lasts = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(from_out)
            to_state = to_cell = np.zeros(from_out.shape[1:], np.float32)
            for t, take, keep, give, new, before, last, bent in reversed(read[way][1]):
                to_state = to_state + from_out[t]
                to_cell = (to_cell + to_state * give * (1 - bent**2)) * there[t]
                gates[t] = np.concatenate([to_cell * new * take * (1 - take), to_cell * before * keep * (1 - keep), to_state * bent * give * (1 - give), to_cell * take * (1 - new**2)], 1)
                lasts[t] = last
                to_state, to_cell = gates[t] @ self.weights[f"re_{way}"].T, to_cell * keep
            slopes[f"in_{way}"] = np.tensordot(x, gates, ((0, 1), (0, 1)))
            slopes[f"re_{way}"] = np.tensordot(lasts, gates, ((0, 1), (0, 1)))
            slopes[f"bias_{way}"] = gates.sum((0, 1))
        return slopes


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    there = np.zeros((*x.shape[:2], 1), np.float32)
    for at, page in enumerate(pages):
        x[: len(page), at], there[: len(page), at] = page, 1
    return x, there


def labelled_blocks(pages: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Vectors and labels of the blocks of training pages."""
    found = []
    for page in pages:
        if blocks := page_blocks(page):
            labels = np.asarray([[MARK in block.text] for block in blocks], np.float32)
            found.append((block_vectors([replace(b, text=b.text.replace(MARK, "")) for b in blocks]), labels))
    return found


@lru_cache(maxsize=1)
def trained_labeller(pages: int = TRAINING_PAGES, steps: int = STEPS) -> BlockLabeller:
    """Train by Adam on made-up pages; always gives the same weights."""
    model, examples = BlockLabeller(), labelled_blocks(training_pages(pages))
    random = np.random.default_rng(0)
    mean = {name: np.zeros_like(value) for name, value in model.weights.items()}
    square = {name: np.zeros_like(value) for name, value in model.weights.items()}
    for step in range(1, steps + 1):
        batch = [examples[n] for n in random.integers(len(examples), size=BATCH)]
        (x, there), (labels, _) = _padded([x for x, _ in batch]), _padded([y for _, y in batch])
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for name, slope in model.slopes(x, there, labels[..., 0]).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope**2 - square[name])
            model.weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return model


def main_text(html: Column, model: BlockLabeller | None = None) -> Column:
    """The article of an HTML column: its blocks in order, joined by an empty line."""
    model = model or trained_labeller()

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            blocks = [page_blocks(page.as_py() or "") for page in pages]
            chances = model.chances([block_vectors(page) for page in blocks])
            yield pa.array(["\n\n".join(b.text for b, chance in zip(page, found) if chance > 0.5) for page, found in zip(blocks, chances)], pa.string())

    return extracted(html)


def extract_pages(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    A null or empty page, or one without an article, has an empty text.  Repeated rows are
    extracted each, other columns are ignored, and an empty table gives an empty result.
    """
    extracted = pages.select("page_id", "url", main_text(F.col("html"), model).alias("text"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("bigint"))
