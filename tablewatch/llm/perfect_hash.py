"""Minimal perfect hash: distinct 64-bit keys to the slots 0 to n-1, in about three bits a key.

Keys are thrown into a bit array twice their number; those that fall alone have found
their bit, the others go on to the next, smaller array.  The slot of a key is the
number of set bits before its own.
"""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
HALF = np.uint64(32)


def fingerprint(keys: np.ndarray) -> np.ndarray:
    """Mix 64-bit keys so that all bits count; no two keys share a fingerprint."""
    x = keys.astype(np.int64).view(np.uint64)
    x = (x ^ (x >> HALF)) * np.uint64(MULTIPLIER)
    return x ^ (x >> HALF)


def key_of(fingerprints: np.ndarray) -> np.ndarray:
    """The keys that have these fingerprints."""
    x = (fingerprints ^ (fingerprints >> HALF)) * np.uint64(INVERSE)
    return (x ^ (x >> HALF)).view(np.int64)


def _place(fingerprints: np.ndarray, level: int, size: int) -> np.ndarray:
    x = (fingerprints + np.uint64(level + 1)) * np.uint64(MULTIPLIER)
    return ((x ^ (x >> HALF)) * np.uint64(MULTIPLIER) >> np.uint64(16)) % np.uint64(size)


class PerfectHash:
    """``sizes``: bits of each level.  ``bits``: all levels, one after the other."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.cumsum([0, *sizes])
        self.before = np.cumsum(bits, dtype=np.int64) - bits

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(fingerprints):
            size = 2 * len(fingerprints) + 1
            places = _place(fingerprints, len(sizes), size).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            fingerprints = fingerprints[~alone[places]]
        return cls(np.asarray(sizes, np.int64), np.concatenate([*levels, np.zeros(0, bool)]))

    def slots(self, fingerprints: np.ndarray) -> np.ndarray:
        """The slot of each key; any slot or -1 for a key that was not among those given to ``build``."""
        found = np.full(len(fingerprints), -1, np.int64)
        open_ = np.arange(len(fingerprints))
        for level, (size, start) in enumerate(zip(self.sizes, self.starts)):
            at = start + _place(fingerprints[open_], level, int(size)).astype(np.int64)
            hit = self.bits[at]
            found[open_[hit]] = self.before[at[hit]]
            open_ = open_[~hit]
        return found
