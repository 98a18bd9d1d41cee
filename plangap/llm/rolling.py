"""Hashes of words and of word windows, computed for many texts at once.

Sums of powers give the hash of any stretch from two prefix sums, so the cost
per word does not depend on the window's width.  Equal word sequences have equal
hashes wherever they stand; different ones collide about once in 2**64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BYTE_STEP, _WORD_STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, size=256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _stretch(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Position-free hashes of ``values[start:end]``."""
    size = 1 << int(len(values)).bit_length()
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, size)[: len(values)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), size)[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


class Words:
    """The words (runs of anything but ASCII white space) of some UTF-8 texts."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        inside = np.concatenate([[False], ~_IS_SPACE[data]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        #: Index of the first word of each text, and the number of all words.
        self.first = np.searchsorted(starts, begins)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.hashes = _stretch(_BYTE_VALUES[data], starts, ends, _BYTE_STEP) if len(starts) else np.zeros(0, np.uint64)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``width`` words inside one text."""
        n = len(self.hashes) - width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:n] == self.text[width - 1 :])
        return at, _stretch(self.hashes, at, at + width, _WORD_STEP)
