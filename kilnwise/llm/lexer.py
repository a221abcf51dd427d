"""Words of many texts at once, as NumPy arrays.

A word is a run of ASCII letters, digits and non-ASCII bytes of the lower-cased
UTF-8 text. Words are named by a 64-bit polynomial hash, computed for all words
of a block from one running sum, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
BLOCK_CHARS = 1 << 20

WORD_BYTES = np.zeros(256, dtype=np.int8)
WORD_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1

_BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Word hashes in text order, the bytes they came from, and words per text."""

    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def leading(self, n: int) -> np.ndarray:
        """The first ``n`` (up to 7) bytes of every word as one number."""
        out = np.zeros(len(self.starts), dtype=np.uint64)
        for k in range(n):
            at = np.minimum(self.starts + k, len(self.data) - 1)
            out = (out << np.uint64(8)) | np.where(k < self.lengths, self.data[at], 0).astype(np.uint64)
        return out


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        factors = np.full(n, base, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64) & _MASK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def words(texts: Sequence[str | None]) -> Words:
    """All words of ``texts``; a null text has none."""
    parts = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    edges = np.diff(WORD_BYTES[data], prepend=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    power, inverse = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.cumsum(_BYTE_CODES[data] * power[: len(data)])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends - 1] - before) * inverse[starts])
    bounds = np.cumsum([0] + [len(p) + 1 for p in parts])
    return Words(hashes, data, starts, ends - starts, np.diff(np.searchsorted(starts, bounds)))


def blocks(texts: Sequence[str | None], size: int = BLOCK_CHARS) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``size`` characters, to bound memory."""
    first, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t or "")
        if held >= size:
            yield slice(first, i + 1)
            first, held = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))
