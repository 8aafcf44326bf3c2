"""Words of whole texts as numpy arrays.

Python work on a text column costs most where it touches one word at a time. These helpers find
the words of many texts at once on their UTF-8 bytes and give each word a 64-bit hash, so that the
operators count, compare and score with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Upper bound of the text that is held as arrays at once; a longer single text is a block of its own.
BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# ASCII white space ends a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

# Digits, lower-case letters and every character beyond ASCII make up a word.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)


@dataclass(frozen=True)
class Words:
    """The words of a block of texts, in order.

    `starts` and `ends` are byte positions in `data`; words `first[i]` to `first[i + 1]` belong to
    the block's text i.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_ids(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def utf8_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, and the offsets at which each begins and the last ends; null is empty."""
    filled = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = filled.buffers()
    if len(filled) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """The texts in runs of at most `size` bytes, or of one text."""
    _, offsets = utf8_parts(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        yield texts.slice(low, high - low)
        low = high


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def split_words(texts: pa.Array, part_of_word: np.ndarray, lower: bool = True, change: np.ndarray | None = None) -> Words:
    """Find and hash the words of texts.

    `part_of_word` says for each byte value whether it belongs to a word. With `change`, a class
    number for each byte value, a word also ends where the class changes.
    """
    data, offsets = utf8_parts(texts)
    if lower:
        data = LOWER[data]
    inside = part_of_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] if change is None else ~inside[:-1] | (change[data[1:]] != change[data[:-1]])
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[text_starts] = inside[text_starts]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1

    powers, inverses = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)
