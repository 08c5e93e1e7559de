"""Vectorised word splitting and hashing for Arrow string columns.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lowered.  All words of a batch
are hashed together with numpy, so tasks never loop over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Bytes hashed at a time; keeps the working arrays near the processor cache.
BLOCK_BYTES = 1 << 17

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_LETTERS = _FOLD.copy()
_LETTERS[[i for i in range(128) if not chr(i).isalnum()]] = 32
_BASE = 0x9E3779B97F4A7C1B
_INVERSE = pow(_BASE, -1, 1 << 64)
_EXACT = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES = _EXACT[_FOLD]
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's start, with the end last; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of consecutive texts: a hash, the text's index and the byte range of each."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray  # words in each text
    data: np.ndarray
    bounds: np.ndarray


def split_words(data: np.ndarray, bounds: np.ndarray, fold: bool = True) -> Words:
    """Split and hash the words of the texts ``data[bounds[i]:bounds[i + 1]]``; ``fold`` ignores the case of A-Z."""
    n = len(bounds) - 1
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, none, np.zeros(n, dtype=np.int64), data, bounds)
    word = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    first = word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last = word.copy()
    last[:-1] &= ~word[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_VALUES if fold else _EXACT)[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data))[start])
    at = np.searchsorted(start, bounds)
    counts = np.diff(at)
    return Words(hashes, np.repeat(np.arange(n), counts), start, end, counts, data, bounds)


def letters_only(data: np.ndarray) -> np.ndarray:
    """``data`` with ASCII punctuation as spaces and the capitals of the Latin-1 range lowered, for matching texts typed differently."""
    out = _LETTERS[data]
    out[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)] += 0x20
    return out


def blocks(column: pa.Array | pa.ChunkedArray, fold: bool = True, letters: bool = False) -> Iterator[tuple[int, Words]]:
    """Words of a string column in runs of whole texts of about ``BLOCK_BYTES``, with each run's first row.

    ``letters`` applies :func:`letters_only` first.
    """
    data, bounds = text_bytes(column)
    row, n = 0, len(bounds) - 1
    while row < n:
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, side="right")) - 1)
        part = data[bounds[row]:bounds[to]]
        yield row, split_words(letters_only(part) if letters else part, bounds[row:to + 1] - bounds[row], fold)
        row = to


def whole_texts(bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """First and last row (exclusive) of runs of whole texts that hold about ``size`` bytes, or a single longer text."""
    row, n = 0, len(bounds) - 1
    while row < n:
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
        yield row, to
        row = to


def slices(data: np.ndarray, start: np.ndarray, end: np.ndarray, each: int = 1) -> pa.Array:
    """Strings made of the byte ranges ``data[start[i]:end[i]]``, ``each`` consecutive ranges to a string."""
    size = end - start
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)
    offsets = np.ascontiguousarray(ends[::each])
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that :func:`split_words` gives single words; each must hold no white space."""
    if not words:
        return np.zeros(0, dtype=np.uint64)
    return split_words(*text_bytes(pa.array(words))).hashes


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` consecutive words, and the text of each.

    A text with fewer words, but at least one, gives a single run of all its words.
    """
    h, text, counts = words.hashes, words.text, words.counts
    if not len(h):
        return h, text
    steps = _powers(_BASE, length)
    total = np.zeros(len(h), dtype=np.uint64)
    for i in range(min(length, len(h))):
        total[:len(h) - i] += h[i:] * steps[length - 1 - i]
    ends = np.cumsum(counts)
    whole = np.arange(len(h)) + length <= ends[text]
    hashes, of = mix(total[whole]), text[whole]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        tail = np.zeros(len(short), dtype=np.uint64)
        for i in range(length - 1):
            has = counts[short] > i
            tail[has] = (tail[has] + h[(ends[short] - counts[short])[has] + i]) * np.uint64(_BASE)
        hashes, of = np.concatenate([hashes, mix(tail)]), np.concatenate([of, short])
    return hashes, of


class HashIndex:
    """Finds the place of known hashes in direct-address tables.

    Hashes that share a slot of one table go on to the next, which looks at other bits.
    """

    BITS = 20

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(hashes, np.uint64(0))
        self.tables: list[np.ndarray] = []
        left = np.arange(len(hashes))
        while len(left):
            slots, first = np.unique(self._slot(hashes[left], len(self.tables)), return_index=True)
            table = np.full(1 << self.BITS, len(hashes), np.int32)
            table[slots] = left[first]
            self.tables.append(table)
            left = np.delete(left, first)

    def _slot(self, h: np.ndarray, level: int) -> np.ndarray:
        return ((h >> np.uint64(7 * level % 44)) & np.uint64((1 << self.BITS) - 1)).astype(np.int64)

    def find(self, h: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        out = np.full(len(h), -1, np.int64)
        for level, table in enumerate(self.tables):
            at = table[self._slot(h, level)]
            hit = (self.hashes[at] == h) & (at < len(self.hashes) - 1)
            out[hit] = at[hit]
        return out
