"""Whole texts as numpy arrays: words, word hashes and n-gram hashes of many documents at once.

Python tasks receive Arrow batches.  The helpers here view a batch's text column as one UTF-8
byte array and compute word boundaries and 64-bit hashes for all its documents with array
operations, in pieces of bounded size so that a task's memory does not follow the batch.

Words are maximal runs of characters other than space, tab, newline, vertical tab, form feed and
carriage return; all of these are single bytes in UTF-8, so bytes give exact boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Texts are processed in pieces of about this many bytes (a longer text is a piece of its own).
PIECE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_NGRAM_BASE = U64(0xD6E8FEB86659FD93)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=U64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=U64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=U64))
    return out[0], out[1]


class RollingHash:
    """Hashes of any substrings of one byte array, by prefix sums of a polynomial modulo 2**64.

    Arrays of up to ``room`` bytes share one table of powers, which the task keeps.
    """

    def __init__(self, data: np.ndarray, room: int = PIECE_BYTES):
        size = 1 << max(room.bit_length(), int(len(data)).bit_length())
        self.up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, dtype=U64)
        np.cumsum(_BYTE_VALUE[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


@dataclass
class Texts:
    """Consecutive documents of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def pieces(column: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in row order; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, starts, values = column.buffers()
    offsets = np.frombuffer(starts, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1
        high = min(max(high, low + 1), len(column))
        yield Texts(low, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        low = high


@dataclass
class Words:
    """Words of a piece: byte ranges, hashes, and ``first[r]`` to ``first[r + 1]`` for each row."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(texts: Texts, lower: bool = False) -> Words:
    data = texts.data
    space = _IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[texts.offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    start = np.flatnonzero(~space & before)
    end = np.flatnonzero(~space & after) + 1
    rolling = RollingHash(_LOWER[data] if lower else data)
    return Words(start, end, rolling.of(start, end), np.searchsorted(start, texts.offsets))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` values from each position on; values beyond the end count as none.

    Positions whose n-gram would cross into the next document must be masked by the caller.
    """
    total = np.zeros(len(hashes), dtype=U64)
    factor = U64(1)
    with np.errstate(over="ignore"):
        for i in range(min(n, len(hashes))):
            total[:len(hashes) - i] += hashes[i:] * factor
            factor *= _NGRAM_BASE
    return mix(total)


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every n-word shingle; a shorter text is one shingle, an empty one has none."""
    count = np.diff(found.first)
    row = found.row
    left = np.repeat(found.first[1:], count) - np.arange(len(row))
    whole = left >= n
    hashes = ngrams(found.hash, n)[whole]
    rows = row[whole]
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        padded = np.zeros((len(short), n), dtype=U64)
        for i in range(n - 1):
            has = count[short] > i
            padded[has, i] = found.hash[found.first[short[has]] + i]
        extra = np.array([ngrams(p, n)[0] for p in padded], dtype=U64)
        hashes, rows = np.concatenate([hashes, extra]), np.concatenate([rows, short])
        order = np.argsort(rows, kind="stable")
        hashes, rows = hashes[order], rows[order]
    return hashes, rows
