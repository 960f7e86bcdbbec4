"""Repeated stretches of text from merged Burrows-Wheeler transforms.

Texts are compared in symbols of 25 bytes: each of the 25 ways to cut a text into such blocks is a string of
its own, so a stretch of 200 bytes is a run of eight symbols wherever it starts.  Every shard of strings gets
its own transform.  The transforms are then merged by refining how their sorted suffixes interleave: each pass
reads the symbols before the suffixes in the present order and so sorts them by one symbol more.  A boundary
that first appears in pass t separates suffixes with t - 1 common symbols; after eight passes, the suffixes
between two boundaries agree in 200 bytes.  No suffix is compared again when transforms are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from paysplit.llm.text_arrays import U64, RollingHash

BLOCK_BYTES = 25
SHARD_BYTES = 1 << 18


@dataclass
class Transform:
    """Suffixes of a shard in sorted order (as places in the text), and the symbol before each."""

    suffixes: np.ndarray
    before: np.ndarray


def transform(symbols: np.ndarray, left: np.ndarray, start: int, end: int, blocks: int) -> Transform:
    """The transform of the strings in ``symbols[start:end]``, sorted by ``blocks`` symbols; 0 ends a string.

    ``left`` is the distance from each place to its string's end.
    """
    own = symbols[start:end]
    rank = np.unique(own, return_inverse=True)[1]
    step = BLOCK_BYTES
    while step < BLOCK_BYTES * blocks:
        follow = np.zeros(len(own), dtype=np.int64)
        follow[:-step] = rank[step:] + 1
        follow[left[start:end] < step] = 0
        rank = np.unique(rank * np.int64(len(own) + 2) + follow, return_inverse=True)[1]
        step *= 2
    order = np.argsort(rank, kind="stable")
    before = np.zeros(len(own), dtype=symbols.dtype)
    before[BLOCK_BYTES:] = own[:-BLOCK_BYTES]  # 0 if the text before is another string's end
    return Transform(order + start, before[order])


def merge(shards: list[Transform], blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in merged order, and for each the number of symbols it has in common with the one before.

    Numbers stop at ``blocks``, up to which the order is refined.
    """
    suffixes = np.concatenate([s.suffixes for s in shards])
    before = np.concatenate([s.before for s in shards])
    turn = np.repeat(np.arange(len(shards)), [len(s.suffixes) for s in shards]).astype(np.uint16)
    group = np.zeros(len(turn), dtype=np.int64)
    common = np.full(len(turn), blocks, dtype=np.int64)
    read = np.empty(len(turn), dtype=np.int64)
    for depth in range(blocks):
        read[np.argsort(turn, kind="stable")] = np.arange(len(turn))  # each shard is read in its own order
        symbol = before[read]
        order = np.argsort(symbol, kind="stable")
        turn, symbol, group = turn[order], symbol[order], group[order]
        new = np.ones(len(turn), dtype=bool)
        new[1:] = (symbol[1:] != symbol[:-1]) | ((group[1:] != group[:-1]) & (symbol[1:] != 0))
        common[new] = np.minimum(common[new], depth)
        group = np.cumsum(new)
    read[np.argsort(turn, kind="stable")] = np.arange(len(turn))
    return suffixes[read], common


def repeated(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Mask of the places at which a stretch of ``length`` bytes starts that occurs at least twice.

    String i is ``data[offsets[i]:offsets[i + 1]]`` and stands for ``weights[i]`` equal ones.  ``length`` is a
    multiple of the symbol size, and no string is shorter.
    """
    blocks = length // BLOCK_BYTES
    sizes = np.diff(offsets)
    string = np.repeat(np.arange(len(sizes)), sizes + 1)  # every string has one more place, its end
    ends = offsets[1:] + np.arange(len(sizes))
    place = np.arange(len(string))
    left = ends[string] - place
    hashes = np.zeros(len(string) + 1, dtype=U64)  # the last one makes 0 the smallest symbol in any case
    full = np.flatnonzero(left >= BLOCK_BYTES)
    byte = full - string[full]
    hashes[full] = RollingHash(data).of(byte, byte + BLOCK_BYTES)
    symbols = np.unique(hashes, return_inverse=True)[1][:-1].astype(np.int32)
    starts = np.concatenate([[0], ends + 1])
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(string) + SHARD_BYTES, SHARD_BYTES)).clip(0, len(sizes)))
    shards = [transform(symbols, left, starts[a], starts[b], blocks) for a, b in zip(cuts[:-1], cuts[1:])]
    suffixes, common = merge(shards, blocks)
    weight = np.where(left >= length, weights[string], 0)[suffixes]
    interval = np.cumsum(common < blocks) - 1
    out = np.zeros(len(string), dtype=bool)
    out[suffixes] = (np.bincount(interval, weights=weight)[interval] >= 2) & (weight > 0)
    return out[left > 0]
