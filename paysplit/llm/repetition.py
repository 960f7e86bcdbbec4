"""Quality rules that reject repetitive texts.

For several n-gram lengths, the share of a text's characters that lies inside n-grams seen earlier
in the same text is measured, and likewise for whole lines.  Longer n-grams repeat less by chance,
so their limits are lower.  Everything is computed on rolling hashes with array operations; a task
holds a few megabytes of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.llm.text_arrays import U64, RollingHash, Texts, mix, ngrams, pieces, words

MIN_WORDS = 50
MAX_REPEAT_WORD_PERCENT = 50
# Highest allowed percent of characters inside repeated n-grams, by the n-gram's number of words.
NGRAM_LIMITS = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}
# Highest allowed percent of characters inside lines seen earlier in the text.
LINE_LIMIT = 20

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the keys that occur at least twice, and of those that occur earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    twice = later.copy()
    twice[order[:-1]] |= same
    return twice, later


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Mask of the positions inside a run of ``n`` from any of ``starts``."""
    edges = np.zeros(size + n + 1, dtype=np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    return np.cumsum(edges)[:size] > 0


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Counts of each text, and its characters inside repeated n-grams and lines."""
    data, offsets = texts.data, texts.offsets
    found = words(texts)
    rows, row_key = found.row, mix(np.arange(1, texts.rows + 1, dtype=U64))
    total = len(rows)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = letters[found.end] - letters[found.start]

    def by_row(values: np.ndarray, first: np.ndarray = found.first) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[first[1:]] - sums[first[:-1]]

    out = {"n_words": np.diff(found.first), "word_chars": by_row(chars),
           "n_symbols": by_row(_SYMBOLS[data], offsets)}

    left = np.repeat(found.first[1:], np.diff(found.first)) - np.arange(total)
    own = found.hash ^ row_key[rows]  # the same words in two texts are different keys
    at = np.flatnonzero(left >= 3)
    twice, _ = _repeats(ngrams(own, 3)[at])
    again = np.zeros(total + 1, dtype=np.int64)
    again[at[twice]] = 1
    out["n_repeat_words"] = by_row(_covered(at[twice], 3, total))
    again = np.concatenate([[0], np.cumsum(again)])
    for n in NGRAM_LIMITS:
        # A repeated n-gram consists of repeated 3-grams; nothing else needs sorting.
        at = np.flatnonzero(left >= n)
        at = at[again[at + n - 2] - again[at] == n - 2]
        _, later = _repeats(ngrams(own, n)[at])
        out[f"chars_{n}"] = by_row(chars * _covered(at[later], n, total))

    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    start = start[start < len(data)]
    end = np.concatenate([start[1:], [len(data)]])[:len(start)]
    end = end - ((end > start) & (data[end - 1] == 10))
    worded = np.concatenate([[0], np.cumsum(np.bincount(found.start, minlength=len(data) + 1))])
    keep = worded[end] > worded[start]
    start, end = start[keep], end[keep]
    line_row = np.searchsorted(offsets, start, side="right") - 1
    first = np.searchsorted(line_row, np.arange(texts.rows + 1))
    _, later = _repeats(mix(RollingHash(data).of(start, end) ^ row_key[line_row]))
    out["n_dup_lines"] = by_row(later, first)
    word_letters = np.concatenate([[0], np.cumsum(chars)])
    inside = word_letters[np.searchsorted(found.start, end)] - word_letters[np.searchsorted(found.start, start)]
    out["chars_lines"] = by_row(inside * later, first)
    return out


def _verdicts(got: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts that fail the word rules, and those that pass them and are not repetitive."""
    n, chars = got["n_words"], got["word_chars"]
    failed = (n < MIN_WORDS) | (100 * got["n_repeat_words"] > MAX_REPEAT_WORD_PERCENT * n)
    repetitive = 100 * got["chars_lines"] > LINE_LIMIT * chars
    for size, limit in NGRAM_LIMITS.items():
        repetitive |= 100 * got[f"chars_{size}"] > limit * chars
    return failed, ~failed & ~repetitive


def _rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in pieces(batch.column(1)):
            got = measure(texts)
            failed, kept = _verdicts(got)
            chars = np.maximum(got["word_chars"], 1)
            worst = np.max([got[f"chars_{size}"] / chars for size in NGRAM_LIMITS], axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, texts.rows),
                 *(pa.array(got[c].astype(np.int64)) for c in _COUNTS), pa.array(failed),
                 pa.array(kept), pa.array(worst), pa.array(got["chars_lines"] / chars)],
                names=["doc_id", *_COUNTS, "base_failed", "kept", "repeated_share", "repeated_line_share"])


def repetition_rules(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol and repetition figures of every text and whether the rules keep it.

    One row for each input row: doc_id; n_words; word_chars (characters in words); n_symbols; n_dup_lines
    (lines equal to an earlier one); n_repeat_words (words in 3-word windows that occur at least twice);
    base_failed (under 50 words, or over half of them in such windows); kept; repeated_share (largest
    share of characters inside repeated n-grams of one length) and repeated_line_share.  A null text
    counts as empty and fails.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(_rate, "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS)
                           + ", base_failed boolean, kept boolean, repeated_share double, repeated_line_share double")


def drop_repetitive(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text the rules keep."""
    at = documents.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_verdicts(measure(texts))[1] for texts in pieces(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate(kept))) if kept else batch

    return documents.mapInArrow(keep, documents.schema)
