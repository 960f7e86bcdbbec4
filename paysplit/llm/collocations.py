"""Phrases whose words occur together far more often than apart.

The phrases of each length form a relation of occurrences, stored as one row per document: the ids of
the phrases that start at the document's positions, in order, without those that no other frequent phrase
follows or precedes, as they can't be part of a longer one.  A longer phrase is found by merging the
relation with itself at adjacent positions; its occurrences are counted over all documents, and only
frequent phrases (semi-join) stay in the relation for the next length.  A frequent phrase consists of
frequent shorter ones, so nothing is lost.

Ids are 64-bit hashes.  Tasks test them against a bit table of fixed size, which may let a rare phrase
through; the join of the counts with the frequent phrases themselves is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysplit.llm.text_arrays import U64, RollingHash, Texts, mix, pieces
from paysplit.session import materialize, release

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
NO_LANGUAGE = "und"
# Texts are read in pieces of this many bytes, relations in slices of this many positions, and occurrences counted
# in runs of this many.  They bound a task's arrays to some tens of MB; counts leave it in batches of SENT_ROWS.
READ_BYTES = 1 << 20
SLICE_POSITIONS = 1 << 18
COUNT_POSITIONS = 1 << 20
SENT_ROWS = 1 << 17
# The bit table of frequent phrases has 2**TABLE_BITS bits (8 MB) whatever the size of the corpus.
TABLE_BITS = 26

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_NO_WORD = _ENDS_PIECE.copy()
_NO_WORD[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _nonzero(ids: np.ndarray) -> np.ndarray:
    return np.where(ids == 0, U64(1), ids)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Id of the phrase that starts with ``left`` and ends with ``right``, which overlap in all but one word each."""
    return _nonzero(mix(left * U64(0x9FB21C651E98DF25) + mix(right)))


def _word_ids(texts: Texts, languages: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and byte ranges of the words, and their places in a layout with a gap after each piece and text.

    The last array holds each text's first place, and the end.
    """
    data, offsets = _LOWER[texts.data], texts.offsets
    space = _NO_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    start, end = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(texts.rows), np.diff(first))
    keys = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in set(languages)}
    language = np.array([keys[name] for name in languages], dtype=U64)
    ids = _nonzero(mix(RollingHash(data, READ_BYTES - 1).of(start, end) ^ language[row]))
    ended = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[start] if len(start) else np.zeros(0, dtype=np.int64)
    gap = np.zeros(len(start), dtype=np.int64)
    gap[1:] = (ended[1:] != ended[:-1]) & (row[1:] == row[:-1])
    place = np.arange(len(start)) + np.cumsum(gap) + row
    inside = np.concatenate([[0], np.cumsum(gap)])[first]
    return ids, start, end, place, first + inside + np.arange(texts.rows + 1)


class _Frequent:
    """Fixed-size bit table of ids, held by every task: says no only to ids outside the set."""

    def __init__(self, spark: SparkSession, phrases: DataFrame):
        bit = F.explode(F.array(F.shiftrightunsigned("id", 64 - TABLE_BITS), F.col("id").bitwiseAND((1 << TABLE_BITS) - 1)))
        words = (phrases.select(bit.alias("bit"))
                 .groupBy(F.shiftright("bit", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits")).toArrow())
        table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.int64)
        table[words["word"].to_numpy()] = words["bits"].to_numpy()
        self.shared = spark.sparkContext.broadcast(table.view(U64))

    def has(self, ids: np.ndarray) -> np.ndarray:
        table, out = self.shared.value, ids != 0
        for bit in (ids >> U64(64 - TABLE_BITS), ids & U64((1 << TABLE_BITS) - 1)):
            out &= (table[bit >> U64(6)] >> (bit & U64(63))) & U64(1) == 1
        return out


def _read(documents: DataFrame, frequent: _Frequent) -> DataFrame:
    """The relation of frequent words; 0 stands for rare words and between pieces."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for texts in pieces(batch.column(1), READ_BYTES):
                ids, _, _, place, first = _word_ids(texts, languages[texts.first:texts.first + texts.rows])
                out = np.zeros(first[-1], dtype=U64)
                out[place] = np.where(frequent.has(ids), ids, U64(0))
                yield _rows(first, out)

    return documents.mapInArrow(read, "phrases array<long>")


def _rows(first: np.ndarray, phrases: np.ndarray) -> pa.RecordBatch:
    """One row for each document with neighbouring phrases: its runs of them, each ended by a 0.

    Every document ends with a 0, so no run reaches into the next one.
    """
    held = phrases != 0
    keep = np.zeros(len(phrases) + 1, dtype=bool)
    keep[:-2] = held[:-1] & held[1:]
    keep[1:] |= keep[:-1]
    keep[1:] |= keep[:-1]
    phrases = phrases[keep[:-1]]
    first = np.unique(np.concatenate([[0], np.cumsum(keep[:-1])])[first])
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(
        pa.array(first.astype(np.int32)), pa.array(phrases.view(np.int64)))], names=["phrases"])


def _count_words(documents: DataFrame) -> DataFrame:
    """(lang, id, phrase, n) of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for texts in pieces(batch.column(1), READ_BYTES):
                own = languages[texts.first:texts.first + texts.rows]
                ids, start, end, _, _ = _word_ids(texts, own)
                found, at, n = np.unique(ids, return_index=True, return_counts=True)
                text = _LOWER[texts.data].tobytes()
                rows = np.searchsorted(texts.offsets, start[at], side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own[r] for r in rows], pa.string()), pa.array(found.view(np.int64)),
                     pa.array([text[s:e] for s, e in zip(start[at].tolist(), end[at].tolist())], pa.binary()).cast(pa.string()),
                     pa.array(n)], names=["lang", "id", "phrase", "n"])

    return (documents.mapInArrow(count, "lang string, id long, phrase string, n long")
            .groupBy("lang", "id", "phrase").agg(F.sum("n").alias("n")))


def _flat(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids of a batch's documents one after the other, and where each begins, in parts of whole documents."""
    column = batch.column(0)
    first = column.offsets.to_numpy()
    first = first - first[0]
    ids, low = column.flatten().to_numpy().view(U64), 0
    while low < len(column):
        high = max(int(np.searchsorted(first, first[low] + SLICE_POSITIONS, side="right")) - 1, low + 1)
        yield ids[first[low]:first[high]], first[low:high + 1] - first[low]
        low = high


def _adjacent(ids: np.ndarray, frequent: _Frequent) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of frequent phrases that are followed by another one, and both ids, slice by slice."""
    for start in range(0, len(ids), SLICE_POSITIONS):
        part = ids[start:start + SLICE_POSITIONS + 1]
        held = frequent.has(part)
        at = np.flatnonzero(held[:-1] & held[1:])
        yield start + at, part[at], part[at + 1]


def _count_longer(relation: DataFrame, frequent: _Frequent) -> DataFrame:
    """(left, right, n) of all phrases one word longer than those of the relation."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for ids, _ in _flat(batch):
                for _, left, right in _adjacent(ids, frequent):
                    held.append((left, right))
                    size += len(left)
                    if size >= COUNT_POSITIONS:
                        yield from total(held)
                        size = 0
        if size:
            yield from total(held)

    def total(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        left, right = (np.concatenate(side) for side in zip(*held))
        held.clear()
        ids = np.concatenate([_joined(left[i:i + SENT_ROWS], right[i:i + SENT_ROWS]) for i in range(0, len(left), SENT_ROWS)])
        order = np.argsort(ids)
        ids = ids[order]
        new = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        del ids
        at, n = order[new], np.diff(new, append=len(order))
        del order, new
        for i in range(0, len(at), SENT_ROWS):
            some = at[i:i + SENT_ROWS]
            yield pa.RecordBatch.from_arrays([pa.array(left[some].view(np.int64)), pa.array(right[some].view(np.int64)),
                                              pa.array(n[i:i + SENT_ROWS])], names=["left", "right", "n"])

    return relation.mapInArrow(count, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))


def _extend(relation: DataFrame, shorter: _Frequent, longer: _Frequent) -> DataFrame:
    """The relation of the frequent phrases one word longer."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, first in _flat(batch):
                out = np.zeros(len(ids), dtype=U64)
                for at, left, right in _adjacent(ids, shorter):
                    new = _joined(left, right)
                    out[at] = np.where(longer.has(new), new, U64(0))
                yield _rows(first, out)

    return relation.mapInArrow(extend, "phrases array<long>")


def _name(pairs: DataFrame) -> DataFrame:
    """Adds the id under which the relation holds each (left, right)."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(i).to_numpy().view(U64) for i in range(2))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_joined(left, right).view(np.int64))],
                                             names=["left", "right", "n", "id"])

    return pairs.mapInArrow(name, "left long, right long, n long, id long")


def _described(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Text of each phrase and the counts of its beginnings and ends, put together from the two shorter phrases."""
    left = shorter.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("head"), F.col("n").alias("n_left"), "begins")
    right = shorter.select(F.col("id").alias("right"), F.element_at(F.split("phrase", " "), -1).alias("word"),
                           F.col("n").alias("n_right"), "ends")
    return counts.join(left, "left").join(right, "right").select(
        "lang", "id", F.concat_ws(" ", "head", "word").alias("phrase"), "n", "left", "right", "n_left", "n_right",
        F.array_append("begins", F.col("n_left")).alias("begins"), F.array_prepend("ends", F.col("n_right")).alias("ends"))


def _scored(phrases: DataFrame) -> DataFrame:
    """The cut of each phrase that explains it best: its score and the counts l and r of both parts."""

    def part(count, digits: int):
        return count.cast(f"decimal({digits},0)")

    def cut(begin, i):
        end = F.get("ends", i)
        return F.struct(F.call_function("div", part(F.col("a") * 1000, 18) * part(F.col("n"), 19), part(begin, 18) * part(end, 19)).alias("score"),
                        i.alias("cut"), begin.alias("l"), end.alias("r"))

    return phrases.withColumn("best", F.array_min(F.transform("begins", cut)))


def collocations(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The strongest phrases of 2 to ``max_words`` words in each language.

    Letters A-Z are lower-cased; ``.,;:!?`` and line breaks end a piece, spaces and tabs a word, and phrases
    lie within pieces.  A phrase counts from ``min_count`` occurrences on, overlapping ones included.  Cut in two
    parts that occur l and r times, it scores 1000 * a * n / (l * r), rounded down, with a its own count and n the
    language's words; the lowest-scoring cut counts, the first of equal ones.  A phrase that only ever occurs
    inside one longer phrase is left out.

    Returns lang, rank (from 1, by score, then count, then text), phrase, a, l, r, n and score.  A null language is
    ``und``; null and empty texts hold no words; repeated rows count each time.  Other columns are not read.
    """
    spark = documents.sparkSession
    docs = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                            F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    words = materialize(spark, _count_words(docs))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    none = F.array().cast("array<long>")
    found = [materialize(spark, words.where(F.col("n") >= min_count).select(
        "lang", "id", "phrase", "n", none.alias("begins"), none.alias("ends")))]
    frequent = _Frequent(spark, found[0])
    relation = materialize(spark, _read(docs, frequent))
    for size in range(2, max_words + 1):
        counts = _name(_count_longer(relation, frequent).where(F.col("n") >= min_count))
        found.append(materialize(spark, _described(counts, found[-1])))
        if size < max_words:
            shorter, frequent = frequent, _Frequent(spark, found[-1])
            longer = materialize(spark, _extend(relation, shorter, frequent))
            release(spark, relation)
            relation = longer
    release(spark, relation)
    phrases = reduce(DataFrame.unionByName, found[1:])
    inside = phrases.where("n = n_left").select(F.col("left").alias("id")).union(phrases.where("n = n_right").select("right"))
    candidates = _scored(phrases.join(inside, "id", "left_anti").select("lang", "phrase", F.col("n").alias("a"), "begins", "ends")
                         .join(totals, "lang"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))
