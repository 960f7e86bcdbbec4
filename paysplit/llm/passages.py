"""Fuzzy passages that repeat across documents, by chaining shared seeds.

Seeds are word k-mers chosen as window minima, so equal stretches choose equal seeds.  Each seed is joined
with its first occurrence only, which keeps the matches linear however often a passage repeats.  Between
two documents, the matches that follow each other in both are chained with a cost for the gaps; a Fenwick
tree over the second document's positions finds each match's best predecessor.  The chains are then aligned
on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from paysplit.llm.text_arrays import ngrams, pieces, words
from paysplit.session import materialize, release

# Short and dense, so that a passage with a quarter of its words replaced still has two seeds in nearly all cases.
SEED_WORDS = 4
WINDOW = 4             # k-mers from which a seed is chosen
GAP_COST = 0.04        # for each word between two matches, on either side
MIN_WORDS = 50
MIN_PERCENT = 75


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in pieces(batch.column(1)):
            found = words(texts, lower=True)
            count = np.diff(found.first)
            row = found.row
            at = np.arange(len(row)) - np.repeat(found.first[:-1], count)
            left = np.repeat(count, count) - at
            low = ngrams(found.hash, SEED_WORDS)
            low[left < SEED_WORDS] = np.iinfo(np.uint64).max
            hashes, step = low, 1
            while step < WINDOW:  # sliding minimum by doubling; a last overlapping step completes the window
                shift = min(step, WINDOW - step)
                low = np.concatenate([np.minimum(low[:-shift], low[shift:]), low[-shift:]]) if len(low) > shift else low
                step += shift
            # A window ends within its document; a shorter one is a window of its own.
            last = np.maximum(count - SEED_WORDS - WINDOW + 1, 0)
            whole = (at <= np.repeat(last, count)) & (left >= SEED_WORDS)
            chosen = _positions(hashes, low, np.flatnonzero(whole), found.first[row + 1] if len(row) else row)
            seeds = _numbered(hashes[chosen], row[chosen], at[chosen])
            yield pa.RecordBatch.from_arrays(
                [pa.array(seeds.view(np.int64)), batch.column(0).slice(texts.first, texts.rows).take(pa.array(row[chosen])),
                 pa.array(at[chosen].astype(np.int32))], names=["seed", "doc_id", "at"])


def _numbered(seeds: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Seeds that repeat at once, as in a run of one word, told apart by their number in the run.

    Otherwise all of a run would match one place of its source, which makes no chain.  The numbers start anew
    after as many words as the shortest passage has seeds for, so that a longer run matches a shorter one throughout.
    """
    if len(seeds) < 2:
        return seeds
    index = np.arange(len(seeds))
    step = np.diff(at)
    goes_on = np.concatenate([[False], (seeds[1:] == seeds[:-1]) & (row[1:] == row[:-1]) & (step <= WINDOW)])
    start = np.maximum.accumulate(np.where(goes_on, 0, index))
    cycle = (MIN_WORDS - SEED_WORDS + 1) // np.clip(step[np.minimum(start, len(step) - 1)], 1, WINDOW)
    return seeds + ((index - start) % cycle).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _positions(hashes: np.ndarray, low: np.ndarray, windows: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Positions that hold the minimum of one of the windows."""
    chosen = np.zeros(len(hashes) + 1, dtype=bool)
    for offset in range(WINDOW):
        at = windows + offset
        inside = at < end[windows]
        at = at[inside]
        chosen[at[hashes[at] == low[windows[inside]]]] = True
    return np.flatnonzero(chosen)


def chain(at: np.ndarray, source: np.ndarray) -> list[np.ndarray]:
    """Chains of matches that ascend in both documents, best first; each match is in one chain."""
    order = np.lexsort((source, at))
    x, y = at[order].tolist(), source[order].tolist()
    ranks = {v: i + 1 for i, v in enumerate(sorted(set(y)))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    done = 0
    for i in range(len(x)):
        while x[done] < x[i]:  # matches at the same word are no predecessors of each other
            value, node = (score[done] + GAP_COST * (x[done] + y[done]), done), ranks[y[done]]
            while node < len(tree):
                tree[node] = max(tree[node], value)
                node += node & -node
            done += 1
        best, node = (0.0, -1), ranks[y[i]] - 1
        while node:
            best = max(best, tree[node])
            node -= node & -node
        score[i] = float(SEED_WORDS)
        if best[1] >= 0:
            j = best[1]
            gain = min(SEED_WORDS, x[i] - x[j], y[i] - y[j])
            reached = best[0] - GAP_COST * (x[i] + y[i]) + gain
            if reached > score[i]:
                score[i], before[i] = reached, j
    chains, used = [], [False] * len(x)
    for i in sorted(range(len(x)), key=lambda i: -score[i]):
        links = []
        while i >= 0 and not used[i]:
            used[i] = True
            links.append(i)
            i = before[i]
        if links:
            chains.append(order[links[::-1]])
    return chains


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of sorted matches; a document pair may continue in the next batch."""
    names = ["doc_id", "source_doc_id", "at", "source_at"]
    rest = [np.zeros(0, np.int64)] * 4

    def chained(columns: list[np.ndarray]) -> pa.RecordBatch:
        doc, other, at, source = columns
        new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (other[1:] != other[:-1])]))
        out = []
        for a, b in zip(new, [*new[1:], len(doc)]):
            # Passages of the wanted length hold several seeds; a lone match is chance or far too short.
            if b - a > 1:
                for links in chain(at[a:b], source[a:b]):
                    if len(links) > 1:
                        pair = np.stack([at[a:b][links], source[a:b][links]]).astype(np.int32)
                        out.append((int(doc[a]), int(other[a]), pair.tobytes(), *map(int, (*pair[:, 0], *pair[:, -1]))))
        return pa.RecordBatch.from_pylist(
            [dict(zip(["doc_id", "source_doc_id", "matches", "first", "source_first", "last", "source_last"], r)) for r in out],
            schema=_CHAIN)

    for batch in batches:
        columns = [np.concatenate([r, batch.column(n).to_numpy()]) for r, n in zip(rest, names)]
        if not len(columns[0]):
            continue
        doc, other = columns[:2]
        new = np.flatnonzero((doc != doc[-1]) | (other != other[-1]))
        cut = int(new[-1]) + 1 if len(new) else 0
        if cut:
            yield chained([c[:cut] for c in columns])
        rest = [c[cut:] for c in columns]
    if len(rest[0]):
        yield chained(rest)


_CHAIN = pa.schema([("doc_id", pa.int64()), ("source_doc_id", pa.int64()), ("matches", pa.binary()), ("first", pa.int32()),
                    ("source_first", pa.int32()), ("last", pa.int32()), ("source_last", pa.int32())])


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in pieces(batch.column(1)):
            found = words(texts, lower=True)
            codes = found.hash.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, texts.rows),
                 pa.array([codes[a:b].tobytes() for a, b in zip(found.first[:-1], found.first[1:])], pa.binary())],
                names=["doc_id", "codes"])


def _ends(back: np.ndarray, on: np.ndarray, missing: int, score: int, min_percent: int) -> tuple[int, int]:
    """How far a passage goes on before and behind its chain, given which words agree there.

    The ends with the best score win, a common word counting for and one that differs against the passage so that
    0 is the lowest share allowed.  If they leave the passage ``missing`` words too short, longer ends are taken
    as long as the whole, whose chain brings ``score``, keeps that share.
    """
    before, behind = (np.concatenate([[0], np.cumsum(np.where(x, max(100 - min_percent, 1), -min_percent))]) for x in (back, on))
    best = int(np.argmax(before)), int(np.argmax(behind))
    if sum(best) >= missing or len(back) + len(on) < missing:
        return best
    total = before[:, None] + behind
    total[np.add.outer(np.arange(len(before)), np.arange(len(behind))) < missing] = np.iinfo(np.int64).min
    longer = np.unravel_index(np.argmax(total), total.shape)
    return (int(longer[0]), int(longer[1])) if total[longer] + score >= 0 else best


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Words in the longest common subsequence of two gaps."""
    if len(a) == len(b):
        same = int((a == b).sum())
        if 2 * same >= len(a):
            return same
    row = np.zeros(len(b) + 1, dtype=np.int32)
    for word in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == word)))
    return int(row[-1])


def align(a: np.ndarray, b: np.ndarray, matches: np.ndarray, min_words: int = MIN_WORDS,
          min_percent: int = MIN_PERCENT) -> tuple[int, int, int, int, int]:
    """First and end word of the passage in ``a`` and ``b``, and its common words."""
    (x, y), (p, q) = matches[:, 0], matches[:, -1] + SEED_WORDS
    common, at, other = 0, x, y
    for u, v in matches.T:
        if u > at or v > other:
            common += _common(a[at:u], b[other:v]) if u > at and v > other else 0
        fresh = u + SEED_WORDS - max(u, at, u + other - v)
        common += max(fresh, 0)
        at, other = max(at, u + SEED_WORDS), max(other, v + SEED_WORDS)
    size, rest = min(x, y), min(len(a) - p, len(b) - q)
    before, behind = (a[x - size:x] == b[y - size:y])[::-1], a[p:p + rest] == b[q:q + rest]
    length = max(p - x, q - y)
    back, on = _ends(before, behind, min_words - length, 100 * common - min_percent * length, min_percent)
    common += int(before[:back].sum() + behind[:on].sum())
    return x - back, p + on, y - back, q + on, common


def _passages(batches: Iterator[pa.RecordBatch], min_words: int, min_percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, source, pairs, start, other, a, b in zip(*(c.to_pylist() for c in batch.columns)):
            shift = np.array([[start], [other]])
            matches = np.frombuffer(pairs, dtype=np.int32).reshape(2, -1) - shift
            first, end, other_first, other_end, common = map(int, align(
                np.frombuffer(a, dtype=np.uint32), np.frombuffer(b, dtype=np.uint32), matches, min_words, min_percent))
            out.append((doc, start + first, start + end, source, other + other_first, other + other_end, common))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 7)],
            names=["doc_id", "first_word", "end_word", "source_doc_id", "source_first_word", "source_end_word", "common_words"])


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS, min_percent: int = MIN_PERCENT,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that also stand, perhaps edited, in earlier documents.

    Returns doc_id, first_word and end_word (exclusive), the same for the source document (the one with the
    smallest id in which the passage's seeds occur), and common_words, at least ``min_percent`` of the longer
    side.  Letters A-Z count as lower case.  Null, empty and short texts have no passages; rows with a null id
    are left out, and rows that repeat an id count as one document.  Repeats within one document don't count.
    """
    spark = documents.sparkSession
    docs = (documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .where("doc_id is not null"))
    seeds = materialize(spark, docs.mapInArrow(_seeds, "seed long, doc_id long, at int"))
    # Stored first, so that the join has a shuffle of its own in which Spark can split frequent seeds.
    firsts = materialize(spark, seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last"))
                         .where("first.doc_id <> last")
                         .select("seed", F.col("first.doc_id").alias("source_doc_id"), F.col("first.at").alias("source_at")))
    matches = seeds.join(firsts, "seed").where("doc_id <> source_doc_id").select(
        "doc_id", "source_doc_id", F.col("at").cast("long").alias("at"), F.col("source_at").cast("long").alias("source_at"))
    chains = materialize(spark, matches.repartition("doc_id", "source_doc_id")
                         .sortWithinPartitions("doc_id", "source_doc_id").mapInArrow(
        _chains, "doc_id long, source_doc_id long, matches binary, first int, source_first int, last int, source_last int"))
    release(spark, seeds, firsts)
    used = chains.select("doc_id").union(chains.select("source_doc_id")).distinct()
    codes = materialize(spark, docs.join(used, "doc_id", "left_semi").mapInArrow(_word_codes, "doc_id long, codes binary"))

    # A passage may reach this far beyond its chain.
    margin = min_words

    def part(start: str, last: str) -> F.Column:
        return F.expr(f"substring(codes, 4 * {start} + 1, 4 * ({last} - {start} + {SEED_WORDS + margin}))")

    low, source_low = (F.greatest(F.col(c) - margin, F.lit(0)) for c in ("first", "source_first"))
    sides = (chains.withColumn("low", low).withColumn("source_low", source_low)
             .join(codes, "doc_id").withColumn("a", part("low", "last")).drop("codes")
             .join(codes.withColumnRenamed("doc_id", "source_doc_id"), "source_doc_id").withColumn("b", part("source_low", "source_last")))
    found = sides.select("doc_id", "source_doc_id", "matches", "low", "source_low", "a", "b").mapInArrow(
        lambda batches: _passages(batches, min_words, min_percent), "doc_id long, first_word long, end_word long, source_doc_id long, source_first_word long, "
                   "source_end_word long, common_words long")
    length = F.greatest(F.col("end_word") - F.col("first_word"), F.col("source_end_word") - F.col("source_first_word"))
    # Neighbouring parts of one passage may have different sources; the passage's length is theirs together.
    earlier = Window.partitionBy("doc_id").orderBy("first_word", "end_word", "source_doc_id")
    reached = F.max("end_word").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy("doc_id", "passage")
    return (found.where(F.col("common_words") * 100 >= length * min_percent)
            .withColumn("new", F.when(F.col("first_word") <= reached, 0).otherwise(1))
            .withColumn("passage", F.sum("new").over(earlier))
            .withColumn("words", F.max("end_word").over(whole) - F.min("first_word").over(whole))
            .where(F.col("words") >= min_words).drop("new", "passage", "words"))
