"""Removal of every byte that lies in a 200-byte string occurring more than once in the corpus.

All 200-byte windows that share the smallest hash of a 32-byte part (their anchor) are handled together; equal
windows have equal anchors, so an anchor that occurs once proves its windows unique.  Stretches of text around the
other anchors are collapsed where equal and then indexed by merged Burrows-Wheeler transforms, whose intervals of 200 common bytes are the
repeated strings.  The stretches of an anchor are dealt into shares of bounded size, each with an index of its own.
Where there are several, every index also names its different windows, so that one that is single in a share is
still matched with those of the others.  Neighbouring windows are named together and looked at singly only if what
they have in common occurs again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.llm.merged_bwt import repeated
from paysplit.llm.text_arrays import U64, RollingHash, Texts, pieces
from paysplit.session import materialize, release

LENGTH = 200
ANCHOR = 32
# Bytes indexed together.
INDEX_BYTES = 1 << 20
# Different stretches of an anchor in one share, on average.
SHARE_STRETCHES = 1000
# Neighbouring windows named together; they have all but this many bytes, less one, in common.
NAMED = 16


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor: the anchor's hash, the run's place and the digest of its text."""
    for batch in batches:
        for texts in pieces(batch.column(1)):
            size = len(texts.data)
            end = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
            if size < LENGTH:
                continue
            rolling = RollingHash(texts.data)
            at = np.arange(size - ANCHOR + 1)
            bits = U64(max(22, size.bit_length()))
            low = (rolling.of(at, at + ANCHOR) >> bits << bits) | at.astype(U64)  # the leftmost of equal ones
            step, parts = 1, LENGTH - ANCHOR + 1
            while step < parts:
                shift = min(step, parts - step)
                low = np.minimum(low[:-shift], low[shift:])
                step += shift
            window = np.flatnonzero(np.arange(len(low)) + LENGTH <= end[:len(low)])
            if not len(window):
                continue
            anchor = (low[window] & ((U64(1) << bits) - U64(1))).astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            count = np.diff(np.concatenate([first, [len(window)]]))
            start, anchor = window[first], anchor[first]
            row = np.searchsorted(texts.offsets, start, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(rolling.of(anchor, anchor + ANCHOR).view(np.int64)),
                 pa.array(rolling.of(start, start + count + LENGTH - 1).view(np.int64)),
                 batch.column(0).slice(texts.first, texts.rows).take(pa.array(row)),
                 pa.array(start - texts.offsets[row]), pa.array(count.astype(np.int32))],
                names=["anchor", "digest", "doc_id", "start", "windows"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text."""
    for texts, row, fields in _wanted(batches):
        start = fields.field("start").to_numpy() + texts.offsets[row]
        end = start + fields.field("windows").to_numpy() + LENGTH - 1
        yield pa.RecordBatch.from_arrays(
            [*(fields.field(n) for n in ("share", "spread", "anchor", "digest", "n")),
             pa.array([texts.data[a:b].tobytes() for a, b in zip(start, end)], pa.binary())],
            names=["share", "spread", "anchor", "digest", "n", "bytes"])


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Texts, np.ndarray, pa.StructArray]]:
    """Pieces of the texts with their wanted stretches and the text each of these is in."""
    for batch in batches:
        for texts in pieces(batch.column(0)):
            wanted = batch.column(1).slice(texts.first, texts.rows)
            yield texts, np.repeat(np.arange(texts.rows), np.diff(wanted.offsets.to_numpy())), wanted.flatten()


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of the stretches, which come sorted by share; those of one share stay together.

    For anchors spread over several shares, rows with a ``core`` follow, which name the different windows of each
    stretch: the hash of what neighbouring ones have in common, and their places and own hashes.
    """
    names = ["anchor", "digest", "low", "high", "core", "named"]
    places = pa.list_(pa.struct([("low", pa.int64()), ("window", pa.int64())]))

    def indexed(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows).combine_chunks()
        texts = table.column("bytes").combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        found = repeated(data, offsets, table.column("n").to_numpy(), LENGTH)

        edge = np.diff(np.concatenate([[False], found, [False]]).astype(np.int8))
        low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        row = np.searchsorted(offsets, low, side="right") - 1
        anchor, digest, spread = (table.column(n).to_numpy() for n in ("anchor", "digest", "spread"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[row]), pa.array(digest[row]), pa.array(low - offsets[row]), pa.array(high - offsets[row]),
             pa.nulls(len(row), pa.int64()), pa.nulls(len(row), places)], names=names)
        if not spread.any():
            return
        rolling, at = RollingHash(data), np.arange(len(data))
        row = np.repeat(np.arange(len(spread)), np.diff(offsets))
        start = at[:len(data) - ANCHOR + 1]
        anchors = np.flatnonzero(rolling.of(start, start + ANCHOR).view(np.int64) == anchor[row[start]])
        anchors = anchors[np.searchsorted(anchors, offsets[:-1])]  # the first one in each stretch
        at = at[spread[row] & (at + LENGTH <= offsets[1:][row])]
        window, first = np.unique(rolling.of(at, at + LENGTH).view(np.int64), return_index=True)
        order = np.argsort(first)
        window, at = window[order], at[first[order]]
        row = row[at]
        core = anchors[row] - (anchors[row] - at) // NAMED * NAMED
        new = np.flatnonzero(np.concatenate([[True], core[1:] != core[:-1]]))
        core, of = core[new], row[new]
        named = pa.StructArray.from_arrays([pa.array(at - offsets[row]), pa.array(window)], names=["low", "window"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[of]), pa.array(digest[of]), pa.nulls(len(of), pa.int64()), pa.nulls(len(of), pa.int64()),
             pa.array(rolling.of(core, core + LENGTH - NAMED + 1).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.append(new, len(at)), pa.int32()), named)], names=names)

    rest: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        group = batch.column("share").to_numpy()
        length = np.diff(np.frombuffer(batch.column("bytes").buffers()[1], dtype=np.int32)[
            batch.column("bytes").offset:][:len(batch) + 1])
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else []
        done, last = 0, rest[-1].column("share")[-1].as_py() if rest else None
        sums = np.concatenate([[0], np.cumsum(length)])
        for at in starts:
            if size + sums[at] - sums[done] >= INDEX_BYTES and (at or (rest and group[0] != last)):
                if at > done:
                    rest.append(batch.slice(done, at - done))
                yield from indexed(rest)
                rest, size, done = [], 0, at
        if len(batch) > done:
            rest.append(batch.slice(done))
            size += sums[-1] - sums[done]
    if rest:
        yield from indexed(rest)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            text = (text.as_py() or "").encode()
            kept, at, count = hashlib.sha256(), 0, 0
            removed, runs = 0, []
            for low, high in sorted((s["low"], s["high"]) for s in spans.as_py() or ()):
                if runs and low <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], high)
                else:
                    runs.append([low, high])
            for low, high in runs:
                kept.update(text[at:low])
                at, removed, count = high, removed + high - low, count + 1
            kept.update(text[at:])
            out.append((len(text), removed, count, kept.hexdigest(), [{"low": a, "high": b} for a, b in runs]))
        columns = list(zip(*out)) if out else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string()),
             pa.array(columns[4], pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])


def remove_repeated_bytes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every text without its repeated 200-byte strings.

    A byte goes if any 200-byte string over it also starts elsewhere, in the same text or another; all copies
    go, the first included.  Texts count as UTF-8 bytes, and no string spans two of them.  Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the bytes left) and removed (the runs
    as low and high byte, high exclusive).  A null text is an empty one.  Ids must be unique; a row with a null
    id is compared with nothing and stays whole.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    runs = materialize(spark, docs.where("doc_id is not null").mapInArrow(
        _stretches, "anchor long, digest long, doc_id long, start long, windows int"))
    often = materialize(spark, runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    shared = materialize(spark, runs.join(often, "anchor", "left_semi"))
    release(spark, runs, often)

    different = materialize(spark, shared.groupBy("anchor", "digest", "windows").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("at")))
    # The windows of an anchor with a single stretch repeat with it; only different stretches need an index.
    sizes = different.groupBy("anchor").agg(F.count("*").alias("c"))
    sized = materialize(spark, different.join(sizes, "anchor"))
    alone = sized.where("c = 1").select("anchor", "digest", F.lit(0).cast("long").alias("low"), F.col("windows").cast("long").alias("high"))

    shares = F.ceil(F.col("c") / SHARE_STRETCHES)
    wanted = sized.where("c > 1").groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_list(F.struct(
        F.xxhash64("anchor", F.pmod(F.xxhash64("digest"), shares)).alias("share"), (shares > 1).alias("spread"),
        "anchor", "digest", F.col("at.start").alias("start"), "windows", "n")).alias("wanted"))
    cut = docs.join(wanted, "doc_id").select("text", "wanted").mapInArrow(
        _cut, "share long, spread boolean, anchor long, digest long, n long, bytes binary")
    indexed = materialize(spark, cut.repartition("share").sortWithinPartitions("share").mapInArrow(
        _index, "anchor long, digest long, low long, high long, core long, named array<struct<low:long,window:long>>"))
    cores = indexed.where("core is not null")
    again = cores.groupBy("core").agg(F.count("*").alias("c")).where("c > 1")
    named = materialize(spark, cores.join(again, "core", "left_semi").select("anchor", "digest", F.inline("named")))
    # A window has at most one row from each index, however frequent it is.
    across = named.groupBy("window").agg(F.count("*").alias("c")).where("c > 1")
    matched = named.join(across, "window", "left_semi").select("anchor", "digest", "low", (F.col("low") + 1).alias("high"))
    found = indexed.where("core is null").drop("core", "named").unionByName(matched).unionByName(alone)

    spans = (shared.join(found, ["anchor", "digest"])
             .select("doc_id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + LENGTH - 1).alias("high"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans")))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                 "removed array<struct<low:long,high:long>>")
