"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the sets of their five-word shingles have a Jaccard similarity of
at least 0.75; documents connected by links form one component.

A table key made of four minima would need four minhash functions a table.  Here two collections
of 16 two-minima keys are computed from 64 functions, and every pair of a left and a right key
gives one of 256 tables: the minhash work is the square root of what as many independent tables
take.  A linked pair meets in no table with a probability under 4 in a million.

How the work is kept bounded on copies and common text:

* Documents with equal shingle sets are one node from the start.
* First, the members of a bucket are compared with one pivot, in the 16 tables of the i-th left and
  right keys.  That joins nearly all copies.
* A table key can only be shared with another group where both halves are, so keys in all 256 tables are
  formed from such halves only; almost all documents end there.
* In these tables, only nodes outside a bucket's largest group are left to compare.  That is done in
  blocks of bounded size, kept in arrays, so that no link is lost and pairs never become rows.
* Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.llm.components import components
from paysplit.llm.text_arrays import U64, mix, pieces, shingles, words
from paysplit.session import materialize, release

SHINGLE_WORDS = 5
MIN_PERCENT = 75
COLLECTION = 16          # keys in each of the two collections; their product is the number of tables
MINIMA = 2               # minima in each key of a collection
BLOCK = 1000             # documents on either side of a block comparison
FILTER_ROWS = 1 << 18    # most rows of the broadcast filter of ids, 64 bits each

_FACTORS = mix(np.arange(1, 2 * COLLECTION * MINIMA + 1, dtype=U64)) | U64(1)
_SHIFTS = mix(np.arange(1001, 2 * COLLECTION * MINIMA + 1001, dtype=U64))


def _distinct_shingles(texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, one after another, and where each row starts."""
    hashes, rows = shingles(words(texts, lower=True), n)
    bounds = np.searchsorted(rows, np.arange(texts.rows + 1))
    for low, high in zip(bounds[:-1], bounds[1:]):
        hashes[low:high].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _sketch(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for texts in pieces(batch.column(1)):
                hashes, first = _distinct_shingles(texts, n)
                count = np.diff(first)
                full = np.flatnonzero(count)
                sums = np.zeros((2, texts.rows), dtype=U64)
                keys = np.zeros((texts.rows, 2 * COLLECTION), dtype=U64)
                if len(full):
                    at = first[full]
                    for i in range(2):
                        sums[i, full] = np.add.reduceat(mix(hashes + U64(i + 1)), at)
                    for i in range(2 * COLLECTION):
                        key = np.full(len(full), i + 1, dtype=U64)
                        for j in range(i * MINIMA, (i + 1) * MINIMA):
                            key = mix(key + np.minimum.reduceat(hashes * _FACTORS[j] + _SHIFTS[j], at))
                        keys[full, i] = key
                flat = pa.array(keys.reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(texts.first, texts.rows), pa.array(count, pa.int64()),
                     pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(texts.rows + 1, dtype=np.int32) * 2 * COLLECTION, flat)],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "keys"])
    return run


def _compare(percent: int, n: int):
    """Links between a block's queries and all its members, as a forest over their groups."""
    def run(block: pa.Table) -> pa.Table:
        node = block.column("node").to_numpy()
        group = block.column("grp").to_numpy()
        asks = np.flatnonzero(block.column("asks").to_numpy(zero_copy_only=False))
        sets = []
        for texts in pieces(block.column("text")):
            hashes, bounds = _distinct_shingles(texts, n)
            sets += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        size = np.array([len(s) for s in sets])
        first = np.concatenate([[0], np.cumsum(size)])
        known, codes = np.unique(np.concatenate(sets), return_inverse=True)
        parent = {g: g for g in group.tolist()}

        def root(g: int) -> int:
            while parent[g] != g:
                parent[g] = parent[parent[g]]
                g = parent[g]
            return g

        links = []
        mark = np.zeros(len(known), dtype=np.int32)
        for q in asks:
            own = codes[first[q]:first[q + 1]]
            mark[own] = 1
            common = np.add.reduceat(mark[codes], first[:-1])
            mark[own] = 0
            near = np.flatnonzero(100 * common >= percent * (size + size[q] - common))
            for other in near:
                a, b = root(int(group[q])), root(int(group[other]))
                if a != b:
                    parent[a] = b
                    links.append((node[q], node[other]))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Each document's number of shingles, component and whether it is the one that is kept.

    Returns doc_id, n_shingles, component_id (the smallest id reachable by links) and kept (true for
    that document).  Letters A-Z count as lower case.  A text of fewer than ``shingle_words`` words is
    one shingle; a null, empty or blank text has none, is linked with nothing and is kept.  Rows that
    repeat an id count as one document.  Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = materialize(spark, docs.mapInArrow(
        _sketch(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"))
    nodes = materialize(spark, sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")))

    pairs = materialize(spark, _pivot_pairs(nodes, min_percent))
    groups = None
    links: list[DataFrame] = []
    for blocks in (lambda: _pivot_blocks(pairs), lambda: _rest_blocks(nodes, groups)):
        rows = materialize(spark, blocks())
        # Texts travel to the blocks, where their sets are made: hashes take several times the space.
        texts = _probably_in(docs.withColumnRenamed("doc_id", "node"), rows)
        links.append(materialize(spark, texts.join(rows, "node").groupBy("block", "left", "right")
                                 .applyInArrow(_compare(min_percent, shingle_words), "a long, b long")))
        if groups is None:
            groups = materialize(spark, components(links[0]))
        elif not links[1].isEmpty():
            joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links[1])
            groups = materialize(spark, components(joined))
        release(spark, rows)
    release(spark, pairs, *links)

    of_set = (nodes.select("set_a", "set_b", "node").join(groups, "node", "left")
              .select("set_a", "set_b", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sketches.drop("keys").join(of_set, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _probably_in(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts whose node is in ``rows`` and a few others, so that the join that follows moves little else.

    Nodes set bits in a table of fixed size, which is small enough to broadcast however many there are.
    """
    word, bit = f"pmod(xxhash64(node), {FILTER_ROWS})", "shiftleft(1L, int(shiftright(xxhash64(node), 40) & 63))"
    bits = rows.groupBy(F.expr(word).alias("word")).agg(F.bit_or(F.expr(bit)).alias("bits"))
    return (texts.withColumn("word", F.expr(word)).join(F.broadcast(bits), "word")
            .where(F.expr(f"bits & {bit} <> 0")).select(texts.columns))


def _tables(nodes: DataFrame) -> DataFrame:
    """(bucket, node, grp): a node's keys in all tables where other groups may stand in its bucket.

    Both halves of such a key are shared with another group, so nodes that are already connected drop out early.
    """
    halves = nodes.select("node", "grp", F.posexplode("keys").alias("place", "half"))
    shared = halves.groupBy("half").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low <> high").select("half")
    live = halves.join(shared, "half", "left_semi").groupBy("node", "grp").agg(
        F.collect_list(F.when(F.col("place") < COLLECTION, F.col("half"))).alias("left"),
        F.collect_list(F.when(F.col("place") >= COLLECTION, F.col("half"))).alias("right"))
    return (live.select("node", "grp", "right", F.explode("left").alias("l"))
            .select("node", "grp", "l", F.explode("right").alias("r"))
            .select("node", "grp", F.xxhash64("l", "r").alias("bucket")))


def _pivot_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """(pivot, node) in the tables of the i-th left and right keys, where their sizes allow a link."""
    tables = nodes.select("node", "n", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(COLLECTION - 1)),
        lambda i: F.xxhash64(F.get("keys", i), F.get("keys", i + COLLECTION)))).alias("bucket"))
    pivots = tables.groupBy("bucket").agg(
        F.count("*").alias("c"), F.min(F.struct(F.xxhash64("node").alias("h"), "node", "n")).alias("p")).where("c > 1")
    pivots = pivots.select("bucket", F.col("p.node").alias("pivot"), F.col("p.n").alias("pivot_n"))
    fits = F.least("n", "pivot_n") * 100 >= F.greatest("n", "pivot_n") * percent
    return tables.join(pivots, "bucket").where((F.col("node") != F.col("pivot")) & fits).select("pivot", "node").distinct()


def _parts(count: F.Column | str) -> F.Column:
    return F.ceil(F.col(count) / BLOCK).cast("int") if isinstance(count, str) else F.ceil(count / BLOCK).cast("int")


def _pivot_blocks(pairs: DataFrame) -> DataFrame:
    """Blocks that compare each pivot with its nodes."""
    parts = pairs.groupBy("pivot").agg(_parts(F.count("*")).alias("parts"))
    members = pairs.join(parts, "pivot").select(
        F.col("pivot").alias("block"), F.lit(0).alias("left"),
        F.expr("int(pmod(xxhash64(node), parts))").alias("right"), "node", F.col("node").alias("grp"),
        F.lit(False).alias("asks"))
    pivots = parts.select(
        F.col("pivot").alias("block"), F.lit(0).alias("left"),
        F.explode(F.expr("sequence(0, parts - 1)")).alias("right"), F.col("pivot").alias("node"),
        F.col("pivot").alias("grp"), F.lit(True).alias("asks"))
    return members.unionByName(pivots)


def _rest_blocks(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks for the buckets of all tables whose members are still in several groups.

    Each such bucket goes to its largest group.  The nodes outside that group are compared with each
    other and with the whole group, in a grid of blocks.
    """
    placed = nodes.join(groups, "node", "left").select("node", "keys", F.coalesce("component", "node").alias("grp"))
    tables = _tables(placed)
    most = (tables.groupBy("bucket", "grp").agg(F.count("*").alias("c"))
            .groupBy("bucket").agg(F.max(F.struct("c", "grp")).getField("grp").alias("block"), F.count("*").alias("groups"))
            .where("groups > 1").select("bucket", "block"))
    outside = materialize(nodes.sparkSession, tables.join(most, "bucket").where("grp <> block").select("block", "node", "grp").distinct())
    inside = placed.join(outside.select(F.col("block").alias("grp")).distinct(), "grp", "left_semi").select(
        F.col("grp").alias("block"), "node", "grp")
    family = outside.unionByName(inside)
    asks = F.col("grp") != F.col("block")
    counts = family.groupBy("block").agg(_parts(F.count_if(asks)).alias("lefts"), _parts(F.count("*")).alias("rights"))
    rows = family.join(counts, "block").withColumn("h", F.xxhash64("node"))
    members = rows.select("block", F.explode(F.expr("sequence(0, lefts - 1)")).alias("left"),
                          F.expr("int(pmod(h, rights))").alias("right"), "node", "grp", F.lit(False).alias("asks"))
    queries = rows.where(asks).select(
        "block", F.expr("int(pmod(h, lefts))").alias("left"),
        F.explode(F.expr("sequence(0, rights - 1)")).alias("right"), "node", "grp", F.lit(True).alias("asks"))
    return members.unionByName(queries)
