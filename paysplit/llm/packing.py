"""Packing of documents into training sequences of several permitted lengths.

Best fit in decreasing order: a text goes where it leaves the least room.  When it fits nowhere, the
sequence length with the least cost for each token it can still be filled with is opened, and at the
end every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.session import materialize

CAPACITIES = (1024, 2048, 4096, 8192)
# Cost of a sequence besides its tokens, padding included, in tokens.
SEQUENCE_COST = 64
# Pieces packed together; each group is packed on its own, so groups spread over the cluster.
GROUP_PIECES = 50_000


def pack(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES,
         sequence_cost: int = SEQUENCE_COST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset in it and its final length, for pieces given by decreasing length."""
    sizes = sorted(capacities)
    later = int(sum(lengths))
    rooms: list[int] = []                 # distinct free rooms, ascending
    by_room: dict[int, list[int]] = {}    # sequences with that room
    used: list[int] = []
    capacity: list[int] = []
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(map(int, lengths)):
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            sequence = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        else:
            room = min((c for c in sizes if c >= length), key=lambda c: ((c + sequence_cost) / min(c, later), c))
            sequence = len(used)
            used.append(0)
            capacity.append(room)
        place[i], offset[i] = sequence, used[sequence]
        used[sequence] += length
        later -= length
        room -= length
        if room:
            if room not in by_room:
                insort(rooms, room)
                by_room[room] = []
            by_room[room].append(sequence)
    final = np.array(sizes)[np.searchsorted(sizes, used)] if used else np.zeros(0, np.int64)
    return place, offset, final[place] if used else place


def _pack_group(capacities: tuple[int, ...], sequence_cost: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("first_token", "ascending")])
        place, offset, size = pack(group.column("n_tokens").to_numpy(), capacities, sequence_cost)
        number = group.column("grp").to_numpy().astype(np.int64) * GROUP_PIECES * 4 + place
        return pa.table([group.column("doc_id"), group.column("first_token"), group.column("n_tokens"),
                         pa.array(number), pa.array(offset), pa.array(size.astype(np.int64))],
                        names=["doc_id", "first_token", "n_tokens", "sequence_id", "sequence_offset", "sequence_length"])
    return run


def pack_documents(documents: DataFrame, capacities: Sequence[int] = CAPACITIES, sequence_cost: int = SEQUENCE_COST,
                   id_col: str = "doc_id", text_col: str = "text", tokens_col: str | None = None) -> DataFrame:
    """Where each document's tokens go: one row for each piece of a document.

    ``tokens_col`` names a column of token counts; without it, words are the tokens.  A document longer
    than the longest permitted length is cut into pieces of that length and a rest.  Returns doc_id,
    first_token and n_tokens of the piece, sequence_id, sequence_offset and sequence_length.  Documents
    without tokens (null, empty or blank) need no room: their row has 0 tokens and null for the rest.
    """
    spark = documents.sparkSession
    longest = max(capacities)
    tokens = F.col(tokens_col) if tokens_col else F.regexp_count(F.col(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    counted = materialize(spark, documents.select(
        F.col(id_col).alias("doc_id"), F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("long").alias("n")))
    cut = (counted.where("n > 0")
           .select("doc_id", "n", F.explode(F.expr(f"sequence(0L, n - 1, {longest}L)")).alias("first_token"))
           .select("doc_id", "first_token", F.least(F.col("n") - F.col("first_token"), F.lit(longest)).alias("n_tokens")))
    pieces = counted.agg(F.sum(F.ceil(F.col("n") / longest))).first()[0] or 0
    groups = pieces // GROUP_PIECES + 1
    packed = (cut.withColumn("grp", F.pmod(F.xxhash64("doc_id", "first_token"), F.lit(groups)))
              .groupBy("grp").applyInArrow(_pack_group(tuple(capacities), sequence_cost),
                                           "doc_id long, first_token long, n_tokens long, sequence_id long, "
                                           "sequence_offset long, sequence_length long"))
    none = F.lit(None).cast("long")
    return packed.unionByName(counted.where("n = 0").select(
        "doc_id", F.lit(0).cast("long").alias("first_token"), F.lit(0).cast("long").alias("n_tokens"),
        none.alias("sequence_id"), none.alias("sequence_offset"), none.alias("sequence_length")))
