"""Benchmark passages in training documents, found with spaced seeds.

A spaced seed hashes the words at the marked positions of a mask and ignores the others, so a passage
with replaced words still shares seeds with its original as long as the replacements fall into gaps of
a mask somewhere.  Where a document and a benchmark item share a seed, the words around it are compared
in place, and the passage counts when it agrees well enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysplit.session import materialize, release

# Marked (1) and ignored (0) word positions.
MASKS = ("1101001011", "111010010011")
# A passage's score is its agreeing words less this much for every other word inside it.
MISS_COST = 1
# Least score; for short items, this share of their words.
MIN_SCORE = 13
MIN_SHARE = 0.6
# Seed tables up to this measured size are sent to every executor; larger ones are joined by shuffle.
BROADCAST_BYTES = 32 << 20


def _words(text: Column) -> Column:
    """Hashes of the words, letters in either case being equal."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), ""), lambda w: F.xxhash64(w))


def _seeds(masks: Sequence[str]) -> Column:
    """Seed hashes of all positions, one mask after another, of columns ``words`` and ``n``."""
    def of(number: int, mask: str) -> Column:
        marked = [i for i, m in enumerate(mask) if m == "1"]
        return F.when(F.col("n") >= len(mask), F.transform(
            F.sequence(F.lit(0), F.col("n") - len(mask)),
            lambda i: F.xxhash64(F.lit(number), *[F.get("words", i + o) for o in marked]))).otherwise(
            F.array().cast("array<bigint>"))
    return F.concat(*[of(i, m) for i, m in enumerate(masks)])


def _place(masks: Sequence[str]) -> Column:
    """Word position of the seed at ``seq`` in the result of ``_seeds``."""
    at, start = F.col("seq"), F.lit(0)
    out = F.lit(None).cast("int")
    for mask in masks:
        count = F.greatest(F.col("n") - len(mask) + 1, F.lit(0))
        out = F.when(at >= start, at - start).otherwise(out)
        start = start + count
    return out


def contaminated_passages(documents: DataFrame, benchmark: DataFrame, masks: Sequence[str] = MASKS,
                          id_col: str = "doc_id", text_col: str = "text",
                          item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Passages of benchmark items in the documents, up to replaced words.

    Returns doc_id, item_id, first_word (where the item's first word would stand; negative if the document
    starts later), agreeing (words equal in place) and score, one row for each place of an item.  Items
    shorter than the longest mask are also looked up whole.  Null, empty and blank texts and items match
    nothing; rows with a null id are passed over; equal rows are reported once.
    """
    spark = documents.sparkSession
    items = materialize(spark, benchmark.select(
        F.col(item_id_col).alias("item_id"), _words(F.col(item_text_col).cast("string")).alias("words"))
        .withColumn("n", F.size("words")).where("n > 0 and item_id is not null"))
    longest = max(map(len, masks))
    short = [r[0] for r in items.where(F.col("n") < longest).select("n").distinct().orderBy("n").collect()]
    masks = [*masks, *("1" * n for n in short)]
    docs = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")

    seeds = materialize(spark, items.select("item_id", "n", F.posexplode(_seeds(masks)).alias("seq", "seed"))
                        .select("item_id", "seed", _place(masks).alias("item_at")).distinct())
    small = seeds.count() * 24 <= BROADCAST_BYTES
    own = (docs.select("doc_id", _words(F.col("text")).alias("words")).withColumn("n", F.size("words"))
           .select("doc_id", "n", F.posexplode(_seeds(masks)).alias("seq", "seed")))
    hits = materialize(spark, own.join(F.broadcast(seeds) if small else seeds, "seed").select(
        "doc_id", "item_id", (_place(masks) - F.col("item_at")).alias("first_word")).distinct())

    words = (docs.join(hits.select("doc_id").distinct(), "doc_id", "left_semi")
             .select("doc_id", _words(F.col("text")).alias("own")))
    agrees = F.transform("words", lambda w, i: F.coalesce(
        (i + F.col("first_word") >= 0) & (F.get("own", i + F.col("first_word")) == w), F.lit(False)))
    best = F.aggregate("agrees", F.struct(F.lit(0).alias("run"), F.lit(0).alias("best")), _longest_run, lambda s: s["best"])
    found = materialize(spark, hits.join(words, "doc_id").join(items, "item_id").withColumn("agrees", agrees).select(
        "doc_id", "item_id", "first_word", F.size(F.filter("agrees", lambda x: x)).alias("agreeing"),
        best.alias("score"), "n").distinct())
    release(spark, seeds, hits)
    return found.where(F.col("score") >= F.least(F.lit(MIN_SCORE), F.ceil(F.col("n") * MIN_SHARE))).drop("n")


def _longest_run(state: Column, agrees: Column) -> Column:
    """Score of the best passage so far; a passage whose score falls to 0 ends."""
    run = F.greatest(state["run"] + F.when(agrees, 1).otherwise(-MISS_COST), F.lit(0))
    return F.struct(run.alias("run"), F.greatest(state["best"], run).alias("best"))
