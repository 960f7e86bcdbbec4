"""Removal of repeated runs of lines, found by winnowing over line hashes.

The smallest line hash in every window of ``run_lines`` lines is that window's fingerprint; shorter windows
have one too if they hold many words, so a long paragraph counts however few lines it takes.  Equal runs
have equal windows and so equal fingerprints, which makes a fingerprint that occurs in one place only
proof that nothing around it repeats; most lines end there.  Around the shared fingerprints, matching
windows are joined with their first occurrence, and those that meet or overlap make one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from paysplit.session import materialize, release

RUN_LINES = 3
RUN_WORDS = 50         # with so many words, fewer lines are a run too


def repeated_runs(documents: DataFrame, run_lines: int = RUN_LINES,
                  id_col: str = "doc_id", text_col: str = "text", run_words: int = RUN_WORDS) -> DataFrame:
    """Runs of at least ``run_lines`` lines or ``run_words`` words that occur earlier, in order of id and line.

    Returns doc_id, first_line and last_line (from 0, blank lines included in the count), n_lines (without
    them), source_doc_id and source_line (place of the earlier run among its document's lines with words).
    Blank lines are passed over.  A run may repeat an earlier part of its own document.  Runs
    consist of whole lines.  Null, empty and shorter texts have none.
    """
    spark = documents.sparkSession
    lines = F.filter(
        F.transform(F.split(F.col(text_col).cast("string"), "\n"), lambda x, i: F.struct(
            i.alias("line"), F.xxhash64(x).alias("hash"), F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))),
        lambda x: x["words"] > 0)
    marked = (documents.select(F.col(id_col).alias("doc_id"), lines.alias("lines"))
              .where(F.size("lines") > 0)
              .select("doc_id", *(F.col(f"lines.{c}").alias(c) for c in ("line", "hash", "words"))))

    def windows_of(n):
        def window(i):
            return F.slice("hash", i + 1, n)

        def counts(i):
            inside = i + n <= F.size("hash")
            if n == run_lines:
                return inside
            return inside & (sum(F.get("words", i + j) for j in range(n)) >= run_words)

        starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size("hash") - n, F.lit(0))), counts)
        return F.transform(starts, lambda i: F.struct(
            i.alias("at"), (i + n).alias("end"), F.array_min(window(i)).alias("mark"), F.xxhash64(window(i)).alias("run"),
            (i + F.array_position(window(i), F.array_min(window(i)))).alias("mark_at")))

    windows = materialize(spark, marked.select("doc_id", "line", F.explode(F.concat(
        *(windows_of(n) for n in range(1, run_lines + 1)))).alias("w"))
        .select("doc_id", "w.*", F.get("line", "w.at").alias("first_line"), F.get("line", F.col("w.end") - 1).alias("last_line")))

    place = F.struct("doc_id", "mark_at")
    shared = windows.groupBy("mark").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("mark")
    near = windows.join(shared, "mark", "left_semi")
    here = F.struct("doc_id", "at")
    firsts = near.groupBy("run").agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first <> last")
    later = (near.join(firsts.select("run", "first"), "run").where(here > F.col("first"))
             .select("doc_id", "at", "end", "first_line", "last_line", F.col("first.doc_id").alias("source_doc_id"),
                     F.col("first.at").alias("source_line"), (F.col("at") - F.col("first.at")).alias("shift")))
    order = Window.partitionBy("doc_id", "source_doc_id", "shift").orderBy("at", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = materialize(spark, later.withColumn("new", F.when(F.col("at") <= reached, 0).otherwise(1))
                       .withColumn("island", F.sum("new").over(order))
                       .groupBy("doc_id", "source_doc_id", "shift", "island").agg(
        F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"),
        (F.max("end") - F.min("at")).alias("n_lines"), F.min("source_line").alias("source_line")))
    release(spark, windows)
    return runs.select("doc_id", "first_line", "last_line", "n_lines", "source_doc_id", "source_line")


def drop_repeated_runs(documents: DataFrame, run_lines: int = RUN_LINES,
                       id_col: str = "doc_id", text_col: str = "text", run_words: int = RUN_WORDS) -> DataFrame:
    """The documents without runs of lines that occur earlier; their first occurrence stays.

    Every row and column stays; the text column loses its repeated runs, and removed_lines (replaced if the
    input has one) counts the removed lines.  A text that repeats earlier lines throughout becomes empty.
    A null text stays null, and a row without an id stays whole; rows that repeat an id are cut alike.
    """
    runs = repeated_runs(documents, run_lines, id_col, text_col, run_words)
    cuts = runs.groupBy(F.col("doc_id").alias("_cut_id")).agg(
        F.collect_set(F.struct("first_line", "last_line")).alias("_cuts"))
    lines = F.split(F.col(text_col).cast("string"), "\n")
    kept = F.filter(lines, lambda x, i: ~F.exists("_cuts", lambda c: i.between(c["first_line"], c["last_line"])))
    # Cuts grow with the documents, so they are never broadcast: small and large tables take the same way.
    joined = documents.join(cuts.hint("merge"), F.col(id_col) == F.col("_cut_id"), "left").withColumn(
        "_kept", F.when(F.col("_cuts").isNotNull(), kept))
    return (joined.withColumn("removed_lines", F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)))
            .withColumn(text_col, F.when(F.col("_kept").isNull(), F.col(text_col)).otherwise(F.array_join("_kept", "\n")))
            .drop("_cut_id", "_cuts", "_kept"))
