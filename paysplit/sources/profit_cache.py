"""The barcode -> profit cache: versions that add entries, fetched answers and the legacy JSON file.

Layout under the store root::

    entries/v=<n>/         the entries that version n added, written once, never overwritten
    answers/base=<n>/<id>/ answers fetched while refreshing version n, written right after asking

The cache of a version is its own entries and those of all versions before; entries never change.  A refresh
asks the lookup service only for barcodes neither cached nor already answered, stores those answers, then
writes them as the next version.  A rerun after a stop therefore asks nothing already stored, readers of the
old version are never disturbed, and each earlier cache can still be read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from paysplit.operators.lookup import CACHE_SCHEMA, merge_cache
from paysplit.session import materialize
from paysplit.sources.storage import child_dirs, exists, is_committed

FAILURE_MARKER = "NA"


class ProfitCacheStore:
    """A cache under ``root``.  Fetched answers are stored after about ``answers_per_write`` lookups each, so that a
    stop in a long refresh loses no more than those; a lookup service may name a number that suits it."""

    def __init__(self, spark: SparkSession, root: str, answers_per_write: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.answers_per_write = answers_per_write

    def _entries_path(self, version: int) -> str:
        return f"{self.root}/entries/v={version}"

    def _answers_path(self, base: int) -> str:
        return f"{self.root}/answers/base={base}"

    def versions(self) -> list[int]:
        found = []
        for name in child_dirs(self.spark, f"{self.root}/entries"):
            if name.startswith("v=") and is_committed(self.spark, self._entries_path(int(name[2:]))):
                found.append(int(name[2:]))
        return sorted(found)

    def _next_free(self, version: int) -> int:
        """The first version number at or after ``version`` with no folder (a stopped write leaves one)."""
        taken = {int(d[2:]) for d in child_dirs(self.spark, f"{self.root}/entries") if d.startswith("v=")}
        while version in taken:
            version += 1
        return version

    def latest_version(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame:
        """The cache of a version, by default the newest."""
        paths = [self._entries_path(v) for v in self.versions() if version is None or v <= version]
        if not paths:
            return self.spark.createDataFrame([], CACHE_SCHEMA)
        return self.spark.read.schema(CACHE_SCHEMA).parquet(*paths)

    def add(self, entries: DataFrame) -> DataFrame:
        """Writes entries of barcodes that the cache lacks as the next version; returns the new cache."""
        latest = self.latest_version()
        version = self._next_free(0 if latest is None else latest + 1)
        entries.select("barcode", "profit", "failed").write.mode("errorifexists").parquet(self._entries_path(version))
        return self.read(version)

    def seed(self, cache: DataFrame) -> DataFrame:
        """Writes the first version if the store holds none; returns the newest cache."""
        return self.add(cache) if self.latest_version() is None else self.read()

    def stored_answers(self, base: int) -> DataFrame:
        root = self._answers_path(base)
        runs = [d for d in child_dirs(self.spark, root) if is_committed(self.spark, f"{root}/{d}")]
        if not runs:
            return self.spark.createDataFrame([], CACHE_SCHEMA)
        return self.spark.read.schema(CACHE_SCHEMA).parquet(*[f"{root}/{d}" for d in runs])

    def store_answers(self, base: int, answers: DataFrame) -> None:
        path = f"{self._answers_path(base)}/{uuid.uuid4().hex}"
        answers.select("barcode", "profit", "failed").write.mode("errorifexists").parquet(path)

    def look_up(self, wanted: DataFrame, answer, first: DataFrame | None = None,
                answers_per_write: int | None = None) -> tuple[DataFrame, DataFrame | None]:
        """The cache with an entry for every barcode of ``wanted``, and the entries that the store lacks, if any.

        ``answer(barcodes) -> DataFrame[barcode, profit, failed]`` is asked for the barcodes that are neither
        cached nor answered yet, and evaluated by exactly one write each, so no barcode is asked for again. No
        version is written. ``first`` stands for the cache of a store without versions.
        """
        base, per_write = self.latest_version(), self.answers_per_write or answers_per_write
        old = self.read(base) if base is not None or first is None else materialize(self.spark, first)
        key = -1 if base is None else base
        # The work list is read three times below; it is computed once.
        todo = materialize(self.spark, wanted.select("barcode").distinct()
                           .join(old.select("barcode"), "barcode", "left_anti"))
        pending = todo.join(self.stored_answers(key).select("barcode"), "barcode", "left_anti")
        blocks = -(-pending.count() // per_write) if per_write else 1 - pending.isEmpty()
        for block in range(blocks):
            self.store_answers(key, answer(pending.where(F.pmod(F.xxhash64("barcode"), F.lit(blocks)) == block)))
        answered = self.stored_answers(key).join(todo, "barcode", "left_semi")
        if answered.isEmpty():
            return old, old if base is None else None
        cache = merge_cache(old, answered)
        return cache, cache if base is None else answered

    def refresh(self, wanted: DataFrame, answer, answers_per_write: int | None = None) -> DataFrame:
        """Caches every barcode of ``wanted`` (one column ``barcode``) not cached yet, as ``look_up`` finds them."""
        cache, new = self.look_up(wanted, answer, answers_per_write=answers_per_write)
        return cache if new is None else self.add(new)


def write_cache_file(cache: DataFrame, path: str, entries_per_file: int = 100_000) -> None:
    """Writes cache entries as JSON objects ``{"<barcode>": <profit or "NA">, ...}``, about ``entries_per_file`` in each file."""
    files = -(-cache.count() // entries_per_file)
    member = F.when(F.col("failed"), F.to_json(F.create_map("barcode", F.lit(FAILURE_MARKER)))).otherwise(
        F.to_json(F.create_map("barcode", "profit")))
    (cache.select(F.pmod(F.xxhash64("barcode"), F.lit(max(files, 1))).alias("part"),
                  F.substr(member, F.lit(2), F.length(member) - 2).alias("member"))
     .groupBy("part").agg(F.concat(F.lit("{"), F.array_join(F.collect_list("member"), ", "), F.lit("}")).alias("value"))
     .write.mode("errorifexists").partitionBy("part").text(path))


def load_cache_file(spark: SparkSession, path: str) -> DataFrame:
    """Reads a saved cache file (or folder of them): one row per member of each JSON object.

    Each file holds one object, indented or not; invalid JSON fails.  Values are numbers or the failure
    marker "NA".  A missing path gives no rows.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    try:
        files = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return spark.createDataFrame([], CACHE_SCHEMA)
    members = F.variant_get(F.parse_json(F.col("value")), "$", "map<string,variant>")
    entries = files.where(F.trim("value") != "").select(F.explode(members).alias("barcode", "v"))
    marker = F.try_variant_get(F.col("v"), "$", "string") == FAILURE_MARKER
    failed = F.coalesce(marker & (F.schema_of_variant(F.col("v")) == "STRING"), F.lit(False))
    return entries.select(
        "barcode",
        F.when(~failed, F.try_variant_get(F.col("v"), "$", "double")).alias("profit"),
        failed.alias("failed"),
    )
