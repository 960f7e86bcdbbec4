"""Session helpers: the shared work folder and lineage cuts.

Intermediate tables (profit-cache snapshots, stream checkpoints, checkpointed
stages) live under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor.  Only a local-mode
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Root of this library's intermediate tables, from ``spark.checkpoint.dir``."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; a cluster run cannot use a local temp folder")
        base = tempfile.mkdtemp(prefix="paysplit-")
        spark.conf.set(CHECKPOINT_CONF, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Computes ``df`` once into a Parquet table in the shared folder and reads it back.

    The written table survives the loss of the executors that computed it
    (unlike cached or locally checkpointed blocks), cuts the lineage, is
    computed by a single job (an eager RDD checkpoint computes its input twice)
    and gives the planner real sizes for choosing join strategies.  Tables go
    to a folder of this process under ``<spark.checkpoint.dir>/stages/``, which
    is removed when the process ends; ``release`` removes one earlier.
    """
    path = f"{_stages(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out._stage_path = path
    return out


def release(spark: SparkSession, *stages: DataFrame) -> None:
    """Removes tables made by ``materialize`` that no later result reads."""
    for stage in stages:
        _delete(spark, stage._stage_path)


def _delete(spark: SparkSession, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


_STAGE_FOLDERS: dict[str, str] = {}


def _stages(spark: SparkSession) -> str:
    """This process's own folder of stage tables, removed at exit."""
    base = work_dir(spark)
    if base not in _STAGE_FOLDERS:
        path = _STAGE_FOLDERS[base] = f"{base}/stages/{uuid.uuid4().hex}"
        context = spark.sparkContext
        hpath = context._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(context._jsc.hadoopConfiguration())

        def clean() -> None:
            with contextlib.suppress(Exception):  # the JVM may have ended first
                fs.delete(hpath, True)

        atexit.register(clean)
    return _STAGE_FOLDERS[base]


def build_session(app_name: str = "paysplit", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  max_partition_bytes: str | None = None) -> SparkSession:
    """A session with the settings these jobs are planned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions (one charge or one rep can hold a large share of rows) and turns
    joins against small runtime results into broadcasts.  For very large
    inputs set ``shuffle_partitions`` high (adaptive execution coalesces the
    small ones) and ``max_partition_bytes`` (such as "256m") so scan tasks fit
    executor memory.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               # Checkpointed stages are removed once no DataFrame refers to them.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               # Stream deduplication state grows with the ids seen; keep it on disk.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if max_partition_bytes:
        builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    return builder.getOrCreate()
