"""Small file-system helpers over Hadoop's FileSystem, so paths work on any cluster storage.

Tables that readers use while a run replaces them are written next to their place and then switched by
renaming (``next_path``, ``switch``).  The version before stays in the next one's place and is overwritten by
the write after, so a table takes at most twice its size.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hsource = _fs_path(spark, source)
    _, htarget = _fs_path(spark, target)
    fs.mkdirs(htarget.getParent())
    if not fs.rename(hsource, htarget):
        raise OSError(f"could not rename {source} to {target}")


def _beside(path: str, folder: str) -> str:
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/{folder}/{name}"  # Spark passes over folders that start with an underscore


def next_path(path: str) -> str:
    """Where the next version of the table at ``path`` is written."""
    return _beside(path, "_next")


def switch(spark: SparkSession, path: str) -> None:
    """Puts the table written to ``next_path(path)`` in place of the one at ``path``."""
    finish_switch(spark, path)
    if exists(spark, path):
        rename(spark, path, _beside(path, "_before"))
    rename(spark, next_path(path), path)
    finish_switch(spark, path)


def finish_switch(spark: SparkSession, path: str) -> None:
    """Ends a switch that was stopped between two renames."""
    before = _beside(path, "_before")
    if exists(spark, before):
        if not exists(spark, path):
            rename(spark, next_path(path), path)
        rename(spark, before, next_path(path))


def readable(spark: SparkSession, path: str) -> str:
    """Where the table of ``path`` can be read: at ``path``, or aside if a switch was stopped midway."""
    before = _beside(path, "_before")
    return before if not exists(spark, path) and exists(spark, before) else path
