"""Joins that stay balanced when one key holds a large share of the rows.

A hot key sends all its rows to one reducer of a shuffled join.  Here every row of the large side gets a
salt, so a key's rows are dealt over many reducers, and the small side is copied for just the salts that its
keys meet: once for a key with one row, at most ``SALTS`` times for a hot one.  NULL keys, which match
nothing, are dealt out the same way.  Spark may still broadcast a side that it has measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 512


def salted_join(big: DataFrame, small: DataFrame, key: str, row_id: str, how: str = "left", salts: int = SALTS) -> DataFrame:
    """``big.join(small, key, how)`` for ``how`` in inner/left, with the rows of each key spread by ``row_id``.

    ``small`` holds at most one row per key (a dimension); ``row_id`` differs between most rows of a key.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(salts)).cast("int"))
    # Tasks combine equal pairs before the shuffle, so a hot key adds at most ``salts`` rows for each of them.
    copies = salted.where(F.col(key).isNotNull()).select(key, "_salt").distinct().join(small, key)
    return salted.join(copies, [key, "_salt"], how).drop("_salt")
