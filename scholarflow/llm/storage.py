"""Intermediate tables of multi-step jobs, kept in the session's checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from scholarflow.config import checkpoint_dir

# A set of 64-bit keys up to this many rows is broadcast (about 100 MB as a hashed relation).
MAX_BROADCAST_KEYS = 2_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor never repeats the work before it, and every
    later use reads the same rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def having_key(df: DataFrame, key, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` expression occurs in the one-column, stored table ``keys``.

    The keys are broadcast only after they were counted; a larger set is joined by a shuffle.
    """
    wanted = keys.toDF("_wanted")
    if keys.count() <= MAX_BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    return df.join(wanted, key == F.col("_wanted"), "left_semi")
