"""Named tables inside a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as Parquet under ``folder``.

    The scan is lazy: later filters and projections are pushed into it.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
