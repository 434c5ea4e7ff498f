"""Where jobs put intermediate and output data, and size bounds for broadcasts.

Jobs never pick a machine-local folder. Intermediate data (checkpoints that cut
lineage in iterative jobs) goes to the folder the cluster names in
``spark.checkpoint.dir``. Tables and models that a job writes go to
``spark.scholarflow.output.dir`` when it is set, otherwise to a subfolder of the
checkpoint folder. Both must be on storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.scholarflow.output.dir"

# Largest number of rows a lookup table may have before a job stops embedding it
# in the plan (as a literal map or broadcast side) and falls back to a shuffle join.
MAX_LOOKUP_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    Reads ``spark.checkpoint.dir`` from the session; raises when it is unset so
    that no job silently checkpoints to a local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and models written by the named jobs."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not base:
        raise RuntimeError(
            f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a folder on shared storage"
        )
    return base.rstrip("/") + "/scholarflow"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` (never reused, never deleted)."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the checkpoint folder and read it back, which cuts its lineage."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
