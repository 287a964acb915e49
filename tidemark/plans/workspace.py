"""Where jobs keep the tables they write.

Stored results and lineage cuts go under the cluster's shared folder named
by ``spark.checkpoint.dir``. The setting is read from the session; only a
local session without one gets a fresh folder of its own. Every run writes
into a new sub-folder, so a run never touches files it did not make.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    The result no longer depends on the plan that made it, so later branches
    read the table instead of recomputing it, and a lost executor costs a
    re-read rather than a recomputation. Unlike an eager ``checkpoint()``,
    which evaluates its input twice unless cached, this computes it once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
