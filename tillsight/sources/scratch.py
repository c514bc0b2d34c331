"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillsight-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, for jobs that are not given an output directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame as Parquet to the shared checkpoint directory and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the optimizer accurate size
    statistics. It also lets adaptive query execution split skewed keys in a shuffle join of two such tables.
    """
    path = new_scratch_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
