"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cabstand.runtime import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _local_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="cabstand-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return filesystem.qualify_path(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return filesystem.qualify_path(spark, f"file:{_local_temp_folder()}")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = shared_folder(df.sparkSession)
    if not (sc.getCheckpointDir() or "").startswith(checkpoint_dir):
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Unlike a checkpoint, the result has accurate size statistics and supports scan pruning.
    This suits iterative algorithms, where join size estimates would otherwise compound on each iteration.
    """
    path = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
