"""Task sizing to bound per-task memory as the input grows and to reduce stragglers."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from itertools import accumulate

from pyspark.sql import SparkSession

from cabstand.runtime import filesystem
from cabstand.runtime.session import get_unset_defaults, with_settings

TASK_LIMIT_SETTING = "spark.cabstand.maxTaskBytes"
DEFAULT_TASK_LIMIT = 16 * 1024 * 1024

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_TASKS_PER_CORE = 4


def get_max_task_bytes(spark: SparkSession) -> int:
    """Return the maximum Parquet bytes one task may sort or group. The in-memory size is about 15x that."""
    return int(spark.conf.get(TASK_LIMIT_SETTING, str(DEFAULT_TASK_LIMIT)))


def balanced_tasks(
    spark: SparkSession, *input_paths: str
) -> AbstractContextManager[None]:
    """Temporarily use several scan tasks per core if the input has at least :func:`get_max_task_bytes` per core.

    Spark targets one task per core. Files rarely split evenly, leaving most cores waiting on a few stragglers.
    """
    cores = spark.sparkContext.defaultParallelism
    min_bytes = cores * get_max_task_bytes(spark)
    cumulative_sizes = accumulate(
        filesystem.glob_bytes(spark, path) for path in input_paths
    )
    settings = get_unset_defaults(
        spark, {"spark.sql.files.minPartitionNum": _TASKS_PER_CORE * cores}
    )
    return with_settings(
        spark, settings if any(size >= min_bytes for size in cumulative_sizes) else {}
    )


def bounded_tasks(
    spark: SparkSession, *input_paths: str
) -> AbstractContextManager[None]:
    """Temporarily cap task size for actions that sort or group all rows under ``input_paths``.

    Scans are split at :func:`get_max_task_bytes`, and shuffles start with one partition per split.
    Adaptive query execution coalesces small partitions. Settings that already give smaller tasks are kept.
    """
    max_bytes = get_max_task_bytes(spark)
    # Keep Spark's default ratio between these settings, so a task can still pack many small files.
    limits = {
        "spark.sql.files.maxPartitionBytes": max_bytes,
        "spark.sql.files.openCostInBytes": max_bytes // 32,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: size
        for key, size in limits.items()
        if parse_bytes(spark.conf.get(key)) > size
    }
    num_splits = math.ceil(
        sum(filesystem.glob_bytes(spark, path) for path in input_paths) / max_bytes
    )
    num_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    if num_splits > int(num_partitions):
        settings[_INITIAL_PARTITIONS_SETTING] = num_splits
    return with_settings(spark, settings)
