"""Size-based heuristics for partitioning, parallelism and broadcast joins."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession

# Minimum compressed input size that justifies a separate task.
_BYTES_PER_TASK = 192 * 1024

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024**2

# Target compressed bytes per partition; expands to a few hundred megabytes of rows per task.
_BYTES_PER_PARTITION = 24 * 1024**2

# Equivalent target for compactly stored tables that are sorted after many columns are added.
_COMPACT_BYTES_PER_PARTITION = 6 * 1024**2

# Estimates at or above this value come from Spark's default for sources of unknown size.
_UNKNOWN_SIZE = 2**50


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate that the optimizer uses to plan broadcast joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_table_scan(df: DataFrame) -> bool:
    """Return whether the plan is a table scan with an optional projection, which needs no materialization."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        plan.child() if plan.nodeName() == "Project" else plan
    ).nodeName() == "LogicalRelation"


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if automatic broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for an expensive operation from input size, with at least one task per core."""
    spark = df.sparkSession
    tasks_by_size = min(
        estimated_bytes(df) // _MIN_SPLIT_BYTES, shuffle_partitions(spark)
    )
    return max(tasks_by_size, spark.sparkContext.defaultParallelism)


def estimate_partition_count(df: DataFrame, compact: bool = False) -> int:
    """Return :func:`estimate_task_count`, increased if needed so each partition of source data fits in memory."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())]
    bytes_per_partition = (
        _COMPACT_BYTES_PER_PARTITION if compact else _BYTES_PER_PARTITION
    )
    return max(
        estimate_task_count(df),
        sum(size for size in sizes if size < _UNKNOWN_SIZE) // bytes_per_partition,
    )


def get_bucket_count(df: DataFrame, key: str) -> int:
    """Return the bucket count if ``df`` is still bucketed by ``key``, or 0 if grouping requires a shuffle."""
    plan = df.groupBy(key).count()._jdf.queryExecution().executedPlan()
    plan = plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    return (
        0
        if re.search(r"\bExchange ", plan.toString())
        else plan.outputPartitioning().numPartitions()
    )


def ensure_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition an input with too few splits to use every core, ahead of expensive per-row work.

    Larger inputs are returned unchanged: their scans are already parallel, so a shuffle is unnecessary.
    """
    size_bytes = estimated_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _BYTES_PER_TASK)
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES / 2
        else df
    )
