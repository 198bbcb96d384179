"""SparkSession setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# These settings only affect performance and cleanup; results are the same in any session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("shelfspark").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    This lets one action's short stages use cores that another leaves idle. Worker threads
    inherit the caller's job group and scheduler pool.
    """
    actions = list(actions)
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def union_with_labels(
    spark: SparkSession, label_col: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Build DataFrames concurrently and union them, prepending each one's label as ``label_col``."""
    dfs = run_concurrently(spark, builders.values())
    return reduce(
        DataFrame.unionByName,
        [
            df.select(F.lit(label).alias(label_col), "*")
            for label, df in zip(builders, dfs)
        ],
    )
