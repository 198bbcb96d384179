"""Utilities for writing outputs and materializing intermediate results.

Lineage is only truncated by writing to the shared directory set in ``spark.checkpoint.dir``, so losing
an executor causes a few task retries but no data loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.session import run_concurrently

# Spark writes this file last, so it distinguishes a complete write from a partial one.
SUCCESS_MARKER = "_SUCCESS"

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}
_OUTPUT_PREFIXES = ("part-", ".part-", "_", "._")

# Parquet v2 uses delta encoding, which stores sequential numbers compactly.
_COMPACT_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may go without that setting, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="shelfspark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    path = f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this context.

    Use when results are persisted elsewhere before exit, such as in a streaming micro-batch.
    """
    scratch_dirs: list[str] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for directory in scratch_dirs:
            remove_own_folder(spark, directory)


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _locate(spark, directory)
    file_system.mkdirs(hadoop_path)


def remove_own_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Only use on directories the caller created in this run."""
    file_system, hadoop_path = _locate(spark, directory)
    file_system.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, preserving partitioning and row order. Best when all columns are read downstream."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrameWriter:
    """Return a writer that overwrites existing output at ``path``. See :func:`store` for ``compact``.

    Raises:
        FileExistsError: if ``path`` contains anything other than Spark output, to avoid data loss from a typo.
    """
    allowed_prefixes = (*_OUTPUT_PREFIXES, *(f"{column}=" for column in partition_by))
    file_system, hadoop_path = _locate(df.sparkSession, path)
    for entry in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    ):
        if not entry.getPath().getName().startswith(allowed_prefixes):
            raise FileExistsError(
                f"{entry.getPath()} is not part of an earlier output, so {path} is left alone"
            )
    writer = df.write.mode("overwrite").options(
        **_WRITE_OPTIONS, **(_COMPACT_OPTIONS if compact else {})
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def store(df: DataFrame, path: str, compact: bool = False) -> DataFrame:
    """Write ``df`` to Parquet, overwriting existing output, and read it back.

    Args:
        compact: trade a slightly slower write for smaller files; use for tables that grow with sales volume.
    """
    overwrite_writer(df, path, compact=compact).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table, enabling column pruning and accurate size statistics."""
    return store(df, new_scratch_path(df.sparkSession, "stage"), compact)


def stage_bucketed(
    df: DataFrame, bucket_key: str, n_buckets: int, sort_by: Sequence[str]
) -> DataFrame:
    """Like a compact :func:`stage`, but bucketed so aggregations and windows whose keys include ``bucket_key`` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so ``df`` should already be hash-partitioned to match.
    Spark only tracks bucketing for catalog tables, so an external table is created and dropped, leaving its files intact.
    """
    spark = df.sparkSession
    table_name = f"shelfspark_{uuid.uuid4().hex}"
    writer = (
        df.write.options(**_COMPACT_OPTIONS)
        .bucketBy(n_buckets, bucket_key)
        .sortBy(*sort_by)
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "stage"))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def stage_all(
    spark: SparkSession, frames: Iterable[DataFrame | None]
) -> list[DataFrame | None]:
    """Run :func:`stage` on several DataFrames concurrently, passing None entries through."""
    return run_concurrently(
        spark, [lambda df=df: None if df is None else stage(df) for df in frames]
    )


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern on any Hadoop-compatible file system."""
    file_system, hadoop_path = _locate(spark, pattern)
    return [
        match.getPath().toString()
        for match in file_system.globStatus(hadoop_path) or []
    ]


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the success marker of a completed write."""
    return bool(find_paths(spark, f"{path}/{SUCCESS_MARKER}"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as fitted coefficients, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
