"""Document keys and checkpointing for multi-pass corpus jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.sizing import ensure_parallelism
from shelfspark.sources.storage import new_scratch_path, scratch_scope, store

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOC_KEY = ["id_key", "text_key"]

ARROW_BATCH_BYTES = 2 * 1024**2

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the column expressions for :data:`DOC_KEY`."""
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [id_key.alias("id_key"), F.xxhash64(text_or_empty()).alias("text_key")]


def limit_arrow_batches(
    spark: SparkSession, max_bytes: int = ARROW_BATCH_BYTES
) -> None:
    """Cap the size of Arrow batches sent to Python for the rest of the session. Results are unaffected.

    Spark's default suits narrow rows. With text it fills several 64 MB off-heap buffers per task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, repartitioning inputs that are too small to use all cores."""
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    repartitioned_df = ensure_parallelism(texts_df)
    # Sort after repartitioning so a retried task produces the same batches, as it would when reading a file.
    return (
        texts_df
        if repartitioned_df is texts_df
        else repartitioned_df.sortWithinPartitions("doc_id", "text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return :func:`select_texts` with the document key columns added."""
    return select_texts(docs).select("*", *key_columns())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest the input in a ``row`` struct to avoid collisions with temporary columns."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def checkpoint(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise a DataFrame to shared scratch storage and immediately clean up its shuffle files.

    A multi-pass job then only needs enough executor disk for its largest pass, not for all passes combined.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return store(df, path or new_scratch_path(spark, "pass"))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def build_and_checkpoint(
    source_df: DataFrame, build: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """:func:`checkpoint` the result of ``build(source_df)`` and delete its intermediate scratch tables."""
    result_path = new_scratch_path(source_df.sparkSession, "result")
    with scratch_scope(source_df.sparkSession):
        return checkpoint(build(source_df), result_path)
