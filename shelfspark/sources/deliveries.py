"""File deliveries, represented as rows with ``file_id``, ``feed``, ``received_at`` and ``payload`` columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.lookup import join_lookup
from shelfspark.sources.storage import create_small_dataframe, stage

# Ingestion statuses of a delivered file.
ACCEPTED = "accepted"
EMPTY = "empty"
UNREADABLE = "unreadable"
REPEATED_COLUMN = "repeated_column"
MISSING_COLUMN = "missing_column"


@dataclass(frozen=True)
class Delivery:
    """The result of parsing one feed's files.

    Attributes:
        files: ``file_id``, ``status`` and, for accepted files, ``n_records``.
        records: ``file_id``, ``received_at``, ``record_no`` and the feed-specific columns.
        rejected_records: ``file_id``, ``record_no`` and ``reason`` of records rejected from accepted files.
    """

    files: DataFrame
    records: DataFrame
    rejected_records: DataFrame | None = None

    @property
    def rejected_files(self) -> DataFrame:
        """The ``file_id`` and ``reason`` of each rejected file."""
        return self.files.filter(F.col("status") != ACCEPTED).select(
            "file_id", F.col("status").alias("reason")
        )

    @property
    def rejects(self) -> DataFrame:
        """The union of rejected files and records; ``record_no`` is null for file-level rejections."""
        file_rejects = self.rejected_files.selectExpr(
            "file_id", "cast(NULL AS bigint) AS record_no", "reason"
        )
        return (
            file_rejects
            if self.rejected_records is None
            else file_rejects.unionByName(self.rejected_records, True)
        )


def read_folder(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read files as deliveries of ``feed``, with IDs in path order and modification time as ``received_at``."""
    files = spark.read.format("binaryFile").load(path)
    # Spark lists empty files but returns no rows for them, so assign IDs from the file listing.
    listing = stage(
        create_small_dataframe(
            spark,
            enumerate(sorted(files.inputFiles()), 1),
            "file_id bigint, file_name string",
        )
    )
    contents = files.selectExpr(
        "input_file_name() AS file_name",
        "modificationTime AS received_at",
        "content AS payload",
    )
    empty_files = listing.join(
        contents.select("file_name"), "file_name", "left_anti"
    ).withColumn("payload", F.lit(b""))
    nonempty_files = join_lookup(
        contents, listing, ["file_name"], "inner", spread_by=["file_name"]
    )
    return nonempty_files.unionByName(empty_files, allowMissingColumns=True).withColumn(
        "feed", F.lit(feed)
    )
