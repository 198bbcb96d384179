"""Readers and writers for CSV files with headers, configured to preserve values on a round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.functions.text import missing_as_null
from shelfspark.operators.ordering import with_running_total
from shelfspark.sources.storage import overwrite_writer

# Follow RFC 4180. By default Spark escapes quotes with a backslash and trims whitespace on write.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so limit the records per file.
_RECORDS_PER_FILE = 1_000_000

# Codec for tables that scale with sales volume and repeat every attribute on every row.
LARGE_TABLE_COMPRESSION = "gzip"


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write a directory of UTF-8 CSV files with nulls as empty fields, overwriting existing output."""
    writer = overwrite_writer(df, path, partition_by).options(
        **_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.csv(path, compression=compression)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    encoding: str = "UTF-8",
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files, treating empty fields and ``NA`` as null.

    Without a ``schema`` all columns are strings: schema inference would require a second pass and
    drop leading zeros from UPCs. Set ``line_breaks`` to false for files without multiline
    fields, so that a large file can be split across tasks.
    """
    reader = spark.read.options(
        **_DIALECT, encoding=encoding, multiLine=line_breaks, enforceSchema=False
    )
    df = reader.csv(path, schema=schema)
    return df.withColumns(
        {
            name: missing_as_null(df[f"`{name}`"])
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def read_csv_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read CSV fields as non-null strings, preserving ``NA`` and replacing invalid bytes with U+FFFD."""
    return (
        spark.read.options(**_DIALECT, encoding=encoding, multiLine=True)
        .csv(path)
        .fillna("")
    )


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no``, ordered by file path and row position. ``df`` must come directly from a file reader."""
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    positioned_df = df.withColumn("_position", position)
    return with_running_total(positioned_df, "line_no", F.lit(1), ["_position"]).drop(
        "_position"
    )
