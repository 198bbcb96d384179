"""Read a study's input tables from a single directory."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from shelfspark.session import run_concurrently
from shelfspark.sources import schemas
from shelfspark.sources.csv_files import read_csv, with_line_numbers
from shelfspark.sources.schemas import TableSchema
from shelfspark.sources.stata import read_stata
from shelfspark.sources.storage import find_paths

FORMATS = ("parquet", "csv", "dta")

# Large tables without free-text columns, so their CSV files are splittable at any line.
_SINGLE_LINE_TABLES = (schemas.MOVEMENT, schemas.STORE_TRAFFIC)


def read_table(
    spark: SparkSession,
    path: str,
    table: TableSchema,
    encoding: str = "UTF-8",
    multiline: bool = True,
) -> DataFrame:
    """Read a file or directory and conform it to the schema: CSV if it ends in ``csv``, Stata if ``.dta``, else Parquet.

    If ``line_no`` is required but missing from a CSV or Stata input, it is generated from file order.
    A ``multiline`` CSV file, whose fields may contain newlines, is read by one task; otherwise it is splittable.
    """
    normalized_path = path.rstrip("/").lower()
    if normalized_path.endswith(".dta"):
        return table.conform(read_stata(spark, path, table))
    if normalized_path.endswith("csv"):
        return read_csv_table(spark, path, table, encoding, multiline)
    return table.conform(spark.read.parquet(path))


def read_csv_table(
    spark: SparkSession,
    path: str,
    table: TableSchema,
    encoding: str = "UTF-8",
    multiline: bool = True,
) -> DataFrame:
    """Read CSV input as in :func:`read_table`, regardless of file extension."""
    df = read_csv(
        spark,
        path,
        encoding=encoding,
        line_breaks=multiline and table not in _SINGLE_LINE_TABLES,
    )
    needs_line_numbers = "line_no" in table.required and "line_no" not in (
        name.strip().lower() for name in df.columns
    )
    return table.conform(with_line_numbers(df) if needs_line_numbers else df)


def _lazy_table(table: TableSchema) -> cached_property[DataFrame]:
    return cached_property(lambda tables: tables.read(table))


@dataclass
class Tables:
    """Lazily loaded tables, stored in one directory as ``<name>.parquet``, ``.csv`` or ``.dta``."""

    spark: SparkSession
    folder: str
    csv_encoding: str = "UTF-8"
    csv_line_breaks: bool = True

    movement = _lazy_table(schemas.MOVEMENT)
    upc_catalog = _lazy_table(schemas.UPC_CATALOG)
    upc_curated = _lazy_table(schemas.UPC_CURATED)
    lab_report = _lazy_table(schemas.LAB_REPORT)
    word_boxes = _lazy_table(schemas.WORD_BOXES)
    store_traffic = _lazy_table(schemas.STORE_TRAFFIC)
    store_demographics = _lazy_table(schemas.STORE_DEMOGRAPHICS)
    week_calendar = _lazy_table(schemas.WEEK_CALENDAR)
    inbox_files = _lazy_table(schemas.INBOX_FILES)

    def read(self, table: TableSchema) -> DataFrame:
        """Read a table in the first available format, in ``FORMATS`` order."""
        for extension in FORMATS:
            path = f"{self.folder}/{table.name}.{extension}"
            if find_paths(self.spark, path):
                return read_table(
                    self.spark, path, table, self.csv_encoding, self.csv_line_breaks
                )
        raise FileNotFoundError(
            f"{self.folder} holds no table {table.name} as {', '.join(FORMATS)}"
        )

    def read_all(self, *tables: TableSchema) -> list[DataFrame]:
        """Read several tables, listing their files concurrently."""
        return run_concurrently(
            self.spark, [partial(getattr, self, table.name) for table in tables]
        )

    def stream(
        self,
        table: TableSchema,
        files_per_batch: int = 2000,
        file_schema: str | None = None,
    ) -> DataFrame:
        """Read a Parquet table as a file stream, with the same schema as :meth:`read`.

        A backlog is processed in bounded micro-batches, so a restart reprocesses at most one batch.

        Args:
            file_schema: the schema of the source files; inferred from existing files by default.
                Extra columns would be filled with nulls, and a null column is treated differently from a missing one.
        """
        # The file source requires a plain path to be a directory, whereas a glob can also match a single file.
        path = f"{self.folder}/{{{table.name}.parquet}}"
        reader = self.spark.readStream.schema(
            file_schema or self.spark.read.parquet(path).schema
        )
        return table.conform(
            reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
        )
