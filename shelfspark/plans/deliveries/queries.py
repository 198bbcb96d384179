"""Queries over inbox files and the stored tables they are merged into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.jobs import ingest
from shelfspark.sources.storage import new_scratch_path
from shelfspark.sources.tables import Tables


def ingest_movement_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weekly sales files into one typed table, handling schema drift and malformed numbers."""
    return ingest.load_movement(
        spark, Tables(spark, data_dir).inbox_files, new_scratch_path(spark, "ingest")
    )


def ingest_catalog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load catalog files as raw strings, tolerating invalid bytes and inconsistent column names."""
    return ingest.load_catalog_text(spark, Tables(spark, data_dir).inbox_files)


def ingest_catalog_latin1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load catalog files as ISO-8859-1, converting missing values to null."""
    return ingest.load_catalog_encoded(
        spark, Tables(spark, data_dir).inbox_files, "ISO-8859-1"
    )


def ingest_traffic_stata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer counts from Stata files, handling different names for the count column."""
    return ingest.load_traffic(
        spark, Tables(spark, data_dir).inbox_files, new_scratch_path(spark, "ingest")
    )


def ingest_demographics_stata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load store demographics from Stata files, with one row per store."""
    return ingest.load_demographics(
        spark, Tables(spark, data_dir).inbox_files, new_scratch_path(spark, "ingest")
    )
