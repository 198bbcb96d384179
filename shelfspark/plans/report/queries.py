"""Queries for the parsed laboratory report and its intermediate parsing stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.jobs.catalog import write_report
from shelfspark.operators import layout
from shelfspark.sources.storage import new_scratch_path
from shelfspark.sources.tables import Tables


def report_page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages containing the yield table and infer column boundaries from their headers."""
    return layout.detect_page_headers(
        layout.filter_valid_words(Tables(spark, data_dir).word_boxes)
    )


def report_line_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the words below each table header into lines of five cells."""
    words = layout.filter_valid_words(Tables(spark, data_dir).word_boxes)
    return layout.build_line_cells(words, layout.detect_page_headers(words))


def report_measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines with three measurements, including those recovered from misaligned columns."""
    return layout.extract_measurement_rows(report_line_cells(spark, data_dir))


def report_brand_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore full brand names in measurement rows and flag manufacturer-tested varieties."""
    return layout.repair_brands(report_measure_rows(spark, data_dir))


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of tested varieties with size, style flags and tar, nicotine and CO yields."""
    return write_report(
        Tables(spark, data_dir).word_boxes, new_scratch_path(spark, "report")
    )
