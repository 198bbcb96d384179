"""Descriptive statistics tables for an estimation sample, with human-readable labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfspark import tobacco
from shelfspark.operators.describe import brand_sales_shares
from shelfspark.operators.shares import (
    SAMPLE_FLAGS,
    SAMPLE_NUMERIC_COLUMNS,
    logit_sample,
)
from shelfspark.operators.statistics import summary_stats
from shelfspark.sources.csv_files import write_csv
from shelfspark.sources.storage import stage


def write_descriptive_tables(
    panel_df: DataFrame, output: str, labels: Mapping[str, str] = tobacco.LABELS
) -> None:
    """Write ``summary_csv`` and ``brands_csv``. ``labels`` applies to variable names only, not brand names."""
    sample_df = stage(logit_sample(panel_df, ["brand", "total_packs", "total_rev"]))
    write_csv(
        summary_stats(sample_df, SAMPLE_NUMERIC_COLUMNS, SAMPLE_FLAGS, labels=labels),
        f"{output}/summary_csv",
    )
    write_csv(brand_sales_shares(sample_df), f"{output}/brands_csv")
