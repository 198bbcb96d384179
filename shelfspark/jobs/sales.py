"""Jobs that build the sales fact table from raw scanner data."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from shelfspark.operators import quality
from shelfspark.operators.columns import select_existing
from shelfspark.operators.sales import Sales, with_unit_price
from shelfspark.session import run_concurrently
from shelfspark.sources import schemas
from shelfspark.sources.csv_files import LARGE_TABLE_COMPRESSION, read_csv, write_csv
from shelfspark.sources.storage import store

log = logging.getLogger(__name__)


def sales_fact(
    movement_df: DataFrame,
    curated_df: DataFrame,
    traffic_df: DataFrame,
    demographics_df: DataFrame,
) -> DataFrame:
    """Join valid sales lines to the curated catalog and store tables, conforming each input to its schema."""
    return _build_sales(
        movement_df,
        schemas.UPC_CURATED.conform(curated_df),
        traffic_df,
        demographics_df,
    ).fact(derived=["quantity"])


def write_sales_fact(
    movement_df: DataFrame,
    curated_df: DataFrame,
    traffic_df: DataFrame,
    demographics_df: DataFrame,
    output: str,
) -> DataFrame:
    """Write the result of :func:`sales_fact` to the ``sales_fact`` directory."""
    return _write_fact(
        sales_fact(movement_df, curated_df, traffic_df, demographics_df),
        f"{output}/sales_fact",
    )


def write_enriched_sales_fact(
    movement_df: DataFrame,
    enriched_df: DataFrame,
    traffic_df: DataFrame,
    demographics_df: DataFrame,
    output: str,
) -> DataFrame:
    """Write ``sales_fact_enriched``, which adds unit prices and uses the enriched catalog instead of the curated one."""
    sales = _build_sales(movement_df, enriched_df, traffic_df, demographics_df)
    lines_df = select_existing(
        with_unit_price(sales.lines),
        ["line_no", *schemas.SALES_LINE_COLUMNS, "unit_price", "quantity"],
    )
    fact_df = replace(sales, lines=lines_df).fact(derived=["unit_price", "quantity"])
    return _write_fact(fact_df.drop("poverty", "zone"), f"{output}/sales_fact_enriched")


def export_fact_csv(
    fact_df: DataFrame, output: str, compression: str = LARGE_TABLE_COMPRESSION
) -> DataFrame:
    """Export the fact table to ``sales_fact_csv`` and read it back as a downstream consumer would.

    Files are written as ``.csv.gz`` by default. Set ``compression`` to ``none`` for uncompressed CSV.
    """
    write_csv(fact_df, f"{output}/sales_fact_csv", compression=compression)
    return read_csv(fact_df.sparkSession, f"{output}/sales_fact_csv", fact_df.schema)


def quarantine_lines(
    movement_df: DataFrame, curated_df: DataFrame, output: str
) -> DataFrame:
    """Write the rejected lines with their reasons to ``movement_quarantine``, and count all outcomes."""
    outcomes_df = quality.with_validation_outcome(movement_df, curated_df)
    rejected_df = outcomes_df.filter(
        outcomes_df["outcome"] != quality.KEPT
    ).withColumnRenamed("outcome", "reason")
    actions = [
        lambda: quality.count_outcomes(outcomes_df),
        lambda: store(rejected_df, f"{output}/movement_quarantine"),
    ]
    return run_concurrently(movement_df.sparkSession, actions)[0]


def _build_sales(
    movement_df: DataFrame,
    catalog_df: DataFrame,
    traffic_df: DataFrame,
    demographics_df: DataFrame,
) -> Sales:
    return Sales.from_raw(
        schemas.MOVEMENT.conform(movement_df),
        catalog_df,
        schemas.STORE_TRAFFIC.conform(traffic_df),
        schemas.STORE_DEMOGRAPHICS.conform(demographics_df),
    )


def _write_fact(fact_df: DataFrame, path: str) -> DataFrame:
    stored_df = store(fact_df, path, compact=True)
    log.info("wrote %d sales lines to %s", stored_df.count(), path)
    return stored_df
