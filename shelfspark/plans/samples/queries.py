"""Queries for demand estimation samples, their descriptive statistics and their instruments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfspark.models.logit import with_instruments
from shelfspark.operators import describe, instruments, shares, statistics
from shelfspark.operators.panel import PANEL_KEY
from shelfspark.plans.inputs import (
    POOLED,
    UPC,
    build_estimation_panels,
    load_curated_sales,
    map_and_union_panels,
    build_named_panel,
    build_named_sample,
)


def logit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete cases from both panels with outside shares, mean utilities, brand keys and nests."""
    return _describe_samples(
        spark, data_dir, lambda sample: sample.select(*shares.SAMPLE_COLUMNS)
    )


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means, standard deviations and exact quartiles of prices, shares, yields and flags per sample."""
    sample = logit_sample(spark, data_dir)
    return statistics.summary_stats(
        sample, shares.SAMPLE_NUMERIC_COLUMNS, shares.SAMPLE_FLAGS, within=["panel"]
    )


def approx_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices, shares and yields in a single pass, with approximate quartiles."""
    return statistics.approx_summary_stats(
        logit_sample(spark, data_dir), shares.SAMPLE_NUMERIC_COLUMNS, within=["panel"]
    )


def brand_sales_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by share of packs sold, with revenue share, row share and price per pack."""
    return _describe_samples(spark, data_dir, describe.brand_sales_shares)


def flavor_coverage_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each brand's exposure to a flavor policy."""
    return _describe_samples(spark, data_dir, describe.attribute_coverage)


def flavor_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of markets that offer both flavored and unflavored products."""
    return _describe_samples(spark, data_dir, describe.attribute_variation)


def hausman_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pooled-sample instruments from prices in other stores, using the most specific group with data."""
    df = instruments.with_price_instruments(build_named_sample(spark, data_dir, POOLED))
    return df.select(*PANEL_KEY, *instruments.BRAND_PRICE_GROUPS, "z_haus")


def rival_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pooled-sample instruments from the yields of competing products and the brand's other products."""
    df = instruments.with_rival_instruments(_build_pooled_sample(spark, data_dir))
    return df.select(*PANEL_KEY, *instruments.RIVAL_INSTRUMENTS)


def nest_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pooled-sample instruments from yields and product counts in the same nest and the other nest."""
    df = instruments.with_nest_instruments(_build_pooled_sample(spark, data_dir))
    return df.select(*PANEL_KEY, "nest", *instruments.NEST_INSTRUMENTS)


def firm_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price and rival instruments for the UPC-level sample, distinguishing generics by manufacturer."""
    df = with_instruments(build_named_sample(spark, data_dir, UPC), by_firm=True)
    return df.select(
        *PANEL_KEY,
        "firm_id",
        "z_haus",
        *instruments.RIVAL_INSTRUMENTS[:-1],
        "market_others",
        "rival_count",
    )


def _build_pooled_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares.logit_sample(
        build_named_panel(load_curated_sales(spark, data_dir), POOLED)
    )


def _describe_samples(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    total_cols = ["total_packs", "total_rev"]
    return map_and_union_panels(
        build_estimation_panels(spark, data_dir),
        lambda panel, _: transform(shares.logit_sample(panel, total_cols)),
    )
