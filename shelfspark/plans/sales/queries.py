"""Queries for the sales fact table, rejected and unmatched records, and brand statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.codes import upc_pad
from shelfspark.jobs import sales as jobs
from shelfspark.operators import describe, quality
from shelfspark.operators.products import pooled_products
from shelfspark.operators.sales import STORE_WEEK
from shelfspark.plans.inputs import load_curated_sales
from shelfspark.sources.schemas import FACT_INPUTS
from shelfspark.sources.storage import new_scratch_path, stage
from shelfspark.sources.tables import Tables


def build_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid sales lines to the curated catalog, store traffic and store demographics."""
    return jobs.write_sales_fact(
        *Tables(spark, data_dir).read_all(*FACT_INPUTS), new_scratch_path(spark, "fact")
    )


def sales_fact_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the fact table after a CSV round trip."""
    fact = jobs.sales_fact(*Tables(spark, data_dir).read_all(*FACT_INPUTS))
    return jobs.export_fact_csv(fact, new_scratch_path(spark, "handoff")).select(
        *("line_no", "upc", "store", "week", "move", "price", "qty", "profit", "sale"),
        *(
            "brand",
            "size_carton_pack",
            "carton",
            "generic_hardcoded",
            "tar_mean",
            "custcount",
            "income",
        ),
    )


def sales_pack_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute packs sold and revenue per sales line, accounting for cartons and bundle prices."""
    lines = load_curated_sales(spark, data_dir).measured()
    return lines.select(
        "line_no",
        "upc",
        *STORE_WEEK,
        "packs_per_item",
        "pack_sales",
        "row_revenue",
        "on_sale",
    )


def pooled_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map labelled tobacco sales lines to pooled products, filtering out excluded brands."""
    product_cols = (
        "prod_type",
        "prod_id",
        "prod_key",
        "brand",
        "brand_clean",
        "cigarettes",
    )
    return (
        load_curated_sales(spark, data_dir)
        .measured(pooled_products)
        .select("line_no", *STORE_WEEK, *product_cols, "pack_sales", "row_revenue")
    )


def movement_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw sales lines rejected by each validation rule and those that pass."""
    tables = Tables(spark, data_dir)
    return jobs.quarantine_lines(
        tables.movement, tables.upc_curated, new_scratch_path(spark, "quarantine")
    )


def check_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lookup table's duplicate keys and how many have conflicting values."""
    tables = Tables(spark, data_dir)
    return (
        quality.profile_keys(
            tables.upc_curated.withColumn("upc", upc_pad("upc")), ["upc"], "upc_curated"
        )
        .unionByName(
            quality.profile_keys(tables.store_traffic, STORE_WEEK, "store_traffic")
        )
        .unionByName(
            quality.profile_keys(
                tables.store_demographics, ["store"], "store_demographics"
            )
        )
    )


def unknown_upc_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List UPCs whose valid sales are dropped from the fact table because they have no curated catalog match."""
    tables = Tables(spark, data_dir)
    return quality.unknown_code_sales(
        tables.movement, tables.upc_curated, tables.upc_catalog
    )


def store_week_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce traffic and demographics to one row per store-week for joining to sales lines."""
    tables = Tables(spark, data_dir)
    return quality.store_week_context(tables.store_traffic, tables.store_demographics)


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines with a brand or category label, and how many of those are not cigarettes."""
    return describe.category_coverage(load_curated_sales(spark, data_dir))


def brand_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines per brand as spelled in the catalog, with percentage shares and ranks."""
    return describe.brand_frequency(load_curated_sales(spark, data_dir))


def top_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent brands and their combined share of sales lines."""
    return describe.top_brand_share(load_curated_sales(spark, data_dir))


def approx_weekly_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's weekly pack price dispersion across stores, which the price instruments rely on."""
    return describe.weekly_price_spread(load_curated_sales(spark, data_dir))


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of stores, store-weeks and UPCs per brand."""
    return describe.brand_reach(load_curated_sales(spark, data_dir))
