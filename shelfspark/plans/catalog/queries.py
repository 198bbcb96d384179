"""Queries for catalog enrichment, coverage and curation suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.text import normalize_text
from shelfspark.jobs import catalog as jobs
from shelfspark.operators import brands, quality, spelling
from shelfspark.operators.ordering import with_rank
from shelfspark.plans.inputs import load_curated_sales
from shelfspark.sources.storage import new_scratch_path
from shelfspark.sources.tables import Tables


def brand_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand names used to match descriptions, ranked by precedence."""
    return with_rank(
        brands.build_brand_lexicon(Tables(spark, data_dir).lab_report),
        "priority",
        [F.expr(brands.PRECEDENCE)],
    )


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each catalog row with brand, size, pack, keyword flags and yields from the most specific match."""
    tables = Tables(spark, data_dir)
    return jobs.write_enriched_catalog(
        tables.upc_catalog, tables.lab_report, new_scratch_path(spark, "catalog")
    )


def impute_missing_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed, predicted and imputed cigarette yields, so products with missing values can be kept."""
    tables = Tables(spark, data_dir)
    return jobs.write_imputed_catalog(
        tables.upc_curated, tables.upc_catalog, new_scratch_path(spark, "yields")
    )


def classify_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each UPC's category from its description and include the curated category, if any."""
    tables = Tables(spark, data_dir)
    return jobs.write_proposed_labels(
        tables.upc_catalog, tables.upc_curated, new_scratch_path(spark, "labels")
    )
