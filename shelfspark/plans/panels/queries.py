"""Queries for product-store-month panels, market totals and reconciliation."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfspark import tobacco
from shelfspark.jobs.refresh import refresh_panel
from shelfspark.operators import describe
from shelfspark.operators.panel import PANEL_KEY, market_totals
from shelfspark.operators.quality import reconcile_pooled_panel
from shelfspark.plans.inputs import (
    POOLED,
    UPC,
    load_curated_sales,
    map_and_union_panels,
    build_full_panels,
    build_named_panel,
)
from shelfspark.sources.storage import new_scratch_path
from shelfspark.sources.tables import Tables

# The initial load in refresh_panel_late_rows includes only sales lines loaded before this time.
REFRESH_CUTOFF = datetime(2022, 1, 1, tzinfo=UTC)


def market_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packs, market size and outside share per store-month, identifying the store that sets the size."""
    return market_totals(build_named_panel(load_curated_sales(spark, data_dir), UPC))


def panel_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rows, markets, products per market and share totals for both panels, including thin markets."""
    return map_and_union_panels(
        build_full_panels(spark, data_dir),
        lambda panel, _: describe.panel_diagnostics(panel),
    )


def reconcile_panel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile packs and revenue between sales lines and the pooled panel; fail if aggregation loses any."""
    sales = load_curated_sales(spark, data_dir)
    return reconcile_pooled_panel(sales, build_named_panel(sales, POOLED))


def refresh_panel_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a panel as of the cutoff, refresh it with late-arriving data and report each row's change status."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "refresh")
    refresh_panel(
        tables.movement, tables.upc_curated, output_path, loaded_before=REFRESH_CUTOFF
    )
    return refresh_panel(tables.movement, tables.upc_curated, output_path).drop(
        "on_sale"
    )
