"""Default sales, panel and sample inputs shared by the queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import products
from shelfspark.operators.panel import build_panel, build_panels, drop_thin_markets
from shelfspark.operators.sales import Sales
from shelfspark.operators.shares import logit_sample, stage_sample
from shelfspark.session import union_with_labels
from shelfspark.sources.schemas import FACT_INPUTS, MOVEMENT, UPC_CURATED
from shelfspark.sources.tables import Tables

POOLED, UPC = "pooled", "upc"
SCHEMES = {POOLED: products.pooled(), UPC: products.PER_CODE}


def load_curated_sales(
    spark: SparkSession, data_dir: str, with_stores: bool = False
) -> Sales:
    """Load valid sales lines with the curated catalog and, optionally, the two store tables."""
    inputs = FACT_INPUTS if with_stores else (MOVEMENT, UPC_CURATED)
    return Sales.from_raw(*Tables(spark, data_dir).read_all(*inputs))


def build_named_panel(sales: Sales, panel_name: str) -> DataFrame:
    """Build the UPC-level panel, or the pooled panel with thin markets dropped."""
    return _filter_for_estimation(build_panel(sales, SCHEMES[panel_name]), panel_name)


def build_full_panels(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build both panels in one pass over the sales lines, keyed by name and including thin markets."""
    return dict(
        zip(
            SCHEMES,
            build_panels(load_curated_sales(spark, data_dir), list(SCHEMES.values())),
        )
    )


def build_estimation_panels(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build both panels, keyed by name and filtered as in :func:`build_named_panel`."""
    return {
        name: _filter_for_estimation(panel, name)
        for name, panel in build_full_panels(spark, data_dir).items()
    }


def build_staged_sample(panel: DataFrame) -> DataFrame:
    """Build and materialize a panel's estimation sample, since computing instruments takes several passes."""
    return stage_sample(logit_sample(panel).drop("s0"))


def build_named_sample(
    spark: SparkSession, data_dir: str, panel_name: str
) -> DataFrame:
    """Build the named panel's estimation sample with :func:`build_staged_sample`."""
    return build_staged_sample(
        build_named_panel(load_curated_sales(spark, data_dir), panel_name)
    )


def map_and_union_panels(
    panels: Mapping[str, DataFrame], transform: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Call ``transform`` with each panel and its name, then union the results with a ``panel`` label column."""
    builders = {name: partial(transform, panel, name) for name, panel in panels.items()}
    return union_with_labels(panels[POOLED].sparkSession, "panel", builders)


def _filter_for_estimation(panel: DataFrame, panel_name: str) -> DataFrame:
    return drop_thin_markets(panel) if panel_name == POOLED else panel
