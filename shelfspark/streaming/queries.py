"""Run each streaming job over all available input in a data directory, writing to its own scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.sources.schemas import MOVEMENT, STORE_TRAFFIC
from shelfspark.sources.storage import new_scratch_path
from shelfspark.sources.tables import Tables
from shelfspark.streaming import feeds


def stream_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact by cleaning and enriching the movement stream, and return its main columns."""
    tables = Tables(spark, data_dir)
    lookups = (tables.upc_curated, tables.store_traffic, tables.store_demographics)
    fact = feeds.live_sales_fact(
        tables.stream(MOVEMENT), *lookups, new_scratch_path(spark, "stream")
    ).drain()
    return fact.select(
        *("line_no", "upc", "store", "week", "move", "price", "qty"),
        *(
            "brand",
            "carton",
            "flavored",
            "generic_hardcoded",
            "tar_mean",
            "custcount",
            "income",
        ),
    )


def stream_panel_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly UPC-level panel and its market shares from the movement stream."""
    tables = Tables(spark, data_dir)
    panel = feeds.live_panel(
        tables.stream(MOVEMENT), tables.upc_curated, new_scratch_path(spark, "stream")
    ).drain()
    return panel.drop("action", "old_packs")


def stream_store_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute packs sold per customer for each store and week from the movement and traffic streams."""
    tables = Tables(spark, data_dir)
    streams = (tables.stream(MOVEMENT), tables.stream(STORE_TRAFFIC))
    return feeds.packs_per_customer(
        feeds.live_store_weeks(
            *streams, tables.upc_curated, new_scratch_path(spark, "stream")
        ).drain()
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, invalid, unknown-UPC, undated and late lines per load date."""
    tables = Tables(spark, data_dir)
    lookups = (tables.upc_curated, tables.week_calendar)
    return feeds.live_feed_quality(
        tables.stream(MOVEMENT), *lookups, new_scratch_path(spark, "stream")
    ).drain()
