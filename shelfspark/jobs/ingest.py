"""Jobs that ingest delivered files into typed tables.

Each job takes either an inbox table with one payload per row or the path to a directory of files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfspark.session import run_concurrently
from shelfspark.sources import feeds
from shelfspark.sources.deliveries import ACCEPTED, Delivery, read_folder
from shelfspark.sources.storage import store

log = logging.getLogger(__name__)


def load_movement(
    spark: SparkSession, source: DataFrame | str, output: str
) -> DataFrame:
    """Load weekly sales files into ``movement_delivered`` and write rejects to ``movement_rejects``."""
    return _load(
        feeds.read_movement(_resolve_source(spark, source, "movement"), staged=True),
        f"{output}/movement",
    )


def load_traffic(
    spark: SparkSession, source: DataFrame | str, output: str
) -> DataFrame:
    """Load customer counts into ``traffic_delivered`` and record rejected files in ``traffic_rejects``."""
    return _load(
        feeds.read_traffic(_resolve_source(spark, source, "traffic")),
        f"{output}/traffic",
    )


def load_demographics(
    spark: SparkSession, source: DataFrame | str, output: str
) -> DataFrame:
    """Load one row per store into ``demographics_delivered``, and what is unusable into ``demographics_rejects``."""
    return _load(
        feeds.read_demographics(_resolve_source(spark, source, "demographics")),
        f"{output}/demographics",
    )


def load_catalog_text(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Load catalog rows as plain UTF-8 text. No values are parsed as null, and invalid bytes become U+FFFD."""
    return _get_validated_catalog(
        feeds.read_catalog(_resolve_source(spark, source, "catalog"))
    )


def load_catalog_encoded(
    spark: SparkSession, source: DataFrame | str, encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Load catalog rows in the given encoding, parsing empty values and ``NA`` as null."""
    return _get_validated_catalog(
        feeds.read_catalog(
            _resolve_source(spark, source, "catalog"),
            encoding,
            missing_markers=("", "NA"),
        )
    )


def _resolve_source(
    spark: SparkSession, source: DataFrame | str, feed: str
) -> DataFrame:
    return read_folder(spark, source, feed) if isinstance(source, str) else source


def _load(delivery: Delivery, path_prefix: str) -> DataFrame:
    write_actions = [
        lambda: store(delivery.records.drop("received_at"), f"{path_prefix}_delivered"),
        lambda: store(delivery.rejects, f"{path_prefix}_rejects"),
    ]
    return run_concurrently(delivery.records.sparkSession, write_actions)[0]


def _get_validated_catalog(delivery: Delivery) -> DataFrame:
    files_without_upc_df = delivery.files.filter(
        f"status = '{ACCEPTED}' AND NOT has_upc"
    )
    n_files, example_file_id = files_without_upc_df.selectExpr(
        "count(*)", "min(file_id)"
    ).first()
    if n_files:
        log.warning(
            "%d catalog files have no product code column, such as file %d",
            n_files,
            example_file_id,
        )
    return delivery.records.drop("received_at")
