"""Jobs that build an enriched catalog from laboratory reports and product descriptions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.models import learning
from shelfspark.operators import layout
from shelfspark.operators.catalog import NO_LEVEL, YIELD_COLUMNS, Laboratory, enrich
from shelfspark.session import run_concurrently
from shelfspark.sources.csv_files import write_csv
from shelfspark.sources.storage import store

log = logging.getLogger(__name__)


def write_report(
    word_boxes_df: DataFrame,
    output: str,
    pages: tuple[int, int] = layout.TABLE_PAGES,
    value_brands: Sequence[str] = tobacco.VALUE_BRANDS,
) -> DataFrame:
    """Parse the table of tested varieties and write it to ``report`` and ``report_csv``."""
    report_df = store(
        layout.parse_report(word_boxes_df, pages, value_brands), f"{output}/report"
    )
    n_rows, _ = run_concurrently(
        report_df.sparkSession,
        [report_df.count, lambda: write_csv(report_df, f"{output}/report_csv")],
    )
    log.info("wrote %d tested varieties to %s", n_rows, output)
    return report_df


def write_enriched_catalog(
    catalog_df: DataFrame,
    lab_report_df: DataFrame,
    output: str,
    aliases: Sequence[str] = tobacco.BRAND_ALIASES,
) -> DataFrame:
    """Enrich a catalog and write it to ``catalog_enriched``, with two CSV exports for curators.

    ``catalog_parsed_csv`` omits the yields and ``catalog_enriched_csv`` rounds them to three decimal places.
    """
    enriched_df = store(
        enrich(catalog_df, Laboratory(lab_report_df, aliases)),
        f"{output}/catalog_enriched",
    )
    rounded_yields = {
        name: F.bround(name, 3).try_cast("decimal(38, 3)") for name in tobacco.YIELDS
    }
    counts, *_ = run_concurrently(
        enriched_df.sparkSession,
        [
            enriched_df.agg(
                F.count("*"), F.count_if(F.col("tnco_key_level") != NO_LEVEL)
            ).first,
            lambda: write_csv(
                enriched_df.drop(*YIELD_COLUMNS), f"{output}/catalog_parsed_csv"
            ),
            lambda: write_csv(
                enriched_df.withColumns(rounded_yields),
                f"{output}/catalog_enriched_csv",
            ),
        ],
    )
    log.info("read %d catalog rows and matched %d to laboratory yields", *counts)
    return enriched_df


def write_imputed_catalog(
    curated_df: DataFrame, catalog_df: DataFrame, output: str
) -> DataFrame:
    """Impute missing yields, write ``yield_predictions`` and ``catalog_imputed``, and log held-out errors."""
    predictions_df = store(
        learning.impute_yields(curated_df, catalog_df), f"{output}/yield_predictions"
    )
    imputed_df = learning.with_filled_yields(curated_df, predictions_df)
    errors, _ = run_concurrently(
        predictions_df.sparkSession,
        [
            learning.held_out_errors(predictions_df).collect,
            lambda: store(imputed_df, f"{output}/catalog_imputed"),
        ],
    )
    for row in sorted(errors):
        log.info(
            "%s: %d held-out values, root mean squared error %s against %s for the mean",
            *row,
        )
    return predictions_df


def write_proposed_labels(
    catalog_df: DataFrame, curated_df: DataFrame, output: str
) -> DataFrame:
    """Classify all UPCs, write the results to ``category_predictions`` and log held-out accuracy.

    Predictions for uncurated UPCs are also written to ``proposed_labels``.
    """
    predictions_df = store(
        learning.classify_products(catalog_df, curated_df),
        f"{output}/category_predictions",
    )
    proposed_labels_df = predictions_df.filter("label IS NULL").select(
        "upc", "predicted"
    )
    accuracy, _ = run_concurrently(
        predictions_df.sparkSession,
        [
            learning.held_out_accuracy(predictions_df).first,
            lambda: store(proposed_labels_df, f"{output}/proposed_labels"),
        ],
    )
    log.info("%d held-out codes, accuracy %s", *accuracy)
    return predictions_df
