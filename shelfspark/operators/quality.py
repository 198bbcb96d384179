"""Data quality and reconciliation checks that account for every sales line and lookup key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.functions.codes import upc_pad
from shelfspark.functions.keywords import is_listed_brand
from shelfspark.functions.numbers import any_set
from shelfspark.functions.periods import retail_month
from shelfspark.functions.text import clean_label
from shelfspark.operators.columns import nullify_non_finite
from shelfspark.operators.lookup import join_lookup
from shelfspark.operators.panel import MARKET
from shelfspark.operators.products import is_labelled, clean_products
from shelfspark.operators.sales import (
    STORE_WEEK,
    Sales,
    bundle_size,
    deduplicate_catalog,
    deduplicate_demographics,
    filter_valid_lines,
    validity_rules,
    with_line_measures,
)
from shelfspark.session import run_concurrently
from shelfspark.sources.storage import create_small_dataframe, stage

KEPT = "kept"
OUTCOMES = (
    "not_ok",
    "bad_move",
    "bad_price",
    "unknown_upc",
    "missing_key",
    "bad_qty",
    KEPT,
)
RECONCILIATION_CATEGORIES = ("unlabelled", "excluded_brand", "thin_market", "in_panel")


class ReconciliationError(RuntimeError):
    """Raised when a panel's totals differ from those of its source sales lines."""


def known_codes(catalog: DataFrame) -> DataFrame:
    """Return a catalog's distinct padded UPCs as ``padded_upc``, with an ``is_known`` flag."""
    return catalog.select(
        upc_pad("upc").alias("padded_upc"), F.lit(True).alias("is_known")
    ).distinct()


def with_validation_outcome(movement: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``outcome`` to otherwise unchanged raw lines: the first failed validation rule, or ``kept``."""
    rules = validity_rules(movement) | {
        "unknown_upc": F.col("is_known"),
        "missing_key": F.expr("store IS NOT NULL AND week IS NOT NULL"),
        "bad_qty": bundle_size(movement) > 0,
    }
    outcome = F.coalesce(
        *[F.when(~passed.eqNullSafe(True), reason) for reason, passed in rules.items()],
        F.lit(KEPT),
    )
    padded = movement.withColumn("padded_upc", upc_pad("upc"))
    joined = join_lookup(
        padded, known_codes(catalog), ["padded_upc"], spread_by=["line_no"]
    )
    return joined.select(*movement.columns, outcome.alias("outcome"))


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the count and fraction of lines for each entry in :data:`OUTCOMES`."""
    counts = dict.fromkeys(OUTCOMES, 0) | dict(
        outcomes.groupBy("outcome").count().collect()
    )
    total = sum(counts.values())
    rows = [
        (outcome, count, count / total if total else 0.0)
        for outcome, count in counts.items()
    ]
    return create_small_dataframe(
        outcomes.sparkSession,
        rows,
        "outcome string, n_rows bigint, row_fraction double",
    )


def profile_keys(
    lookup_df: DataFrame, keys: Sequence[str], lookup_name: str
) -> DataFrame:
    """Return a one-row summary of how many lookup keys are duplicated and how many have conflicting values."""
    value_cols = [
        column for column in lookup_df.columns if column not in (*keys, "line_no")
    ]
    variants = nullify_non_finite(lookup_df).groupBy(*keys, *value_cols).count()
    per_key = variants.groupBy(*keys).agg(
        F.sum("count").alias("copies"), F.count("*").alias("variants")
    )
    return (
        per_key.withColumn(
            "keyed", F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        )
        .agg(
            F.lit(lookup_name).alias("lookup"),
            F.expr("coalesce(sum(copies), 0) AS n_rows"),
            F.expr("coalesce(sum(copies) FILTER (WHERE NOT keyed), 0) AS n_null_key"),
            F.expr("count_if(keyed) AS n_keys"),
            F.expr("count_if(keyed AND copies > 1) AS n_repeated"),
            F.expr("count_if(keyed AND variants > 1) AS n_conflicting"),
            F.expr("coalesce(max(copies) FILTER (WHERE keyed), 0) AS max_rows_per_key"),
        )
        .withColumn("many_to_one", F.col("n_repeated") == 0)
    )


def unknown_code_sales(
    movement: DataFrame, curated_catalog: DataFrame, raw_catalog: DataFrame
) -> DataFrame:
    """Summarize valid sales per UPC missing from ``curated_catalog``, with the raw description if available.

    Unknown UPCs are identified first from the distinct UPCs, so only their lines are aggregated by store.
    """
    lines = filter_valid_lines(movement)
    known_upcs = known_codes(curated_catalog).selectExpr("padded_upc AS upc")
    # Stage the distinct UPCs, or Spark may push the join down to the lines and send all of a hot UPC's rows to one task.
    unknown_upcs = stage(
        stage(lines.select("upc").distinct()).join(known_upcs, "upc", "left_anti")
    )
    per_store = join_lookup(
        lines, unknown_upcs, ["upc"], "left_semi", spread_by=["line_no"]
    ).groupBy("upc", "store")
    per_store = per_store.agg(
        *map(
            F.expr,
            [
                "count(*) AS n",
                "sum(move) AS units",
                "min(week) AS low",
                "max(week) AS high",
            ],
        )
    )
    per_upc = per_store.groupBy("upc").agg(
        F.sum("n").alias("n_rows"),
        F.count("store").alias("n_stores"),
        F.sum("units").alias("units"),
        F.min("low").alias("first_week"),
        F.max("high").alias("last_week"),
    )
    descriptions = deduplicate_catalog(raw_catalog).selectExpr(
        "upc", "true AS in_catalog", "descrip"
    )
    return per_upc.join(descriptions, "upc", "left").fillna({"in_catalog": False})


def find_curation_conflicts(
    enriched_catalog: DataFrame,
    curated_sales: Sales,
    flags: Sequence[str] = tobacco.SHARED_FLAGS,
) -> DataFrame:
    """Return one row per UPC and ``attribute`` that differs between the enriched and curated catalogs.

    Brands are compared ignoring case and spacing, and flags by whether they are set. Each row includes
    the UPC's line count and revenue so that curators can prioritize by impact.
    """

    def select_normalized_values(catalog: DataFrame, output_col: str) -> DataFrame:
        normalized = [
            F.nullif(clean_label("brand"), F.lit("")),
            *[any_set(f).cast("int").cast("string") for f in flags],
        ]
        return catalog.select("upc", F.array(*normalized).alias(output_col))

    automatic_values = select_normalized_values(
        deduplicate_catalog(enriched_catalog), "automatic_value"
    )
    joined = automatic_values.join(
        select_normalized_values(
            clean_products(curated_sales.products), "curated_value"
        ),
        "upc",
    )
    attributes = F.arrays_zip(
        F.lit(["brand", *flags]).alias("attribute"), "automatic_value", "curated_value"
    )
    conflicts = joined.select("upc", F.inline(attributes)).filter(
        "NOT automatic_value <=> curated_value"
    )
    by_upc = with_line_measures(curated_sales.lines).groupBy("upc")
    upc_sales = by_upc.agg(
        F.count("*").alias("n_lines"), F.sum("row_revenue").alias("revenue")
    )
    return conflicts.join(upc_sales, "upc", "left").fillna(0, ["n_lines", "revenue"])


def store_week_context(traffic: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return the traffic and demographic values joined to sales lines for each store and week."""
    weekly_traffic = (
        nullify_non_finite(traffic.dropna(subset=list(STORE_WEEK)))
        .groupBy(*STORE_WEEK)
        .agg(
            *map(
                F.expr,
                [
                    "min(line_no) AS line_no",
                    "min_by(custcount, line_no) AS custcount",
                    "count(*) - 1 AS n_discarded",
                ],
            )
        )
    )
    stores = deduplicate_demographics(demographics).drop("line_no")
    flagged_stores = stores.withColumn("has_demographics", F.lit(True))
    joined = join_lookup(
        weekly_traffic,
        flagged_stores,
        ["store"],
        spread_by=["week"],
        key_source=traffic,
    )
    return joined.fillna({"has_demographics": False}).select(
        *weekly_traffic.columns, "has_demographics", *stores.columns[1:]
    )


def reconcile_pooled_panel(
    sales: Sales,
    panel: DataFrame,
    excluded_brands: Sequence[str] = tobacco.EXCLUDED_BRANDS,
) -> DataFrame:
    """Total lines, packs and revenue by :data:`RECONCILIATION_CATEGORIES` for a pooled panel on retail months.

    Raises:
        ReconciliationError: if the totals of the lines classified as ``in_panel`` do not match the panel's.
    """

    def with_exclusion_reason(products: DataFrame) -> DataFrame:
        reason = F.when(~is_labelled(), "unlabelled").when(
            is_listed_brand("brand", excluded_brands), "excluded_brand"
        )
        return clean_products(products).withColumn("reason", reason)

    weekly_sales = sales.measured(with_exclusion_reason).groupBy("reason", *STORE_WEEK)
    weekly_sales = weekly_sales.agg(
        *map(
            F.expr,
            [
                "count(*) AS n_lines",
                "sum(pack_sales) AS packs",
                "sum(row_revenue) AS revenue",
            ],
        )
    )
    markets = panel.groupBy(*MARKET).agg(
        F.sum("total_packs").alias("packs"), F.sum("total_rev").alias("revenue")
    )
    weekly_sales, markets = run_concurrently(
        panel.sparkSession, [lambda: stage(weekly_sales), lambda: stage(markets)]
    )

    first_week = (
        weekly_sales.filter("reason IS NULL").agg(F.min("week")).first()[0] or 0
    )
    per_category = (
        weekly_sales.withColumn("month_idx", retail_month(F.col("week"), first_week))
        .join(
            markets.select(*MARKET, F.lit("in_panel").alias("found")),
            list(MARKET),
            "left",
        )
        .groupBy(F.coalesce("reason", "found", F.lit("thin_market")))
        .sum("n_lines", "packs", "revenue")
    )
    totals = dict.fromkeys(RECONCILIATION_CATEGORIES, (0, 0.0, 0.0)) | {
        row[0]: row[1:] for row in per_category.collect()
    }

    line_totals = totals["in_panel"][1:]
    panel_totals = tuple(
        total or 0.0 for total in markets.groupBy().sum("packs", "revenue").first()
    )
    if not all(
        math.isclose(a, b, rel_tol=1e-9) for a, b in zip(line_totals, panel_totals)
    ):
        raise ReconciliationError(
            f"packs and revenue are {line_totals} in the lines but {panel_totals} in the panel"
        )

    total_revenue = sum(total[2] for total in totals.values())
    rows = [
        (category, *total, total[2] / total_revenue if total_revenue else 0.0)
        for category, total in totals.items()
    ]
    schema = "bucket string, n_lines bigint, packs double, revenue double, revenue_fraction double"
    return create_small_dataframe(panel.sparkSession, rows, schema)
