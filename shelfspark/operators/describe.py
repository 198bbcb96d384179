"""Descriptive statistics for sales lines, panels and estimation samples."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.functions.keywords import is_listed_brand
from shelfspark.functions.numbers import any_set
from shelfspark.functions.text import clean_label
from shelfspark.operators.ordering import with_rank
from shelfspark.operators.panel import MARKET, MIN_PRODUCTS, PANEL_KEY
from shelfspark.operators.products import (
    CIGARETTE,
    GENERIC,
    is_labelled,
    pooled_products,
    clean_products,
)
from shelfspark.operators.sales import Sales
from shelfspark.operators.statistics import approx_quantiles, summary_stats
from shelfspark.sources.storage import create_small_dataframe, stage

# 2**15 entries give a distinct-count sketch a standard error of 0.55%; smaller sets are exact.
_SKETCH_LOG_SIZE = 15


def category_coverage(
    sales: Sales, excluded_brands: Sequence[str] = tobacco.EXCLUDED_BRANDS
) -> DataFrame:
    """Return a single-row summary of labelled lines and of retained lines that are not cigarettes."""
    is_retained = is_labelled() & ~is_listed_brand("brand", excluded_brands)

    def count_lines_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n_rows"))), F.lit(0))

    counts = _count_lines_per_product(sales).agg(
        count_lines_where(F.lit(True)).alias("n_rows"),
        count_lines_where(is_labelled()).alias("n_labelled"),
        count_lines_where(is_retained).alias("n_retained"),
        count_lines_where(is_retained & any_set(*tobacco.OTHER_TOBACCO)).alias(
            "n_other_tobacco"
        ),
    )
    return counts.selectExpr(
        "n_rows",
        "n_labelled",
        "try_divide(n_labelled, n_rows) AS labelled_fraction",
        "n_retained",
        "n_other_tobacco",
        "try_divide(n_other_tobacco, n_retained) AS other_tobacco_fraction",
    )


def brand_frequency(sales: Sales) -> DataFrame:
    """Count labelled lines per brand spelling, with percentage shares and ranks, excluding null brands."""
    shares = _with_share_pct(_count_lines_per_brand(sales))
    return with_rank(shares, "frequency_rank", [F.desc("n_rows"), "brand"])


def top_brand_share(sales: Sales, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent brands with the cumulative sum of their rounded percentage shares."""
    counts = _count_lines_per_brand(sales)
    n_brands, n_observations = counts.selectExpr("count(brand)", "sum(n_rows)").first()
    top_brands = _with_share_pct(counts).orderBy(F.desc("n_rows"), "brand").take(k)
    cumulative_shares = itertools.accumulate(row.share_pct for row in top_brands)
    rows = [
        (
            rank,
            row.brand,
            row.share_pct,
            round(cumulative_pct, 2),
            n_brands,
            n_observations,
        )
        for rank, (row, cumulative_pct) in enumerate(
            zip(top_brands, cumulative_shares), 1
        )
    ]
    schema = (
        "frequency_rank int, brand string, share_pct double, cumulative_pct double, "
        "n_brands bigint, n_observations bigint"
    )
    return create_small_dataframe(counts.sparkSession, rows, schema)


def brand_reach(sales: Sales) -> DataFrame:
    """Count lines per brand, with approximate distinct counts of stores, store-weeks and UPCs.

    Theta sketches retain only the smallest hashes, so the estimates are unaffected by duplicate
    rows or partitioning, and memory use stays bounded even for a dominant brand.
    """

    def get_branded_products(products: DataFrame) -> DataFrame:
        return (
            clean_products(products)
            .withColumn("brand_clean", clean_label("brand"))
            .filter("brand_clean != ''")
        )

    def estimate_distinct(*columns: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(*columns), _SKETCH_LOG_SIZE)
        )

    return (
        sales.measured(get_branded_products)
        .groupBy("brand_clean")
        .agg(
            F.count("*").alias("n_lines"),
            estimate_distinct("store").alias("n_stores"),
            estimate_distinct("store", "week").alias("n_store_weeks"),
            estimate_distinct("upc").alias("n_upcs"),
        )
    )


def weekly_price_spread(sales: Sales, rank_error: float = 0.01) -> DataFrame:
    """Compute the min, max and approximate p10, p50 and p90 pack price per cigarette brand and week."""
    return (
        sales.measured(pooled_products)
        .filter(F.col("prod_type") == CIGARETTE)
        .withColumn("pack_price", F.try_divide("row_revenue", "pack_sales"))
        .groupBy(
            F.when(F.col("brand_clean") != "", F.col("brand_clean"))
            .otherwise(GENERIC)
            .alias("brand"),
            "week",
        )
        .agg(
            F.count("*").alias("n"),
            F.min("pack_price").alias("min_price"),
            *approx_quantiles("pack_price", (0.1, 0.5, 0.9), rank_error),
            F.max("pack_price").alias("max_price"),
        )
    )


def panel_diagnostics(panel: DataFrame, min_products: int = MIN_PRODUCTS) -> DataFrame:
    """Return a single-row summary of row and market counts, products per market and total share per market."""
    markets = panel.groupBy(*MARKET).agg(
        F.count("*").alias("products"), F.sum("prod_mkt_share").alias("share_sum")
    )
    markets = stage(markets)
    stat_suffixes = {
        "mean": "mean",
        "std_dev": "std",
        "min_value": "min",
        "p25": "p25",
        "p50": "p50",
        "p75": "p75",
        "max_value": "max",
    }
    product_stats = (
        summary_stats(markets, ["products"]).select(F.struct(*stat_suffixes)).scalar()
    )
    totals = markets.agg(
        F.expr("coalesce(sum(products), 0) AS n_rows"),
        F.count("*").alias("n_markets"),
        F.count_if(F.col("products") < min_products).alias("n_thin_markets"),
        F.avg("share_sum").alias("share_sum_mean"),
        F.max("share_sum").alias("share_sum_max"),
    )
    return totals.withColumn("products", product_stats).selectExpr(
        "n_rows",
        "n_markets",
        "n_thin_markets",
        *[
            f"products.{name} AS products_{suffix}"
            for name, suffix in stat_suffixes.items()
        ],
        "share_sum_mean",
        "share_sum_max",
    )


def brand_sales_shares(sample: DataFrame) -> DataFrame:
    """Aggregate row count, packs and revenue per brand, with shares of the total, average pack price and rank.

    If the sample has a ``brand`` column, the spelling from each brand's first row is added as ``brand_label``.
    """
    metric_exprs = {
        "n_obs": "count(*)",
        "sales_packs": "sum(total_packs)",
        "sales_rev": "sum(total_rev)",
    }
    label_sql = f"if(brand_key = '{GENERIC}', 'Generic', min_by(brand, struct({', '.join(PANEL_KEY)})))"
    label_exprs = {"brand_label": label_sql} if "brand" in sample.columns else {}
    brands = stage(
        sample.groupBy("brand_key").agg(
            *[
                F.expr(f"{expr} AS {name}")
                for name, expr in (metric_exprs | label_exprs).items()
            ]
        )
    )
    totals = brands.agg(
        F.struct(*[F.sum(name).alias(name) for name in metric_exprs])
    ).scalar()
    shares = brands.withColumn("total", totals).selectExpr(
        "brand_key",
        *label_exprs,
        "n_obs",
        "n_obs / total.n_obs AS obs_share",
        "sales_packs",
        "try_divide(sales_packs, total.sales_packs) AS packs_share",
        "sales_rev",
        "try_divide(sales_rev, total.sales_rev) AS rev_share",
        "if(sales_packs > 0, sales_rev / sales_packs, NULL) AS avg_price_per_pack",
    )
    return with_rank(
        shares,
        "sales_rank",
        [
            F.desc("sales_packs"),
            F.bround("sales_rev", 6).desc(),
            F.desc("n_obs"),
            "brand_key",
        ],
    )


def attribute_coverage(sample: DataFrame, flag: str = "flavored") -> DataFrame:
    """Compute each brand's row and market counts, fraction of rows with ``flag``, mean share and exposure rank."""
    fraction_col = f"frac_{flag}"
    per_market = sample.groupBy(*MARKET, "brand_key").agg(
        F.count("*").alias("n"),
        F.sum(flag).alias("flagged"),
        F.sum("share").alias("share"),
    )
    brands = per_market.groupBy("brand_key").agg(
        F.sum("n").alias("n_obs"),
        F.count("*").alias("n_markets"),
        F.expr("sum(flagged) / sum(n)").alias(fraction_col),
        F.expr("sum(share) / sum(n) AS avg_share"),
    )
    return with_rank(
        brands,
        "exposure_rank",
        [
            F.bround(fraction_col, 12).desc(),
            F.bround("avg_share", 12).desc(),
            "brand_key",
        ],
    )


def attribute_variation(sample: DataFrame, flag: str = "flavored") -> DataFrame:
    """Return a single-row summary of within-market variation in ``flag``, which identifies its effect."""
    markets = sample.groupBy(*MARKET).agg(
        F.min(flag).alias("low"), F.max(flag).alias("high")
    )
    return markets.selectExpr(
        "count(*) AS n_markets",
        "count_if(low < high) AS n_mixed",
        f"count_if(low = 1) AS n_all_{flag}",
        f"count_if(high = 0) AS n_un{flag}",
        "avg(int(low < high)) AS mixed_fraction",
    )


def _count_lines_per_product(sales: Sales) -> DataFrame:
    """Return cleaned products with their sales line count as ``n_rows``, aggregated before any join."""
    if sales.products is None:
        return clean_products(sales.lines).withColumn("n_rows", F.lit(1))
    return (
        sales.lines.groupBy("upc")
        .agg(F.count("*").alias("n_rows"))
        .join(clean_products(sales.products), "upc")
    )


def _count_lines_per_brand(sales: Sales) -> DataFrame:
    return stage(
        _count_lines_per_product(sales)
        .filter(is_labelled())
        .groupBy("brand")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _with_share_pct(counts: DataFrame) -> DataFrame:
    branded_df = counts.filter("brand IS NOT NULL")
    return branded_df.withColumn(
        "share_pct",
        F.bround(100 * F.col("n_rows") / branded_df.agg(F.sum("n_rows")).scalar(), 2),
    )
