"""Own- and cross-brand price elasticities and flavor removal effects under logit demand."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfspark.models.markets import MarketStack, arrange_markets
from shelfspark.models.pairs import Factors, mean_pair_effects
from shelfspark.operators.lookup import join_lookup
from shelfspark.operators.ordering import with_rank
from shelfspark.operators.panel import MARKET, repartition_by_market
from shelfspark.sources.storage import stage

PAIR_COLUMNS = ("affected_brand", "shocked_brand")

_CELLS_PER_TASK = 2_000_000


def unit_effects(sample: DataFrame, flag_col: str = "flavored") -> DataFrame:
    """Compute brand-pair effects for unit coefficients, averaged over markets with at least two rows.

    Let S, R and F be a brand's sums of share, share times price and share times ``flag_col``. The
    effect of brand c's price on brand b is ``[b = c] R_b / S_b - R_c``, and the effect of removing the
    attribute from c is ``S_b F_c - [b = c] F_b``. Both are linear in their coefficient, so the result
    can be reused for every model fitted on the same sample.
    """

    def compute_factors(stack: MarketStack) -> list[Factors]:
        share, spending, flagged = (
            stack.matrix([name]) for name in ("share", "spending", "flagged")
        )
        return [
            Factors(spending / share, np.ones_like(share), -spending),
            Factors(-flagged, share, flagged),
        ]

    brands_df = _aggregate_brands_by_market(
        sample, f"sum(share * {flag_col}) AS flagged"
    )
    return _compute_brand_pair_effects(
        brands_df, ["price_effect", "attribute_effect"], compute_factors
    )


def brand_elasticities(
    effects_df: DataFrame, alpha: float | None, beta: float
) -> DataFrame:
    """Scale :func:`unit_effects` by a model's price coefficient ``alpha`` and flavor coefficient ``beta``."""
    elasticity = F.lit(alpha).cast("double") * F.col("price_effect")
    scaled_cols = {
        "price_elasticity": elasticity,
        "price_elasticity_pct": 100 * elasticity,
        # A zero coefficient can produce -0.0; adding zero normalizes it to 0.0.
        "flavored_semi_delta": beta * F.col("attribute_effect") + 0.0,
    }
    return effects_df.withColumns(scaled_cols).drop("price_effect", "attribute_effect")


def nested_elasticities(
    sample: DataFrame, alpha: float | None, sigma: float | None
) -> DataFrame:
    """Compute mean brand-pair price elasticities under nested logit, where brands in a nest are closer substitutes.

    Adds ``sigma / (1 - sigma)`` times the effect on the within-nest share to the plain logit effect.
    The elasticity is null if either coefficient is missing or the nesting parameter ``sigma`` is 1.
    """

    def compute_factors(stack: MarketStack) -> list[Factors]:
        share, spending, spending_within = (
            stack.matrix([name]) for name in ("share", "spending", "spending_within")
        )
        in_nest = stack["nest"][:, :, None] == np.unique(stack["nest"])
        diagonal = spending / share
        return [
            Factors(diagonal, np.ones_like(share), -spending),
            Factors(diagonal, in_nest, -spending_within * in_nest),
        ]

    brands_df = _aggregate_brands_by_market(
        sample, "sum(exp(ln_s_within) * price) AS spending_within", keys=["nest"]
    )
    effects_df = _compute_brand_pair_effects(
        brands_df, ["in_market", "in_nest"], compute_factors
    )
    alpha, sigma = (F.lit(value).cast("double") for value in (alpha, sigma))
    elasticity = alpha * (
        F.col("in_market") + F.try_divide(sigma, 1 - sigma) * F.col("in_nest")
    )
    return effects_df.select(
        *PAIR_COLUMNS, "n_markets", elasticity.alias("price_elasticity")
    )


def build_square_matrix(pairs_df: DataFrame, sample: DataFrame) -> DataFrame:
    """Expand pairs to the sample's full brand-by-brand matrix, indexed by ``row_no`` and ``column_no``.

    Cells are null for brands that never share a market. Each brand is exploded into the cells of its
    matrix row, so the cost is proportional to the output size.
    """
    brand_index_df = with_rank(
        sample.select("brand_key").distinct(), "no", ["brand_key"]
    )
    n_brands = brand_index_df.count()
    rows_df = brand_index_df.selectExpr("brand_key AS affected_brand", "no AS row_no")
    rows_df = rows_df.repartition(n_brands**2 // _CELLS_PER_TASK + 1, "row_no")
    columns_df = brand_index_df.selectExpr(
        "brand_key AS shocked_brand", "no AS column_no"
    )
    cells_df = rows_df.withColumn(
        "column_no", F.explode(F.sequence(F.lit(1), F.lit(n_brands)))
    )
    labeled_df = join_lookup(
        cells_df, columns_df, ["column_no"], "inner", spread_by=["row_no"]
    )
    return labeled_df.select(*PAIR_COLUMNS, "row_no", "column_no").join(
        pairs_df, list(PAIR_COLUMNS), "left"
    )


def pivot_to_sheets(
    matrix_df: DataFrame,
    value_col: str,
    label_cols: Sequence[str] = (),
    columns_per_sheet: int | None = None,
) -> list[DataFrame]:
    """Pivot ``value_col`` of a :func:`build_square_matrix` result to wide format.

    The output has one row per label and affected brand, and one column per shocked brand. It is a single
    table unless ``columns_per_sheet`` splits it into narrower ones. Brand columns are prefixed with their
    index, as in ``3 acme``, to avoid column name collisions.
    """
    header = sorted(
        matrix_df.filter("row_no = 1")
        .select("column_no", "shocked_brand")
        .distinct()
        .collect()
    )
    keys = [*label_cols, "affected_brand"]
    width = columns_per_sheet or max(len(header), 1)
    df = matrix_df.groupBy(keys).agg(
        F.sort_array(F.collect_list(F.struct("column_no", value_col)))[value_col].alias(
            "cells"
        )
    )
    df = stage(df).sortWithinPartitions(keys)

    def build_sheet(columns: list[Row]) -> DataFrame:
        wide_df = df.selectExpr(
            *keys, *[f"cells[{column_no - 1}]" for column_no, _ in columns]
        )
        return wide_df.toDF(
            *keys, *[f"{column_no} {brand}" for column_no, brand in columns]
        )

    return [
        build_sheet(header[start : start + width])
        for start in range(0, len(header), width)
    ]


def _aggregate_brands_by_market(
    sample: DataFrame, *extra_aggs: str, keys: Sequence[str] = ()
) -> DataFrame:
    agg_exprs = [
        "count(*) AS n_rows",
        "sum(share) AS share",
        "sum(share * price) AS spending",
        *extra_aggs,
    ]
    return (
        repartition_by_market(sample)
        .groupBy(*MARKET, "brand_key", *keys)
        .agg(*map(F.expr, agg_exprs))
    )


def _compute_brand_pair_effects(
    brands_df: DataFrame,
    effect_cols: Sequence[str],
    factor_fn: Callable[[MarketStack], list[Factors]],
) -> DataFrame:
    markets_df = (
        arrange_markets(brands_df)
        .filter("n_products > 1 OR n_rows > 1")
        .drop(*MARKET, "n_rows")
    )
    return mean_pair_effects(markets_df, "brand_key", effect_cols, factor_fn).toDF(
        *PAIR_COLUMNS, "n_markets", *effect_cols
    )
