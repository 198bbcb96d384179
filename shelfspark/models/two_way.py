"""Price coefficient estimation with two-way (market and product) fixed effects.

Market effects are removed exactly by demeaning. The product effects then solve a sparse linear
system with one unknown per product. It is far too large to collect to the driver, so it is solved
with the conjugate gradient method on DataFrames. The iteration count is roughly the square root of
the number that alternating demeaning would need (Gaure 2013).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfspark.models.moments import Moments
from shelfspark.models.regression import clustered_covariances, solve, standard_errors
from shelfspark.operators.instruments import demean, with_price_instruments
from shelfspark.operators.lookup import Lookup, plan_lookups
from shelfspark.operators.panel import MARKET, PANEL_KEY
from shelfspark.operators.sizing import shuffle_partitions
from shelfspark.session import run_concurrently
from shelfspark.sources.storage import (
    checkpoint,
    scratch_scope,
    create_small_dataframe,
    stage,
)

# Maps each estimator to its instrument for price.
_ESTIMATORS = {"ols": "price", "2sls": "z_haus"}

# Below this threshold, the fixed effects have absorbed all identifying variation.
_MIN_COVARIATION = 1e-9

_MAX_ROWS_PER_PARTITION = 4_000_000
_MIN_ROWS_PER_PARTITION = 30_000


def absorb_two_way(
    df: DataFrame,
    columns: Sequence[str],
    tolerance: float = 1e-9,
    max_steps: int = 1000,
) -> DataFrame:
    """Residualize ``columns`` on market and product fixed effects. Callers should stage ``df`` first."""
    df = df.select(*PANEL_KEY, *columns)
    n_rows, *sums_of_squares = df.selectExpr(
        "count(*)", *_expand_templates(columns, "sum({0} * {0})")
    ).first()
    if n_rows == 0:
        return df
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        n_rows // _MIN_ROWS_PER_PARTITION,
    )
    n_partitions = max(math.ceil(n_rows / _MAX_ROWS_PER_PARTITION), parallelism)
    with scratch_scope(df.sparkSession):
        agg_exprs = map(
            F.expr,
            ["count(*) AS n", *_expand_templates(columns, "sum({0}) AS {0}_gap")],
        )
        # Every iteration joins a table of this size on the same keys, so plan the join once.
        (lookup,) = plan_lookups(
            df,
            [
                (
                    stage(demean(df, columns).groupBy("prod_id").agg(*agg_exprs)),
                    ["prod_id"],
                )
            ],
        )
        # Caching preserves the partitioning, so each iteration skips the join shuffle or, if the join
        # needs none, the shuffle for the market means.
        partition_keys = MARKET if lookup.is_small else lookup.salted_keys
        n_partitions = (
            n_partitions
            if lookup.is_small
            else max(n_partitions, shuffle_partitions(df.sparkSession))
        )
        cached_df = (
            lookup.salt(df, MARKET)
            .repartition(n_partitions, *partition_keys)
            .sortWithinPartitions(*partition_keys)
            .persist()
        )
        try:
            threshold = tolerance**2 * np.array(sums_of_squares)
            effects_df = checkpoint(
                _solve_product_effects(cached_df, lookup, columns, threshold, max_steps)
            )
        finally:
            cached_df.unpersist()
    joined_df = replace(lookup, table=effects_df).join(df, "left", MARKET)
    return demean(
        joined_df.selectExpr(
            *PANEL_KEY, *_expand_templates(columns, "{0} - {0}_effect AS {0}")
        ),
        columns,
    )


def fit_two_way(sample_df: DataFrame) -> DataFrame:
    """Estimate the price coefficient on a staged sample by OLS and 2SLS, with standard errors clustered by store."""
    columns = ["log_s", "price", "z_haus"]
    df = stage(
        with_price_instruments(sample_df)
        .filter("z_haus IS NOT NULL")
        .select(*PANEL_KEY, *columns)
    )
    residuals_df = checkpoint(absorb_two_way(df, columns))
    counts = df.selectExpr(
        "count(*)", "count(DISTINCT store, month_idx)", "count(DISTINCT prod_id)"
    )
    moments, counts = run_concurrently(
        sample_df.sparkSession,
        [lambda: Moments.of(residuals_df, columns), counts.first],
    )

    equations = {
        estimator: solve(moments, "log_s", ["price"], [instrument])
        for estimator, instrument in _ESTIMATORS.items()
        if abs(moments.block([instrument], ["price"]).item()) >= _MIN_COVARIATION
    }
    results = dict.fromkeys(_ESTIMATORS, (None, None))
    for estimator, covariance in zip(
        equations,
        clustered_covariances(residuals_df, list(equations.values()), "store"),
    ):
        results[estimator] = (
            equations[estimator].coefficient("price"),
            *standard_errors(covariance),
        )
    return create_small_dataframe(
        sample_df.sparkSession,
        [(estimator, *result, *counts) for estimator, result in results.items()],
        "estimator string, estimate double, std_error double, n_obs bigint, n_markets bigint, n_products bigint",
    )


def _solve_product_effects(
    df: DataFrame,
    lookup: Lookup,
    columns: Sequence[str],
    threshold: np.ndarray,
    max_steps: int,
) -> DataFrame:
    """Solve for the product effects, iterating until each column's squared residual norm is within ``threshold``.

    For each product and column, the state holds the current ``effect``, the sum of the product's
    residuals (``gap``), the previous search direction (``path``) and the system matrix times that direction
    (``pull``). All columns are updated together. Each iteration applies the matrix only to the preconditioned
    residual, in one pass over the rows, and derives the rest from recurrences (Chronopoulos and Gear 1989).
    """
    expand = partial(_expand_templates, columns)
    state_df = lookup.table.selectExpr(
        "*", *expand("0D AS {0}_effect", "0D AS {0}_path", "0D AS {0}_pull")
    )
    agg_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in [*state_df.columns[1:], *expand("{0}_response")]
    ]
    metric_exprs = expand(
        "sum({0}_gap * {0}_gap / n) AS {0}_gap",
        "sum({0}_response * {0}_gap / n) AS {0}_curvature",
    )
    prev_sq_norm = np.full(len(columns), np.inf)
    prev_step = np.ones(len(columns))

    for _ in range(max_steps):
        preconditioned_df = state_df.selectExpr(
            "prod_id", *expand("{0}_gap / n AS {0}_response")
        )
        response_df = demean(
            replace(lookup, table=preconditioned_df).join_salted(df, "left"),
            expand("{0}_response"),
        )
        state_df = (
            state_df.unionByName(response_df, allowMissingColumns=True)
            .groupBy("prod_id")
            .agg(*agg_exprs)
        )
        state_df = stage(
            state_df.observe(observation := Observation(), *map(F.expr, metric_exprs))
        )
        sq_norm, curvature = np.reshape(
            itemgetter(*expand("{0}_gap", "{0}_curvature"))(observation.get), (2, -1)
        )
        active = sq_norm > threshold
        if not active.any():
            return state_df.select("prod_id", *expand("{0}_effect"))

        betas = np.where(active, sq_norm / prev_sq_norm, 0.0)
        step = np.divide(
            sq_norm,
            curvature - betas * sq_norm / prev_step,
            out=np.zeros_like(sq_norm),
            where=active,
        )
        prev_sq_norm = np.where(active, sq_norm, np.inf)
        prev_step = np.where(active, step, 1.0)
        update_exprs = []
        for name, beta, step_size in zip(columns, betas.tolist(), step.tolist()):
            direction = f"({name}_gap / n + {beta}D * {name}_path)"
            matvec = f"({name}_response + {beta}D * {name}_pull)"
            update_exprs += [
                f"{direction} AS {name}_path",
                f"{name}_effect + {step_size}D * {direction} AS {name}_effect",
            ]
            update_exprs += [
                f"{matvec} AS {name}_pull",
                f"{name}_gap - {step_size}D * {matvec} AS {name}_gap",
            ]
        state_df = state_df.selectExpr("prod_id", "n", *update_exprs)
    raise RuntimeError(
        f"market and product effects did not settle within {max_steps} steps"
    )


def _expand_templates(columns: Sequence[str], *templates: str) -> list[str]:
    """Format each template with each column name."""
    return [template.format(name) for template in templates for name in columns]
