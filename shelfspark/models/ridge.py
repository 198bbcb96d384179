"""Ridge regression on sets of terms, for vocabularies too large to collect on every iteration.

Weights for a fixed number of the most common terms are solved exactly from their cross products. The
remaining weights stay in a DataFrame. Those terms are rare, so the penalty dominates their weights, and
alternating between the two blocks converges to the joint minimum in a few iterations for any row count.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.sources.storage import create_small_dataframe, stage

log = logging.getLogger(__name__)

# Only controls how the work is split: every term gets a weight, and the optimum is the same for any value.
N_COMMON_TERMS = 1024


def ridge_predictions(
    df: DataFrame,
    key: str,
    labels: Sequence[str],
    penalty: float,
    tolerance: float,
    max_iterations: int,
    n_common: int = N_COMMON_TERMS,
) -> DataFrame:
    """Predict each label from the ``terms`` array, returning the unique ``key`` and one column per label.

    Each label is fitted on its non-null rows and must not be constant across them. The loss matches
    Spark ML's ``LinearRegression(regParam=penalty, standardization=False)`` with one binary feature per term.
    Training stops when the relative loss change is within ``tolerance``, or with a warning at ``max_iterations``.
    """
    df = _split_terms(df, key, labels, n_common)
    train_df = df.dropna(how="all", subset=list(labels))
    lambdas = penalty * np.array(
        train_df.agg(*[F.count(name) / F.stddev(name) for name in labels]).first()
    )
    gram_inverses = np.linalg.inv(
        _penalized_cross_products(train_df, labels, lambdas, n_common)
    )

    rare_df = train_df.select(
        F.explode("rare").alias("term"), *[F.lit(0.0).alias(name) for name in labels]
    ).limit(0)
    residuals_df, loss = train_df, np.inf
    for iteration in range(max_iterations + 1):
        term_sums, residual_ss = _sum_by_common_term(residuals_df, labels, n_common)
        common_weights = np.matvec(gram_inverses, term_sums)
        rare_ss = np.array(
            rare_df.selectExpr(
                *[f"nvl(sum({name} * {name}), 0)" for name in labels]
            ).first()
        )
        prev_loss = loss
        loss = residual_ss - np.vecdot(common_weights, term_sums) + lambdas * rare_ss
        not_converged = prev_loss - loss > tolerance * loss
        if not not_converged.any() or iteration == max_iterations:
            break
        rare_df = stage(
            _update_rare_weights(
                rare_df,
                residuals_df,
                dict(zip(labels, common_weights)),
                dict(zip(labels, lambdas.tolist())),
            )
        )
        residual_cols = [
            (F.col(name) - F.col(f"{name}_rare")).alias(name) for name in labels
        ]
        residuals_df = stage(
            _with_rare_totals(train_df, key, rare_df, labels).select(
                "common", "rare", *residual_cols
            )
        )
    for name in np.compress(not_converged, labels):
        log.warning(
            "the model of %s has not converged after %d iterations",
            name,
            max_iterations,
        )

    predictions = [
        (_sum_common_weights(weights) + F.col(f"{name}_rare")).alias(name)
        for name, weights in zip(labels, common_weights)
    ]
    return _with_rare_totals(df, key, rare_df, labels).select(key, *predictions)


def _split_terms(
    df: DataFrame, key: str, labels: Sequence[str], n_common: int
) -> DataFrame:
    """Split each row's terms into ``common`` (frequency ranks, with 0 prepended for the intercept) and ``rare``."""
    exploded_df = df.select(
        key, *labels, F.explode_outer(F.array_distinct("terms")).alias("term")
    )
    top_terms = (
        exploded_df.groupBy("term")
        .count()
        .orderBy(F.desc("count"), "term")
        .limit(n_common)
        .collect()
    )
    schema = f"rank int, term {dict(exploded_df.dtypes)['term']}"
    ranks_df = create_small_dataframe(
        df.sparkSession, enumerate((row.term for row in top_terms), 1), schema
    )
    joined_df = exploded_df.join(F.broadcast(ranks_df), "term", "left")
    agg_exprs = [
        "array_prepend(collect_list(rank), 0) AS common",
        "collect_list(if(rank IS NULL, term, NULL)) AS rare",
    ]
    return stage(joined_df.groupBy(key, *labels).agg(*map(F.expr, agg_exprs)))


def _penalized_cross_products(
    df: DataFrame, labels: Sequence[str], lambdas: np.ndarray, n_common: int
) -> np.ndarray:
    """Build each label's common-term co-occurrence matrix, adding the L2 penalty to all terms but the intercept."""
    pairs_df = (
        df.withColumn("a", F.explode("common"))
        .withColumn("b", F.explode("common"))
        .filter("a <= b")
    )
    a, b, *counts = map(
        np.asarray,
        pairs_df.groupBy("a", "b").agg(*map(F.count, labels)).toArrow().columns,
    )
    matrices = np.zeros((len(labels), n_common + 1, n_common + 1))
    matrices[:, a, b] = matrices[:, b, a] = counts
    return matrices + lambdas[:, None, None] * np.diag(np.arange(n_common + 1) > 0)


def _sum_by_common_term(
    residuals_df: DataFrame, labels: Sequence[str], n_common: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each label's residual sums by common term and its sum of squares over all rows."""
    agg_exprs = [
        F.expr(f"nvl(sum(pow({name}, {power})), 0)")
        for power in (1, 2)
        for name in labels
    ]
    by_rank_df = (
        residuals_df.withColumn("rank", F.explode("common"))
        .groupBy("rank")
        .agg(*agg_exprs)
    )
    ranks, *values = map(np.asarray, by_rank_df.toArrow().columns)
    sums = np.zeros((len(agg_exprs), n_common + 1))
    sums[:, ranks] = values
    return sums[: len(labels)], sums[len(labels) :, 0]


def _update_rare_weights(
    rare_df: DataFrame,
    residuals_df: DataFrame,
    common_weights: dict[str, np.ndarray],
    lambdas: dict[str, float],
) -> DataFrame:
    """Update the rare-term weights. Each row's residual is split among its rare terms, so the loss cannot increase."""
    df = residuals_df.withColumns(
        {
            name: F.col(name) - _sum_common_weights(weights)
            for name, weights in common_weights.items()
        }
    )
    exploded_df = df.withColumn("n_rare", F.size("rare")).select(
        *common_weights, "n_rare", F.explode("rare").alias("term")
    )
    agg_exprs, weight_exprs = [], []
    for name, lambda_ in lambdas.items():
        agg_exprs += [
            f"nvl(sum({name}), 0) AS {name}_pull",
            f"sum(nvl2({name}, n_rare, 0)) AS {name}_load",
        ]
        weight_exprs.append(
            f"({name}_pull + {name}_load * nvl({name}, 0)) / ({name}_load + {lambda_!r}D) AS {name}"
        )
    term_stats_df = exploded_df.groupBy("term").agg(*map(F.expr, agg_exprs))
    return term_stats_df.join(rare_df.hint("merge"), "term", "left").selectExpr(
        "term", *weight_exprs
    )


def _with_rare_totals(
    df: DataFrame, key: str, rare_df: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Add each row's total rare-term weight per label, avoiding a broadcast join that would collect the weights."""
    weights_df = df.select(key, F.explode("rare").alias("term")).join(
        rare_df.hint("merge"), "term"
    )
    totals_df = weights_df.groupBy(key).agg(
        *[F.sum(name).alias(f"{name}_rare") for name in labels]
    )
    return df.join(totals_df.hint("merge"), key, "left").fillna(
        0.0, totals_df.columns[1:]
    )


def _sum_common_weights(weights: np.ndarray) -> Column:
    literals = ", ".join(f"{weight!r}D" for weight in weights.tolist())
    return F.expr(
        f"aggregate(common, 0D, (total, rank) -> total + array({literals})[rank])"
    )
