"""OLS and two-stage least squares (2SLS) with cluster-robust standard errors (Cameron and Miller 2015)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.models.moments import (
    Moments,
    independent_columns,
    invert_scaled,
    linear_combination,
)

# The 97.5% quantile of the standard normal distribution.
Z_95 = 1.959963985

_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Equation:
    """A fitted regression of ``outcome`` on regressors X, with instruments Z and no intercept.

    Attributes:
        bread: ``inv(H'H)``, where H is the projection of X onto Z.
        influence: the matrix that maps ``Z'y`` to the coefficients.
    """

    outcome: str
    regressors: tuple[str, ...]
    instruments: tuple[str, ...]
    coefficients: np.ndarray
    bread: np.ndarray
    influence: np.ndarray
    residual_sum_of_squares: float

    def coefficient(self, term: str) -> float | None:
        """Return the estimate for ``term``, or None if it is not a regressor."""
        return (
            float(self.coefficients[self.regressors.index(term)])
            if term in self.regressors
            else None
        )


def solve(
    moments: Moments,
    outcome: str,
    regressors: Sequence[str],
    instruments: Sequence[str] | None = None,
) -> Equation | None:
    """Fit 2SLS, or OLS if ``instruments`` is omitted. Return None if there is no unique solution."""
    instruments = regressors if instruments is None else instruments
    if not 0 < len(regressors) <= len(instruments) or _is_singular(
        moments.block(instruments)
    ):
        return None
    first_stage = invert_scaled(moments.block(instruments)) @ moments.block(
        instruments, regressors
    )
    fitted_gram = moments.block(regressors, instruments) @ first_stage
    if _is_singular(fitted_gram):
        return None
    bread = invert_scaled(fitted_gram)
    influence = bread @ first_stage.T
    coefficients = influence @ moments.block(instruments, [outcome])[:, 0]
    weights = np.append(1.0, -coefficients)
    rss = max(float(weights @ moments.block([outcome, *regressors]) @ weights), 0.0)
    return Equation(
        outcome,
        tuple(regressors),
        tuple(instruments),
        coefficients,
        bread,
        influence,
        rss,
    )


def clustered_covariances(
    rows: DataFrame, equations: Sequence[Equation], cluster: str
) -> list[np.ndarray]:
    """Compute the sandwich covariances of all equations in one pass, without a small-sample correction.

    Scores are summed per cluster with partial aggregation and their outer products are summed on
    the executors, so neither skew nor high cardinality in the cluster key is a bottleneck.
    """
    if not equations:
        return []
    residuals = {
        f"residual_{i}": linear_combination(
            [equation.outcome, *equation.regressors], [1.0, *-equation.coefficients]
        )
        for i, equation in enumerate(equations)
    }
    scores = [
        {
            f"score_{i}_{name}": f"sum(`{name}` * residual_{i})"
            for name in equation.instruments
        }
        for i, equation in enumerate(equations)
    ]
    agg_exprs = [
        F.expr(f"{expr} AS `{name}`")
        for score in scores
        for name, expr in score.items()
    ]
    cluster_scores_df = rows.withColumns(residuals).groupBy(cluster).agg(*agg_exprs)
    meat = Moments.of(cluster_scores_df, cluster_scores_df.columns[1:])
    return [
        equation.influence @ meat.block(list(score)) @ equation.influence.T
        for equation, score in zip(equations, scores)
    ]


def small_sample_factor(n_rows: int, n_clusters: int, n_regressors: int) -> float:
    """Return the standard small-sample correction for a clustered least-squares covariance."""
    return n_clusters / (n_clusters - 1) * (n_rows - 1) / (n_rows - n_regressors)


def standard_errors(covariance: np.ndarray) -> list[float]:
    """Return the square roots of the covariance matrix's diagonal."""
    return np.sqrt(np.maximum(np.diag(covariance), 0.0)).tolist()


def normal_inference(
    estimate: float, std_error: float
) -> tuple[float | None, float | None, float, float]:
    """Return the z-statistic, two-sided p-value and 95% confidence interval bounds."""
    z = estimate / std_error if std_error > 0 else None
    p_value = None if z is None else math.erfc(abs(z) / math.sqrt(2))
    return z, p_value, estimate - Z_95 * std_error, estimate + Z_95 * std_error


def wald_statistic(
    estimates: np.ndarray, covariance: np.ndarray, n_clusters: int
) -> float | None:
    """Test that all estimates are jointly 0. Return None for too few clusters or a singular covariance."""
    if n_clusters <= len(estimates) or _is_singular(covariance):
        return None
    return float(estimates @ invert_scaled(covariance) @ estimates)


def _is_singular(cross_products: np.ndarray) -> bool:
    return len(independent_columns(cross_products, _SINGULARITY_TOLERANCE)) < len(
        cross_products
    )
