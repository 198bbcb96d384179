"""Result tables for fitted logit and nested logit models, with standard errors clustered by store."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.models import regression
from shelfspark.models.logit import CLUSTER, KEPT, OUTCOME, DemandFit, Design
from shelfspark.models.moments import invert_scaled
from shelfspark.operators.panel import PANEL_KEY
from shelfspark.session import run_concurrently
from shelfspark.sources.storage import create_small_dataframe

# Pairs of (equation, clustered covariance matrix).
EstimatedEquations = Sequence[tuple[regression.Equation, np.ndarray]]


def screening_table(fit: DemandFit) -> DataFrame:
    """Return each candidate column's role, screening status and, if it is kept, standard deviation."""
    rows = [
        (
            term,
            column_no,
            role,
            fit.status[term],
            fit.design.moments.std(term) if fit.status[term] == KEPT else None,
        )
        for column_no, (term, role) in enumerate(fit.model.roles.items(), 1)
    ]
    return create_small_dataframe(
        fit.design.rows.sparkSession,
        rows,
        "term string, column_no int, role string, status string, scale double",
    )


def estimation_matrix(fit: DemandFit) -> DataFrame:
    """Return the design matrix columns that passed screening, dividing each instrument by its standard deviation."""
    scaled_instruments = [
        (F.col(term) / fit.design.moments.std(term)).alias(term)
        for term in fit.instruments
    ]
    return fit.design.rows.select(
        *PANEL_KEY, OUTCOME, *fit.endogenous, *fit.exogenous, *scaled_instruments
    )


def coefficients(fit: DemandFit) -> DataFrame:
    """Return OLS and 2SLS estimates with standard errors, z-tests and confidence intervals."""
    design, rows = fit.design, []
    equations = {
        name: equation
        for name, equation in (("ols", fit.ols), ("2sls", fit.tsls))
        if equation
    }
    covariances = regression.clustered_covariances(
        design.condensed, list(equations.values()), CLUSTER
    )
    counts = (design.moments.n_rows, design.n_stores)
    for (estimator, equation), covariance in zip(equations.items(), covariances):
        correction = (
            regression.small_sample_factor(*counts, len(equation.regressors))
            if estimator == "ols"
            else 1.0
        )
        std_errors = regression.standard_errors(correction * covariance)
        for term, estimate, std_error in zip(
            equation.regressors, equation.coefficients, std_errors
        ):
            rows.append(
                (
                    estimator,
                    term,
                    estimate,
                    std_error,
                    *regression.normal_inference(estimate, std_error),
                    *counts,
                )
            )
    schema = (
        "estimator string, term string, estimate double, std_error double, z double, p_value double, "
        "ci_low double, ci_high double, n_obs bigint, n_stores bigint"
    )
    return create_small_dataframe(design.rows.sparkSession, rows, schema)


def first_stage_coefficients(fits: Sequence[DemandFit]) -> DataFrame:
    """Return first-stage coefficients for each endogenous column, with instruments in standard deviation units."""

    def build_rows(fit: DemandFit, first_stages: EstimatedEquations) -> Iterator[tuple]:
        for stage, covariance in first_stages:
            for term, estimate, std_error in zip(
                stage.regressors,
                stage.coefficients,
                regression.standard_errors(covariance),
            ):
                scale = fit.design.moments.std(term) if term in fit.instruments else 1.0
                yield stage.outcome, term, estimate * scale, std_error * scale

    schema = "endogenous string, term string, estimate double, std_error double"
    return _build_model_table(fits, DemandFit.first_stages, build_rows, schema)


def first_stage_diagnostics(fits: Sequence[DemandFit]) -> DataFrame:
    """Return instrument strength diagnostics for each endogenous column.

    Includes the ordinary, partial and Shea (1997) R-squared, and a joint Wald test of the excluded instruments.
    """

    def build_rows(fit: DemandFit, first_stages: EstimatedEquations) -> Iterator[tuple]:
        moments = fit.design.moments
        excluded = slice(len(fit.exogenous), None)
        for i, (stage, covariance) in enumerate(first_stages):
            total = moments.sum_of_squares(stage.outcome)
            restricted = regression.solve(moments, stage.outcome, fit.exogenous)
            yield (
                stage.outcome,
                len(fit.instruments),
                _r_squared(stage.residual_sum_of_squares, total),
                _r_squared(
                    stage.residual_sum_of_squares,
                    restricted.residual_sum_of_squares if restricted else total,
                ),
                invert_scaled(moments.block(fit.tsls.regressors))[i, i]
                / fit.tsls.bread[i, i],
                regression.wald_statistic(
                    stage.coefficients[excluded],
                    covariance[excluded, excluded],
                    fit.design.n_stores,
                ),
            )

    schema = "endogenous string, n_instruments int, r2 double, partial_r2 double, shea_r2 double, wald double"
    return _build_model_table(fits, DemandFit.first_stages, build_rows, schema)


def comparison_table(fits: Sequence[DemandFit]) -> DataFrame:
    """Compare 2SLS fits by sample and model size, price and nesting coefficients, R-squared and Wald statistic."""

    def build_rows(fit: DemandFit, equations: EstimatedEquations) -> Iterator[tuple]:
        design = fit.design
        for equation, covariance in equations:
            std_errors = dict(
                zip(equation.regressors, regression.standard_errors(covariance))
            )
            yield (
                design.moments.n_rows,
                design.n_markets,
                design.n_stores,
                len(equation.regressors),
                len(fit.instruments),
                equation.coefficient("price"),
                std_errors.get("price"),
                equation.coefficient("ln_s_within"),
                _r_squared(
                    equation.residual_sum_of_squares,
                    design.moments.sum_of_squares(OUTCOME),
                ),
                regression.wald_statistic(
                    equation.coefficients, covariance, design.n_stores
                ),
            )

    schema = (
        "n_obs bigint, n_markets bigint, n_stores bigint, n_regressors int, n_instruments int, "
        "price_coef double, price_se double, nesting double, r2 double, wald double"
    )
    return _build_model_table(
        fits, lambda fit: [fit.tsls] if fit.tsls else [], build_rows, schema
    )


def nested_own_elasticity(fit: DemandFit) -> DataFrame:
    """Compute the nested logit own-price elasticity at the sample means; empty if the model is not identified.

    ``quick_elasticity`` is a rough approximation of the magnitude and is reported as a positive value.
    ``textbook_elasticity`` uses the standard nested logit formula.
    """
    # Within-nest shares sum to 1 in each nest, so their mean is the nest count divided by the row count.
    means = (
        fit.design.totals[name] / fit.design.moments.n_rows
        for name in ("prices", "shares", "nests")
    )
    rows = (
        [(fit.estimates.get("price"), fit.estimates.get("ln_s_within"), *means)]
        if fit.tsls
        else []
    )
    schema = "alpha double, sigma double, mean_price double, mean_share double, mean_within_share double"
    return create_small_dataframe(
        fit.design.rows.sparkSession, rows, schema
    ).selectExpr(
        "*",
        "-alpha * mean_price * (1 - sigma * (1 - mean_within_share) - mean_share) AS quick_elasticity",
        "alpha * mean_price * try_divide(1 - sigma * mean_within_share - (1 - sigma) * mean_share, 1 - sigma)"
        " AS textbook_elasticity",
    )


def _build_model_table(
    fits: Sequence[DemandFit],
    get_equations: Callable[[DemandFit], Sequence[regression.Equation]],
    rows: Callable[[DemandFit, EstimatedEquations], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Combine the rows of all fits into one table labeled by model name, scanning each shared design only once."""
    spark = fits[0].design.rows.sparkSession
    results_by_fit = {fit: [] for fit in fits}

    def estimate_covariances(design: Design) -> None:
        pairs = [
            (fit, equation)
            for fit in results_by_fit
            if fit.design is design
            for equation in get_equations(fit)
        ]
        covariances = regression.clustered_covariances(
            design.condensed, [equation for _, equation in pairs], CLUSTER
        )
        for (fit, equation), covariance in zip(pairs, covariances):
            results_by_fit[fit].append((equation, covariance))

    run_concurrently(
        spark,
        {
            id(fit.design): partial(estimate_covariances, fit.design) for fit in fits
        }.values(),
    )
    table_rows = [
        (fit.model.name, *row) for fit in fits for row in rows(fit, results_by_fit[fit])
    ]
    return create_small_dataframe(spark, table_rows, f"model string, {schema}")


def _r_squared(residual: float, total: float) -> float | None:
    return 1 - residual / total if total > 0 else None
