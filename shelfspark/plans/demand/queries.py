"""Estimates, diagnostics and predictions for the four linear demand models."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from shelfspark.jobs.matrices import write_effect_matrices
from shelfspark.jobs.study import run_study
from shelfspark.models import elasticities, logit, logit_tables, policy, supply
from shelfspark.models.two_way import fit_two_way
from shelfspark.operators.panel import PANEL_KEY, build_panel, drop_thin_markets
from shelfspark.operators.shares import logit_sample, stage_sample
from shelfspark.plans.inputs import (
    POOLED,
    SCHEMES,
    UPC,
    build_estimation_panels,
    load_curated_sales,
    map_and_union_panels,
    build_named_sample,
    build_staged_sample,
)
from shelfspark.session import run_concurrently
from shelfspark.sources.storage import new_scratch_path

PLAIN_LOGIT_MODELS = {POOLED: logit.LOGIT_POOLED, UPC: logit.LOGIT_UPC}
NESTED_LOGIT_MODELS = {POOLED: logit.NESTED_LOGIT_POOLED, UPC: logit.NESTED_LOGIT_UPC}
MODELS = {
    panel_name: (PLAIN_LOGIT_MODELS[panel_name], NESTED_LOGIT_MODELS[panel_name])
    for panel_name in PLAIN_LOGIT_MODELS
}

# Sample columns that are not needed for plain logit estimation or prediction.
_NESTED_ONLY_COLUMNS = ("s0", "ln_s_within")


def logit_demeaned_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled logit's final estimation rows, demeaned to absorb market fixed effects."""
    columns = [logit.OUTCOME, *logit.LOGIT_POOLED.roles]
    return logit.build_demeaned_design(
        build_named_sample(spark, data_dir, POOLED), columns
    ).select(*PANEL_KEY, *columns)


def screen_design_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns the pooled logit uses and which are constant or collinear."""
    return logit_tables.screening_table(
        _fit(spark, data_dir, PLAIN_LOGIT_MODELS, POOLED)
    )


def logit_estimation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled logit's full-rank matrix with scaled instruments, for re-estimation in other tools."""
    return logit_tables.estimation_matrix(
        _fit(spark, data_dir, PLAIN_LOGIT_MODELS, POOLED)
    )


def fit_logit_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logit demand on the pooled panel, with price, style flags and yields as regressors."""
    return logit_tables.coefficients(_fit(spark, data_dir, PLAIN_LOGIT_MODELS, POOLED))


def fit_logit_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logit demand on the UPC-level panel, with price and yields as regressors."""
    return logit_tables.coefficients(_fit(spark, data_dir, PLAIN_LOGIT_MODELS, UPC))


def fit_nested_logit_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nested logit demand on the pooled panel, with branded and generic nests."""
    return logit_tables.coefficients(_fit(spark, data_dir, NESTED_LOGIT_MODELS, POOLED))


def fit_nested_logit_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nested logit demand on the UPC-level panel, with firm-based instruments."""
    return logit_tables.coefficients(_fit(spark, data_dir, NESTED_LOGIT_MODELS, UPC))


def fit_logit_two_way_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pooled price coefficient, adding product fixed effects to absorb unobserved quality."""
    return fit_two_way(build_named_sample(spark, data_dir, POOLED))


def first_stage_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's first-stage coefficients for price and the within-nest share."""
    return logit_tables.first_stage_coefficients(_fit_all(spark, data_dir, MODELS))


def first_stage_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report instrument strength for every endogenous regressor in each model."""
    return logit_tables.first_stage_diagnostics(_fit_all(spark, data_dir, MODELS))


def compare_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 2SLS fits, including a pooled logit that uses only the Hausman price instrument."""
    models = MODELS | {POOLED: (*MODELS[POOLED], logit.LOGIT_POOLED_HAUSMAN)}
    return logit_tables.comparison_table(_fit_all(spark, data_dir, models))


def nested_own_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average own-price elasticity of each nested logit as a sanity check."""

    def compute_elasticity(panel: DataFrame, panel_name: str) -> DataFrame:
        return logit_tables.nested_own_elasticity(
            logit.fit_model(
                build_staged_sample(panel),
                NESTED_LOGIT_MODELS[panel_name],
                errors=False,
            )
        )

    return map_and_union_panels(
        build_estimation_panels(spark, data_dir), compute_elasticity
    )


def brand_elasticities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute own- and cross-brand share responses to price and flavor removal under the pooled logit."""
    sample = build_named_sample(spark, data_dir, POOLED)
    fit = logit.fit_model(sample, logit.LOGIT_POOLED)
    beta = policy.attribute_utility(fit.model, fit.estimates)
    return elasticities.brand_elasticities(
        elasticities.unit_effects(sample), fit.estimates.get("price"), beta
    )


def nested_brand_elasticities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price elasticities between brands under the pooled nested logit, using its nesting parameter."""
    sample = build_named_sample(spark, data_dir, POOLED)
    estimates = logit.fit_model(sample, logit.NESTED_LOGIT_POOLED).estimates
    return elasticities.nested_elasticities(
        sample, estimates.get("price"), estimates.get("ln_s_within")
    )


def brand_elasticity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of each model's brand-by-brand price and flavor effect matrices."""

    def write_matrices(panel: DataFrame, panel_name: str) -> DataFrame:
        return write_effect_matrices(
            build_staged_sample(panel),
            MODELS[panel_name],
            new_scratch_path(spark, "matrices"),
        )

    return map_and_union_panels(
        build_estimation_panels(spark, data_dir), write_matrices
    ).drop("panel")


def flavor_policy_product_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's share under flavor removal and under a ban on flavored products."""
    return _build_policy_table(spark, data_dir, lambda shares: shares)


def flavor_policy_brand_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's average market share at baseline and under both flavor policies."""
    return _build_policy_table(spark, data_dir, policy.compare_brand_shares)


def flavor_policy_outside_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average outside (no-purchase) share under each flavor policy."""
    return _build_policy_table(spark, data_dir, policy.compare_outside_share)


def implied_marginal_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's markup and marginal cost implied by the pooled logit, with its recorded margin."""
    costs, _ = _estimate_costs(spark, data_dir, supply.margin_sums())
    implied_cols = ("markup", "marginal_cost", "implied_margin")
    return costs.select(
        *PANEL_KEY,
        "brand_key",
        "price",
        *implied_cols,
        supply.recorded_margin().alias("recorded_margin"),
    )


def flavor_policy_equilibrium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's equilibrium price and share after brands reprice under each flavor policy."""
    equilibria, _ = _solve_equilibria(spark, data_dir)
    return equilibria.select(
        "policy", *PANEL_KEY, "brand_key", "flavored", "price", "new_price", "new_share"
    )


def flavor_policy_welfare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flavor policy's effect on packs, revenue, profit and consumer surplus by store."""
    return supply.welfare_changes_by_store(
        *_solve_equilibria(spark, data_dir, stored=False)
    )


def run_demand_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study from raw tables to policy results, returning a row count and control total per stage."""
    return run_study(spark, data_dir, new_scratch_path(spark, "study"))


def _fit(
    spark: SparkSession,
    data_dir: str,
    models: Mapping[str, logit.DemandModel],
    panel_name: str,
) -> logit.DemandFit:
    return logit.fit_model(
        build_named_sample(spark, data_dir, panel_name), models[panel_name]
    )


def _fit_all(
    spark: SparkSession,
    data_dir: str,
    models: Mapping[str, Sequence[logit.DemandModel]],
) -> list[logit.DemandFit]:
    panels = build_estimation_panels(spark, data_dir)
    actions = [
        lambda name=name: logit.fit_models(
            build_staged_sample(panels[name]), models[name]
        )
        for name in models
    ]
    return [fit for fits in run_concurrently(spark, actions) for fit in fits]


def _build_policy_table(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def simulate_policies(panel: DataFrame, panel_name: str) -> DataFrame:
        sample = logit_sample(panel).drop(*_NESTED_ONLY_COLUMNS)
        # A model without the flavor attribute is not fitted, so its sample is read once and needs no staging.
        if "flavored" in PLAIN_LOGIT_MODELS[panel_name].roles:
            sample = stage_sample(sample)
        return transform(
            policy.policy_shares(
                sample,
                policy.estimate_attribute_utility(
                    sample, PLAIN_LOGIT_MODELS[panel_name]
                ),
            )
        )

    return map_and_union_panels(
        build_estimation_panels(spark, data_dir), simulate_policies
    )


def _estimate_costs(
    spark: SparkSession, data_dir: str, extra_sums: Mapping[str, Column]
) -> tuple[DataFrame, logit.DemandFit]:
    panel = drop_thin_markets(
        build_panel(
            load_curated_sales(spark, data_dir), SCHEMES[POOLED], extra_sums=extra_sums
        )
    )
    sample = stage_sample(
        logit_sample(panel, ["market_size_month", *extra_sums]).drop(
            *_NESTED_ONLY_COLUMNS
        )
    )
    fit = logit.fit_model(sample, logit.LOGIT_POOLED, errors=False)
    cost_inputs = sample.select(
        *PANEL_KEY,
        "brand_key",
        "flavored",
        "price",
        "log_s",
        "market_size_month",
        *extra_sums,
    )
    return supply.with_marginal_costs(cost_inputs, fit.estimates.get("price")), fit


def _solve_equilibria(
    spark: SparkSession, data_dir: str, stored: bool = True
) -> tuple[DataFrame, float | None]:
    costs, fit = _estimate_costs(spark, data_dir, {})
    alpha = fit.estimates.get("price")
    beta = policy.attribute_utility(fit.model, fit.estimates)
    return supply.policy_equilibria(costs, alpha, beta, stored=stored), alpha
