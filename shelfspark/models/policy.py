"""Logit demand counterfactuals for two flavor policies, holding prices fixed.

Policy A removes the flavor attribute but keeps the products available. Policy B bans flavored products.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.models.logit import DemandModel, fit_model
from shelfspark.operators.ordering import with_rank
from shelfspark.operators.panel import MARKET, PANEL_KEY
from shelfspark.operators.shares import logit_shares

log = logging.getLogger(__name__)

# Maps each scenario to its share column in the output of :func:`policy_shares`.
SCENARIOS = {
    "baseline": "share",
    "renormalized": "share_renormalized",
    "policy_a": "share_a",
    "policy_b": "share_b",
}


def attribute_utility(
    model: DemandModel, estimates: Mapping[str, float], flag_col: str = "flavored"
) -> float:
    """Return the attribute's estimated coefficient, or log a warning and return 0 if it is missing."""
    if flag_col not in estimates:
        log.warning(
            "%s has no %s coefficient, so removing the attribute changes no utility",
            model.name,
            flag_col,
        )
    return estimates.get(flag_col, 0.0)


def estimate_attribute_utility(
    sample_df: DataFrame, model: DemandModel, flag_col: str = "flavored"
) -> float:
    """Return :func:`attribute_utility`, fitting the model first if it includes the attribute."""
    estimates = (
        fit_model(sample_df, model, errors=False).estimates
        if flag_col in model.roles
        else {}
    )
    return attribute_utility(model, estimates, flag_col)


def policy_shares(
    sample_df: DataFrame, beta: float, flag_col: str = "flavored"
) -> DataFrame:
    """Compute each product's share under each scenario, given the attribute's utility ``beta``.

    Predictions cover only the sample's rows, so they exceed the observed shares where incomplete
    rows were dropped. ``share_renormalized`` isolates that effect, with no policy applied.
    """
    utility = F.col("log_s")
    return sample_df.select(
        *PANEL_KEY,
        "brand_key",
        flag_col,
        "share",
        logit_shares(utility).alias("share_renormalized"),
        logit_shares(utility - beta * F.col(flag_col)).alias("share_a"),
        logit_shares(utility, available=F.col(flag_col) == 0).alias("share_b"),
    )


def compare_brand_shares(shares: DataFrame) -> DataFrame:
    """Average each brand's share over its markets for each scenario, adding changes from baseline and a rank."""
    market_shares_df = shares.groupBy(*MARKET, "brand_key").agg(
        *[F.sum(column).alias(name) for name, column in SCENARIOS.items()]
    )
    brand_shares_df = market_shares_df.groupBy("brand_key").agg(
        F.count("*").alias("n_markets"),
        *[F.avg(name).alias(name) for name in SCENARIOS],
    )
    changes_df = brand_shares_df.selectExpr(
        "*", "policy_a - baseline AS change_a", "policy_b - baseline AS change_b"
    )
    return with_rank(
        changes_df, "share_rank", [F.bround("baseline", 12).desc(), "brand_key"]
    )


def compare_outside_share(shares: DataFrame) -> DataFrame:
    """Return the mean outside (no-purchase) share for each scenario and its change from baseline."""
    outside_df = shares.groupBy(*MARKET).agg(
        *[(1 - F.sum(column)).alias(name) for name, column in SCENARIOS.items()]
    )
    means_df = outside_df.agg(
        F.count("*").alias("n_markets"),
        *[F.avg(name).alias(name) for name in SCENARIOS],
    )
    return (
        means_df.filter("n_markets > 0")
        .withColumn("before", F.col("baseline"))
        .unpivot(["n_markets", "before"], list(SCENARIOS), "scenario", "outside_share")
        .selectExpr(
            "scenario",
            "n_markets",
            "outside_share",
            "outside_share - before AS outside_change",
        )
    )
