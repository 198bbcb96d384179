"""Supply side of the logit model: implied marginal costs, counterfactual equilibrium prices and welfare.

In each market, every brand prices its products to maximize profit at constant marginal costs. Under logit
demand, a brand's products all have the same markup, ``-1 / (alpha * (1 - S))``, where S is the brand's share.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.models.markets import arrange_markets, market_stacks
from shelfspark.operators.panel import MARKET
from shelfspark.operators.shares import logit_shares
from shelfspark.operators.sizing import get_bucket_count
from shelfspark.sources.storage import stage

log = logging.getLogger(__name__)

POLICIES = ("policy_a", "policy_b")
MAX_STEPS = 100

_OUTCOMES = ("packs", "revenue", "profit", "surplus")
_TOLERANCE = 1e-13


def margin_sums() -> dict[str, Column]:
    """Return the columns a panel must sum for :func:`recorded_margin`: gross profit and revenue with a known margin."""
    return {
        "margin_sum": F.expr("row_revenue * profit / 100"),
        "margin_base": F.expr("nvl2(profit, row_revenue, 0)"),
    }


def recorded_margin() -> Column:
    """Return the revenue-weighted margin of a panel row's scanner records."""
    return F.try_divide("margin_sum", "margin_base")


def with_marginal_costs(sample_df: DataFrame, alpha: float | None) -> DataFrame:
    """Add ``markup``, ``marginal_cost`` and ``implied_margin``, and log the number of negative costs.

    If the price coefficient ``alpha`` is missing or not negative, the columns are null and a warning is logged.
    """
    if alpha is None or not alpha < 0:
        log.warning(
            "the price coefficient is %s and not negative, so no costs are implied",
            alpha,
        )
        alpha = None
    df = sample_df.withColumn("share_renormalized", logit_shares(F.col("log_s")))
    owner_share = F.sum("share_renormalized").over(
        Window.partitionBy(*MARKET, "brand_key")
    )
    markups_df = df.withColumn(
        "markup",
        F.try_divide(F.lit(-1), F.lit(alpha).cast("double") * (1 - owner_share)),
    )
    costs_df = markups_df.selectExpr(
        "*", "price - markup AS marginal_cost", "markup / price AS implied_margin"
    )
    # If the input is bucketed by store, recomputing the costs needs no shuffle, so skip materializing them.
    if not get_bucket_count(sample_df, "store"):
        costs_df = stage(costs_df, compact=True)
    counts = costs_df.selectExpr(
        "count_if(marginal_cost < 0)", "count(marginal_cost)"
    ).first()
    log.info("%d of %d marginal costs are negative", *counts)
    return costs_df


def policy_equilibria(
    costs_df: DataFrame,
    alpha: float | None,
    beta: float,
    max_steps: int = MAX_STEPS,
    stored: bool = True,
) -> DataFrame:
    """Compute outcomes per ``policy`` for each row of :func:`with_marginal_costs` with a non-null cost.

    The outcomes are ``fixed_share`` at unchanged prices, and ``new_price`` and ``new_share`` at the
    Bertrand-Nash equilibrium. Banned products have a null price and zero shares. Markets where the solver
    does not converge are logged, and their new prices and shares are null.

    Args:
        beta: the flavor utility, which ``policy_a`` removes; ``policy_b`` bans flavored products.
        stored: solve eagerly and materialize the result. :func:`welfare_changes_by_store` does not need
            this, since it reads the rows once and logs convergence failures itself.
    """
    alpha, market_window = F.lit(alpha).cast("double"), Window.partitionBy(*MARKET)
    log_s = F.col("log_s")
    flavored = F.col("flavored")
    utilities = dict(
        zip(POLICIES, (log_s - beta * flavored, F.when(flavored == 0, log_s)))
    )
    df = costs_df.filter("marginal_cost IS NOT NULL").withColumn(
        "is_affected", F.max("flavored").over(market_window) > 0
    )
    for policy, utility in utilities.items():
        exp_utility_at_cost = F.coalesce(
            F.exp(utility - alpha * F.col("markup")), F.lit(0.0)
        )
        df = df.withColumns(
            {
                f"{policy}_fixed": logit_shares(utility, available=utility.isNotNull()),
                f"{policy}_own": exp_utility_at_cost,
                f"{policy}_owner": F.sum(exp_utility_at_cost).over(
                    Window.partitionBy(*MARKET, "brand_key")
                ),
            }
        )
    markets_df = arrange_markets(df)
    columns = markets_df.columns

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stack in market_stacks(batches):
            odds = {
                name: solve_equilibrium_odds(
                    stack[f"{name}_own"], stack[f"{name}_owner"], max_steps
                )
                for name in POLICIES
            }
            yield stack.with_values(columns, odds)

    def build_outcome(policy: str) -> Column:
        odds = F.col(policy)
        is_sold = utilities[policy].isNotNull()
        price = F.when(
            F.col("is_affected"), F.col("marginal_cost") - (1 + odds) / alpha
        ).otherwise(F.col("price"))
        share = F.try_divide(f"{policy}_own", f"{policy}_owner") * odds / (1 + odds)
        return F.struct(
            F.lit(policy).alias("policy"),
            F.col(f"{policy}_fixed").alias("fixed_share"),
            F.when(is_sold, price).alias("new_price"),
            F.when(is_sold & F.col("is_affected"), share)
            .otherwise(F.col(f"{policy}_fixed"))
            .alias("new_share"),
        )

    schema = StructType(
        [
            *markets_df.schema,
            *StructType.fromDDL(", ".join(f"{name} double" for name in POLICIES)),
        ]
    )
    equilibria_df = markets_df.mapInArrow(solve_partition, schema).select(
        *costs_df.columns, F.inline(F.array(*map(build_outcome, POLICIES)))
    )
    if stored:
        equilibria_df = stage(equilibria_df, compact=True)
        _log_unsolved(
            equilibria_df.filter("new_share IS NULL")
            .select("policy", *MARKET)
            .distinct()
            .count()
        )
    return equilibria_df


def solve_equilibrium_odds(
    exp_utility: np.ndarray, owner_total: np.ndarray, max_steps: int = MAX_STEPS
) -> np.ndarray:
    """Return the owner's equilibrium share odds, ``S / (1 - S)``, per market and product; NaN if not converged.

    An owner's best response depends on its rivals only through the outside share (Nocke and Schutz 2018).
    Each market therefore reduces to one equation (shares sum to 1), solved with a bracketed Newton method.

    Args:
        exp_utility: ``exp`` of each product's utility when priced at cost, shaped (markets, products); 0 if not sold.
        owner_total: ``exp_utility`` summed over the products of each product's owner.
    """
    owner_total = np.where(owner_total > 0, owner_total, 1.0)
    weight = exp_utility / owner_total
    owner_utility = np.log(owner_total) - 1
    low = np.zeros((len(exp_utility), 1))
    high = np.log1p(exp_utility.sum(axis=1, keepdims=True))
    logsum = high / 2
    for _ in range(max_steps):
        odds = _solve_best_response_odds(owner_utility - logsum)
        share = weight * odds / (1 + odds)
        excess = np.expm1(-logsum) + share.sum(axis=1, keepdims=True)
        if (converged := np.abs(excess) <= _TOLERANCE).all():
            break
        low = np.where(excess > 0, logsum, low)
        high = np.where(excess > 0, high, logsum)
        candidate = logsum + excess / (
            np.exp(-logsum) + (share / (1 + odds + odds**2)).sum(axis=1, keepdims=True)
        )
        logsum = np.where(
            (low <= candidate) & (candidate <= high), candidate, (low + high) / 2
        )
    return np.where(converged, odds, np.nan)


def welfare_changes_by_store(
    equilibria_df: DataFrame, alpha: float | None
) -> DataFrame:
    """Sum each policy's effects over each store's markets, at ``fixed`` and ``equilibrium`` prices.

    Returns changes in packs, revenue, profit and consumer surplus, and logs their totals across stores.
    The input must include ``market_size_month``. A store with an unsolved market gets nulls, not a partial sum.
    """

    def aggregate_outcomes(share_col: str, price_col: str) -> Column:
        outcome_exprs = (
            f"sum({share_col})",
            f"sum({share_col} * nvl({price_col}, 0))",
            f"sum({share_col} * nvl({price_col} - marginal_cost, 0))",
            f"log1p(-sum({share_col})) / max(alpha)",
        )
        market_size = f"if(count({share_col}) = count(*), max(market_size_month), NULL)"
        return F.struct(
            *[
                F.expr(f"{market_size} * {expr} AS {name}")
                for name, expr in zip(_OUTCOMES, outcome_exprs)
            ]
        )

    df = equilibria_df.withColumn("alpha", F.lit(alpha).cast("double"))
    markets_df = df.groupBy("policy", *MARKET).agg(
        aggregate_outcomes("share_renormalized", "price").alias("before"),
        aggregate_outcomes("fixed_share", "price").alias("fixed"),
        aggregate_outcomes("new_share", "new_price").alias("equilibrium"),
    )
    scenarios_df = markets_df.unpivot(
        ["policy", "store", "before"], ["fixed", "equilibrium"], "pricing", "after"
    )
    change_sql = "if(count(after.{0}) = count(*), sum(after.{0} - before.{0}), NULL) AS {0}_change"
    by_store = scenarios_df.groupBy("policy", "pricing", "store")
    agg_exprs = [
        *map(change_sql.format, _OUTCOMES),
        "count_if(pricing = 'equilibrium' AND after.packs IS NULL) AS n_unsolved",
    ]
    by_store = stage(
        by_store.agg(F.count("*").alias("n_markets"), *map(F.expr, agg_exprs))
    )
    grand_totals = sorted(
        by_store.groupBy("policy", "pricing")
        .sum(*by_store.columns[-len(agg_exprs) :])
        .collect()
    )
    _log_unsolved(sum(n_unsolved for *_, n_unsolved in grand_totals))
    for *totals, _ in grand_totals:
        log.info(
            "%s at %s prices changes packs by %s, revenue by %s, profit by %s and surplus by %s",
            *totals,
        )
    return by_store.drop("n_unsolved")


def _log_unsolved(n_cases: int) -> None:
    if n_cases:
        log.warning(
            "equilibrium prices could not be found in %d cases of a market and a policy",
            n_cases,
        )


def _solve_best_response_odds(target: np.ndarray) -> np.ndarray:
    """Solve ``x + ln(x / (1 + x)) = target``, which is convex in ``ln x``, by Newton's method from above the root."""
    log_odds = np.minimum(target, np.log1p(np.maximum(target, 0)))
    for _ in range(8):
        odds = np.exp(log_odds)
        log_odds = log_odds - (log_odds - np.log1p(odds) + odds - target) / (
            odds + 1 / (1 + odds)
        )
    return np.exp(log_odds)
