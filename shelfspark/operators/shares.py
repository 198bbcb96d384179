"""Convert between market shares and logit mean utilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.functions.numbers import clip
from shelfspark.operators.columns import (
    complete_cases,
    existing_columns,
    select_existing,
)
from shelfspark.operators.panel import MARKET, PANEL_KEY, stage_markets
from shelfspark.operators.products import brand_key, nest

SAMPLE_NUMERIC_COLUMNS = ("price", "share", *tobacco.YIELDS)
SAMPLE_FLAGS = (*tobacco.STYLE_FLAGS, "generic_hardcoded")
SAMPLE_COLUMNS = (
    *PANEL_KEY,
    *("brand_key", "nest", "share", "price", "s0", "log_s", "ln_s_within"),
    *SAMPLE_FLAGS,
    *tobacco.YIELDS,
)

# Bounds that keep logarithms and exponentials finite.
_MIN_SHARE = 1e-12
_MAX_UTILITY = 700.0


def logit_sample(panel: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Build an estimation sample from a panel, also retaining ``extra_cols``.

    ``log_s`` is the mean utility at which a plain logit reproduces the row's share (Berry 1994).
    Incomplete rows are dropped last, so they still count toward the outside and nest shares.
    """
    df = panel.withColumnsRenamed(
        {"prod_mkt_share": "share", "avg_pack_price": "price"}
    )
    df = with_within_nest_share(
        invert_logit(df.withColumn("brand_key", brand_key()).withColumn("nest", nest()))
    )
    return select_existing(
        complete_cases(df, existing_columns(df, ["price", *tobacco.YIELDS])),
        [*SAMPLE_COLUMNS, *extra_cols],
    )


def stage_sample(sample: DataFrame) -> DataFrame:
    """Materialize a sample sorted by product within partitions, so its attributes compress well in files and shuffles."""
    return stage_markets(sample)


def invert_logit(df: DataFrame) -> DataFrame:
    """Add the outside share ``s0`` and ``log_s``, keeping only rows with positive product and outside shares."""
    return (
        df.withColumn("inside", F.sum("share").over(Window.partitionBy(*MARKET)))
        .filter("share > 0 AND inside < 1")
        .withColumn("s0", clip(1 - F.col("inside"), _MIN_SHARE, 1 - _MIN_SHARE))
        .withColumn("log_s", F.expr("ln(share) - ln(s0)"))
        .drop("inside")
    )


def within_nest_share() -> Column:
    """Return a row's share of sales within its nest and market."""
    return F.try_divide(
        "share", F.sum("share").over(Window.partitionBy(*MARKET, "nest"))
    )


def with_within_nest_share(df: DataFrame) -> DataFrame:
    """Add ``ln_s_within``, the regressor whose coefficient is the nesting parameter."""
    return df.withColumn("ln_s_within", F.log(within_nest_share()))


def logit_shares(utility: Column, available: Column | None = None) -> Column:
    """Compute the logit shares implied by ``utility`` in each market; products that are not ``available`` get 0."""
    exp_utility = F.exp(clip(utility, -_MAX_UTILITY, _MAX_UTILITY))
    if available is not None:
        exp_utility = F.when(available, exp_utility).otherwise(0.0)
    return exp_utility / (1 + F.sum(exp_utility).over(Window.partitionBy(*MARKET)))
