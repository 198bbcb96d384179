"""Logit and nested logit demand, estimated as linear models with market fixed effects absorbed."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.models.moments import Moments, condense
from shelfspark.models.regression import Equation, solve
from shelfspark.operators import instruments as iv
from shelfspark.operators.columns import existing_columns
from shelfspark.operators.panel import MARKET, PANEL_KEY
from shelfspark.operators.placement import PARTITION_COL
from shelfspark.operators.products import GENERIC, firm_id
from shelfspark.session import run_concurrently
from shelfspark.sources.storage import stage

log = logging.getLogger(__name__)

OUTCOME = "log_s"
CLUSTER = "store"
KEPT = "kept"
CONSTANT = "constant"
REDUNDANT = "redundant"

# Length of the UPC prefix that identifies the manufacturer of a generic in the UPC-level panel.
FIRM_PREFIX_LENGTH = 5

# Demeaning leaves floating-point noise, so a column is treated as constant when its standard
# deviation is at most this fraction of its root mean square before demeaning.
_CONSTANT_TOLERANCE = 1e-10


@dataclass(frozen=True)
class DemandModel:
    """Model specification listing the candidate columns in screening order.

    Attributes:
        by_firm: build instruments by firm rather than by brand, distinguishing generic manufacturers.
    """

    name: str
    endogenous: tuple[str, ...] = ("price",)
    exogenous: tuple[str, ...] = (*tobacco.STYLE_FLAGS, *tobacco.YIELDS)
    instruments: tuple[str, ...] = ("z_haus", *iv.RIVAL_INSTRUMENTS)
    by_firm: bool = False

    @property
    def roles(self) -> dict[str, str]:
        """The role of each candidate column."""
        terms_by_role = {
            "endogenous": self.endogenous,
            "exogenous": self.exogenous,
            "instrument": self.instruments,
        }
        return {term: role for role, terms in terms_by_role.items() for term in terms}


LOGIT_POOLED = DemandModel("logit_pooled")
LOGIT_POOLED_HAUSMAN = DemandModel("logit_pooled_hausman", instruments=("z_haus",))
LOGIT_UPC = DemandModel("logit_upc", exogenous=tobacco.YIELDS)
NESTED_LOGIT_POOLED = DemandModel(
    "nested_logit_pooled",
    endogenous=("price", "ln_s_within"),
    instruments=("z_haus", *iv.RIVAL_INSTRUMENTS, *iv.NEST_INSTRUMENTS),
)
NESTED_LOGIT_UPC = replace(
    NESTED_LOGIT_POOLED,
    name="nested_logit_upc",
    instruments=(
        "z_haus",
        *iv.RIVAL_INSTRUMENTS[:-1],
        "market_others",
        "rival_count",
        *iv.NEST_INSTRUMENTS,
    ),
    by_firm=True,
)


def with_instruments(sample: DataFrame, by_firm: bool = False) -> DataFrame:
    """Add price, rival and nest instruments; Spark prunes any that are not selected downstream."""
    return _build_instruments(sample, by_firm).drop(PARTITION_COL)


def build_demeaned_design(
    sample: DataFrame, columns: Sequence[str], by_firm: bool = False
) -> DataFrame:
    """Build the design matrix: ``columns`` demeaned by market, with the original values in ``raw_*``.

    Rows without a price instrument contribute to the means and are dropped afterwards. One remaining
    row per market is flagged as ``opens_market``, and one per nest in each market as ``opens_nest``.
    """
    raw_cols = [
        f"double({name}) AS raw_{name}"
        for name in dict.fromkeys([*columns, "price", "z_haus"])
    ]
    # The rows are already sorted by nest, so this window needs no extra sort.
    window = f"PARTITION BY {', '.join([PARTITION_COL, *MARKET])} ORDER BY nest ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    first_row_flags = [
        f"count(z_haus) OVER ({window}) = 0 AS opens_market",
        f"max(nvl2(z_haus, nest, NULL)) OVER ({window}) IS DISTINCT FROM nest AS opens_nest",
    ]
    df = _build_instruments(sample, by_firm).selectExpr(
        PARTITION_COL,
        *PANEL_KEY,
        "nest",
        "share",
        *columns,
        *raw_cols,
        *first_row_flags,
    )
    return iv.demean(df, columns).filter("raw_z_haus IS NOT NULL").drop(PARTITION_COL)


def _build_instruments(sample: DataFrame, by_firm: bool) -> DataFrame:
    if by_firm:
        firms_df = sample.withColumn(
            "firm_id",
            firm_id("brand_key", F.col("brand_key") == GENERIC, FIRM_PREFIX_LENGTH),
        )
        price_iv_df = iv.with_price_instruments(
            firms_df, iv.FIRM_PRICE_GROUPS, placed=True
        )
        df = iv.with_rival_instruments(price_iv_df, "firm_id")
    else:
        df = iv.with_rival_instruments(iv.with_price_instruments(sample, placed=True))
    return iv.with_nest_instruments(df)


@dataclass(frozen=True)
class Design:
    """A design matrix shared by several models, with the aggregates needed for screening and fitting.

    Attributes:
        rows: the design matrix. It is many times larger than the sample, so it is not materialized.
        condensed: a few materialized rows per store with the same cross products. Only set when
            clustered standard errors are requested.
        totals: the sums of ``prices`` and ``shares`` before demeaning, and the number of ``nests`` across markets.
    """

    rows: DataFrame
    condensed: DataFrame | None
    moments: Moments
    raw_squares: Mapping[str, float]
    n_stores: int
    n_markets: int
    totals: Mapping[str, float]

    @classmethod
    def build(
        cls,
        sample: DataFrame,
        columns: Sequence[str],
        by_firm: bool = False,
        errors: bool = True,
    ) -> Design:
        """Build the design matrix and compute its summary statistics, evaluating the matrix only once."""
        design_df = build_demeaned_design(sample, columns, by_firm)
        total_exprs = {"prices": "raw_price", "shares": "share", "nests": "opens_nest"}
        sum_exprs = {f"squares_{name}": f"raw_{name} * raw_{name}" for name in columns}
        sum_exprs |= {"markets": "opens_market", **total_exprs}
        condensed_df = stage(
            condense(design_df, CLUSTER, columns, sum_exprs, apart=errors), compact=True
        )
        stores_df = condensed_df.groupBy(CLUSTER).agg(
            *[F.expr(f"sum({name}) AS {name}") for name in sum_exprs]
        )
        totals_df = stores_df.selectExpr(
            "count(*) AS stores",
            *[f"nvl(sum({name}), 0) AS {name}" for name in sum_exprs],
        )
        actions = [lambda: Moments.of_condensed(condensed_df, columns), totals_df.first]
        moments, totals = run_concurrently(sample.sparkSession, actions)
        raw_squares = {name: totals[f"squares_{name}"] for name in columns}
        covariance_input_df = condensed_df if errors else None
        counts = (totals.stores, int(totals.markets))
        return cls(
            design_df,
            covariance_input_df,
            moments,
            raw_squares,
            *counts,
            {name: totals[name] for name in total_exprs},
        )

    def varies(self, name: str) -> bool:
        """Return whether a column varies by more than floating-point noise after demeaning."""
        n = self.moments.n_rows
        return n > 0 and self.moments.std(
            name, ddof=0
        ) > _CONSTANT_TOLERANCE * math.sqrt(self.raw_squares[name] / n)

    def screen(self, model: DemandModel) -> dict[str, str]:
        """Classify each candidate column as kept, constant or redundant (collinear)."""
        status = {term: KEPT if self.varies(term) else CONSTANT for term in model.roles}
        exogenous = [
            term
            for term in (*model.exogenous, *model.instruments)
            if status[term] == KEPT
        ]
        independent = self.moments.independent(exogenous)
        return status | {
            term: REDUNDANT for term in exogenous if term not in independent
        }


class DemandFit:
    """Point estimates for one model. ``ols`` and ``tsls`` are None when the model is not identified."""

    def __init__(self, model: DemandModel, design: Design):
        self.model = model
        self.design = design
        self.status = design.screen(model)
        self.endogenous, self.exogenous, self.instruments = (
            [term for term in terms if self.status[term] == KEPT]
            for terms in (
                model.endogenous,
                model.exogenous,
                model.instruments,
            )
        )
        if dropped := [
            f"{term} ({status})"
            for term, status in self.status.items()
            if status != KEPT
        ]:
            log.info("%s leaves out %s", model.name, ", ".join(dropped))
        self.ols = self._estimate("ols", None)
        self.tsls = self._estimate("2sls", self.exogenous + self.instruments)

    @property
    def estimates(self) -> dict[str, float]:
        """The 2SLS estimates by term; empty if the model is not identified."""
        return (
            dict(zip(self.tsls.regressors, self.tsls.coefficients.tolist()))
            if self.tsls
            else {}
        )

    def first_stages(self) -> list[Equation]:
        """Regress each endogenous column on the exogenous columns and instruments."""
        predictors = self.exogenous + self.instruments
        return [
            solve(self.design.moments, term, predictors)
            for term in self.endogenous
            if self.tsls
        ]

    def _estimate(
        self, estimator: str, instruments: Sequence[str] | None
    ) -> Equation | None:
        moments = self.design.moments
        regressors = self.endogenous + self.exogenous
        has_enough_data = self.design.n_stores >= 2 and moments.n_rows > len(regressors)
        equation = (
            solve(moments, OUTCOME, regressors, instruments)
            if has_enough_data
            else None
        )
        if equation is None:
            counts = (
                moments.n_rows,
                self.design.n_stores,
                len(regressors),
                len(self.instruments),
            )
            message = "%s is not identified by %s: %d rows, %d stores, %d regressors, %d instruments"
            log.warning(message, self.model.name, estimator, *counts)
        return equation


def fit_models(
    sample: DataFrame, models: Sequence[DemandModel], errors: bool = True
) -> list[DemandFit]:
    """Fit models on a staged estimation sample; models with the same ``by_firm`` setting share one design.

    Exogenous columns missing from the sample are skipped.

    Args:
        errors: materialize the data needed for clustered standard errors. Not required for point estimates.
    """
    models = [
        replace(model, exogenous=tuple(existing_columns(sample, model.exogenous)))
        for model in models
    ]
    design_cols: dict[bool, dict[str, str]] = {}
    for model in models:
        design_cols.setdefault(model.by_firm, {}).update(model.roles)
    tasks = [
        partial(Design.build, sample, [OUTCOME, *terms], by_firm, errors)
        for by_firm, terms in design_cols.items()
    ]
    designs = dict(zip(design_cols, run_concurrently(sample.sparkSession, tasks)))
    return [DemandFit(model, designs[model.by_firm]) for model in models]


def fit_model(sample: DataFrame, model: DemandModel, errors: bool = True) -> DemandFit:
    """Fit one model on a staged estimation sample."""
    return fit_models(sample, [model], errors)[0]
