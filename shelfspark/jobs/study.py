"""End-to-end demand study, from raw tables to policy results, as a single restartable job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfspark import tobacco
from shelfspark.jobs.sales import sales_fact
from shelfspark.models import elasticities, logit, logit_tables, policy
from shelfspark.operators import products
from shelfspark.operators.catalog import Laboratory, enrich
from shelfspark.operators.columns import require_columns
from shelfspark.operators.layout import parse_report
from shelfspark.operators.panel import build_panels, drop_thin_markets
from shelfspark.operators.sales import Sales
from shelfspark.operators.shares import logit_sample, stage_sample
from shelfspark.session import run_concurrently, union_with_labels
from shelfspark.sources import schemas
from shelfspark.sources.storage import is_write_complete, store
from shelfspark.sources.tables import Tables

log = logging.getLogger(__name__)

# Maps each stage name (also its output folder) to the column summed for its control total.
CONTROL_COLUMNS = {
    "build_report": "tar_value",
    "enrich_catalog": "tar_mean",
    "build_sales_fact": "move",
    "build_panel_upc": "total_rev",
    "build_panel_pooled": "total_rev",
    "fit_logit_pooled": "std_error",
    "fit_nested_logit_pooled": "std_error",
    "brand_elasticities": "price_elasticity",
    "flavor_policy_brand_shares": "policy_b",
}

_INPUT_SCHEMAS = (
    schemas.WORD_BOXES,
    schemas.UPC_CATALOG,
    schemas.LAB_REPORT,
    *schemas.FACT_INPUTS,
)
_MODELS = {
    "fit_logit_pooled": logit.LOGIT_POOLED,
    "fit_nested_logit_pooled": logit.NESTED_LOGIT_POOLED,
}


def run_study(spark: SparkSession, input_folder: str, output: str) -> DataFrame:
    """Write every stage in :data:`CONTROL_COLUMNS` under ``output`` and return row counts and control totals.

    Stages read only raw tables and the persisted outputs of upstream stages. Complete outputs are
    skipped and partial outputs are overwritten, so an interrupted run resumes where it left off.
    Use a new output folder when the inputs have changed.
    """
    runner = _StudyRunner(Tables(spark, input_folder), output)
    runner.check_inputs()
    run_concurrently(spark, [runner.report, runner.catalog, runner.demand])
    control_totals = [
        runner.read(name).selectExpr(
            f"'{name}' AS stage",
            "count(*) AS n_rows",
            f"coalesce(sum({column}), 0) AS control_total",
        )
        for name, column in CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, control_totals)


class _StudyRunner:
    """Runs the study's stages. ``report``, ``catalog`` and ``demand`` are independent of each other."""

    def __init__(self, tables: Tables, output: str):
        self.spark = tables.spark
        self.tables = tables
        self.output = output
        self.stored: dict[str, DataFrame] = {}

    def check_inputs(self) -> None:
        """Open every input to fail fast on a missing table or column."""
        self.tables.read_all(*_INPUT_SCHEMAS)
        require_columns(
            self.tables.upc_curated, ["brand", *tobacco.YIELDS], "upc_curated"
        )

    def is_done(self, name: str) -> bool:
        is_complete = is_write_complete(self.spark, f"{self.output}/{name}")
        if is_complete:
            log.info("%s is already finished", name)
        return is_complete

    def read(self, name: str) -> DataFrame:
        if name not in self.stored:
            self.stored[name] = self.spark.read.parquet(f"{self.output}/{name}")
        return self.stored[name]

    def run(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's output, building and writing it first unless it is already complete."""
        if not self.is_done(name):
            self.stored[name] = store(build(), f"{self.output}/{name}")
            log.info("%s is stored", name)
        return self.read(name)

    def pending(self, stages: dict[str, Any]) -> dict[str, Any]:
        return {
            name: config for name, config in stages.items() if not self.is_done(name)
        }

    def run_each(self, names: Iterable[str], build: Callable[[str], DataFrame]) -> None:
        run_concurrently(
            self.spark,
            [partial(self.run, name, partial(build, name)) for name in names],
        )

    def report(self) -> None:
        self.run("build_report", lambda: parse_report(self.tables.word_boxes))

    def catalog(self) -> None:
        self.run(
            "enrich_catalog",
            lambda: enrich(self.tables.upc_catalog, Laboratory(self.tables.lab_report)),
        )

    def demand(self) -> None:
        """Build the sales fact table, panels and model fits, sharing scans between pending stages."""
        fact_df = self.run(
            "build_sales_fact",
            lambda: sales_fact(*self.tables.read_all(*schemas.FACT_INPUTS)),
        )

        if schemes := self.pending(
            {
                "build_panel_upc": products.PER_CODE,
                "build_panel_pooled": products.pooled(),
            }
        ):
            sales = Sales.from_fact(
                fact_df, self.tables.upc_curated, self.tables.store_demographics
            )
            panels = dict(zip(schemes, build_panels(sales, list(schemes.values()))))
            self.run_each(
                panels,
                lambda name: (
                    drop_thin_markets(panels[name])
                    if schemes[name].pools_codes
                    else panels[name]
                ),
            )
        upc_df = logit_sample(self.read("build_panel_upc"))
        pooled_df = logit_sample(self.read("build_panel_pooled"))

        if models := self.pending(_MODELS):
            pooled_df = stage_sample(pooled_df.drop("s0"))
            fits = dict(zip(models, logit.fit_models(pooled_df, list(models.values()))))
            self.run_each(fits, lambda name: logit_tables.coefficients(fits[name]))
        self.score(pooled_df, upc_df)

    def score(self, pooled_df: DataFrame, upc_df: DataFrame) -> None:
        """Compute elasticities and policy results for the two samples using the persisted estimates."""
        estimates = dict(
            self.read("fit_logit_pooled")
            .filter("estimator = '2sls'")
            .select("term", "estimate")
            .collect()
        )
        alpha = estimates.get("price")
        beta = policy.attribute_utility(logit.LOGIT_POOLED, estimates)

        def build_brand_elasticities() -> DataFrame:
            return elasticities.brand_elasticities(
                elasticities.unit_effects(pooled_df), alpha, beta
            )

        def build_brand_shares() -> DataFrame:
            upc_beta = policy.estimate_attribute_utility(upc_df, logit.LOGIT_UPC)
            builders = {
                "pooled": lambda: policy.compare_brand_shares(
                    policy.policy_shares(pooled_df, beta)
                ),
                "upc": lambda: policy.compare_brand_shares(
                    policy.policy_shares(upc_df, upc_beta)
                ),
            }
            return union_with_labels(self.spark, "panel", builders)

        stages = [
            lambda: self.run("brand_elasticities", build_brand_elasticities),
            lambda: self.run("flavor_policy_brand_shares", build_brand_shares),
        ]
        run_concurrently(self.spark, stages)
