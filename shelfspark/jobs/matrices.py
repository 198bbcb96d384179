"""Job that exports brand-by-brand effect matrices for analysts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfspark.models import elasticities
from shelfspark.models.logit import DemandFit, DemandModel, fit_models
from shelfspark.models.policy import attribute_utility
from shelfspark.session import run_concurrently, union_with_labels
from shelfspark.sources.csv_files import write_csv
from shelfspark.sources.storage import stage

EFFECTS = ("price_elasticity_pct", "flavored_semi_delta")


def write_effect_matrices(
    sample_df: DataFrame,
    models: Sequence[DemandModel],
    output: str,
    columns_per_sheet: int | None = None,
) -> DataFrame:
    """Fit models on a staged sample and return their square price and flavor effect matrices in long format.

    Each matrix is also written in wide format, with one row per affected brand and one column per shocked brand,
    to ``effect_matrices/sheet_1/model=.../effect=...``. Additional sheets are written only if ``columns_per_sheet``
    is set. Nested logit models are scored with the standard logit formulas, ignoring the nesting parameter.
    """
    spark = sample_df.sparkSession
    fits, unit_effects_df = run_concurrently(
        spark,
        [
            lambda: fit_models(sample_df, models, errors=False),
            lambda: stage(
                elasticities.build_square_matrix(
                    elasticities.unit_effects(sample_df), sample_df
                )
            ),
        ],
    )

    def compute_effects(fit: DemandFit) -> DataFrame:
        effects_df = elasticities.brand_elasticities(
            unit_effects_df,
            fit.estimates.get("price"),
            attribute_utility(fit.model, fit.estimates),
        )
        return effects_df.select(
            *elasticities.PAIR_COLUMNS, "row_no", "column_no", *EFFECTS
        )

    cells_df = union_with_labels(
        spark, "model", {fit.model.name: partial(compute_effects, fit) for fit in fits}
    )
    unpivoted_df = cells_df.unpivot(
        ["model", *elasticities.PAIR_COLUMNS, "row_no", "column_no"],
        list(EFFECTS),
        "effect",
        "value",
    )
    for sheet_no, sheet_df in enumerate(
        elasticities.pivot_to_sheets(
            unpivoted_df, "value", ["model", "effect"], columns_per_sheet
        ),
        1,
    ):
        write_csv(
            sheet_df,
            f"{output}/effect_matrices/sheet_{sheet_no}",
            partition_by=["model", "effect"],
        )
    return cells_df
