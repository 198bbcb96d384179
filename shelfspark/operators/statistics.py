"""Summary statistics with exact or approximate quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.numbers import is_finite
from shelfspark.operators.columns import existing_columns, select_existing
from shelfspark.operators.ordering import with_running_total
from shelfspark.sources.storage import checkpoint

QUARTILES = (0.25, 0.5, 0.75)


def summary_stats(
    df: DataFrame,
    continuous_cols: Sequence[str],
    dummy_cols: Sequence[str] = (),
    within: Sequence[str] = (),
    quantiles: Sequence[float] = QUARTILES,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quantiles per variable.

    Spark's ``percentile`` collects all distinct values of a variable in one task. This function
    instead computes cumulative value counts with a distributed sort, then interpolates each
    quantile from the one or two values at its rank.

    Args:
        within: non-null, low-cardinality columns to group by.
        labels: mapping from column names to display names.
    """
    _require_any(df, [*continuous_cols, *dummy_cols])
    group_cols = [*within, "variable"]
    # Checkpoint because the values become shuffle keys and must be bit-identical on task retries.
    checkpointed = checkpoint(
        select_existing(df, [*within, *continuous_cols, *dummy_cols])
    )
    # Dummy columns have few distinct combinations, so aggregate them before unpivoting.
    sources = [
        (checkpointed.withColumn("count", F.lit(1)), continuous_cols),
        (
            checkpointed.groupBy(*within, *existing_columns(df, dummy_cols)).count(),
            dummy_cols,
        ),
    ]
    unpivoted = [
        _unpivot_variables(source, cols, [*within, "count"])
        for source, cols in sources
        if existing_columns(df, cols)
    ]
    counts = (
        reduce(DataFrame.unionByName, unpivoted)
        .groupBy(*group_cols, "value")
        .agg(F.sum("count").alias("copies"))
    )
    counts = with_running_total(
        counts, "through", F.col("copies"), ["value"], group_cols
    )
    # One row per variable and group, so safe to broadcast.
    group_means = counts.groupBy(*group_cols).agg(
        F.expr("sum(copies) AS n"), F.expr("sum(value * copies) / sum(copies) AS mean")
    )
    stats = (
        counts.join(F.broadcast(group_means), group_cols)
        .groupBy(
            *group_cols,
            F.col("variable").isin(list(dummy_cols)).alias("is_dummy"),
            "n",
            "mean",
        )
        .agg(
            F.expr(
                "sqrt(try_divide(sum(copies * pow(value - mean, 2)), n - 1)) AS std_dev"
            ),
            F.min("value").alias("min_value"),
            *[_interpolated_quantile(q).alias(quantile_name(q)) for q in quantiles],
            F.max("value").alias("max_value"),
        )
    )
    return stats.replace(dict(labels), subset=["variable"]) if labels else stats


def approx_summary_stats(
    df: DataFrame,
    variables: Sequence[str],
    within: Sequence[str] = (),
    quantiles: Sequence[float] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Summarize like :func:`summary_stats` in a single pass, approximating quantiles with mergeable sketches."""
    return (
        _unpivot_variables(df, variables, within)
        .groupBy(*within, "variable")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std_dev"),
            F.min("value").alias("min_value"),
            *approx_quantiles("value", quantiles, rank_error),
            F.max("value").alias("max_value"),
        )
    )


def approx_quantiles(
    column: Column | str, quantiles: Sequence[float], rank_error: float
) -> list[Column]:
    """Return quantile aggregates sharing one sketch, at twice the requested accuracy to allow for merge error."""
    sketch = F.percentile_approx(column, list(quantiles), int(2 / rank_error))
    return [sketch[i].alias(quantile_name(q)) for i, q in enumerate(quantiles)]


def quantile_name(quantile: float) -> str:
    """Return the column name for a quantile, e.g. ``p25`` for 0.25."""
    return f"p{100 * quantile:g}".replace(".", "_")


def _require_any(df: DataFrame, variables: Sequence[str]) -> list[str]:
    if not existing_columns(df, variables):
        raise ValueError("there are no variables to summarize")
    return existing_columns(df, variables)


def _unpivot_variables(
    df: DataFrame, variables: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Unpivot the variables present in ``df`` to one row per finite value."""
    variables = _require_any(df, variables)
    numeric_df = df.selectExpr(
        *within, *[f"try_cast(`{name}` AS double) AS `{name}`" for name in variables]
    )
    return numeric_df.unpivot(list(within), variables, "variable", "value").filter(
        is_finite(F.col("value"))
    )


def _interpolated_quantile(quantile: float) -> Column:
    position = f"({quantile}D * (n - 1))"
    lower, upper = (
        f"min(value) FILTER (WHERE through > {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({position} - floor({position})) * ({upper} - {lower})")
