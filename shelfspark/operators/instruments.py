"""Build instruments for prices and within-nest shares, and absorb market fixed effects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.operators.lookup import measure_lookups
from shelfspark.operators.panel import MARKET, PANEL_KEY
from shelfspark.operators.placement import (
    TARGET_PARTITIONS_COL,
    PARTITION_COL,
    PartitionPlan,
    prepend_partition_key,
)

# Product characteristics used to build instruments, as a mapping of short name to column name.
CHARACTERISTICS = dict(zip(tobacco.MEASURES, tobacco.YIELDS))

RIVAL_INSTRUMENTS = (
    *[f"{side}_{name}" for name in CHARACTERISTICS for side in ("rival", "own")],
    "rival_count",
)
NEST_INSTRUMENTS = tuple(
    f"{side}_{name}"
    for name in (*CHARACTERISTICS, "count")
    for side in ("same", "other")
)

# Grouping keys for instrumenting a product's price with other stores' prices, most specific first.
BRAND_PRICE_GROUPS = {
    "z_product_month": ("month_idx", "prod_id"),
    "z_product": ("prod_id",),
    "z_brand_month": ("month_idx", "brand_key"),
}
FIRM_PRICE_GROUPS = {
    "z_product_month": ("month_idx", "prod_id"),
    "z_firm_month": ("month_idx", "firm_id"),
    "z_product": ("prod_id",),
    "z_nest_month": ("month_idx", "nest"),
}


def with_price_instruments(
    sample: DataFrame,
    groups: Mapping[str, Sequence[str]] = BRAND_PRICE_GROUPS,
    price_col: str = "price",
    placed: bool = False,
) -> DataFrame:
    """Add each group's mean price in other stores, and the first non-null mean as ``z_haus`` (Hausman 1996).

    Groups span all stores and can be heavily skewed toward one product or nest, so their totals
    are aggregated and joined back instead of windowed. Only the own-store totals, which are
    subtracted, use a window. ``sample`` is scanned once per group, so stage it first.

    Args:
        placed: keep the partitioning by store and the :data:`PARTITION_COL` column, so the other functions
            in this module need no further shuffle. If false, the result is repartitioned by market.
    """
    plan = PartitionPlan.of(sample, "store", ["month_idx"], compact=True)

    def aggregate_group_totals(name: str) -> DataFrame:
        agg_exprs = [
            f"sum({price_col}) AS {name}_sum",
            f"count({price_col}) AS {name}_n",
            "count(*) AS n_rows",
        ]
        totals = (
            plan.numbered()
            .groupBy(*groups[name])
            .agg(
                *map(F.expr, agg_exprs),
                F.collect_set(PARTITION_COL).alias(TARGET_PARTITIONS_COL),
            )
        )
        # Single-row groups have no other store, so their instrument is null with or without a total.
        return totals.filter("n_rows > 1").drop("n_rows")

    def with_own_store_totals(df: DataFrame, group_names: Sequence[str]) -> DataFrame:
        for name in group_names:
            store_keys, exprs = ("store", *groups[name]), [
                f"coalesce({price_col}, 0)",
                f"nvl2({price_col}, 1, 0)",
            ]
            if not set(PANEL_KEY) <= set(store_keys):
                exprs = [
                    _window_sum_sql(expr, prepend_partition_key(df, store_keys))
                    for expr in exprs
                ]
            df = df.selectExpr(
                "*", f"{exprs[0]} AS {name}_own_sum", f"{exprs[1]} AS {name}_own_n"
            )
        return df

    lookups = measure_lookups(
        sample, [(aggregate_group_totals(name), keys) for name, keys in groups.items()]
    )
    # Very large stores are salted by month, so totals across months must be computed before repartitioning.
    pre_shuffle_groups = [
        name for name, keys in groups.items() if plan.salts and "month_idx" not in keys
    ]
    df = replace(plan, rows=with_own_store_totals(sample, pre_shuffle_groups)).dealt()
    df = with_own_store_totals(
        df,
        sorted(
            groups.keys() - pre_shuffle_groups,
            key=lambda name: ("month_idx" in groups[name], name),
        ),
    )
    for lookup in lookups:
        df = plan.join(df, lookup, "left")
    means = {
        name: F.expr(
            f"try_divide({name}_sum - {name}_own_sum, {name}_n - {name}_own_n)"
        )
        for name in groups
    }
    df = df.withColumns(means).select(
        PARTITION_COL, *sample.columns, *groups, F.coalesce(*groups).alias("z_haus")
    )
    return df if placed else df.drop(PARTITION_COL).repartition(*MARKET)


def with_rival_instruments(
    sample: DataFrame,
    owner_col: str = "brand_key",
    characteristics: Mapping[str, str] = CHARACTERISTICS,
) -> DataFrame:
    """Add characteristic sums over rival products and the owner's other products (Berry, Levinsohn and Pakes 1995).

    ``rival_count`` counts rival products, and ``market_others`` counts all other products in the market.
    """
    value_exprs = {**characteristics, "count": "1"}
    df = _with_split_sums(sample, owner_col, value_exprs, inside="own", outside="rival")
    return df.withColumn("market_others", F.expr("own_count + rival_count")).drop(
        "own_count"
    )


def with_nest_instruments(
    sample: DataFrame, characteristics: Mapping[str, str] = CHARACTERISTICS
) -> DataFrame:
    """Add characteristic sums and counts over other products in the same nest and products in other nests."""
    return _with_split_sums(
        sample,
        "nest",
        {**characteristics, "count": "1"},
        inside="same",
        outside="other",
    )


def demean(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = MARKET
) -> DataFrame:
    """Subtract the group mean from each of ``columns``, grouping by ``keys`` and ignoring nulls."""
    window = f"OVER (PARTITION BY {', '.join(prepend_partition_key(df, keys))})"
    return df.selectExpr(
        *[
            (
                f"{name} - avg({name}) {window} AS {name}"
                if name in columns
                else f"`{name}`"
            )
            for name in df.columns
        ]
    )


def _with_split_sums(
    sample: DataFrame,
    group_col: str,
    value_exprs: Mapping[str, str],
    inside: str,
    outside: str,
) -> DataFrame:
    """Add per-market sums inside and outside each row's ``group_col`` group, excluding the row itself."""
    total_exprs = []
    split_exprs = []
    market_keys = prepend_partition_key(sample, MARKET)
    for name, expr in value_exprs.items():
        total_exprs += [
            f"{_window_sum_sql(expr, [*market_keys, group_col])} AS group_{name}",
            f"{_window_sum_sql(expr, market_keys)} AS market_{name}",
        ]
        split_exprs += [
            f"market_{name} - group_{name} AS {outside}_{name}",
            f"group_{name} - {expr} AS {inside}_{name}",
        ]
    temp_cols = [
        f"{scope}_{name}" for name in value_exprs for scope in ("group", "market")
    ]
    return (
        sample.selectExpr("*", *total_exprs)
        .selectExpr("*", *split_exprs)
        .drop(*temp_cols)
    )


def _window_sum_sql(expr: str, keys: Sequence[str]) -> str:
    return f"sum({expr}) OVER (PARTITION BY {', '.join(keys)})"
