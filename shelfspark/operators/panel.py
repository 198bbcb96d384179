"""Aggregate sales into a product-store-month panel with prices and market shares.

A market is one store in one month. Sales lines are aggregated by UPC first, so downstream a
market has at most one row per UPC the store carries, regardless of how many lines a best seller
or a high-volume store had. This bound keeps windows partitioned by market safe from skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.functions import periods
from shelfspark.functions.numbers import finite
from shelfspark.functions.text import strip
from shelfspark.operators.columns import find_column, existing_columns, select_existing
from shelfspark.operators.lookup import (
    first_non_null,
    hot_key_salts,
    join_lookup,
    measure_lookups,
)
from shelfspark.operators.placement import (
    PARTITION_COL,
    PartitionPlan,
    sort_before_join,
)
from shelfspark.operators.products import PRODUCT_FLAGS, ProductScheme
from shelfspark.operators.sales import STORE_WEEK, Sales, with_line_measures
from shelfspark.operators.sizing import get_bucket_count
from shelfspark.session import run_concurrently
from shelfspark.sources.schemas import DATE_COLUMNS, NEIGHBORHOOD
from shelfspark.sources.storage import stage, stage_all, stage_bucketed

MARKET = ("store", "month_idx")
PANEL_KEY = (*MARKET, "prod_id")

# Potential market size of every store, as a multiple of the month's largest store total.
MARKET_SIZE_MULTIPLIER = 1.5

# Markets with fewer products carry too little information about substitution.
MIN_PRODUCTS = 3

_MEASURES = (
    "total_packs",
    "total_rev",
    "avg_pack_price",
    "packs_per_item_wavg",
    "market_size_month",
    "prod_mkt_share",
)

# Columns included in the panel only if present in the sales data.
_OPTIONAL_FLAGS = ("menthol", "special", "single", "pack_kw")
_NUMERIC_ATTRIBUTES = (*tobacco.YIELDS, *NEIGHBORHOOD, "custcount", "implied_discount")
_STRING_ATTRIBUTES = ("brand", "brand_clean", "size_carton_pack", "size", "pack")

# Attributes that can vary across lines with the same store and UPC.
_TIME_VARYING_ATTRIBUTES = ("custcount", "implied_discount")


@dataclass(frozen=True)
class MonthMapping:
    """Mapping from sales lines to months.

    Attributes:
        period: sequential period number of each line, or null if it cannot be determined.
        index: returns the month index, given a period and the first period.
        labels: returns descriptive month columns, given the month index and the first period.
    """

    period: Column
    index: Callable[[Column, int], Column]
    labels: Callable[[Column, int], dict[str, Column]]

    @classmethod
    def of(cls, lines: DataFrame) -> MonthMapping:
        """Use calendar months if the lines have a date column, otherwise four-week retail months."""
        date_col = find_column(lines.columns, DATE_COLUMNS)
        if date_col is None:
            return cls(
                F.col("week"),
                periods.retail_month,
                lambda month, _: periods.retail_month_labels(month),
            )
        is_string = dict(lines.dtypes)[date_col] == "string"
        date = (
            periods.parse_date(F.regexp_extract(strip(date_col), "^[^ T]*", 0))
            if is_string
            else F.col(date_col)
        )
        return cls(
            periods.calendar_month_index(date),
            lambda period, first_period: period - first_period + 1,
            lambda month, first_period: periods.calendar_month_labels(
                month + first_period - 1
            ),
        )


def build_panel(
    sales: Sales,
    scheme: ProductScheme,
    multiplier: float = MARKET_SIZE_MULTIPLIER,
    extra_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build a panel with one row per store, month and product, indexing months from the first retained sale.

    Args:
        extra_sums: additional per-line expressions to sum, keyed by output name. May reference ``row_revenue``.
    """
    return build_panels(sales, [scheme], multiplier, extra_sums)[0]


def build_panels(
    sales: Sales,
    schemes: Sequence[ProductScheme],
    multiplier: float = MARKET_SIZE_MULTIPLIER,
    extra_sums: Mapping[str, Column] | None = None,
) -> list[DataFrame]:
    """Build one panel per scheme (see :func:`build_panel`) from a single scan and shuffle of the sales lines.

    Month indexes depend on which lines a scheme retains, so the scan first stages the few columns
    needed for aggregation. Schemes with the same first period share their aggregates.
    """
    spark = sales.lines.sparkSession
    months = MonthMapping.of(sales.lines)
    sum_exprs = dict(extra_sums or {})
    lines = (
        prepare_lines_for_aggregation(sales.lines)
        .withColumns({**sum_exprs, "period": months.period})
        .filter("period IS NOT NULL")
    )
    input_cols = [
        "line_no",
        *STORE_WEEK,
        "period",
        "upc",
        "move",
        "total_rev",
        "on_sale",
        *sum_exprs,
        *_TIME_VARYING_ATTRIBUTES,
    ]
    lines = select_existing(lines, [*input_cols, *_fixed_attributes(lines)])
    product_dfs = [
        None if sales.products is None else scheme.describe(sales.products)
        for scheme in schemes
    ]
    plan, (traffic, stores, *product_dfs) = run_concurrently(
        spark,
        [
            partial(_partition_by_store, lines, sum_exprs),
            partial(stage_all, spark, [sales.traffic, sales.stores, *product_dfs]),
        ],
    )
    by_upc = plan.numbered().groupBy(PARTITION_COL, "upc", *_fixed_attributes(lines))
    upc_first_periods = stage(by_upc.agg(F.min("period").alias("period")))
    partitioned = _PartitionedSales(
        plan, upc_first_periods, traffic, stores, months, list(sum_exprs)
    )
    catalogs = [
        _Catalog(scheme, products, f"_{i}_")
        for i, (scheme, products) in enumerate(zip(schemes, product_dfs))
    ]
    first_periods = run_concurrently(
        spark, [partial(partitioned.first_period, catalog) for catalog in catalogs]
    )
    monthly_sales = {
        first_period: partitioned.by_month(
            first_period,
            [
                catalog
                for catalog, period in zip(catalogs, first_periods)
                if period == first_period
            ],
        )
        for first_period in set(first_periods)
    }
    panel_tasks = [
        partial(partitioned.panel, catalog, period, monthly_sales[period], multiplier)
        for catalog, period in zip(catalogs, first_periods)
    ]
    return run_concurrently(spark, panel_tasks)


def _partition_by_store(lines: DataFrame, extra_sums: Iterable[str]) -> PartitionPlan:
    """Stage the lines and plan partitions that co-locate each store-UPC pair; pre-aggregate by week if any is a hot key."""
    plan = PartitionPlan.of(stage(lines, compact=True), "store", ["upc"], compact=True)
    if plan.salts and hot_key_salts(plan.rows, ["xxhash64(store, upc)"])[0]:
        return PartitionPlan.of(
            stage(aggregate_sales(plan.rows, ["week", "period"], extra_sums)),
            "store",
            ["upc"],
        )
    return plan


@dataclass(frozen=True)
class _Catalog:
    """A product scheme and its labelled products, which are None if the lines already have product attributes.

    Products from several schemes are joined to the same aggregates, so ``prefix`` namespaces each scheme's columns.
    """

    scheme: ProductScheme
    products: DataFrame | None
    prefix: str

    def prefixed(self) -> DataFrame:
        aliases = [
            f"`{name}` AS `{self.prefix}{name}`"
            for name in self.products.columns
            if name != "upc"
        ]
        return self.products.selectExpr("upc", f"true AS {self.prefix}", *aliases)

    def own_rows(self, aggregated: DataFrame) -> DataFrame:
        """Return the aggregated rows for this scheme's UPCs, with their product attributes."""
        if self.products is None:
            return self.scheme.describe(aggregated)
        aliases = [
            f"`{self.prefix}{name}` AS `{name}`"
            for name in self.products.columns
            if name != "upc"
        ]
        return aggregated.filter(self.prefix).selectExpr("*", *aliases)


@dataclass(frozen=True)
class _PartitionedSales:
    """Staged sales lines and their partition plan; ``openings`` holds the first period per partition and UPC."""

    placement: PartitionPlan
    openings: DataFrame
    traffic: DataFrame | None
    stores: DataFrame | None
    months: MonthMapping
    extra_sums: Sequence[str]

    def first_period(self, catalog: _Catalog) -> int:
        first_periods = self.openings
        products = catalog.products
        in_scheme = (
            catalog.scheme.describe(first_periods)
            if products is None
            else first_periods.join(products, "upc", "left_semi")
        )
        return in_scheme.agg(F.min("period")).first()[0] or 0

    def by_month(self, first_period: int, catalogs: Sequence[_Catalog]) -> DataFrame:
        """Aggregate by store, month and UPC, join all attributes and stage the result.

        Denormalized lines are wide and need no lookup joins, so they are partially aggregated before the shuffle.
        Otherwise the aggregates keep the planned partitioning, unless a skewed store had to be salted.
        """
        lookups = [
            self.traffic,
            self.stores,
            *[catalog.products for catalog in catalogs],
        ]
        has_lookups = any(table is not None for table in lookups)
        stores_colocated = has_lookups and not self.placement.salts
        sort_cols = ["upc", *MARKET]
        lines = self.placement.dealt() if has_lookups else self.placement.numbered()
        lines = lines.withColumn(
            "month_idx", self.months.index(F.col("period"), first_period)
        )
        aggregated = aggregate_sales(
            self._attach(lines, self.traffic, STORE_WEEK),
            [PARTITION_COL, "month_idx"],
            self.extra_sums,
        )
        aggregated = self._attach(
            (
                aggregated
                if stores_colocated
                else sort_before_join(aggregated, *sort_cols)
            ),
            self.stores,
            ["store"],
        )
        for catalog in catalogs:
            if catalog.products is not None:
                aggregated = self._attach(
                    aggregated, catalog.prefixed(), ["upc"], self.openings
                )
        if stores_colocated:
            return stage_bucketed(
                aggregated.drop(PARTITION_COL),
                "store",
                self.placement.n_parts,
                sort_cols,
            )
        return stage(aggregated.drop(PARTITION_COL), compact=True)

    def panel(
        self,
        catalog: _Catalog,
        first_period: int,
        monthly_sales: DataFrame,
        multiplier: float,
    ) -> DataFrame:
        upc_sales = with_total_packs(catalog.own_rows(monthly_sales))
        flags = existing_columns(
            upc_sales, [*catalog.scheme.flags, *_OPTIONAL_FLAGS, "on_sale"]
        )
        if catalog.scheme.pools_codes or catalog.products is None:
            product_sales = roll_up(upc_sales, flags, self.extra_sums)
        else:
            product_sales = _roll_up_single_rows(upc_sales, flags)
        shares = with_market_shares(
            product_sales,
            stage(monthly_market_sizes(upc_sales, multiplier)),
            key_source=monthly_sales,
        )
        labels = self.months.labels(F.col("month_idx"), first_period)
        columns = [
            *PANEL_KEY,
            "prod_type",
            "prod_key",
            *labels,
            *_MEASURES,
            *flags,
            *_NUMERIC_ATTRIBUTES,
            *_STRING_ATTRIBUTES,
        ]
        return select_existing(shares.withColumns(labels), [*columns, *self.extra_sums])

    def _attach(
        self,
        df: DataFrame,
        lookup_df: DataFrame | None,
        keys: Sequence[str],
        key_source: DataFrame | None = None,
    ) -> DataFrame:
        if lookup_df is None:
            return df
        (lookup,) = measure_lookups(df, [(lookup_df, keys)])
        return self.placement.join(df, lookup, "left", key_source)


def prepare_lines_for_aggregation(lines: DataFrame) -> DataFrame:
    """Filter to complete lines and add the columns required by :func:`aggregate_sales`."""
    return with_line_measures(lines).withColumn("total_rev", F.col("row_revenue"))


def aggregate_sales(
    df: DataFrame, group_cols: Sequence[str], extra_sums: Iterable[str] = ()
) -> DataFrame:
    """Aggregate lines or pre-aggregated rows by store, UPC and ``group_cols``, with map-side partial aggregation.

    Attributes already on the lines, as in a stored fact table, are added to the grouping keys.
    Time-varying attributes instead keep their first non-null value and its line number.
    """
    sum_exprs = [
        f"sum({name}) AS {name}" for name in ("move", "total_rev", *extra_sums)
    ]
    agg_exprs = [
        *map(F.expr, ["min(line_no) AS line_no", "max(on_sale) AS on_sale", *sum_exprs])
    ]
    for name in existing_columns(df, _TIME_VARYING_ATTRIBUTES):
        order_col = _order_column(df, name)
        agg_exprs += [
            first_non_null(name, order_col),
            F.expr(f"min(nvl2({name}, {order_col}, NULL)) AS {name}_line_no"),
        ]
    return df.groupBy("store", *group_cols, "upc", *_fixed_attributes(df)).agg(
        *agg_exprs
    )


def with_total_packs(upc_sales: DataFrame) -> DataFrame:
    """Convert the item counts from :func:`aggregate_sales` to packs. Products must already be joined."""
    return upc_sales.withColumn("total_packs", F.expr("move * packs_per_item"))


def roll_up(
    upc_sales: DataFrame, flags: Sequence[str], extra_sums: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per product and market.

    A flag is 1 if it is set on any line. Every other attribute independently takes its first
    non-null value, ordered by ``line_no``.
    """
    attributes = [
        first_non_null(name, _order_column(upc_sales, name))
        for name in existing_columns(
            upc_sales, _NUMERIC_ATTRIBUTES + _STRING_ATTRIBUTES
        )
    ]
    # Partition by market rather than product so downstream market windows can reuse the partitioning.
    return (
        repartition_by_market(upc_sales)
        .groupBy(*PANEL_KEY, "prod_type", "prod_key")
        .agg(
            F.expr("min(line_no) AS line_no"),
            *[
                F.sum(name).alias(name)
                for name in ("total_packs", "total_rev", *extra_sums)
            ],
            weighted_mean("packs_per_item", "total_packs").alias("packs_per_item_wavg"),
            *[F.expr(f"max(if({flag} > 0, 1, 0)) AS {flag}") for flag in flags],
            *attributes,
        )
    )


def repartition_by_market(df: DataFrame) -> DataFrame:
    """Repartition by market, unless the data is already bucketed by store."""
    return df if get_bucket_count(df, "store") else df.repartition(*MARKET)


def stage_markets(df: DataFrame) -> DataFrame:
    """Materialize panel rows sorted by product within partitions, preserving any bucketing by store."""
    sort_cols = ["prod_id", *MARKET]
    if n_buckets := get_bucket_count(df, "store"):
        return stage_bucketed(df, "store", n_buckets, sort_cols)
    return stage(df.sortWithinPartitions(*sort_cols), compact=True)


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return a weighted mean aggregate that is null unless the total weight is positive."""
    return F.expr(
        f"if(sum({weight_col}) > 0, sum({value_col} * {weight_col}) / sum({weight_col}), NULL)"
    )


def monthly_market_sizes(
    monthly_sales: DataFrame, multiplier: float = MARKET_SIZE_MULTIPLIER
) -> DataFrame:
    """Compute each month's market size as ``multiplier`` times its largest store total."""
    store_totals = monthly_sales.groupBy(*MARKET).agg(
        F.expr("sum(total_packs) AS store_packs")
    )
    return store_totals.groupBy("month_idx").agg(
        (F.max("store_packs") * multiplier).alias("market_size_month")
    )


def with_market_shares(
    product_sales: DataFrame,
    market_sizes: DataFrame,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add the average pack price, monthly market size and market share."""
    joined = join_lookup(
        product_sales,
        market_sizes,
        ["month_idx"],
        spread_by=["store", "prod_id"],
        key_source=key_source,
    )
    return joined.withColumns(
        {
            "avg_pack_price": finite(F.try_divide("total_rev", "total_packs")),
            "prod_mkt_share": F.try_divide("total_packs", "market_size_month"),
        }
    )


def drop_thin_markets(panel: DataFrame, min_products: int = MIN_PRODUCTS) -> DataFrame:
    """Drop markets with fewer than ``min_products`` products, without recomputing market sizes or shares."""
    with_counts = panel.withColumn(
        "n_products", F.count("*").over(Window.partitionBy(*MARKET))
    )
    return with_counts.filter(F.col("n_products") >= min_products).drop("n_products")


def market_totals(
    panel: DataFrame, multiplier: float = MARKET_SIZE_MULTIPLIER
) -> DataFrame:
    """Summarize each market: product count, packs, inside and outside share, and whether it sets the monthly market size."""
    markets = stage(
        panel.groupBy(*MARKET).agg(
            F.count("*").alias("n_products"), F.sum("total_packs").alias("store_packs")
        )
    )
    monthly_max = markets.groupBy("month_idx").agg(
        F.max("store_packs").alias("largest")
    )
    market_size = F.col("largest") * multiplier
    inside_share = F.try_divide("store_packs", market_size)
    return join_lookup(markets, monthly_max, ["month_idx"], spread_by=["store"]).select(
        *markets.columns,
        market_size.alias("market_size_month"),
        inside_share.alias("inside_share"),
        (1 - inside_share).alias("outside_share"),
        F.expr("store_packs = largest AS sets_size"),
    )


def _roll_up_single_rows(upc_sales: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Fast path for :func:`roll_up` when there is already one row per product and market."""
    binary_flags = {flag: F.expr(f"if({flag} > 0, 1, 0)") for flag in flags}
    return upc_sales.withColumns(
        binary_flags | {"packs_per_item_wavg": F.col("packs_per_item")}
    )


def _order_column(df: DataFrame, attribute: str) -> str:
    """Return the name of the column holding the source line number of an attribute's value."""
    return find_column(df.columns, [f"{attribute}_line_no", "line_no"])


def _fixed_attributes(df: DataFrame) -> list[str]:
    attributes = existing_columns(
        df, PRODUCT_FLAGS + _OPTIONAL_FLAGS + _NUMERIC_ATTRIBUTES + _STRING_ATTRIBUTES
    )
    return [name for name in attributes if name not in _TIME_VARYING_ATTRIBUTES]
