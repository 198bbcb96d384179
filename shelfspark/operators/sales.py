"""Clean scanner lines and join them to products and stores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.functions.codes import upc_pad
from shelfspark.functions.numbers import coerce_binary, finite, is_positive
from shelfspark.functions.periods import parse_date
from shelfspark.functions.text import contains_keyword
from shelfspark.operators.columns import (
    coerce,
    find_column,
    nullify_non_finite,
    existing_columns,
    select_existing,
)
from shelfspark.operators.lookup import (
    deduplicate_by_key,
    join_lookup,
    measure_lookups,
    require_unique,
)
from shelfspark.operators.placement import PartitionPlan, sort_before_join
from shelfspark.operators.sizing import ensure_parallelism
from shelfspark.sources.schemas import SALES_LINE_COLUMNS
from shelfspark.sources.storage import stage_all

Transform = Callable[[DataFrame], DataFrame]

STORE_WEEK = ("store", "week")

# SQL expressions for columns derived from a line's other columns.
_DERIVED_COLUMNS = {"quantity": "move", "unit_price": "if(qty > 0, price / qty, price)"}


def validity_rules(movement: DataFrame) -> dict[str, Column]:
    """Return the validation predicates for scanner lines, keyed by rejection reason; null counts as a failure."""
    is_ok = F.col("ok") == 1 if "ok" in movement.columns else F.lit(True)
    return {
        "not_ok": is_ok,
        "bad_move": is_positive(F.col("move")),
        "bad_price": is_positive(F.col("price")),
    }


def is_valid_sale(movement: DataFrame) -> Column:
    """Return whether a line passes the ``ok`` check and has a positive quantity and price."""
    is_ok, has_positive_move, has_positive_price = validity_rules(movement).values()
    return is_ok & has_positive_move & has_positive_price


def bundle_size(movement: DataFrame) -> Column:
    """Return the number of items the price covers: ``qty``, or 1 if it is 0 or the column is missing."""
    if "qty" not in movement.columns:
        return F.lit(1.0)
    return finite(F.expr("if(qty = 0, 1D, qty)"))


def filter_valid_lines(movement: DataFrame) -> DataFrame:
    """Filter to valid scanner lines, pad UPCs, normalize bundle sizes and replace NaN with null."""
    cleaned_cols = {
        "upc": upc_pad("upc"),
        "qty": bundle_size(movement),
        "quantity": F.expr(_DERIVED_COLUMNS["quantity"]),
    }
    cleaned_cols |= {
        name: finite(F.col(name)) for name in existing_columns(movement, ["profit"])
    }
    lines = movement.filter(is_valid_sale(movement)).withColumns(cleaned_cols)
    return select_existing(lines, ["line_no", *SALES_LINE_COLUMNS, "quantity"])


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Apply :func:`ensure_parallelism` to blocks of consecutive lines so that output files compress well."""
    return ensure_parallelism(lines, F.expr("line_no div 4096"))


def with_unit_price(lines: DataFrame) -> DataFrame:
    """Add ``unit_price``, falling back to ``price`` when there is no valid bundle size."""
    return lines.withColumn("unit_price", F.expr(_DERIVED_COLUMNS["unit_price"]))


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with the store, week and positive bundle size required for aggregation."""
    return lines.filter("store IS NOT NULL AND week IS NOT NULL AND qty > 0")


def with_line_measures(lines: DataFrame) -> DataFrame:
    """Apply :func:`filter_complete_lines` and add ``row_revenue`` and ``on_sale``."""
    on_sale = coerce_binary(F.col("sale")) if "sale" in lines.columns else F.lit(0)
    return filter_complete_lines(lines).withColumns(
        {"row_revenue": F.expr("price * move / qty"), "on_sale": on_sale}
    )


def with_packs_per_item(
    products: DataFrame, packs_per_carton: float = tobacco.PACKS_PER_CARTON
) -> DataFrame:
    """Add ``packs_per_item``, detecting cartons by the ``carton`` flag or the size text."""
    is_carton = coerce(products, "carton", "int") == 1
    if size_col := find_column(products.columns, ["size_carton_pack", "size"]):
        is_carton |= contains_keyword(size_col, tobacco.CARTON_SIZE_PATTERN)
    return products.withColumn(
        "packs_per_item", F.when(is_carton, float(packs_per_carton)).otherwise(1.0)
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Keep the first catalog row per padded UPC, replacing non-finite values with null."""
    return deduplicate_by_key(
        nullify_non_finite(catalog).withColumn("upc", upc_pad("upc")), ["upc"]
    )


def deduplicate_traffic(traffic: DataFrame) -> DataFrame:
    """Keep the first customer count per store and week; duplicates are dropped, not summed."""
    return deduplicate_by_key(
        nullify_non_finite(traffic.filter("store IS NOT NULL AND week IS NOT NULL")),
        STORE_WEEK,
    )


def deduplicate_demographics(demographics: DataFrame) -> DataFrame:
    """Keep the first demographics row per store."""
    return deduplicate_by_key(
        nullify_non_finite(demographics.filter("store IS NOT NULL")), ["store"]
    )


def parse_week_end_dates(calendar: DataFrame) -> DataFrame:
    """Parse ``week_end`` as a date and drop weeks where it is missing or invalid."""
    return calendar.select("week", parse_date("week_end").alias("week_end")).filter(
        "week_end IS NOT NULL"
    )


@dataclass(frozen=True)
class Sales:
    """Valid scanner lines and their lookup tables, not yet joined.

    Deferring the joins lets a job aggregate narrow lines first and apply text rules once per
    product instead of once per line. A denormalized table that already includes the
    attributes can be used as ``Sales(table)``.
    """

    lines: DataFrame
    products: DataFrame | None = None
    traffic: DataFrame | None = None
    stores: DataFrame | None = None

    @classmethod
    def from_raw(
        cls,
        movement: DataFrame,
        catalog: DataFrame,
        traffic: DataFrame | None = None,
        demographics: DataFrame | None = None,
    ) -> Sales:
        """Clean the raw tables and deduplicate each lookup, keeping the first row per key."""
        return cls(
            filter_valid_lines(movement),
            deduplicate_catalog(catalog).drop("line_no"),
            None if traffic is None else deduplicate_traffic(traffic).drop("line_no"),
            (
                None
                if demographics is None
                else deduplicate_demographics(demographics).drop("line_no")
            ),
        )

    @classmethod
    def from_fact(
        cls, fact: DataFrame, catalog: DataFrame, demographics: DataFrame
    ) -> Sales:
        """Rebuild ``Sales`` from a :meth:`fact` table and its source lookups, reading only the fact's line-level columns."""
        products = deduplicate_catalog(catalog).drop("line_no")
        stores = deduplicate_demographics(demographics).drop("line_no")
        attributes = {*products.columns, *stores.columns} - {"upc", "store"}
        return cls(fact.drop(*attributes), products, stores=stores)

    def with_staged_lookups(self) -> Sales:
        """Eagerly materialize the cleaned lookups for reuse across batches of lines."""
        return Sales(
            self.lines,
            *stage_all(
                self.lines.sparkSession, [self.products, self.traffic, self.stores]
            ),
        )

    def dated(self, calendar: DataFrame) -> Sales:
        """Join each line to its ``week_end`` date, dropping lines whose week has no valid date."""
        return replace(
            self,
            lines=self._join(
                self.lines, parse_week_end_dates(calendar), ["week"], "inner"
            ),
        )

    def fact(self, derived: Sequence[str] = ()) -> DataFrame:
        """Build the denormalized fact table, one row per line of a known product; fails on duplicate lookup keys.

        The lines are shuffled at most once, before any attributes are joined.

        Args:
            derived: which of ``quantity`` and ``unit_price`` to compute after the shuffle to reduce its size.
        """
        join_specs = [
            ("store traffic", self.traffic, STORE_WEEK, "left"),
            ("store demographics", self.stores, ["store"], "left"),
            ("the product catalog", self.products, ["upc"], "inner"),
        ]
        join_specs = [spec for spec in join_specs if spec[1] is not None]
        lookups = measure_lookups(
            self.lines,
            [
                (require_unique(df, keys, name), keys)
                for name, df, keys, _ in join_specs
            ],
        )
        if all(lookup.is_small for lookup in lookups):
            fact = repartition_lines(self.lines) if lookups else self.lines
            plan = None
        else:
            plan = PartitionPlan.of(self.lines, "store", ["line_no"])
            fact = sort_before_join(plan.dealt(), "store", "upc", "line_no")
        fact = fact.withColumns(
            {name: F.expr(_DERIVED_COLUMNS[name]) for name in derived}
        )
        for lookup, (*_, how) in zip(lookups, join_specs):
            fact = (
                plan.join(fact, lookup, how)
                if plan
                else lookup.join(fact, how, ["line_no"])
            )
        tables = [
            table
            for table in (self.lines, self.products, self.traffic, self.stores)
            if table is not None
        ]
        return fact.select(
            list(dict.fromkeys(name for table in tables for name in table.columns))
        )

    def measured(self, product_transform: Transform = with_packs_per_item) -> DataFrame:
        """Return lines with pack sales and revenue, joined to products filtered and labelled by ``product_transform``."""
        lines = self.product_join(product_transform)(with_line_measures(self.lines))
        return lines.withColumn("pack_sales", F.expr("move * packs_per_item"))

    def product_join(self, product_transform: Transform) -> Transform:
        """Return a transform that joins lines or aggregates to products processed by the row-wise ``product_transform``."""
        return (
            product_transform
            if self.products is None
            else replace(self, products=product_transform(self.products)).with_products
        )

    def with_products(self, df: DataFrame) -> DataFrame:
        """Join products to lines or aggregates, dropping rows with unknown UPCs."""
        return self._join(df, self.products, ["upc"], "inner")

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        return join_lookup(
            df, lookup_df, keys, how, spread_by=["line_no"], key_source=self.lines
        )
