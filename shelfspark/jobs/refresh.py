"""Incremental refresh of the stored UPC-level panel, with support for arbitrarily late-arriving sales lines.

Month indexes are anchored at week 1 so that late-arriving data never shifts them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.periods import retail_month
from shelfspark.operators import panel
from shelfspark.operators.panel import MARKET, MARKET_SIZE_MULTIPLIER, PANEL_KEY
from shelfspark.operators.products import PER_CODE
from shelfspark.operators.sales import Sales
from shelfspark.sources.storage import create_small_dataframe, stage
from shelfspark.sources.versioned import Layout, VersionedTable

FIRST_WEEK = 1

_SUM_COLUMNS = ("n_lines", "total_packs", "total_rev")
_MARKET_SIZES_SCHEMA = "month_idx bigint, market_size_month double, old_size double"
_LINE_COUNTS_SCHEMA = "part bigint, n_lines bigint"


@dataclass(frozen=True)
class IncrementalPanel:
    """Sales totals partitioned by month and store bucket, with monthly market sizes in a separate summary table.

    Market shares are computed at read time, so a sale that changes a market size rewrites only its own
    bucket rather than every store in that month.
    """

    totals: VersionedTable

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, layout: Layout = Layout()
    ) -> IncrementalPanel:
        """Return the panel at ``path``, which does not need to exist yet."""
        schema = (
            "store bigint, month_idx bigint, prod_id string, n_lines bigint, total_packs double, total_rev double, "
            "on_sale int, old_packs double, has_new boolean"
        )
        return cls(
            VersionedTable(
                spark, path, schema, "pmod(month_idx, 1300)", "store", layout
            )
        )

    def merge(self, version: int, sales: Sales, is_complete: bool = False) -> None:
        """Upsert sales and commit a new version of the affected partitions.

        By default, sales are added to the stored totals. If ``is_complete`` is set, they are treated as a full
        snapshot of those partitions and replace the totals of rows whose line count has increased.
        """
        aggregated_df = panel.aggregate_sales(
            _prepare_monthly_lines(sales.lines).withColumn("n_lines", F.lit(1)),
            ["month_idx"],
            ["n_lines"],
        )
        measures = F.struct(*_SUM_COLUMNS, "on_sale")
        upc_totals_df = panel.with_total_packs(
            sales.product_join(PER_CODE.describe)(aggregated_df)
        )
        incoming_df = stage(upc_totals_df.select(*PANEL_KEY, measures.alias("new")))
        existing_df = self.totals.read(self.totals.partitions_of(incoming_df)).select(
            *PANEL_KEY, measures.alias("old")
        )

        has_new_expr = (
            "nvl(new.n_lines, 0) > nvl(old.n_lines, 0)"
            if is_complete
            else "new IS NOT NULL"
        )
        total_template = "new.{0}" if is_complete else "new.{0} + nvl(old.{0}, 0)"
        merged_df = incoming_df.join(existing_df, list(PANEL_KEY), "full").selectExpr(
            *PANEL_KEY,
            *[
                f"if({has_new_expr}, {total_template.format(name)}, old.{name}) AS {name}"
                for name in _SUM_COLUMNS
            ],
            "greatest(new.on_sale, old.on_sale) AS on_sale",
            "old.total_packs AS old_packs",
            f"{has_new_expr} AS has_new",
        )
        self.totals.write_summary(version, "sizes", self._sizes_with(merged_df))
        self.totals.commit(version, merged_df)

    def read(self) -> DataFrame:
        """Read the panel with market shares. ``action`` and ``old_packs`` show how the latest update affected each row."""
        versions = self.totals.versions()
        latest_version = max(versions, default=None)
        panel_df = panel.with_market_shares(
            self.totals.read(),
            self.totals.read_summary(latest_version, "sizes", _MARKET_SIZES_SCHEMA),
        )
        is_update = F.lit(len(versions) > 1)
        has_new_sales = (
            is_update & (F.col("version") == latest_version) & F.col("has_new")
        )
        action = (
            F.when(has_new_sales & F.col("old_packs").isNull(), "inserted")
            .when(has_new_sales, "updated")
            .when(
                is_update & (F.col("old_size") != F.col("market_size_month")),
                "reshared",
            )
            .otherwise("kept")
        )
        return panel_df.select(
            *PANEL_KEY,
            action.alias("action"),
            F.when(has_new_sales, F.col("old_packs"))
            .otherwise(F.col("total_packs"))
            .alias("old_packs"),
            *(
                "total_packs",
                "total_rev",
                "avg_pack_price",
                "on_sale",
                "market_size_month",
                "prod_mkt_share",
            ),
        )

    def _sizes_with(self, merged_df: DataFrame) -> DataFrame:
        # Totals never decrease, so only stores with new sales can change a market size. Skipping the
        # other stores avoids floating-point drift, keeping unchanged sizes bit-for-bit identical.
        market_totals_df = merged_df.groupBy(*MARKET).agg(
            F.expr("if(bool_or(has_new), sum(total_packs), NULL) AS packs")
        )
        previous_sizes_df = self.totals.read_summary(
            max(self.totals.versions(), default=None), "sizes", _MARKET_SIZES_SCHEMA
        )
        grouped_by_month = market_totals_df.unionByName(
            previous_sizes_df, allowMissingColumns=True
        ).groupBy("month_idx")
        market_size = F.greatest(
            F.max("market_size_month"), MARKET_SIZE_MULTIPLIER * F.max("packs")
        )
        return grouped_by_month.agg(
            market_size.alias("market_size_month"),
            F.max("market_size_month").alias("old_size"),
        )


def refresh_panel(
    movement_df: DataFrame,
    curated_df: DataFrame,
    output: str,
    loaded_before: datetime | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Refresh ``panel_refreshed`` from an append-only movement table, with an optional ``loaded_before`` cutoff.

    The panel tracks the source line count of each partition and rebuilds only partitions whose count has
    increased. The refresh is therefore idempotent: each line is counted exactly once, regardless of its
    ``loaded_at`` value or how often the job is rerun or resumed.

    Returns:
        The full panel, with ``action`` and ``old_packs`` describing the latest refresh that found new lines.
    """
    incremental_panel = IncrementalPanel.at(
        movement_df.sparkSession, f"{output}/panel_refreshed", layout
    )
    table = incremental_panel.totals
    latest_version = max(incremental_panel.totals.versions(), default=None)
    sales = Sales.from_raw(
        (
            movement_df.filter(F.col("loaded_at") < loaded_before)
            if loaded_before
            else movement_df
        ),
        curated_df,
    )
    lines_df = _prepare_monthly_lines(sales.lines)

    processed_counts = dict(
        table.read_summary(latest_version, "line_counts", _LINE_COUNTS_SCHEMA).collect()
    )
    source_counts = lines_df.groupBy(table.partition).count().collect()
    changed_partitions = {
        partition: count
        for partition, count in source_counts
        if count > processed_counts.get(partition, 0)
    }
    if changed_partitions or latest_version is None:
        version = 0 if latest_version is None else latest_version + 1
        processed_counts = create_small_dataframe(
            table.spark,
            (processed_counts | changed_partitions).items(),
            _LINE_COUNTS_SCHEMA,
        )
        table.write_summary(version, "line_counts", processed_counts)
        incremental_panel.merge(
            version,
            replace(
                sales, lines=lines_df.filter(table.partition.isin(*changed_partitions))
            ),
            is_complete=True,
        )
    return incremental_panel.read()


def _prepare_monthly_lines(lines_df: DataFrame) -> DataFrame:
    return panel.prepare_lines_for_aggregation(lines_df).withColumn(
        "month_idx", retail_month(F.col("week"), FIRST_WEEK)
    )
