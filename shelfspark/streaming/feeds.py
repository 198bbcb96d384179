"""Streaming jobs that incrementally update the sales fact, the panel and two monitoring tables.

Scanner lines can arrive months late and none may be dropped, so a watermark could never evict state.
Running totals are therefore kept in the target tables instead of a state store: each micro-batch
is aggregated and merged into the affected partitions. The batch ID is used as the table version,
which makes writes idempotent when a batch is replayed after a restart.

Each ``live_*`` function returns a :class:`LiveTable`, which can be started with any trigger or drained.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.functions.codes import upc_pad
from shelfspark.functions.periods import utc_date
from shelfspark.jobs.refresh import IncrementalPanel
from shelfspark.operators.columns import coerce
from shelfspark.operators.lookup import join_lookup
from shelfspark.operators.quality import known_codes
from shelfspark.operators.sales import (
    STORE_WEEK,
    Sales,
    is_valid_sale,
    parse_week_end_dates,
)
from shelfspark.sources.storage import scratch_scope, stage
from shelfspark.sources.versioned import Layout, VersionedTable

# A line is late when it is loaded more than this many days after the end of its week.
LATE_AFTER_DAYS = 7


@dataclass(frozen=True)
class LiveTable:
    """A target table, the stream writer that updates it, and a function that reads its current rows."""

    table: VersionedTable
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def fed_by(
        cls,
        stream: DataFrame,
        table: VersionedTable,
        process_batch: Callable[[DataFrame, int], None],
    ) -> LiveTable:
        """Create a live table that calls ``process_batch`` for each micro-batch not yet committed to ``table``."""

        def process_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
            if not table.has(batch_id):
                with scratch_scope(table.spark):
                    process_batch(batch, batch_id)

        writer = stream.writeStream.foreachBatch(process_if_uncommitted).option(
            "checkpointLocation", f"{table.path}/_offsets"
        )
        return cls(table, writer, lambda: table.read().drop("version"))

    def drain(self) -> DataFrame:
        """Process all available data, stop the stream, and return the table's rows."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def live_sales_fact(
    movement: DataFrame,
    curated: DataFrame,
    traffic: DataFrame,
    demographics: DataFrame,
    output_dir: str,
) -> LiveTable:
    """Append the cleaned and enriched lines of a ``movement`` stream to ``sales_fact_live``."""
    sales = Sales.from_raw(
        movement, curated, traffic, demographics
    ).with_staged_lookups()
    column_types = {
        name: dtype
        for df in (sales.lines, sales.products, sales.traffic, sales.stores)
        for name, dtype in df.dtypes
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    table = VersionedTable(
        movement.sparkSession, f"{output_dir}/sales_fact_live", schema, compact=True
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        table.commit(version, replace(sales, lines=batch).fact(derived=["quantity"]))

    return LiveTable.fed_by(sales.lines, table, process_batch)


def live_panel(
    movement: DataFrame, curated: DataFrame, output_dir: str, layout: Layout = Layout()
) -> LiveTable:
    """Maintain the UPC-level panel ``panel_live`` and its market shares from a ``movement`` stream."""
    sales = Sales.from_raw(movement, curated).with_staged_lookups()
    panel = IncrementalPanel.at(
        movement.sparkSession, f"{output_dir}/panel_live", layout
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        panel.merge(version, replace(sales, lines=batch))

    return replace(
        LiveTable.fed_by(sales.lines, panel.totals, process_batch), read=panel.read
    )


def live_store_weeks(
    movement: DataFrame,
    traffic: DataFrame,
    curated: DataFrame,
    output_dir: str,
    layout: Layout = Layout(),
) -> LiveTable:
    """Maintain ``store_weeks_live`` from the movement and traffic streams; read it with :func:`packs_per_customer`.

    A stream-stream join would need unbounded state for both feeds. Instead, each feed upserts its
    own columns into one row per store and week, so arrival order does not matter.
    """
    sales = Sales.from_raw(movement, curated).with_staged_lookups()
    customer_counts = traffic.dropna(subset=list(STORE_WEEK))
    customer_counts = customer_counts.select(
        *STORE_WEEK,
        F.col("line_no").alias("count_line_no"),
        coerce(customer_counts, "custcount", "double").alias("custcount"),
    )
    schema = (
        "store bigint, week bigint, n_lines bigint, packs double, revenue double, "
        "custcount double, count_line_no bigint"
    )
    quarter_expr = "pmod(week div 13, 400)"
    table = VersionedTable(
        movement.sparkSession,
        f"{output_dir}/store_weeks_live",
        schema,
        quarter_expr,
        "store",
        layout,
    )
    agg_exprs = [
        *[f"sum({name}) AS {name}" for name in ("n_lines", "packs", "revenue")],
        "min_by(custcount, count_line_no) AS custcount",
        "min(count_line_no) AS count_line_no",
    ]

    def process_batch(batch: DataFrame, version: int) -> None:
        sales_df = replace(
            sales, lines=batch.filter("count_line_no IS NULL")
        ).measured()
        sales_df = sales_df.selectExpr(
            *STORE_WEEK, "1 AS n_lines", "pack_sales AS packs", "row_revenue AS revenue"
        )
        traffic_df = batch.filter("count_line_no IS NOT NULL").select(
            customer_counts.columns
        )
        _merge_totals(
            table,
            version,
            sales_df.unionByName(traffic_df, allowMissingColumns=True),
            STORE_WEEK,
            agg_exprs,
        )

    return LiveTable.fed_by(
        sales.lines.unionByName(customer_counts, allowMissingColumns=True),
        table,
        process_batch,
    )


def packs_per_customer(store_weeks: DataFrame) -> DataFrame:
    """Filter to store-weeks with sales and add a ``packs_per_customer`` column."""
    weeks_with_sales = store_weeks.filter("n_lines > 0").drop("count_line_no")
    return weeks_with_sales.withColumn(
        "packs_per_customer", F.expr("if(custcount > 0, packs / custcount, NULL)")
    )


def live_feed_quality(
    movement: DataFrame, curated: DataFrame, calendar: DataFrame, output_dir: str
) -> LiveTable:
    """Maintain ``feed_quality_live``: counts of invalid, unknown-UPC, undated and late lines per load date."""
    metric_conditions = {
        "n_rows": "true",
        "n_invalid": "NOT is_valid",
        "n_unknown_upc": "is_valid AND is_known IS NULL",
        "n_undated": "week_end IS NULL",
        "n_late": f"datediff(load_date, week_end) > {LATE_AFTER_DAYS}",
    }
    schema = f"load_date date, {', '.join(f'{name} bigint' for name in metric_conditions)}, max_delay_days int"
    table = VersionedTable(
        movement.sparkSession,
        f"{output_dir}/feed_quality_live",
        schema,
        "pmod(year(load_date), 100)",
    )
    agg_exprs = [
        *[f"sum({name}) AS {name}" for name in metric_conditions],
        "max(max_delay_days) AS max_delay_days",
    ]
    known_upcs = stage(known_codes(curated))
    week_end_dates = parse_week_end_dates(calendar)

    def process_batch(batch: DataFrame, version: int) -> None:
        with_known_flag = join_lookup(
            batch, known_upcs, ["padded_upc"], spread_by=["line_no"]
        )
        with_week_end = join_lookup(
            with_known_flag,
            week_end_dates,
            ["week"],
            spread_by=["line_no"],
            key_source=batch,
        )
        flag_exprs = [
            f"if({condition}, 1, 0) AS {name}"
            for name, condition in metric_conditions.items()
        ]
        line_metrics = with_week_end.selectExpr(
            "load_date", *flag_exprs, "datediff(load_date, week_end) AS max_delay_days"
        )
        _merge_totals(table, version, line_metrics, ["load_date"], agg_exprs)

    lines = movement.select(
        "line_no",
        "week",
        upc_pad("upc").alias("padded_upc"),
        utc_date(coerce(movement, "loaded_at", "timestamp")).alias("load_date"),
        is_valid_sale(movement).eqNullSafe(True).alias("is_valid"),
    )
    return LiveTable.fed_by(lines, table, process_batch)


def _merge_totals(
    table: VersionedTable,
    version: int,
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[str],
) -> None:
    """Aggregate ``df`` and merge it into the stored totals. ``agg_exprs`` must be able to re-aggregate their own output."""
    batch_totals = stage(df.groupBy(*keys).agg(*map(F.expr, agg_exprs)))
    existing_totals = table.read(table.partitions_of(batch_totals)).drop("version")
    table.commit(
        version,
        batch_totals.unionByName(existing_totals)
        .groupBy(*keys)
        .agg(*map(F.expr, agg_exprs)),
    )
