"""Global ranks and running totals that avoid a single-partition sort."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.sources.storage import checkpoint, create_small_dataframe


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``weight``, ordered by ``order_by`` and including the current row.

    Rows are range-partitioned, and each partition's running total is offset by the totals of the
    preceding partitions. One total per shuffle partition and group is collected to the driver,
    so ``group_cols`` should be low-cardinality and non-null, such as panel names.
    """
    window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = checkpoint(
        partitioned_df.withColumn(output_col, F.sum(weight).over(window))
    )

    totals = partitioned_df.groupBy("_range", *group_cols).agg(
        F.sum(weight).alias("_offset")
    )
    offsets, running_totals = [], Counter()
    for partition_id, *group, total in sorted(totals.collect()):
        offsets.append((partition_id, *group, running_totals[tuple(group)]))
        running_totals[tuple(group)] += total

    joined_df = partitioned_df.join(
        F.broadcast(create_small_dataframe(df.sparkSession, offsets, totals.schema)),
        ["_range", *group_cols],
    )
    return joined_df.select(
        *df.columns, (F.col(output_col) + F.col("_offset")).alias(output_col)
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``, which should have no ties."""
    return with_running_total(
        df, output_col, F.lit(1), order_by, group_cols
    ).withColumn(output_col, F.col(output_col).cast("int"))
