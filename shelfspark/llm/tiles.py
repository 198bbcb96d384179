"""Compare all probe-target pairs within each group, partitioned into tiles of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.llm.corpus import checkpoint
from shelfspark.operators.lookup import join_with_key_counts

_SIDE_FILTERS = {"probe": "is_probe", "target": "NOT is_probe"}


def apply_in_tiles(
    df: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    *,
    capacity: int,
    weight: str = "1",
    min_tiles: int = 0,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover every probe-target pair within a ``group`` exactly once.

    ``is_probe`` distinguishes probes from targets. A side whose total ``weight`` exceeds ``capacity`` is
    hash-partitioned by ``member``, and each row is replicated to one tile per partition of the other side.

    Args:
        min_tiles: use smaller tiles if one would otherwise get more than ``1 / min_tiles`` of all comparisons.
    """
    weight_aggs = [
        f"sum({weight}) FILTER (WHERE {predicate}) AS {side}_weight"
        for side, predicate in _SIDE_FILTERS.items()
    ]
    group_sizes = checkpoint(
        df.groupBy("group")
        .agg(*map(F.expr, weight_aggs), F.count("*").alias("n_rows"))
        .dropna()
    )
    if min_tiles:
        total_cost = (
            group_sizes.selectExpr("sum(double(probe_weight) * target_weight)").first()[
                0
            ]
            or 1
        )
        capacity = min(capacity, math.ceil(math.sqrt(total_cost / min_tiles)))

    partition_counts = {
        f"{side}_parts": F.expr(f"least(ceil({side}_weight / {capacity}), n_rows)")
        for side in _SIDE_FILTERS
    }
    rows_with_counts = join_with_key_counts(
        df, group_sizes, "group", spread_by=["member"]
    ).withColumns(partition_counts)
    replicated_rows = rows_with_counts.selectExpr(
        *df.columns,
        "pmod(xxhash64(member), if(is_probe, probe_parts, target_parts)) AS own",
        "explode(sequence(0, if(is_probe, target_parts, probe_parts) - 1)) AS other",
    )
    tiled_rows = replicated_rows.selectExpr(
        *df.columns,
        "if(is_probe, own, other) AS probe_part",
        "if(is_probe, other, own) AS target_part",
    )
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_probe = tile["is_probe"].to_numpy()
        probes = tile.filter(is_probe)
        targets = tile.filter(~is_probe)
        return (
            compare(probes, targets) if len(probes) and len(targets) else empty_result
        )

    return tiled_rows.groupBy("group", "probe_part", "target_part").applyInArrow(
        compare_tile, schema
    )
