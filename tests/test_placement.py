"""Test co-partitioned joins with large lookup tables on synthetic data."""

import gzip

import pytest

from shelfspark.jobs.sales import export_fact_csv
from shelfspark.operators.lookup import measure_lookups
from shelfspark.operators.placement import PARTITION_COL, PartitionPlan
from shelfspark.operators.sales import Sales
from tests.helpers import assert_frames_equal, physical_plan


@pytest.fixture
def lines(spark, settings):
    """Disable broadcast joins and return skewed sales lines (store 0 in a third of rows, some null stores)."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 499 END AS store"
    )
    return spark.range(30_000).selectExpr(
        "id AS line_no", "string(id % 41) AS upc", store_expr, "id % 7 AS week"
    )


@pytest.mark.parametrize(
    ("how", "dtype"), [("inner", "bigint"), ("left", "int"), ("left_anti", "bigint")]
)
def test_copartitioned_join_matches_plain_join_and_distributes_hot_key(
    spark, lines, how, dtype
):
    stores = spark.range(0, 499, 2).selectExpr(f"{dtype}(id) AS store", "-id AS income")
    partition_plan, (lookup,) = PartitionPlan.of(
        lines, "store", ["line_no"]
    ), measure_lookups(lines, [(stores, ["store"])])
    expected = lines.join(stores, "store", how)
    assert_frames_equal(
        partition_plan.join(partition_plan.dealt(), lookup, how).select(
            expected.columns
        ),
        expected,
    )
    assert partition_plan.numbered().filter("store = 0").select(
        PARTITION_COL
    ).distinct().count() >= min(partition_plan.n_parts, 8)


def test_sales_fact_shuffles_lines_once_regardless_of_lookup_size(spark, lines):
    products = spark.range(40).selectExpr("string(id) AS upc", "id AS carton")
    traffic = spark.range(2000).selectExpr(
        "id div 5 AS store", "id % 5 AS week", "id AS custcount"
    )
    stores = spark.range(300).selectExpr("id AS store", "-id AS income")
    fact = Sales(lines, products, traffic, stores).fact()
    exchanges = [
        node
        for node in physical_plan(fact).split("\n\n")
        if ") Exchange\n" in node and "line_no#" in node
    ]
    assert len(exchanges) == 1 and "income#" not in exchanges[0]
    expected = (
        lines.join(products, "upc")
        .join(traffic, ["store", "week"], "left")
        .join(stores, "store", "left")
    )
    assert_frames_equal(fact, expected.select(fact.columns))


def test_export_fact_csv_uses_gzip_unless_disabled(lines, tmp_path):
    assert_frames_equal(export_fact_csv(lines.coalesce(1), str(tmp_path)), lines)
    (compressed,) = [path.read_bytes() for path in tmp_path.glob("*/*.csv.gz")]
    export_fact_csv(lines.coalesce(1), str(tmp_path), "none")
    assert [path.read_bytes() for path in tmp_path.glob("*/part-*")] == [
        gzip.decompress(compressed)
    ]
