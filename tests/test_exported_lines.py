"""Test synthetic denormalized sales lines, as exported by an external tool."""

import gzip
from shelfspark.operators.panel import aggregate_sales
from tests.helpers import rows


def test_lines_differing_only_by_discount_aggregate_to_one_row(spark):
    constant_exprs = (
        "1 AS store",
        "'1' AS upc",
        "1 AS month_idx",
        "1D AS move",
        "2D AS total_rev",
        "0 AS on_sale",
    )
    lines = spark.range(100).selectExpr(
        "id AS line_no",
        *constant_exprs,
        "if(id < 3, NULL, 100D - id) AS implied_discount"
    )
    assert rows(aggregate_sales(lines, ["month_idx"]), "move", "implied_discount") == [
        (100.0, 97.0)
    ]
