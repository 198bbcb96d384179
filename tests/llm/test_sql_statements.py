"""Test that reports expressible in SQL match their equivalent statements run in DuckDB."""

import duckdb
import pytest

from shelfspark.llm import queries
from shelfspark.plans.statements import build_sql_statement
from tests.helpers import assert_frames_equal


@pytest.mark.parametrize(
    "name", ["near_duplicate_classes", "benchmark_contamination", "repeated_passages"]
)
def test_report_matches_sql_reference(spark, data_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    assert_frames_equal(
        getattr(queries, name)(spark, data_dir),
        connection.sql(build_sql_statement(name)).df(),
    )
