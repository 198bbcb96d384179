"""Test helpers for building and comparing DataFrames."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from shelfspark.plans.statements import sql_files, resolve_sql_dependencies
from shelfspark.sources.schemas import INBOX_FILES, MOVEMENT, TableSchema
from shelfspark.sources.storage import create_small_dataframe

INPUT_TABLES = (
    "movement",
    "upc_catalog",
    "upc_curated",
    "lab_report",
    "word_boxes",
    "store_traffic",
    "store_demographics",
    "week_calendar",
    "inbox_files",
)


class SqlResults:
    """Run the package's SQL files against a data directory in DuckDB and cache the results."""

    def __init__(self, data_dir: Path | str):
        self.folder = str(data_dir)
        self.connection = duckdb.connect()
        self.done = set(INPUT_TABLES)
        for table in INPUT_TABLES:
            self.connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )

    def arrow(self, name: str) -> pa.Table:
        for step in [] if name in self.done else resolve_sql_dependencies(name):
            if step not in self.done:
                self.connection.execute(f"CREATE TABLE {step} AS {sql_files()[step]}")
                self.done.add(step)
        return pa.table(self.connection.sql(f"SELECT * FROM {name}"))

    def __getitem__(self, name: str) -> pd.DataFrame:
        return self.arrow(name).to_pandas()


def parametrize_queries(*names: str) -> pytest.MarkDecorator:
    """Parametrize a test by query name. The ``result`` fixture provides each query's output."""
    return pytest.mark.parametrize("query", names)


def to_pandas(table: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert a table to pandas. Fail on NaN in Spark or Arrow input, since pandas would treat it as null."""
    if isinstance(table, pd.DataFrame):
        return table
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    result = arrow_table.to_pandas()
    for name in arrow_table.column_names:
        assert (
            result[name].isna().sum() == arrow_table[name].null_count
        ), f"{name} holds NaN"
    return result


def assert_frames_equal(
    actual, expected, rtol: float = 1e-9, atol: float = 1e-10
) -> None:
    """Assert that two tables have the same columns in order and the same rows, ignoring row order."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_cols = [
        name
        for name in actual
        if "f" in (actual[name].dtype.kind, expected[name].dtype.kind)
    ]

    def sort_rows(table: pd.DataFrame) -> pd.DataFrame:
        table = table.reset_index(drop=True)
        sort_keys = pd.concat(
            [table.drop(columns=float_cols), table[float_cols].astype(float).round(6)],
            axis=1,
        )
        return table.iloc[
            sort_keys.sort_values(list(sort_keys.columns)).index
        ].reset_index(drop=True)

    actual, expected = sort_rows(actual), sort_rows(expected)
    for name in actual:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in float_cols:
            matches = np.isclose(
                actual_col.astype(float),
                expected_col.astype(float),
                rtol,
                atol,
                equal_nan=True,
            )
        else:
            matches = (actual_col == expected_col) | (
                actual_col.isna() & expected_col.isna()
            )
        examples = (actual[~matches].head(3).T, expected[~matches].head(3).T)
        assert matches.all(), "{} differs in {} rows:\n{}\n{}".format(
            name, (~matches).sum(), *examples
        )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance over Unicode code points."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def make_input_df(
    spark: SparkSession, table: TableSchema, records: list[dict], **defaults
) -> DataFrame:
    """Build an input DataFrame from partial records. ``line_no`` auto-increments; other columns default to null."""
    filled = [
        {"line_no": line_no, **defaults, **record}
        for line_no, record in enumerate(records, 1)
    ]
    return create_small_dataframe(
        spark,
        [[record.get(name) for name in table.columns] for record in filled],
        table.ddl,
    )


def movement(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Build a DataFrame of scanner records, each defaulting to a valid single-item sale."""
    defaults = {
        "upc": "1",
        "store": 1,
        "week": 1,
        "move": 1.0,
        "price": 2.0,
        "qty": 1.0,
        "ok": 1,
    }
    return make_input_df(spark, MOVEMENT, records, **defaults, loaded_at=day(1))


def make_inbox_df(
    spark: SparkSession, feed: str, payloads: dict[int, bytes]
) -> DataFrame:
    """Build an inbox DataFrame from payloads keyed by file ID. Higher IDs get a later ``received_at``."""
    files = [
        {"file_id": file_id, "received_at": day(file_id), "payload": data}
        for file_id, data in payloads.items()
    ]
    return make_input_df(spark, INBOX_FILES, files, feed=feed)


def day(day_of_month: int) -> datetime:
    """Return midnight UTC on the given day of January 2021."""
    return datetime(2021, 1, day_of_month, tzinfo=UTC)


def apply(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    dtype: str = "string",
) -> list:
    """Apply a column function to each value and collect the results."""
    df = create_small_dataframe(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(function(df["value"])).collect()]


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
