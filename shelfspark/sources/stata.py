"""Decode Stata data files in parallel on executors."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.columns import find_column
from shelfspark.sources.deliveries import (
    ACCEPTED,
    EMPTY,
    MISSING_COLUMN,
    UNREADABLE,
    Delivery,
    read_folder,
)
from shelfspark.sources.schemas import TableSchema
from shelfspark.sources.storage import stage

_OBSERVATIONS_PER_BATCH = 100_000

# pandas raises different exceptions depending on which part of a file is corrupt.
_CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    OSError,
    OverflowError,
    AttributeError,
    StopIteration,
    struct.error,
)


def decode_stata(files: DataFrame, table: TableSchema) -> Delivery:
    """Decode each payload into numbered observations, reading all of the table's variables as doubles.

    An entire file is rejected if it is empty, corrupt or missing a required variable. Missing values,
    infinities and absent variables become null.
    """
    variables = [name for name in table.columns if name != "line_no"]
    required = [name for name in table.required if name != "line_no"]
    alias_patterns = dict(table.other_names)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, payload in enumerate(batch["payload"]):
                status, values = _parse_observations(
                    payload.as_py(), variables, required, alias_patterns
                )
                yield from _to_record_batches(
                    batch.select(["file_id", "received_at"]).slice(row_idx, 1),
                    status,
                    values,
                    variables,
                )

    schema = "file_id bigint, received_at timestamp, status string, n_records bigint, record_no bigint, "
    schema += ", ".join(f"{name} double" for name in variables)
    decoded = stage(
        files.select("file_id", "received_at", "payload").mapInArrow(
            decode_batches, schema
        )
    )
    n_records = F.when(F.col("status") == ACCEPTED, F.col("n_records")).alias(
        "n_records"
    )
    return Delivery(
        files=decoded.where("record_no = 0").select("file_id", "status", n_records),
        records=decoded.where("record_no > 0").drop("status", "n_records"),
    )


def read_stata(spark: SparkSession, path: str, table: TableSchema) -> DataFrame:
    """Read a Stata file or directory into a DataFrame with ``line_no``; raise if any file is rejected."""
    if "string" in table.columns.values():
        raise ValueError(
            f"{table.name} has text columns, but only numbers are read from Stata files"
        )
    delivery = decode_stata(read_folder(spark, path, table.name), table)
    rejected_file = delivery.rejected_files.first()
    if rejected_file:
        raise ValueError(
            f"{path} holds a file that cannot be read as {table.name}: {rejected_file.reason}"
        )
    # A file has fewer than 2**32 observations because it must fit in a single binary value.
    return delivery.records.withColumn(
        "line_no", F.shiftleft("file_id", 32) + F.col("record_no")
    )


def _parse_observations(
    payload: bytes,
    variables: Sequence[str],
    required: Sequence[str],
    alias_patterns: Mapping[str, str],
) -> tuple[str, np.ndarray]:
    """Parse a Stata payload and return its status and observations, with one array column per variable."""
    empty_values = np.empty((0, len(variables)))
    if not payload:
        return EMPTY, empty_values
    try:
        pandas_df = pd.read_stata(
            io.BytesIO(payload), convert_dates=False, convert_categoricals=False
        )
    except _CORRUPT_FILE_ERRORS:
        return UNREADABLE, empty_values
    columns = [name.strip().lower() for name in pandas_df.columns]
    if not set(required) <= set(columns):
        return MISSING_COLUMN, empty_values
    values = np.full((len(pandas_df), len(variables)), np.nan)
    for col_idx, variable in enumerate(variables):
        if source_column := find_column(
            columns, pattern=alias_patterns.get(variable)
        ) or find_column(columns, [variable]):
            values[:, col_idx] = pd.to_numeric(
                pandas_df.iloc[:, columns.index(source_column)], errors="coerce"
            )
    return ACCEPTED, values


def _to_record_batches(
    file_metadata: pa.RecordBatch,
    status: str,
    values: np.ndarray,
    variables: Sequence[str],
) -> list[pa.RecordBatch]:
    """Build Arrow batches with a file-level status row at ``record_no`` 0 and observations numbered from 1."""
    rows = np.vstack([np.full(len(variables), np.nan), values])
    columns = {
        name: pa.repeat(file_metadata[name][0], len(rows))
        for name in file_metadata.schema.names
    }
    columns |= {
        "status": pa.repeat(status, len(rows)),
        "n_records": np.full(len(rows), len(values)),
    }
    columns["record_no"] = np.arange(len(rows))
    columns |= {
        name: pa.array(column, mask=~np.isfinite(column))
        for name, column in zip(variables, rows.T)
    }
    return pa.table(columns).to_batches(_OBSERVATIONS_PER_BATCH)
