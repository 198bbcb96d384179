"""Shared fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(data_dir) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` for every row in the ``documents`` table."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
