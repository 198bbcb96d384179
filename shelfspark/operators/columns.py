"""Utilities for normalizing column names and types to handle schema drift."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.numbers import finite, parse_decimal, parse_whole, whole
from shelfspark.functions.text import strip

_FLOATS = ("float", "double")
_INTEGERS = ("tinyint", "smallint", "int", "bigint")


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def normalize_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, raising ``ValueError`` if this produces duplicates."""
    names = [name.strip().lower() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"column names collide once trimmed and lower-cased: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that exist in ``df``, in the requested order."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the requested columns, skipping any that are missing."""
    return df.select(existing_columns(df, columns))


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Fail fast with :class:`MissingColumnError` if ``df`` is missing a required column."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def find_column(
    names: Sequence[str], candidates: Sequence[str] = (), pattern: str | None = None
) -> str | None:
    """Return the first matching name, trying ``candidates`` exactly, then case-insensitively, then ``pattern``."""
    matches = [name for name in candidates if name in names]
    matches += [
        name
        for candidate in candidates
        for name in names
        if name.lower() == candidate.lower()
    ]
    matches += [
        name for name in names if pattern and re.search(pattern, name, re.IGNORECASE)
    ]
    return matches[0] if matches else None


def coerce(
    df: DataFrame, name: str, dtype: str, default: float | None = None
) -> Column:
    """Cast a column to ``dtype``, using ``default`` if the column is missing or a value cannot be cast."""
    source_dtype = dict(df.dtypes).get(name)
    if source_dtype is None:
        return F.lit(default).cast(dtype)
    value = F.col(name)
    if dtype in _FLOATS:
        value = (
            parse_decimal(strip(value))
            if source_dtype == "string"
            else finite(value.cast(dtype))
        )
    elif dtype in _INTEGERS and source_dtype == "string":
        value = parse_whole(strip(value), dtype)
    elif dtype in _INTEGERS and source_dtype in _FLOATS:
        value = whole(value, dtype)
    elif dtype == "string" and source_dtype in _FLOATS:
        value = F.coalesce(whole(value).cast(dtype), finite(value).cast(dtype))
    value = value.try_cast(dtype)
    return value if default is None else F.coalesce(value, F.lit(default).cast(dtype))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {name: finite(F.col(name)) for name, dtype in df.dtypes if dtype in _FLOATS}
    )


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all of the numeric ``columns`` are finite."""
    return df.filter(
        " AND ".join(f"abs(`{name}`) < double('inf')" for name in columns) or "true"
    )


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a single-row generator that acts as an optimizer barrier.

    This blocks predicate pushdown, so downstream filters do not recompute expensive columns.
    It also splits the generated code into methods small enough for the JVM to compile.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
