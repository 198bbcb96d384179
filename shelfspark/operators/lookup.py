"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NumericType

from shelfspark.operators.sizing import (
    broadcast_threshold,
    estimated_bytes,
    is_table_scan,
    shuffle_partitions,
)
from shelfspark.session import run_concurrently
from shelfspark.sources.storage import stage

# Sampling is only used to detect skew; it does not affect the join result.
_KEY_SAMPLE_FRACTION = 0.02

# Keys sampled fewer times than this are not evidence of skew, however small the sample.
_MIN_SAMPLED = 5


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Keep the first row per key, including its null values; ``order_by`` must be unique and non-null.

    Uses an aggregate instead of a window so that partial aggregation reduces hot keys before the shuffle.
    """
    sort_key = (
        f"`{order_by[0]}`" if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    )
    agg_exprs = [
        F.expr(f"min_by(`{name}`, {sort_key}) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def first_non_null(name: str, order_by: str = "line_no") -> Column:
    """Return an aggregate for the first non-null value of a column, aliased to the same name."""
    return F.expr(
        f"min_by(`{name}`, if(`{name}` IS NULL, NULL, `{order_by}`)) AS `{name}`"
    )


def require_unique(lookup_df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a uniqueness check that fails any job reading the result if ``lookup_df`` has duplicate keys.

    The check is part of the query plan and needs no extra shuffle after a group-by on ``keys``.
    """
    message = F.concat(F.lit(f"{name} repeats the key "), F.to_json(F.struct(*keys)))
    counts_df = lookup_df.withColumn(
        "_copies", F.count("*").over(Window.partitionBy(*keys))
    )
    return counts_df.filter(
        F.assert_true(F.col("_copies") == 1, message).isNull()
    ).drop("_copies")


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its join strategy, as chosen by :func:`plan_lookups`.

    Attributes:
        is_small: whether the table fits within the broadcast threshold.
        key_hash: a SQL expression that hashes equal join keys to the same value on both sides of the join.
        salts: mapping of each hot key's hash to its number of salt buckets.
    """

    table: DataFrame
    keys: Sequence[str]
    is_small: bool
    key_hash: str | None = None
    salts: Mapping[int, int] = field(default_factory=dict)

    def join(self, rows: DataFrame, how: str, spread_by: Sequence[str]) -> DataFrame:
        """Join ``rows`` to the table with an inner, left, semi or anti join. Does not trigger a Spark job."""
        return self.join_salted(self.salt(rows, spread_by), how)

    @property
    def salted_keys(self) -> list[str]:
        """The join keys plus the salt column, if any, which partition both sides of a shuffle join."""
        return [*self.keys, "_salt"] if self.salts else list(self.keys)

    def salt(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Salt any hot keys. Keep the result partitioned by :attr:`salted_keys` to reuse it across joins."""
        return (
            rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), self._pieces()))
            if self.salts
            else rows
        )

    def join_salted(self, rows: DataFrame, how: str) -> DataFrame:
        """Join the output of :meth:`salt` to the table and drop the salt column."""
        table = F.broadcast(self.table) if self.is_small else self.table
        if self.salts:
            table = table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), self._pieces() - 1))
            )
        return rows.join(table, self.salted_keys, how).drop("_salt")

    def _pieces(self) -> Column:
        return salt_bucket_count(self.key_hash, self.salts)


def salt_bucket_count(key_hash: str, salts: Mapping[int, int]) -> Column:
    """Return the number of salt buckets for each row's key.

    Counts are rounded up to powers of two, so the expression needs only a few set lookups and no join.
    """
    hashes_by_bucket_count: dict[int, list[str]] = {}
    for hot_hash, n_buckets in salts.items():
        hashes_by_bucket_count.setdefault(1 << (n_buckets - 1).bit_length(), []).append(
            f"{hot_hash}L"
        )
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}L"
        for n, hashes in sorted(hashes_by_bucket_count.items())
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1L END" if cases else "1L")


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table (inner, left, semi or anti) using the strategy from :func:`plan_lookups`.

    Args:
        spread_by: columns of ``rows`` that vary within a key. Their hash gives a deterministic
            salt, so a retried task sends each row to the same partition.
        key_source: a cheaper DataFrame with the key types and distribution of ``rows``, used to detect hot keys.
    """
    (lookup,) = plan_lookups(
        rows if key_source is None else key_source, [(lookup_df, keys)]
    )
    return lookup.join(rows, how, spread_by)


def join_with_key_counts(
    rows: DataFrame,
    counts_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``rows`` to a materialized table whose ``n_rows`` column holds each key's count in ``rows``.

    Like :func:`join_lookup`, but detects hot keys from those counts instead of sampling ``rows``.
    """
    lookup = _measure_lookup(rows, counts_df, [key])
    if not lookup.is_small:
        total_buckets = 4 * shuffle_partitions(rows.sparkSession)
        n_buckets = F.ceil(
            F.col("n_rows") * total_buckets / counts_df.agg(F.sum("n_rows")).scalar()
        ).alias("pieces")
        frequent_keys = counts_df.filter(
            F.col("n_rows") >= _MIN_SAMPLED / _KEY_SAMPLE_FRACTION
        )
        hot_keys = frequent_keys.select(F.expr(lookup.key_hash), n_buckets).filter(
            "pieces > 1"
        )
        lookup = replace(lookup, salts=dict(hot_keys.collect()))
    return lookup.join(rows, how, spread_by)


def plan_lookups(
    rows: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]]
) -> list[Lookup]:
    """Choose a strategy for joining ``rows`` to each ``(table, keys)`` pair.

    A table is broadcast only if it fits ``spark.sql.autoBroadcastJoinThreshold``. Spark greatly
    overestimates the size of aggregates, so one that appears too large is materialized and measured.
    If it still exceeds the threshold, a shuffle join is used and hot keys are salted.
    ``rows`` is sampled once for all the large tables.
    """
    sized_lookups = measure_lookups(rows, lookups)
    salts = iter(
        hot_key_salts(
            rows, [lookup.key_hash for lookup in sized_lookups if not lookup.is_small]
        )
    )
    return [
        lookup if lookup.is_small else replace(lookup, salts=next(salts))
        for lookup in sized_lookups
    ]


def measure_lookups(
    rows: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]]
) -> list[Lookup]:
    """Determine which tables can be broadcast, without scanning ``rows`` (the first step of :func:`plan_lookups`)."""
    return run_concurrently(
        rows.sparkSession,
        [partial(_measure_lookup, rows, table, keys) for table, keys in lookups],
    )


def hot_key_salts(
    rows: DataFrame, key_hashes: Sequence[str], n_partitions: int | None = None
) -> list[dict[int, int]]:
    """Return a mapping of hot key hash to salt bucket count for each hash expression.

    A key is hot if it would fill more than a quarter of a partition. Only hot keys are collected to
    the driver: at most four per expression and partition. ``n_partitions`` defaults to the session's
    shuffle partition count.
    """
    if not key_hashes:
        return []
    total_buckets = (
        4 * (n_partitions or shuffle_partitions(rows.sparkSession)) * len(key_hashes)
    )
    sampled_df = rows.sample(_KEY_SAMPLE_FRACTION, seed=1)
    hashes = sampled_df.select(
        F.posexplode(F.array(*map(F.expr, key_hashes))).alias("column_no", "key_hash")
    )
    counts = hashes.groupBy("column_no", "key_hash").count()
    n_buckets = F.ceil(
        F.try_divide(
            F.col("count") * total_buckets, counts.agg(F.sum("count")).scalar()
        )
    )
    hot_keys = (
        counts.filter(F.col("count") >= _MIN_SAMPLED)
        .withColumn("pieces", n_buckets)
        .filter("pieces > 1")
        .collect()
    )
    return [
        {row.key_hash: row.pieces for row in hot_keys if row.column_no == i}
        for i in range(len(key_hashes))
    ]


def _measure_lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> Lookup:
    threshold = broadcast_threshold(table.sparkSession)
    size_bytes = estimated_bytes(table)
    if 0 <= threshold < size_bytes and not is_table_scan(table):
        table = stage(table)
        size_bytes = estimated_bytes(table)
    if size_bytes <= threshold:
        return Lookup(table, keys, is_small=True)
    return Lookup(table, keys, is_small=False, key_hash=_key_hash(rows, table, keys))


def _key_hash(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL expression that hashes the join keys.

    Equal values of different types hash differently, so each key is cast to a type common to both sides.
    """

    def resolve_common_type(key: str) -> DataType:
        left_df = rows.select(key)
        right_df = table.select(key)
        types = {df.schema[0].dataType for df in (left_df, right_df)}
        if len(types) == 1:
            return types.pop()
        if any(isinstance(dtype, NumericType) for dtype in types):
            return DoubleType()
        return left_df.union(right_df).schema[0].dataType

    casts = [
        f"try_cast(`{key}` AS {resolve_common_type(key).simpleString()})"
        for key in keys
    ]
    return f"xxhash64({', '.join(casts)})"
