"""Join a large table to several large lookups while shuffling it only once.

Chained joins would shuffle the table once per lookup, with wider rows each time. Instead, it is
repartitioned once by an explicit partition ID, and each lookup row is replicated to the partitions that
need it. Joins, aggregations and windows whose keys include :data:`PARTITION_COL` then avoid reshuffling it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.columns import existing_columns
from shelfspark.operators.lookup import Lookup, hot_key_salts, salt_bucket_count
from shelfspark.operators.sizing import estimate_partition_count, shuffle_partitions

PARTITION_COL = "_part"

# Optional column on a lookup aggregated from the large table itself, listing the partitions that need each row.
TARGET_PARTITIONS_COL = "_needed_in"


@dataclass(frozen=True)
class PartitionPlan:
    """Assignment of ``rows`` to partitions by ``key``, with hot keys salted across several partitions.

    Attributes:
        spread_by: columns hashed to salt a hot key. Its rows with equal values in them stay co-located.
        salts: number of salt buckets for each hot key, indexed by the key's hash.
    """

    rows: DataFrame
    key: str
    spread_by: Sequence[str]
    n_parts: int
    salts: Mapping[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, key: str, spread_by: Sequence[str], compact: bool = False
    ) -> PartitionPlan:
        """Estimate the partition count and detect hot keys; set ``compact`` if ``df`` was staged in compact form."""
        n_parts = estimate_partition_count(df, compact)
        (salts,) = hot_key_salts(
            df,
            [f"xxhash64(`{key}`)"],
            min(n_parts, shuffle_partitions(df.sparkSession)),
        )
        return cls(df, key, spread_by, n_parts, salts)

    def numbered(self) -> DataFrame:
        """Add :data:`PARTITION_COL` to the rows without shuffling them."""
        return self.rows.withColumn(
            PARTITION_COL,
            self._part(F.pmod(F.xxhash64(*self.spread_by), self._pieces())),
        )

    def dealt(self) -> DataFrame:
        """Repartition the rows by their assigned partition ID."""
        return self.numbered().repartitionById(self.n_parts, PARTITION_COL)

    def join(
        self,
        partitioned_df: DataFrame,
        lookup: Lookup,
        how: str,
        key_source: DataFrame | None = None,
    ) -> DataFrame:
        """Join rows derived from :meth:`dealt` to a lookup. Supports inner, left, semi and anti joins.

        Args:
            key_source: a cheaper alternative to :meth:`numbered` containing all its (partition ID, join key) pairs.
        """
        if lookup.is_small:
            return lookup.join(partitioned_df, how, self.spread_by).drop(
                TARGET_PARTITIONS_COL
            )
        lookup_df, keys = lookup.table, list(lookup.keys)
        if TARGET_PARTITIONS_COL in lookup_df.columns:
            replicated = lookup_df.withColumn(
                PARTITION_COL, F.explode(TARGET_PARTITIONS_COL)
            ).drop(TARGET_PARTITIONS_COL)
        elif (
            self.key in keys
            and lookup_df.schema[self.key].dataType
            == self.rows.schema[self.key].dataType
        ):
            replicated = lookup_df.withColumn(
                PARTITION_COL, F.explode(F.sequence(F.lit(0), self._pieces() - 1))
            )
            replicated = replicated.withColumn(
                PARTITION_COL, self._part(F.col(PARTITION_COL))
            )
        else:
            keys_df = self.numbered() if key_source is None else key_source
            replicated = (
                keys_df.select(PARTITION_COL, *keys)
                .distinct()
                .join(lookup_df.hint("merge"), keys)
            )
        return partitioned_df.join(
            replicated.repartitionById(self.n_parts, PARTITION_COL).hint(
                "shuffle_hash"
            ),
            [PARTITION_COL, *keys],
            how,
        )

    def _pieces(self) -> Column:
        """Return the key's salt bucket count, capped at ``n_parts`` so no partition gets a lookup row twice."""
        return F.least(
            salt_bucket_count(f"xxhash64(`{self.key}`)", self.salts),
            F.lit(self.n_parts),
        )

    def _part(self, salt: Column) -> Column:
        """Compute the partition ID with Spark's bucketing hash, so a partition without hot keys is written as one bucket."""
        return F.pmod(F.pmod(F.hash(self.key), self.n_parts) + salt, self.n_parts).cast(
            "int"
        )


def prepend_partition_key(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Prepend :data:`PARTITION_COL` to ``keys`` if ``df`` has it. Only valid for groups that never span partitions."""
    return [*existing_columns(df, [PARTITION_COL]), *keys]


def sort_before_join(df: DataFrame, *keys: str) -> DataFrame:
    """Sort within partitions while the rows are narrow, so that attributes joined afterwards compress well.

    The optimizer eliminates a sort that only feeds a join; a single-element explode in between prevents that.
    """
    return (
        df.sortWithinPartitions(*keys)
        .withColumn("_once", F.explode(F.array(F.lit(0))))
        .drop("_once")
    )
