"""Cross-product matrices, the only statistics that the estimators collect to the driver."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# Name of the transformed intercept column in the output of :func:`condense`.
_ONES_COLUMN = "_ones"

# A column is collinear if the preceding columns leave at most this fraction of its sum of squares unexplained.
REDUNDANCY_TOLERANCE = 1e-10


def sum_vectors(
    df: DataFrame,
    vector_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the ``size``-element arrays that ``vector_fn`` yields for each partition's batches.

    Partial sums are merged in a shuffle, so the collected result does not grow with the partition count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((vector.ravel() for vector in vector_fn(batches)), np.zeros(size))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"slot": nonzero_indices, "total": total[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(sum_partition, "slot bigint, total double")
        .groupBy("slot")
        .sum("total")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def condense(
    df: DataFrame,
    cluster: str,
    columns: Sequence[str],
    sums: Mapping[str, str],
    apart: bool = True,
) -> DataFrame:
    """Compress each cluster to a few rows that preserve the cross products of ``columns``.

    The output rows are the R factor of a QR decomposition, so estimates and clustered standard errors
    are unchanged. No shuffle is needed: a cluster that spans several batches gets one R factor per batch.

    Args:
        sums: maps extra output column names to non-null SQL expressions whose grand totals they preserve.
        apart: if false, compute one R factor per batch and emit a zero row for each remaining cluster so it
            can still be counted. This preserves estimates, but not clustered standard errors.
    """
    names = [cluster, _ONES_COLUMN, *columns, *sums]
    width = len(columns) + 1

    def compress_block(block: np.ndarray) -> np.ndarray:
        # Skip QR if any value is non-finite, since it would propagate to the other columns.
        return np.linalg.qr(block, mode="r") if np.isfinite(block).all() else block

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            clusters = batch[cluster].dictionary_encode("encode")
            codes = clusters.indices.to_numpy()
            values = np.array(
                [
                    np.ones(batch.num_rows),
                    *(column.to_numpy() for column in batch.columns[1:]),
                ]
            )
            if apart:
                indices_by_cluster = np.split(
                    np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
                )
                blocks = [
                    compress_block(values[:width, indices].T)
                    for indices in indices_by_cluster
                ]
            else:
                blocks = [
                    compress_block(values[:width].T),
                    *np.zeros((codes.max(), 1, width)),
                ]
            output_codes = np.repeat(
                np.arange(len(blocks)), [len(block) for block in blocks]
            )
            totals = np.zeros((len(sums), len(output_codes)))
            totals[:, 0] = values[width:].sum(axis=1)
            yield pa.record_batch(
                [clusters.dictionary.take(output_codes), *np.vstack(blocks).T, *totals],
                names,
            )

    cast_exprs = [
        f"double({expr}) AS `{name}`"
        for name, expr in zip(names[2:], [*columns, *sums.values()])
    ]
    schema = ", ".join(
        [
            f"`{cluster}` {dict(df.dtypes)[cluster]}",
            *[f"`{name}` double" for name in names[1:]],
        ]
    )
    return df.selectExpr(cluster, *cast_exprs).mapInArrow(compress_batches, schema)


def linear_combination(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the weighted sum of ``columns`` using constant weights."""
    return F.expr(
        " + ".join(
            f"`{name}` * double('{float(weight)!r}')"
            for name, weight in zip(columns, weights, strict=True)
        )
    )


def independent_columns(
    cross_products: np.ndarray, tolerance: float = REDUNDANCY_TOLERANCE
) -> list[int]:
    """Return the indices of columns linearly independent of the preceding ones, using symmetric elimination."""
    residual = cross_products.copy()
    independent_indices = []
    for i in range(len(residual)):
        if residual[i, i] > tolerance * abs(cross_products[i, i]):
            independent_indices.append(i)
            residual -= np.outer(residual[i], residual[i] / residual[i, i])
    return independent_indices


def invert_scaled(cross_products: np.ndarray) -> np.ndarray:
    """Invert a matrix, scaling it to a unit diagonal to avoid precision loss from differing column units."""
    scale = np.sqrt(np.outer(np.diag(cross_products), np.diag(cross_products)))
    return np.linalg.inv(cross_products / scale) / scale


@dataclass(frozen=True)
class Moments:
    """Cross-product (Gram) matrix of named columns and :data:`INTERCEPT`, a column of ones."""

    columns: tuple[str, ...]
    matrix: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        """Compute the moments in a single pass. The columns must not contain nulls."""
        names = [name for name in dict.fromkeys(columns) if name != INTERCEPT]
        width = len(names) + 1

        def compute_cross_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for batch in batches:
                values = np.array(
                    [
                        np.ones(batch.num_rows),
                        *(column.to_numpy() for column in batch.columns),
                    ]
                )
                yield values @ values.T

        return cls(
            (INTERCEPT, *names),
            sum_vectors(df.select(names), compute_cross_products, width**2).reshape(
                width, width
            ),
        )

    @classmethod
    def of_condensed(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        """Recover the moments of the original rows from the output of :func:`condense`."""
        matrix = cls.of(df, [_ONES_COLUMN, *columns]).matrix[1:, 1:]
        matrix[0, 0] = round(matrix[0, 0])
        return cls((INTERCEPT, *columns), matrix)

    @property
    def n_rows(self) -> int:
        """The number of input rows."""
        return int(self.matrix[0, 0])

    def block(
        self, rows: Sequence[str], columns: Sequence[str] | None = None
    ) -> np.ndarray:
        """Return the submatrix for the named ``rows`` and ``columns``; ``columns`` defaults to ``rows``."""
        names = (rows, rows if columns is None else columns)
        return self.matrix[
            np.ix_(
                *[
                    [self.columns.index(name) for name in axis_names]
                    for axis_names in names
                ]
            )
        ]

    def sum_of_squares(self, name: str) -> float:
        """Return the uncentered sum of squares of a column."""
        return self.block([name]).item()

    def std(self, name: str, ddof: int = 1) -> float | None:
        """Return a column's standard deviation. For numerical stability, its mean must be small relative to its spread."""
        if self.n_rows <= ddof:
            return None
        centered_ss = (
            self.sum_of_squares(name)
            - self.block([INTERCEPT], [name]).item() ** 2 / self.n_rows
        )
        return math.sqrt(max(centered_ss, 0.0) / (self.n_rows - ddof))

    def independent(self, names: Sequence[str]) -> list[str]:
        """Return the columns in ``names`` that are linearly independent of the preceding ones."""
        return [names[i] for i in independent_columns(self.block(names))]
