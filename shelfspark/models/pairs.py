"""Pairwise effects between owners (brands or firms), averaged over markets.

Logit effects factorize. Within a market, the effect on owner ``b`` of a shock to owner ``c`` is::

    own[b] * (b == c) + sum over t of affected[b, t] * shocked[c, t]

The sum over markets is therefore a single matrix product. This avoids exploding each market into
pairs: a task emits each owner pair once per batch of markets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.models.markets import MarketStack, market_stacks

# Approximate limit on owners per matrix block, regardless of the number of owners in the data.
_OWNERS_PER_BLOCK = 512


class Factors(NamedTuple):
    """Per-row contributions to owner terms. ``own`` has shape (markets, rows); the others add a last axis ``t``."""

    own: np.ndarray
    affected: np.ndarray
    shocked: np.ndarray


def mean_pair_effects(
    markets: DataFrame,
    owner: str,
    effects: Sequence[str],
    factors_fn: Callable[[MarketStack], Sequence[Factors]],
) -> DataFrame:
    """Return ``n_markets`` and mean effects for each ordered (``affected``, ``shocked``) pair that shares a market.

    Args:
        markets: output of :func:`arrange_markets`.
        factors_fn: returns the factors for each of ``effects``, given a stack of markets.
    """
    names = ["affected", "shocked", "n_markets", *effects]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for stack in market_stacks(batches):
            owners = stack.rows[owner].dictionary_encode()
            codes = owners.indices.to_numpy().reshape(-1, stack.n_products)
            for affected, shocked, *sums in _iter_pair_totals(codes, factors_fn(stack)):
                yield pa.record_batch(
                    [
                        owners.dictionary.take(affected),
                        owners.dictionary.take(shocked),
                        *sums,
                    ],
                    names,
                )

    schema = "affected string, shocked string, " + ", ".join(
        f"{name} double" for name in names[2:]
    )
    mean_exprs = [F.expr(f"sum({name}) / sum(n_markets) AS {name}") for name in effects]
    return (
        markets.mapInArrow(aggregate_partition, schema)
        .groupBy("affected", "shocked")
        .agg(F.expr("bigint(sum(n_markets)) AS n_markets"), *mean_exprs)
    )


def _iter_pair_totals(
    codes: np.ndarray, effects: Sequence[Factors]
) -> Iterator[list[np.ndarray]]:
    """Yield blocks of co-occurring owner code pairs with their shared market counts and effect totals."""
    owners, owner_indices = np.unique(codes, return_inverse=True)
    if len(owners) > _OWNERS_PER_BLOCK and len(codes) > 1:
        for half in np.array_split(np.arange(len(codes)), 2):
            yield from _iter_pair_totals(
                codes[half],
                [Factors(*(factor[half] for factor in effect)) for effect in effects],
            )
        return

    def sum_by_owner(values: np.ndarray) -> np.ndarray:
        """Sum values into a matrix with one row per owner and one column per (market, t)."""
        width = len(values) * values.shape[2]
        flat_indices = owner_indices[:, :, None] * width + np.arange(width).reshape(
            len(values), 1, -1
        )
        return np.bincount(
            flat_indices.ravel(), values.ravel(), len(owners) * width
        ).reshape(-1, width)

    is_in_market = np.sign(sum_by_owner(np.ones((*codes.shape, 1))))
    terms = [
        (
            np.bincount(owner_indices.ravel(), own.ravel()),
            sum_by_owner(affected),
            sum_by_owner(shocked),
        )
        for own, affected, shocked in effects
    ]
    for start in range(0, len(owners), _OWNERS_PER_BLOCK):
        block = slice(start, start + _OWNERS_PER_BLOCK)
        market_counts = is_in_market[block] @ is_in_market.T
        b, c = np.nonzero(market_counts)
        sums = [
            (affected[block] @ shocked.T)[b, c] + own[c] * (start + b == c)
            for own, affected, shocked in terms
        ]
        yield [owners[start + b], owners[c], market_counts[b, c], *sums]
