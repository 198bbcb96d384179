"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

An extra coordinate gives all vectors the same norm, which reduces maximum inner product search to
minimum distance search (Bachrach et al., 2014). Each table's buckets are partitioned into cells of bounded
size, and a query is routed only to the cells containing its probed buckets. Candidates are scored there
on the original vectors, and the top results from all tables are merged.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm import arrays
from shelfspark.llm.corpus import checkpoint, build_and_checkpoint
from shelfspark.llm.stable_hashing import HashTables
from shelfspark.llm.tiles import apply_in_tiles

log = logging.getLogger(__name__)

# Slot widths to try. Points have unit norm, so the largest width puts nearly all of them in one bucket.
_CANDIDATE_WIDTHS = np.geomspace(0.05, 200, 120)

_JOIN_SIDE_SCHEMA = "group long, member long, is_probe boolean, vector array<double>, buckets array<long>"
_VECTORS_PER_BATCH = 500


@dataclass(frozen=True)
class IndexConfig:
    """Layout and tuning settings for the LSH index.

    Attributes:
        tables, projections: number of hash tables, and number of projections per table.
        probes: number of buckets a query probes in each table.
        recall: target fraction of true neighbours to find. The index uses the narrowest slot width that
            reaches it on a sample of the queries, measured against a brute-force search of all vectors.
        sample_queries: size of that sample. Only the sample and its neighbours are collected to the driver.
        tile_rows: approximate maximum number of vectors, and of queries, that a task holds at once.
    """

    tables: int = 8
    projections: int = 14
    probes: int = 256
    recall: float = 0.97
    sample_queries: int = 200
    tile_rows: int = 50_000
    seed: int = 1


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, shape: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, excluding the one with its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query with fewer than ``k``
    candidates falls back to brute-force search, so it gets fewer results only if no more vectors exist.

    Rows are skipped if their id is null, or their vector is null, empty, zero or has a null or non-finite
    component. For duplicate ids, the lexicographically smallest vector is used. Shorter vectors are
    zero-padded. The result is empty if there are no valid queries or vectors.

    Returns:
        ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and ``score`` (the exact
        inner product in double precision).
    """
    return build_and_checkpoint(vectors, partial(_search_neighbours, queries, k, shape))


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tile_rows: int = IndexConfig.tile_rows,
) -> DataFrame:
    """Return the exact result that :func:`nearest_neighbours` approximates, using tiled brute-force search."""
    return _brute_force_search(
        _select_valid_vectors(vectors), _select_valid_vectors(queries), k, tile_rows
    )


@dataclass(frozen=True)
class _LshIndex:
    """LSH tables, each split into ``cells`` partitions, for vectors up to size ``dimensions`` and norm ``radius``."""

    tables: HashTables
    dimensions: int
    radius: float
    cells: int

    def stored_points(self, vectors: pa.ListArray) -> np.ndarray:
        scaled = _to_padded_matrix(vectors, self.dimensions) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def query_points(self, vectors: pa.ListArray) -> np.ndarray:
        matrix = _to_padded_matrix(vectors, self.dimensions)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return np.column_stack(
            [matrix / np.where(norms > 0, norms, 1), np.zeros(len(matrix))]
        )

    def route(
        self, is_probe: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row for each cell that stores a vector or contains buckets that a query probes."""
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                chunk = batch.slice(start, _VECTORS_PER_BATCH)
                if is_probe:
                    buckets = self.tables.probes(self.query_points(chunk["vector"]))
                else:
                    buckets = self.tables.buckets(self.stored_points(chunk["vector"]))[
                        :, :, None
                    ]
                buckets = np.take_along_axis(
                    buckets, np.argsort(buckets % self.cells, kind="stable"), axis=2
                )
                cells = (
                    buckets % self.cells
                    + np.arange(buckets.shape[1])[:, None] * self.cells
                ).ravel()
                rows = np.repeat(np.arange(len(chunk)), buckets[0].size)
                run_starts = np.flatnonzero(arrays.run_start_mask(rows, cells))
                yield pa.record_batch(
                    {
                        "group": cells[run_starts],
                        "member": chunk["member"].take(rows[run_starts]),
                        "is_probe": np.full(len(run_starts), is_probe),
                        "vector": chunk["vector"].take(rows[run_starts]),
                        "buckets": arrays.list_array(
                            buckets.ravel(), np.append(run_starts, len(rows))
                        ),
                    }
                )


def _search_neighbours(
    queries: DataFrame, k: int, shape: IndexConfig, vectors: DataFrame
) -> DataFrame:
    # Ties are broken by smaller id, so only the first k + 1 duplicates of a vector can appear in any result.
    row_num = F.row_number().over(Window.partitionBy("vector").orderBy("member"))
    stored = checkpoint(
        _select_valid_vectors(vectors)
        .withColumn("copy", row_num)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    queries = checkpoint(_select_valid_vectors(queries))
    index = _fit_index(stored, queries, k, shape)

    postings = stored.mapInArrow(partial(index.route, False), _JOIN_SIDE_SCHEMA)
    probes = queries.mapInArrow(partial(index.route, True), _JOIN_SIDE_SCHEMA)
    top_k = checkpoint(_select_top_k(postings.union(probes), k, shape.tile_rows))
    complete_ids = top_k.filter(F.col("rank") == k).select(
        F.col("query_id").alias("member")
    )
    fallback_queries = checkpoint(queries.join(complete_ids, "member", "left_anti"))
    if fallback_queries.isEmpty():
        return top_k
    complete_results = top_k.join(
        fallback_queries.select(F.col("member").alias("query_id")),
        "query_id",
        "left_anti",
    )
    return complete_results.unionByName(
        _brute_force_search(stored, fallback_queries, k, shape.tile_rows)
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS member", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_rows = rows.filter(
        f"member IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_rows.groupBy("member").agg(F.min("vector").alias("vector"))


def _fit_index(
    stored: DataFrame, queries: DataFrame, k: int, shape: IndexConfig
) -> _LshIndex:
    """Size the index from all vectors and tune its slot width for recall on a sample of queries."""
    norm = F.expr("aggregate(vector, 0D, (length, x) -> hypot(length, x))")
    count, dimensions, radius = stored.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    dimensions = dimensions or 0
    tables = HashTables.draw(
        dimensions + 1, shape.tables, shape.projections, shape.probes, shape.seed
    )
    index = _LshIndex(
        tables,
        dimensions,
        radius or 1.0,
        max(1, math.ceil(1.5 * count / shape.tile_rows)),
    )

    sample = checkpoint(
        queries.orderBy(F.xxhash64("member"), "member").limit(shape.sample_queries)
    )
    ground_truth = checkpoint(_brute_force_search(stored, sample, k, shape.tile_rows))
    pairs = stored.toDF("vec_id", "vector").join(ground_truth, "vec_id").toArrow()
    if not len(pairs):
        return index
    sample_table = sample.toArrow().sort_by("member")
    query_indices = np.searchsorted(
        sample_table["member"].to_numpy(), pairs["query_id"].to_numpy()
    )
    query_points = index.query_points(sample_table["vector"].combine_chunks())
    neighbour_points = index.stored_points(pairs["vector"].combine_chunks())

    def measure_recall(width: float) -> float:
        trial_tables = replace(tables, width=width)
        hits = (
            trial_tables.probes(query_points)[query_indices]
            == trial_tables.buckets(neighbour_points)[:, :, None]
        )
        return hits.any(axis=(1, 2)).mean()

    width = _CANDIDATE_WIDTHS[
        bisect_left(
            _CANDIDATE_WIDTHS,
            shape.recall,
            hi=len(_CANDIDATE_WIDTHS) - 1,
            key=measure_recall,
        )
    ]
    log.info(
        "slot width %.3g finds %.3f of the neighbours of %d sample queries",
        width,
        measure_recall(width),
        len(sample_table),
    )
    return replace(index, tables=replace(tables, width=width))


def _brute_force_search(
    stored: DataFrame, queries: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    def assign_single_bucket(df: DataFrame, is_probe: bool) -> DataFrame:
        return df.selectExpr(
            "0L AS group",
            "member",
            f"{is_probe} AS is_probe",
            "vector",
            "array(0L) AS buckets",
        )

    return _select_top_k(
        assign_single_bucket(stored, False).union(assign_single_bucket(queries, True)),
        k,
        tile_rows,
    )


def _select_top_k(join_sides: DataFrame, k: int, tile_rows: int) -> DataFrame:
    """Score each tile and merge the results into the top ``k`` for each query."""
    schema = "query_id long, vec_id long, score double"
    scored = apply_in_tiles(
        join_sides, partial(_score_tile, k), schema, capacity=tile_rows
    )
    merged = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _score_tile(k: int, queries: pa.Table, stored: pa.Table) -> pa.Table:
    """Return the top ``k`` vectors from the probed buckets of each query in a tile."""
    buckets, _ = arrays.list_view(stored["buckets"].combine_chunks())
    order = np.argsort(buckets)
    buckets = buckets[order]
    ids = stored["member"].to_numpy()[order]
    vectors = _to_padded_matrix(stored["vector"].take(order).combine_chunks())
    tolerance = 4 * vectors.shape[1] * np.finfo(float).eps * np.abs(vectors).max()

    results = []
    query_matrix = _to_padded_matrix(
        queries["vector"].combine_chunks(), vectors.shape[1]
    )
    for query_id, query, probes in zip(
        queries["member"].to_numpy(), query_matrix, queries["buckets"].to_numpy()
    ):
        starts = buckets.searchsorted(probes)
        candidates = arrays.concat_ranges(
            starts, buckets.searchsorted(probes, "right") - starts
        )
        candidates = candidates[ids[candidates] != query_id]
        if len(candidates) > k:
            scores = vectors.take(candidates, axis=0) @ query
            candidates = candidates[
                ~(
                    scores
                    < np.partition(scores, -k)[-k] - tolerance * np.abs(query).sum()
                )
            ]
        # Unlike the matrix product, cumsum adds every row in the same order, so identical vectors tie exactly.
        scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
        top_k = np.lexsort([ids[candidates], -scores])[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _to_padded_matrix(
    vectors: pa.ListArray, dimensions: int | None = None
) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond ``dimensions`` only multiply zeros and are dropped."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]
