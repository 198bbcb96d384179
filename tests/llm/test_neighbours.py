"""Test nearest neighbour search against brute-force scoring."""

import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import queries
from shelfspark.llm.neighbours import IndexConfig, exact_neighbours, nearest_neighbours
from shelfspark.llm.stable_hashing import HashTables, perturbation_sets
from shelfspark.sources.storage import create_small_dataframe
from tests.llm.corpora import CONFLICTING_COLUMNS, assert_rows_equal


def embeddings(spark, records):
    df = create_small_dataframe(spark, records, "vec_id long, embedding array<float>")
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def recall(neighbours_df, vectors, query_ids, k):
    """Return recall@k after asserting that each query has k ordered results with exact scores."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows, hits = sorted(neighbours_df.collect()), 0
    assert [(row.query_id, row.rank) for row in rows] == list(
        product(sorted(query_ids), range(1, k + 1))
    )
    for start in range(0, len(rows), k):
        top_k, query_id = rows[start : start + k], rows[start].query_id
        scores = dict(zip(ids.tolist(), (matrix * matrix[ids == query_id]).sum(axis=1)))
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in top_k] == pytest.approx(
            [scores[row.vec_id] for row in top_k], abs=1e-11
        )
        expected_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        hits += len({row.vec_id for row in top_k} & set(expected_ids))
    return hits / len(rows)


def test_every_neighbouring_bucket_is_probed_once():
    perturbations = perturbation_sets(3, 1000)
    assert len(np.unique(perturbations, axis=0)) == len(perturbations) == 3**3
    assert perturbations[:3].tolist() == [
        [0] * 6,
        [1, 0, 0, 0, 0, 0],
        [0, 1, 0, 0, 0, 0],
    ]


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    tables = HashTables.draw(16, 4, 8, 60, seed=0)
    points = rng.normal(size=(3000, 16))
    hits = (
        tables.probes(points)
        == tables.buckets(points + rng.normal(0, 0.07, points.shape))[:, :, None]
    )
    assert (np.diff(hits.sum(axis=(0, 1)).reshape(4, -1).sum(axis=1)) < 0).all()


def test_recall_with_clusters_varying_norms_and_skew(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 24))[rng.integers(30, size=1500)] + rng.normal(
        0, 0.3, (1500, 24)
    )
    matrix *= rng.uniform(0.5, 2, (1500, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(spark, vectors.items())
    query_df = df.filter("vec_id % 20 = 0")
    neighbours_df = nearest_neighbours(
        df, query_df, 10, IndexConfig(sample_queries=40, tile_rows=200)
    )
    assert recall(neighbours_df, vectors, range(0, 1500, 20), 10) >= 0.9
    assert (
        recall(
            exact_neighbours(df, query_df, 10, tile_rows=60),
            vectors,
            range(0, 1500, 20),
            10,
        )
        == 1
    )


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    records = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (5, [-3.0, 0.0]),
        (4, [1.0, 1.0]),
        (2, [3.0]),
    ]
    records += [(2, [9.0]), (None, [5.0, 5.0])]
    df = embeddings(
        spark,
        [
            *records,
            *[(20 * (n + 1), vector) for n, vector in enumerate(invalid_vectors)],
        ],
    )
    neighbours_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 20)
    assert_rows_equal(neighbours_df, [(0, 1, 2, 3.0), (0, 2, 4, 3.0), (0, 3, 5, -3.0)])


def test_empty_input_returns_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    assert nearest_neighbours(empty_df, embeddings(spark, [(1, [1.0])]), 3).count() == 0
    assert nearest_neighbours(empty_df, empty_df, 3).count() == 0


def test_recall_on_full_dataset(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows if row["embedding"]}
    neighbours_df = queries.embedding_neighbours(spark, data_dir)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            neighbours_df,
            vectors,
            [vec_id for vec_id in vectors if vec_id % 20 == 0],
            20,
        )
        >= 0.9
    )
