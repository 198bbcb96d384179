"""Test similarity sketches, connected components and near-duplicate clusters against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest

from shelfspark.llm import near_dedup, queries
from shelfspark.llm.components import connected_components
from shelfspark.llm.corpus import DOC_KEY
from shelfspark.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfspark.llm.sketches import similarity_sketches
from shelfspark.sources.storage import create_small_dataframe
from tests.llm.corpora import (
    assert_rows_equal,
    make_corpus,
    replace_random_words,
    in_corpus_order,
    edge_case_records,
    random_text,
)


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}


def brute_force_clusters(records):
    documents = in_corpus_order(records)
    words = [(text or "").encode().lower().split() for _, text in documents]
    shingle_sets = [
        {hash(tuple(w[i : i + 5])) for i in range(max(len(w) - 4, len(w) > 0))}
        for w in words
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b))
        and 7 * len(a & b) >= 3 * (len(a) + len(b))
    ]
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    by_document = {
        document: (len(shingle_sets[i]), documents[roots[i]][0])
        for i, document in enumerate(documents)
    }
    return [
        (record[0], *by_document[record], record[0] == by_document[record][1])
        for record in records
    ]


@pytest.fixture(scope="module")
def tangled():
    """Variants around the similarity threshold, a chain of edits, shared boilerplate, long texts and edge cases."""
    base = random_text(120, 1)
    boilerplate = random_text(70, 2)
    long_text = random_text(30_000, 3)
    texts = [base] * 60 + [
        replace_random_words(base, 1 + seed % 6, seed) for seed in range(150)
    ]
    texts += [
        f"{boilerplate} {random_text(4 + seed % 25, 200 + seed)}" for seed in range(120)
    ]
    chain = random_text(100, 4)
    for seed in range(400, 440):
        texts.append(chain := replace_random_words(chain, 2, seed))
    texts += [
        long_text,
        replace_random_words(long_text, 300, 5),
        base.upper(),
        base.replace(" ", "\n\t"),
    ]
    texts += ["a b c", "A  B c", "a b", "a b c d e"]
    threshold_words = random_text(16, 6).split()
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:13]),
        " ".join(threshold_words[4:]),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts, -5), *edge_case_records()]


@pytest.mark.parametrize("size", [1, 3, 50, 5000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    union = rng.integers(0, 2**64, (100, 4 * size), np.uint64)
    a, b = (
        similarity_sketches(subset.ravel(), np.arange(101) * 3 * size, 160)
        for subset in (union[:, : 3 * size], union[:, size:])
    )
    similarity = (a == b).mean(axis=1)
    assert a.max() < np.iinfo(np.uint64).max
    assert abs(similarity.mean() - 0.5) < 0.015 and similarity.std() < 1.2 * np.sqrt(
        0.25 / 160
    )


def test_connected_components_handles_chains_and_hubs_across_tasks(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(400)] + [(2000, n) for n in range(1000, 1400)]
    edges += [
        (rng.randrange(3000, 3500), rng.randrange(3000, 3500)) for _ in range(300)
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), edges_per_task=200
    )
    assert_rows_equal(
        components_df,
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_clusters_match_brute_force_with_small_tiles_and_broadcast_disabled(
    spark, settings, tangled
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    clusters_df = find_near_duplicates(
        make_corpus(spark, tangled), SimilarityConfig(tile_shingles=4000)
    )
    assert_rows_equal(clusters_df, brute_force_clusters(tangled))


def test_clusters_match_brute_force_with_single_bucket(spark, tangled, monkeypatch):
    monkeypatch.setattr(
        near_dedup,
        "_buckets",
        lambda nodes, _: nodes.selectExpr("node", *DOC_KEY, "0L AS bucket"),
    )
    assert_rows_equal(
        find_near_duplicates(make_corpus(spark, tangled)), brute_force_clusters(tangled)
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(80, 1)
    docs = make_corpus(
        spark,
        [
            (7, text),
            *[(3, replace_random_words(text, 1, 1))] * 2,
            (None, text),
            (8, None),
            (9, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "row"),
        [(3, "extra"), (8, "extra"), (9, "extra")],
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(make_corpus(spark, [])).count() == 0


def test_full_dataset_matches_reference(spark, data_dir, documents):
    assert_rows_equal(
        queries.near_duplicate_classes(spark, data_dir), brute_force_clusters(documents)
    )
