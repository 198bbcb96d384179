"""Tests for yield models with a large vocabulary, using a synthetic catalog."""

import numpy as np
import pytest

from shelfspark.models import learning
from shelfspark.models.ridge import ridge_predictions
from shelfspark.sources.schemas import UPC_CATALOG, UPC_CURATED
from shelfspark.sources.storage import create_small_dataframe
from tests.helpers import assert_frames_equal, make_input_df, rows


def test_ridge_with_rare_terms_matches_closed_form_solution(spark):
    terms = [[i % 4, 4 + i % 37, 41 + i % 53] for i in range(120)]
    features = np.array(
        [[term in row_terms for term in range(94)] + [1] for row_terms in terms],
        dtype=float,
    )
    targets = features @ np.random.default_rng(1).normal(size=95)
    is_labeled = np.arange(120) % 5 > 0
    records = [(i, terms[i], targets[i] if is_labeled[i] else None) for i in range(120)]
    df = create_small_dataframe(spark, records, "no int, terms array<int>, tar double")
    predictions_df = ridge_predictions(df, "no", ["tar"], 1.0, 1e-8, 50, n_common=4)

    x, y = features[is_labeled], targets[is_labeled]
    exact_weights = np.linalg.solve(
        x.T @ x + len(y) / y.std(ddof=1) * np.diag([1] * 94 + [0]), x.T @ y
    )
    assert [tar for _, tar in rows(predictions_df)] == pytest.approx(
        features @ exact_weights, abs=1e-4
    )


def test_large_vocabulary_imputes_same_yields_without_collecting_weights(
    spark, monkeypatch
):
    catalog_df = make_input_df(
        spark,
        UPC_CATALOG,
        [{"upc": str(i), "descrip": f"kind{i % 3} size{i % 4}"} for i in range(60)],
    )
    products = [
        {"upc": str(i), "tar_mean": 5.0 + 3 * (i % 3) + i % 4 + i % 7 / 10}
        for i in range(60)
    ]
    curated_df = make_input_df(spark, UPC_CURATED, products, cigarettes=1, nic_mean=1.0)
    expected = learning.impute_yields(curated_df, catalog_df, tolerance=1e-12).toArrow()
    monkeypatch.setattr(learning, "MAX_COLLECTED_TERMS", 3)
    monkeypatch.delattr(learning, "CountVectorizer")
    assert_frames_equal(
        learning.impute_yields(curated_df, catalog_df), expected, atol=1e-4
    )
