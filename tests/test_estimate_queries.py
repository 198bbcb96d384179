"""Test that approximate, ML and search-based queries meet their accuracy bounds on the full test tables."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_frames_equal, parametrize_queries


def assert_rank_error(
    values: np.ndarray, estimate: float, quantile: float, relative_error: float
) -> None:
    assert np.isclose(values, estimate, rtol=1e-12).any()
    assert (values < estimate - 1e-12).sum() <= (quantile + relative_error) * len(
        values
    ) + 1
    assert (values <= estimate + 1e-12).sum() >= (quantile - relative_error) * len(
        values
    ) - 1


@parametrize_queries("approx_summary_statistics")
def test_approximate_quartiles(result, sql):
    sample = sql["logit_sample"]
    exact_cols = ["panel", "variable", "n", "mean", "std_dev", "min_value", "max_value"]
    assert_frames_equal(
        result[exact_cols], sql["summary_statistics"].query("not is_dummy")[exact_cols]
    )
    for row in result.itertuples():
        for quantile, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert_rank_error(
                sample.loc[sample.panel == row.panel, row.variable].to_numpy(),
                value,
                quantile,
                0.001,
            )


@parametrize_queries("approx_weekly_price_spread")
def test_weekly_price_spread(result, sql):
    lines = sql["pooled_sales_lines"].query("prod_type == 'cigarette'")
    brand = lines.brand_clean.fillna("").replace("", "generic").rename("brand")
    prices = (lines.row_revenue / lines.pack_sales).groupby([brand, lines.week])
    assert_frames_equal(
        result.drop(columns=["p10", "p50", "p90"]),
        prices.agg(n="size", min_price="min", max_price="max").reset_index(),
    )
    for row in result.itertuples():
        values = prices.get_group((row.brand, row.week)).to_numpy()
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert_rank_error(values, value, quantile, 0.01)


@parametrize_queries("approx_brand_reach")
def test_brand_reach(result, sql):
    lines = (
        sql["measured_lines"]
        .query("brand_clean != ''")
        .assign(store_week=lambda df: list(zip(df.store, df.week)))
    )
    exact_counts = lines.groupby("brand_clean").agg(
        n_lines=("upc", "size"),
        n_stores=("store", "nunique"),
        n_store_weeks=("store_week", "nunique"),
        n_upcs=("upc", "nunique"),
    )
    result = result.set_index("brand_clean").sort_index()
    assert result.n_lines.equals(exact_counts.n_lines)
    np.testing.assert_allclose(result, exact_counts, rtol=0.03)


@parametrize_queries("impute_missing_yields")
def test_yield_imputation_outperforms_mean_baseline_on_holdout(result, sql):
    products = (
        sql["padded_curated"]
        .sort_values("line_no")
        .drop_duplicates("upc")
        .query("cigarettes > 0")
    )
    products = products.assign(held_out=products.line_no % 5 == 0)
    expected = products.melt(
        ["upc", "held_out"], ["tar_mean", "nic_mean", "co_mean"], "measure", "observed"
    )
    assert_frames_equal(result[expected.columns], expected)
    assert (result.predicted >= 0).all() and result.filled.equals(
        result.observed.fillna(result.predicted)
    )
    for _, group in result.dropna().groupby("measure"):
        holdout = group[group.held_out]
        train_mean = group.observed[~group.held_out].mean()
        if len(holdout) < 100:
            pytest.skip("too few held-out products at this scale")
        assert np.linalg.norm(
            holdout.observed - holdout.predicted
        ) < 0.7 * np.linalg.norm(holdout.observed - train_mean)


@parametrize_queries("classify_catalog_products")
def test_classifier_outperforms_majority_class_baseline_on_holdout(result, sql):
    curated = sql["padded_curated"].sort_values("line_no").drop_duplicates("upc")
    conditions = [
        curated[flag] > 0
        for flag in ("cigar", "snuff", "loose_tobacco", "generic_hardcoded")
    ]
    conditions.append(curated.brand.fillna("").str.strip() != "")
    curated["label"] = np.select(
        conditions, ["cigar", "snuff", "loose_tobacco", "generic", "branded"], "other"
    )
    assert_frames_equal(
        result[["upc", "label"]],
        sql["enriched_products"][["upc"]].merge(curated[["upc", "label"]], how="left"),
    )

    train, holdout = (
        result[result.label.notna() & (result.held_out == is_holdout)]
        for is_holdout in (False, True)
    )
    assert result.predicted.isin(train.label).all()
    if len(holdout) < 100:
        pytest.skip("too few held-out products at this scale")
    assert (holdout.predicted != holdout.label).sum() < 0.4 * (
        holdout.label != train.label.mode()[0]
    ).sum()
