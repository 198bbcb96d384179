"""Test the linear demand queries against a dense NumPy reference on the full test dataset."""

import csv
import itertools
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from shelfspark.jobs.matrices import write_effect_matrices
from shelfspark.jobs.study import CONTROL_COLUMNS
from shelfspark.models.elasticities import PAIR_COLUMNS
from shelfspark.models.logit import LOGIT_POOLED
from shelfspark.sources.storage import stage
from tests.dense_logit import MARKET, MODELS, DenseFit, policy_shares
from tests.helpers import assert_frames_equal, parametrize_queries

FOUR_MODELS = [name for name in MODELS if name != "logit_pooled_hausman"]
SCENARIOS = {
    "share": "baseline",
    "share_renormalized": "renormalized",
    "share_a": "policy_a",
    "share_b": "policy_b",
}


@pytest.fixture(scope="module")
def fits(sql) -> dict[str, DenseFit]:
    return {name: DenseFit(sql["logit_sample"], name) for name in MODELS}


@pytest.fixture(scope="module")
def product_shares(sql, fits) -> pd.DataFrame:
    return policy_shares(
        sql["logit_sample"], fits["logit_pooled"].estimates["flavored"]
    )


@pytest.fixture(scope="module")
def brand_shares(product_shares) -> pd.DataFrame:
    market_shares = (
        product_shares.groupby(["panel", "brand_key", *MARKET])[list(SCENARIOS)]
        .sum()
        .rename(columns=SCENARIOS)
    )
    by_brand = market_shares.groupby(["panel", "brand_key"])
    summary = pd.concat(
        [by_brand.size().rename("n_markets"), by_brand.mean()], axis=1
    ).reset_index()
    rank = (
        summary.baseline.round(12)
        .groupby(summary.panel)
        .rank(method="first", ascending=False)
        .astype(int)
    )
    return summary.assign(
        change_a=summary.policy_a - summary.baseline,
        change_b=summary.policy_b - summary.baseline,
        share_rank=rank,
    )


def make_expected_frame(result, records) -> pd.DataFrame:
    return pd.DataFrame(records, columns=result.columns)


@parametrize_queries(*(f"fit_{model}" for model in FOUR_MODELS))
def test_coefficients(query, result, fits):
    assert_frames_equal(
        result, fits[query.removeprefix("fit_")].coefficients(), rtol=1e-7
    )


@parametrize_queries("screen_design_columns")
def test_design_column_screening(result, fits):
    fit, result = fits["logit_pooled"], result
    roles = ["endogenous"] + ["exogenous"] * 10 + ["instrument"] * 8
    expected = [
        (
            term,
            position,
            role,
            status,
            fit.data[term].std() if status == "kept" else None,
        )
        for position, (role, (term, status)) in enumerate(
            zip(roles, fit.status.items()), 1
        )
    ]
    assert_frames_equal(result, make_expected_frame(result, expected))
    assert [term for term, status in fit.status.items() if status == "redundant"] == [
        "own_tar",
        "own_nic",
        "own_co",
    ]


@parametrize_queries("logit_estimation_matrix")
def test_estimation_matrix(result, fits):
    fit = fits["logit_pooled"]
    instruments = fit.data[fit.instruments] / fit.data[fit.instruments].std()
    expected = pd.concat(
        [fit.raw[[*MARKET, "prod_id"]], fit.data[["log_s", *fit.x_names]], instruments],
        axis=1,
    )
    assert_frames_equal(result, expected)


@parametrize_queries("first_stage_coefficients")
def test_first_stage_coefficients(result, fits):
    expected = [
        row for model in FOUR_MODELS for row in fits[model].first_stage_coefficients()
    ]
    assert_frames_equal(result, make_expected_frame(result, expected), rtol=1e-7)


@parametrize_queries("first_stage_diagnostics")
def test_first_stage_diagnostics(result, fits):
    expected = [
        row for model in FOUR_MODELS for row in fits[model].first_stage_diagnostics()
    ]
    assert_frames_equal(result, make_expected_frame(result, expected), rtol=1e-7)


@parametrize_queries("compare_demand_models")
def test_model_comparison(result, fits):
    expected = [
        (
            *(
                fit.name,
                len(fit.y),
                fit.raw.groupby(MARKET).ngroups,
                fit.n_stores,
                len(fit.b),
                len(fit.instruments),
            ),
            *(
                fit.b[0],
                np.sqrt(fit.covariance[0, 0]),
                fit.estimates.get("ln_s_within"),
            ),
            *(1 - fit.u @ fit.u / (fit.y @ fit.y), fit.wald(fit.b, fit.covariance)),
        )
        for fit in fits.values()
    ]
    assert_frames_equal(result, make_expected_frame(result, expected), rtol=1e-7)


@parametrize_queries("nested_own_elasticity")
def test_nested_own_elasticity(result, fits):
    expected = []
    for fit in (fits["nested_logit_pooled"], fits["nested_logit_upc"]):
        alpha = fit.estimates["price"]
        sigma = fit.estimates["ln_s_within"]
        p = fit.raw.price.mean()
        s = fit.raw.share.mean()
        w = (
            fit.raw.share / fit.raw.groupby([*MARKET, "nest"]).share.transform("sum")
        ).mean()
        simplified_elasticity = -alpha * p * (1 - sigma * (1 - w) - s)
        standard_elasticity = (
            alpha * p * (1 - sigma * w - (1 - sigma) * s) / (1 - sigma)
        )
        expected.append(
            (
                fit.panel,
                alpha,
                sigma,
                p,
                s,
                w,
                simplified_elasticity,
                standard_elasticity,
            )
        )
    assert_frames_equal(result, make_expected_frame(result, expected), rtol=1e-7)


@parametrize_queries("fit_logit_two_way_effects")
def test_two_way_fixed_effects_match_alternating_demeaning(result, fits):
    raw = fits["logit_pooled"].raw
    groups = (
        raw.groupby(MARKET).ngroup().to_numpy(),
        raw.groupby("prod_id").ngroup().to_numpy(),
    )
    y, x, z = columns = [
        raw[name].to_numpy(copy=True) for name in ("log_s", "price", "z_haus")
    ]
    for values in columns:
        for group in groups * 1500:
            values -= (np.bincount(group, values) / np.bincount(group))[group]
    expected = []
    for estimator, h in (("ols", x), ("2sls", z)):
        beta = h @ y / (h @ x)
        std_error = np.linalg.norm(
            pd.Series(h * (y - beta * x)).groupby(raw.store.to_numpy()).sum()
        ) / abs(h @ x)
        expected.append(
            (
                estimator,
                beta,
                std_error,
                len(raw),
                *(group.max() + 1 for group in groups),
            )
        )
    assert_frames_equal(result, make_expected_frame(result, expected), rtol=1e-8)


@parametrize_queries("brand_elasticities")
def test_brand_elasticities(result, fits):
    assert_frames_equal(result, fits["logit_pooled"].brand_effects(), rtol=1e-8)


@parametrize_queries("nested_brand_elasticities")
def test_nested_elasticities_match_finite_differences(result, fits):
    fit = fits["nested_logit_pooled"]
    step = 1e-5
    effects = []
    alpha = fit.estimates["price"]
    sigma = fit.estimates["ln_s_within"]
    for _, market in fit.sample.groupby(MARKET):
        brands, nests = pd.get_dummies(market.brand_key), pd.get_dummies(
            market.nest
        ).to_numpy(float)
        ownership = brands.to_numpy(float)
        delta = (market.log_s - sigma * market.ln_s_within).to_numpy()[:, None]
        # Products dropped from the sample for missing data remain in the choice set, in these nests or in another.
        nest_odds = (
            (market.share / np.exp(market.ln_s_within) / market.s0)
            .groupby(market.nest)
            .first()
            .to_numpy()
        )
        dropped_exp_utility = nest_odds[:, None] ** (
            1 / (1 - sigma)
        ) - nests.T @ np.exp(delta / (1 - sigma))
        remaining_odds = 1 / market.s0.iloc[0] - nest_odds.sum()
        log_shares = []
        for change in (step, -step):
            exp_utility = np.exp(
                (delta + alpha * change * market[["price"]].to_numpy() * ownership)
                / (1 - sigma)
            )
            nest_sums = nests.T @ exp_utility + dropped_exp_utility
            predicted = (
                exp_utility
                / (nests @ nest_sums**sigma)
                / (remaining_odds + (nest_sums ** (1 - sigma)).sum(axis=0))
            )
            log_shares.append(np.log(ownership.T @ predicted))
        slopes = (log_shares[0] - log_shares[1]).ravel() / (2 * step)
        effects += [
            (*pair, slope)
            for pair, slope in zip(itertools.product(brands, brands), slopes)
        ]
    pairs = pd.DataFrame(effects, columns=[*PAIR_COLUMNS, "effect"]).groupby(
        list(PAIR_COLUMNS)
    )
    expected = pairs.effect.agg(n_markets="size", price_elasticity="mean").reset_index()
    assert_frames_equal(result, expected, rtol=1e-6, atol=1e-9)


@parametrize_queries("brand_elasticity_matrix")
def test_elasticity_matrices_include_all_brand_pairs(result, fits):
    matrices = []
    for fit in map(fits.get, FOUR_MODELS):
        axis = list(enumerate(sorted(set(fit.sample.brand_key)), 1))
        cells = [
            (fit.name, affected, shocked, row, column)
            for row, affected in axis
            for column, shocked in axis
        ]
        cells = pd.DataFrame(
            cells,
            columns=["model", "affected_brand", "shocked_brand", "row_no", "column_no"],
        )
        matrices.append(
            cells.merge(
                fit.brand_effects().drop(columns=["n_markets", "price_elasticity"]),
                how="left",
            )
        )
    assert_frames_equal(result, pd.concat(matrices), rtol=1e-7)


def test_matrices_are_written_in_wide_format(spark, fits, tmp_path):
    fit = fits["logit_pooled"]
    write_effect_matrices(
        stage(spark.createDataFrame(fit.sample)), [LOGIT_POOLED], str(tmp_path)
    )
    files = Path(
        tmp_path,
        "effect_matrices",
        "sheet_1",
        "model=logit_pooled",
        "effect=price_elasticity_pct",
    ).glob("*.csv")
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    ]
    by_brand = {row["affected_brand"]: row for row in rows}
    headers = {
        brand: f"{position} {brand}"
        for position, brand in enumerate(sorted(set(fit.sample.brand_key)), 1)
    }
    assert (
        list(rows[0]) == ["affected_brand", *headers.values()]
        and by_brand.keys() == headers.keys()
    )
    for pair in fit.brand_effects().itertuples():
        assert float(
            by_brand[pair.affected_brand][headers[pair.shocked_brand]]
        ) == pytest.approx(pair.price_elasticity_pct)


@parametrize_queries("flavor_policy_product_shares")
def test_policy_product_shares(result, product_shares):
    assert_frames_equal(result, product_shares, atol=1e-13)


@parametrize_queries("flavor_policy_brand_shares")
def test_policy_brand_shares(result, brand_shares):
    assert_frames_equal(result, brand_shares, atol=1e-13)


@parametrize_queries("flavor_policy_outside_share")
def test_policy_outside_share(result, product_shares):
    outside_shares = (
        1 - product_shares.groupby(["panel", *MARKET])[list(SCENARIOS)].sum()
    ).rename(columns=SCENARIOS)
    expected = [
        (panel, scenario, len(rows), mean_share, mean_share - rows.baseline.mean())
        for panel, rows in outside_shares.groupby("panel")
        for scenario, mean_share in rows.mean().items()
    ]
    assert_frames_equal(result, make_expected_frame(result, expected), atol=1e-12)


@parametrize_queries("run_demand_study")
def test_study_control_totals(result, sql, fits, brand_shares):
    estimated = {
        "fit_logit_pooled": fits["logit_pooled"].coefficients(),
        "fit_nested_logit_pooled": fits["nested_logit_pooled"].coefficients(),
        "brand_elasticities": fits["logit_pooled"].brand_effects(),
        "flavor_policy_brand_shares": brand_shares,
    }
    tables = {
        name: estimated[name] if name in estimated else sql[name]
        for name in CONTROL_COLUMNS
    }
    expected = [
        (name, len(table), table[CONTROL_COLUMNS[name]].sum())
        for name, table in tables.items()
    ]
    assert_frames_equal(result, make_expected_frame(result, expected), rtol=1e-8)
