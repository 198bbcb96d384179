"""Test instruments, estimators and counterfactual scoring on small markets with known results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfspark.models import elasticities, logit, logit_tables, pairs, policy, supply
from shelfspark.models.two_way import absorb_two_way
from shelfspark.operators import describe, instruments, lookup, shares
from shelfspark.sources.storage import create_small_dataframe, stage
from tests.helpers import assert_frames_equal, rows

SAMPLE_SCHEMA = "store bigint, month_idx bigint, prod_id string, brand_key string, share double, price double, flavored int"


def approx_rows(expected: list[tuple]) -> list:
    return [pytest.approx(row, abs=1e-6) for row in expected]


@pytest.fixture
def market(spark):
    """Return a market with three products, two brands and an outside share of 0.6."""
    products = [
        (1, 1, "1", "a", 0.2, 2.0, 0),
        (1, 1, "2", "a", 0.1, 3.0, 1),
        (1, 1, "3", "b", 0.1, 1.0, 0),
    ]
    return shares.invert_logit(create_small_dataframe(spark, products, SAMPLE_SCHEMA))


def test_policy_shares_in_single_market(market):
    predicted = policy.policy_shares(market, beta=0.5)
    assert rows(
        predicted, "prod_id", "share_renormalized", "share_a", "share_b"
    ) == approx_rows(
        [
            ("1", 0.2, 0.208192, 0.222222),
            ("2", 0.1, 0.063137, 0.0),
            ("3", 0.1, 0.104096, 0.111111),
        ]
    )
    assert rows(
        policy.compare_outside_share(predicted), "scenario", "outside_share"
    ) == approx_rows(
        [
            ("baseline", 0.6),
            ("policy_a", 0.624575),
            ("policy_b", 0.666667),
            ("renormalized", 0.6),
        ]
    )


def test_elasticities_exclude_single_product_markets(spark, market):
    singleton_market = create_small_dataframe(
        spark, [(2, 1, "1", "a", 0.5, 9.0, 0)], SAMPLE_SCHEMA
    )
    effects = elasticities.unit_effects(
        market.unionByName(singleton_market, allowMissingColumns=True)
    )
    scaled = elasticities.brand_elasticities(effects, alpha=-2.0, beta=0.5).drop(
        "price_elasticity_pct"
    )
    assert rows(scaled) == approx_rows(
        [
            ("a", "a", 1, -3.266667, -0.035),
            ("a", "b", 1, 0.2, 0),
            ("b", "a", 1, 1.4, 0.005),
            ("b", "b", 1, -1.8, 0),
        ]
    )


def test_brand_sales_shares_uses_first_spelling_as_label(market):
    sales = market.selectExpr(
        "*",
        "concat(upper(brand_key), prod_id) AS brand",
        "10D AS total_packs",
        "10 * price AS total_rev",
    )
    table = describe.brand_sales_shares(sales.replace("b", "generic", "brand_key"))
    assert rows(table, "sales_rank", "brand_label", "avg_price_per_pack") == [
        (1, "A1", 2.5),
        (2, "Generic", 1.0),
    ]


def test_price_instruments_fall_back_to_coarser_groups_and_exclude_own_store(spark):
    prices = [
        (1, 1, "p", "a", 2),
        (2, 1, "p", "a", 3),
        (3, 1, "p", "a", 7),
        (1, 2, "p", "a", 20),
        (1, 1, "q", "a", 50),
        (1, 1, "r", "b", 1),
    ]
    sample = create_small_dataframe(
        spark, [(*key, 0.1, float(price), 0) for *key, price in prices], SAMPLE_SCHEMA
    )
    instruments_df = instruments.with_price_instruments(sample)
    assert rows(
        instruments_df, "price", "z_product_month", "z_product", "z_haus"
    ) == approx_rows(
        [
            (1, None, None, None),
            (2, 5, 5, 5),
            (3, 4.5, 29 / 3, 4.5),
            (7, 2.5, 25 / 3, 2.5),
            (20, None, 5, 5),
            (50, None, None, 5),
        ]
    )


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Simulate a logit sample with a true price coefficient of -2 and prices that rise with unobserved quality."""
    rng = np.random.default_rng(3)
    data = pd.DataFrame(
        list(np.ndindex(30, 8, 12)), columns=["store", "month_idx", "code"]
    )
    data = data[rng.random(len(data)) < 0.7].reset_index(drop=True)
    quality = rng.normal(0, 0.3, len(data))
    data["price"] = rng.uniform(2, 3, (8, 12))[data.month_idx, data.code] + quality / 2
    data[["tar_mean", "nic_mean"]] = rng.uniform(1, 9, (12, 2))[data.code]
    return data.assign(
        prod_id=data.code.astype(str),
        brand_key=(data.code // 2).astype(str),
        nest="branded",
        share=rng.uniform(0.01, 0.05, len(data)),
        flavored=data.code % 2,
        premium=0.1,
        co_mean=data.tar_mean - 2 * data.nic_mean,
        log_s=-2 * data.price + 0.1 * data.tar_mean + data.store / 10 + quality,
    )


def test_instruments_remove_ols_bias(spark, planted):
    fit = logit.fit_model(stage(spark.createDataFrame(planted)), logit.LOGIT_POOLED)
    assert fit.estimates["price"] == pytest.approx(-2, abs=0.08)
    assert fit.ols.coefficient("price") > -1.7
    assert (fit.status["premium"], fit.status["co_mean"], "dlx" in fit.status) == (
        "constant",
        "redundant",
        False,
    )


def test_unidentified_model_is_logged_and_skips_2sls(spark, planted, caplog):
    sample = stage(spark.createDataFrame(planted))
    fit = logit.fit_model(
        sample, logit.DemandModel("weak", instruments=("market_others",))
    )
    assert set(rows(logit_tables.coefficients(fit), "estimator")) == {("ols",)}
    assert (
        logit_tables.first_stage_diagnostics([fit]).isEmpty()
        and logit_tables.comparison_table([fit]).isEmpty()
    )
    assert "weak is not identified by 2sls" in caplog.text
    assert (
        policy.attribute_utility(fit.model, fit.estimates) == 0
        and "no flavored coefficient" in caplog.text
    )
    assert logit_tables.coefficients(
        logit.fit_model(sample.where("store = 0"), logit.LOGIT_POOLED)
    ).isEmpty()


def test_pair_effects_are_independent_of_batch_and_block_size(
    spark, planted, settings, monkeypatch
):
    sample = spark.createDataFrame(planted).where("store < 6")
    expected = elasticities.unit_effects(sample).toArrow()
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    assert_frames_equal(elasticities.unit_effects(sample), expected)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(pairs, "_OWNERS_PER_BLOCK", 4)
    assert_frames_equal(elasticities.unit_effects(sample), expected)


def test_wide_matrix_is_split_into_sheets(spark, market):
    matrix = elasticities.build_square_matrix(elasticities.unit_effects(market), market)
    sheets = list(
        elasticities.pivot_to_sheets(stage(matrix), "n_markets", columns_per_sheet=1)
    )
    assert [sheet.columns for sheet in sheets] == [
        ["affected_brand", "1 a"],
        ["affected_brand", "2 b"],
    ]


def test_matrix_with_over_1000_brands_pivots_to_single_sheet(spark):
    matrix = spark.range(1001**2).selectExpr(
        "int(id div 1001 + 1) AS row_no",
        "int(id % 1001 + 1) AS column_no",
        "string(row_no) AS affected_brand",
        "string(column_no) AS shocked_brand",
        "if(row_no = column_no, NULL, id) AS value",
    )
    (sheet,) = elasticities.pivot_to_sheets(matrix, "value")
    assert sheet.count() == 1001 and sheet.columns[-1] == "1001 1001"
    assert sheet.where("affected_brand = '2'").first() == (
        "2",
        1001,
        None,
        *range(1003, 2002),
    )


@pytest.mark.parametrize("threshold", ["10m", "100b"])
def test_two_way_residuals_match_dummy_variable_regression(
    spark, settings, monkeypatch, threshold
):
    def fake_hot_key_salts(df, key_hashes):
        sampled_key_hashes.extend(key_hashes)
        return [
            {df.where("prod_id = '0'").selectExpr(key_hash).first()[0]: 3}
            for key_hash in key_hashes
        ]

    sampled_key_hashes = []
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr(lookup, "hot_key_salts", fake_hot_key_salts)
    # Three connected components: a chain of markets linked by shared products, a pair of markets and a singleton.
    market_products = [
        (m, p) for m in range(5) for p in (m, m + 1, 0 if m % 2 else 50)
    ] + [(8, 20), (8, 21), (9, 20), (9, 21), (12, 30)]
    data = pd.DataFrame(
        {
            "store": [m for m, _ in market_products],
            "month_idx": 1,
            "prod_id": [str(p) for _, p in market_products],
        }
    )
    data["y"], data["flat"] = np.random.default_rng(4).normal(size=len(data)), 3.0
    indicators = pd.get_dummies(data[["store", "prod_id"]].astype(str)).to_numpy(float)
    expected = data.assign(
        y=data.y - indicators @ np.linalg.lstsq(indicators, data.y)[0], flat=0.0
    )
    assert_frames_equal(
        absorb_two_way(stage(spark.createDataFrame(data)), ["y", "flat"]),
        expected,
        atol=1e-8,
    )
    assert len(sampled_key_hashes) == (threshold == "100b")


def test_marginal_costs_require_negative_price_coefficient(market, caplog):
    costs = supply.with_marginal_costs(market, alpha=-2.0)
    assert rows(costs, "prod_id", "markup") == approx_rows(
        [("1", 1 / 1.4), ("2", 1 / 1.4), ("3", 1 / 1.8)]
    )
    undefined_costs = supply.with_marginal_costs(market, alpha=0.5)
    assert (
        "is 0.5 and not negative" in caplog.text
        and supply.policy_equilibria(undefined_costs, 0.5, 1.0).isEmpty()
    )


def test_no_owner_profits_by_deviating_from_equilibrium_markup():
    base_exp_utility = np.exp(np.random.default_rng(8).uniform(-30, 30, (200, 5)))
    markups = 1 + supply.solve_equilibrium_odds(base_exp_utility, base_exp_utility)

    def compute_profits(markups: np.ndarray) -> np.ndarray:
        exp_utility = base_exp_utility * np.exp(-markups)
        return markups * exp_utility / (1 + exp_utility.sum(axis=1, keepdims=True))

    for owner, delta in enumerate(0.01 * np.eye(5)):
        max_profit = compute_profits(markups)[:, owner]
        assert (compute_profits(markups + delta)[:, owner] < max_profit).all() and (
            compute_profits(markups - delta)[:, owner] < max_profit
        ).all()


def test_unconverged_markets_are_logged_and_have_null_welfare(market, caplog):
    costs = supply.with_marginal_costs(
        market.withColumn("market_size_month", F.lit(10.0)), alpha=-2.0
    )
    welfare = supply.welfare_changes_by_store(
        supply.policy_equilibria(costs, -2.0, 0.5, max_steps=1), -2.0
    )
    assert "could not be found in 2 cases" in caplog.text
    assert set(rows(welfare.selectExpr("pricing", "packs_change IS NULL"))) == {
        ("equilibrium", True),
        ("fixed", False),
    }
