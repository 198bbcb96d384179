"""Test descriptive tables and key checks on small synthetic datasets against hand-computed values."""

import math

import pytest

from shelfspark.operators import describe, quality
from shelfspark.operators.panel import market_totals
from shelfspark.operators.sales import STORE_WEEK, Sales
from shelfspark.sources.schemas import (
    STORE_DEMOGRAPHICS,
    STORE_TRAFFIC,
    UPC_CATALOG,
    UPC_CURATED,
)
from shelfspark.sources.storage import create_small_dataframe
from tests.helpers import make_input_df, movement, rows


@pytest.fixture(scope="module")
def sales(spark) -> Sales:
    """Return twelve sales lines with known UPCs: 4 Acme, 2 Doral, 2 Zed cigars, 1 generic and 3 unlabeled."""
    labels = [
        {"brand": " Acme"},
        {"brand": "Doral"},
        {"brand": "Zed", "cigar": 1},
        {"generic_hardcoded": 1},
        {},
    ]
    catalog = make_input_df(
        spark,
        UPC_CURATED,
        [{"upc": str(i), **label} for i, label in enumerate(labels, 1)],
    )
    return Sales.from_raw(
        movement(spark, [*({"upc": upc} for upc in "1111223345559"), {"ok": 0}]),
        catalog,
    )


@pytest.fixture(scope="module")
def traffic(spark):
    records = [
        (1, 1, 10.0),
        (1, 1, 20.0),
        (1, 1, 10.0),
        (1, 2, math.nan),
        (1, 2, None),
        (2, 1, 5.0),
        (None, 1, 7.0),
    ]
    return make_input_df(
        spark,
        STORE_TRAFFIC,
        [dict(zip((*STORE_WEEK, "custcount"), record)) for record in records],
    )


@pytest.fixture(scope="module")
def panel(spark):
    """Return a panel with markets of 3, 1 and 2 products: one mixed, one all flavored and one unflavored."""
    records = [
        (1, 1, "a", 1, 10.0, 0.1),
        (1, 1, "a", 0, 20.0, 0.2),
        (1, 1, "b", 0, 30.0, 0.3),
        (2, 1, "a", 1, 9.0, 0.3),
        (1, 2, "b", 0, 1.0, 0.1),
        (1, 2, "c", 0, 1.0, 0.5),
    ]
    schema = "store long, month_idx long, brand_key string, flavored int, total_packs double, share double"
    return create_small_dataframe(spark, records, schema).selectExpr(
        "*", "share AS prod_mkt_share"
    )


def test_category_coverage(sales):
    assert rows(describe.category_coverage(sales)) == [(12, 9, 9 / 12, 7, 2, 2 / 7)]


def test_brand_frequency_breaks_ties_by_name(sales):
    assert rows(describe.brand_frequency(sales)) == [
        ("Acme", 4, 50.0, 1),
        ("Doral", 2, 25.0, 2),
        ("Zed", 2, 25.0, 3),
    ]


def test_top_brand_share(sales):
    assert rows(describe.top_brand_share(sales, k=2)) == [
        (1, "Acme", 50.0, 50.0, 3, 9),
        (2, "Doral", 25.0, 75.0, 3, 9),
    ]


def test_profile_keys_treats_nan_and_null_as_equal(traffic):
    assert rows(quality.profile_keys(traffic, STORE_WEEK, "traffic")) == [
        ("traffic", 7, 1, 3, 2, 1, 3, False)
    ]


def test_store_week_context_keeps_first_row_per_key(spark, traffic):
    stores = make_input_df(
        spark, STORE_DEMOGRAPHICS, [{"income": 9.0}, {"income": 8.0}], store=1
    )
    context = quality.store_week_context(traffic, stores)
    assert rows(
        context, *STORE_WEEK, "custcount", "n_discarded", "has_demographics", "income"
    ) == [
        (1, 1, 10.0, 2, True, 9.0),
        (1, 2, None, 1, True, 9.0),
        (2, 1, 5.0, 0, False, None),
    ]


def test_unknown_code_sales(spark):
    upc_9_rows = [
        {"upc": "9", "week": 5, "move": 2.0},
        {"upc": "09", "store": None},
        {"upc": "9", "ok": 0},
    ]
    curated = make_input_df(spark, UPC_CURATED, [{"upc": "1"}])
    raw = make_input_df(spark, UPC_CATALOG, [{"upc": "9", "descrip": "new"}])
    unmatched = quality.unknown_code_sales(
        movement(spark, [{}, *upc_9_rows, {"upc": "8"}]), curated, raw
    )
    assert rows(
        unmatched, "n_rows", "n_stores", "units", "first_week", "last_week", "descrip"
    ) == [
        (1, 1, 1.0, 1, 1, None),
        (2, 1, 3.0, 1, 5, "new"),
    ]


def test_market_totals(panel):
    expected = [
        (1, 1, 3, 60, 90, 2 / 3, 1 / 3, 1),
        (1, 2, 2, 2, 3, 2 / 3, 1 / 3, 1),
        (2, 1, 1, 9, 90, 0.1, 0.9, 0),
    ]
    assert [tuple(map(float, row)) for row in rows(market_totals(panel))] == [
        pytest.approx(row) for row in expected
    ]


def test_panel_diagnostics(panel):
    assert rows(describe.panel_diagnostics(panel)) == [
        pytest.approx((6, 3, 2, 2, 1, 1, 1.5, 2, 2.5, 3, 0.5, 0.6))
    ]


def test_flavor_coverage(panel):
    expected = [
        ("a", 3, 2, 2 / 3, 0.2, 1),
        ("b", 2, 2, 0, 0.2, 3),
        ("c", 1, 1, 0, 0.5, 2),
    ]
    assert rows(describe.attribute_coverage(panel)) == [
        pytest.approx(row) for row in expected
    ]


def test_flavor_variation(panel):
    assert rows(describe.attribute_variation(panel)) == [(3, 1, 1, 1, 1 / 3)]


def test_curation_conflicts_ignore_case_and_whitespace_and_include_unsold_upcs(
    spark, sales
):
    inferred = [
        {"upc": "01", "brand": "ACME ", "slim": 1},
        {"upc": "2"},
        {"upc": "5", "brand": " ", "dlx": -1},
    ]
    conflicts = quality.find_curation_conflicts(
        make_input_df(spark, UPC_CURATED, [*inferred, {"upc": "7", "dlx": 1}]), sales
    )
    assert rows(conflicts.drop("upc")) == [
        ("brand", None, "doral", 2, 4.0),
        ("slim", "1", "0", 4, 8.0),
    ]
    empty_sales = Sales(sales.lines.limit(0), sales.products)
    assert (
        rows(
            quality.find_curation_conflicts(
                make_input_df(spark, UPC_CURATED, inferred), empty_sales
            ),
            "revenue",
        )
        == [(0.0,)] * 2
    )
