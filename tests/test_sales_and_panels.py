"""Tests for the sales fact table and panels, using small synthetic inputs."""

import math

import pytest
from pyspark.sql import functions as F
from shelfspark.jobs import sales as sales_jobs
from shelfspark.operators import describe, panel, products, quality
from shelfspark.operators.columns import MissingColumnError
from shelfspark.operators.sales import Sales, with_unit_price
from shelfspark.sources.schemas import STORE_DEMOGRAPHICS, STORE_TRAFFIC, UPC_CURATED
from shelfspark.sources.storage import create_small_dataframe
from tests.helpers import make_input_df, movement, rows

ONE, TWO = "00000000001", "00000000002"


def make_curated_catalog(spark, *records: dict):
    """Build a curated catalog with UPCs 1, 2, ..., defaulting to a single branded product."""
    return make_input_df(
        spark,
        UPC_CURATED,
        [
            {"upc": str(upc), **record}
            for upc, record in enumerate(records or [{"brand": "Acme"}], 1)
        ],
    )


def test_sales_fact_uses_first_lookup_row_and_keeps_null_join_keys(spark):
    fact_df = sales_jobs.sales_fact(
        movement(
            spark,
            [
                {"upc": "UPC 01", "qty": 0.0, "profit": math.nan},
                {"store": None},
                {"upc": "9"},
                {"move": math.nan},
            ],
        ),
        make_curated_catalog(
            spark, {"brand": "First"}, {"upc": "1.0", "brand": "Second"}
        ),
        make_input_df(
            spark,
            STORE_TRAFFIC,
            [
                {"custcount": math.inf},
                {"custcount": 5.0},
                {"store": None, "custcount": 6.0},
            ],
            store=1,
            week=1,
        ),
        make_input_df(
            spark,
            STORE_DEMOGRAPHICS,
            [{"store": 1, "income": 10.0}, {"store": None, "income": 11.0}],
        ),
    )
    assert rows(
        fact_df, "line_no", "upc", "qty", "profit", "brand", "custcount", "income"
    ) == [
        (1, ONE, 1.0, None, "First", None, 10.0),
        (2, ONE, 1.0, None, "First", None, None),
    ]


def test_sales_fact_tolerates_column_name_drift_and_missing_optional_columns(spark):
    movement_df = create_small_dataframe(
        spark,
        [(1, 1, "3.0", 1, "2", 5.0, "x")],
        "a int, b int, c string, d int, e string, f double, g string",
    )
    movement_df = movement_df.toDF(
        "line_no", " UPC", "Store ", "WEEK", "Move", "PRICE", "note"
    )
    traffic_df = create_small_dataframe(
        spark, [(1, 3, 1, 70)], "line_no int, store int, week int, CUSTCOUN int"
    )
    lookups = (
        make_curated_catalog(spark).select("line_no", "upc"),
        traffic_df,
        make_input_df(spark, STORE_DEMOGRAPHICS, []).select("line_no", "store"),
    )
    (row,) = sales_jobs.sales_fact(movement_df, *lookups).collect()
    assert row.asDict() == dict(
        line_no=1,
        upc=ONE,
        store=3,
        week=1,
        move=2,
        price=5,
        qty=1,
        quantity=2,
        custcount=70,
    )
    with pytest.raises(MissingColumnError, match="price"):
        sales_jobs.sales_fact(movement_df.drop("PRICE"), *lookups)


def test_sales_fact_fails_on_duplicate_lookup_keys(spark):
    with pytest.raises(Exception, match="catalog repeats the key"):
        Sales(
            movement(spark, [{}]),
            make_curated_catalog(spark, {}, {"upc": "1"}).drop("line_no"),
        ).fact().collect()


def test_sales_measures_account_for_cartons_and_bundles(spark):
    sizes = [
        {"carton": 1},
        {"size_carton_pack": "10  ct"},
        {"size_carton_pack": "110CT", "carton": 2},
        {},
    ]
    records = [
        {"upc": str(upc), "price": 30.0, "move": 4.0, "qty": 2.0} for upc in range(1, 5)
    ] + [{"qty": -1.0}, {"qty": None}]
    sales = Sales.from_raw(
        movement(spark, records), make_curated_catalog(spark, *sizes)
    )
    expected = [(1, 40, 60), (2, 40, 60), (3, 4, 60), (4, 4, 60)]
    assert rows(sales.measured(), "line_no", "pack_sales", "row_revenue") == expected
    assert (
        rows(with_unit_price(sales.lines), "unit_price") == [(2.0,)] * 2 + [(15.0,)] * 4
    )


def test_rejected_rows_are_quarantined_with_first_failure_reason(spark, tmp_path):
    records = [
        {"ok": None, "move": 0.0},
        {"move": math.inf},
        {"price": 0.0},
        {"upc": None},
        {"week": None},
        {"qty": -1.0},
        {"qty": 0.0},
    ]
    counts_df = sales_jobs.quarantine_lines(
        movement(spark, records), make_curated_catalog(spark), str(tmp_path)
    )
    assert rows(counts_df) == [
        (outcome, 1, 1 / 7) for outcome in sorted(quality.OUTCOMES)
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/movement_quarantine")
    assert rows(quarantined_df, "line_no", "reason") == list(
        enumerate(quality.OUTCOMES[:-1], 1)
    )


def test_per_code_and_pooled_schemes_label_products_differently(spark):
    catalog_df = make_curated_catalog(
        spark,
        {"brand": " Acme ", "generic_hardcoded": 1},
        {"brand": " ", "generic_hardcoded": 2},
        {"brand": "Acme", "snuff": 1, "cigar": 1},
        {"brand": "doral "},
        {"cigarettes": 1, "generic_hardcoded": -1},
    )
    expected_per_code = [
        ("1", "Generic"),
        ("2", "Generic"),
        ("3", "Acme"),
        ("4", "doral"),
        ("5", None),
    ]
    assert (
        rows(products.per_code_products(catalog_df), "prod_id", "brand")
        == expected_per_code
    )
    expected_pooled = [
        ("cigarette|1", "Acme"),
        ("cigarette|generic", ""),
        ("cigar|cigar", "Acme"),
    ]
    assert (
        rows(products.pooled_products(catalog_df), "prod_key", "brand")
        == expected_pooled
    )
    assert products.pooled_products(catalog_df, excluded_brands=["acme"]).count() == 2


def test_pooled_product_uses_first_non_null_value_of_each_attribute(spark):
    catalog_df = make_curated_catalog(
        spark,
        {"cigar": 1, "nic_mean": 1.0},
        {"cigar": 1, "carton": 1, "flavored": 2, "tar_mean": 7.0, "nic_mean": 2.0},
    )
    records = [
        {"move": 4.0},
        {"upc": "2", "move": 4.0, "week": 2},
        {"move": 6.0, "week": 3},
    ]
    traffic_df = make_input_df(
        spark,
        STORE_TRAFFIC,
        [{"week": 3, "custcount": 30.0}, {"week": 2, "custcount": 20.0}],
        store=1,
    )
    panel_df = panel.build_panel(
        Sales.from_raw(movement(spark, records), catalog_df, traffic_df),
        products.pooled(),
    )
    columns = (
        "total_packs",
        "packs_per_item_wavg",
        "flavored",
        "tar_mean",
        "nic_mean",
        "custcount",
    )
    assert rows(panel_df, *columns) == [(50.0, 8.2, 1, 7.0, 1.0, 20.0)]
    assert panel.drop_thin_markets(panel_df).isEmpty()


def test_month_index_starts_at_first_included_sale_with_one_market_size_per_month(
    spark,
):
    records = [
        {"upc": "2", "week": 1},
        {"week": 3, "move": 100.0},
        {"week": 6, "store": 2, "move": 40.0},
        {"week": 7},
    ]
    sales = Sales.from_raw(
        movement(spark, records),
        make_curated_catalog(spark, {"brand": "Acme"}, {"cigar": 1}),
    )
    per_code_df, pooled_df = panel.build_panels(
        sales, [products.PER_CODE, products.pooled()]
    )
    columns = ("store", "month_idx", "market_size_month", "prod_mkt_share")
    assert rows(per_code_df, *columns) == [
        (1, 1, 150.0, 2 / 3),
        (1, 2, 1.5, 2 / 3),
        (2, 1, 150.0, 4 / 15),
    ]
    assert rows(pooled_df, *panel.PANEL_KEY) == [
        (1, 1, ONE),
        (1, 1, "cigar"),
        (1, 2, ONE),
        (2, 2, ONE),
    ]


def make_minimal_fact_table(spark, dates: list, dtype: str = "string"):
    records = [
        (line_no, ONE, 1, 1, 1.0, 2.0, 1.0, "Acme", sale_date)
        for line_no, sale_date in enumerate(dates)
    ]
    schema = "line_no int, upc string, store int, week int, move double, price double, qty double, brand string"
    return create_small_dataframe(spark, records, f"{schema}, sold {dtype}")


def test_reconciliation_fails_on_pack_total_mismatch(spark):
    sales = Sales.from_raw(movement(spark, [{}]), make_curated_catalog(spark))
    corrupted_df = panel.build_panel(sales, products.pooled()).withColumn(
        "total_packs", F.col("total_packs") / 2
    )
    with pytest.raises(quality.ReconciliationError):
        quality.reconcile_pooled_panel(sales, corrupted_df)


def test_approximate_brand_reach_is_within_tolerance_and_ignores_duplicates(spark):
    movement_df = spark.range(50_000).selectExpr(
        "id AS line_no",
        "'1' AS upc",
        "id AS store",
        "1L AS week",
        "1D AS move",
        "2D AS price",
    )
    baseline, with_duplicates = (
        describe.brand_reach(Sales.from_raw(df, make_curated_catalog(spark))).first()
        for df in (
            movement_df.coalesce(1),
            movement_df.union(movement_df.filter("store < 20000")),
        )
    )
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((50_000, 50_000, 1), rel=0.02)
    )


def test_price_spread_counts_duplicate_prices_and_labels_blank_brands_generic(spark):
    catalog_df = make_curated_catalog(
        spark,
        {"brand": " ", "generic_hardcoded": 1, "carton": 1},
        {"brand": "Acme", "cigar": 1},
    )
    movement_df = movement(
        spark,
        [
            {"price": 10.0},
            {"price": 10.0},
            {"price": 40.0},
            {"price": math.nan},
            {"upc": "2"},
        ],
    )
    assert rows(
        describe.weekly_price_spread(Sales.from_raw(movement_df, catalog_df))
    ) == [("generic", 1, 3, 1, 1, 1, 4, 4)]
