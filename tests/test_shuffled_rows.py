"""Tests for how often jobs shuffle their largest tables, using synthetic sales with broadcast joins disabled."""

import re
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shelfspark.cli import discover_queries
from shelfspark.jobs.sales import write_sales_fact
from shelfspark.models import logit, logit_tables, regression, supply
from shelfspark.models.moments import Moments, condense
from shelfspark.operators import sizing
from shelfspark.operators.sales import Sales
from shelfspark.plans.inputs import build_named_sample
from shelfspark.sources import schemas
from shelfspark.sources.tables import Tables
from shelfspark.streaming.feeds import live_sales_fact
from tests.helpers import (
    assert_frames_equal,
    make_input_df,
    movement,
    physical_plan,
    rows,
)
from tests.test_large_lookups import get_executed_plans


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write input tables for 40 stores, each selling most of 9 UPCs over 8 weeks. The last UPC is not curated."""
    store_weeks = [
        {"store": store, "week": week} for store in range(40) for week in range(8)
    ]
    movement_records = [
        {
            **store_week,
            "upc": str(upc),
            "move": 1.0 + i * upc % 11,
            "price": 2 + upc / 4 + (i + upc) % 13 / 10,
        }
        for i, store_week in enumerate(store_weeks)
        for upc in range(1, 10)
        if (store_week["store"] + upc) % 7
    ]
    products = [
        {
            "upc": str(i),
            "brand": f"b{i % 3}" if i > 2 else "",
            "generic_hardcoded": int(i < 3),
            "flavored": i % 2,
        }
        | {"tar_mean": i * i % 11 + 1.0, "nic_mean": i % 5 / 4, "co_mean": i % 4 + 2.0}
        for i in range(1, 9)
    ]
    tables = [
        (schemas.UPC_CURATED, products),
        (
            schemas.UPC_CATALOG,
            [{"upc": str(upc), "descrip": "ACME KING"} for upc in range(1, 10)],
        ),
        (
            schemas.STORE_TRAFFIC,
            [
                {**store_week, "custcount": 100.0 + i}
                for i, store_week in enumerate(store_weeks)
            ],
        ),
        (
            schemas.STORE_DEMOGRAPHICS,
            [{"store": store, "income": 10.0} for store in range(40)],
        ),
        (schemas.LAB_REPORT, [{"brand_name": "Acme"}]),
        (schemas.WORD_BOXES, []),
    ]
    path = tmp_path_factory.mktemp("sales")
    movement(spark, movement_records).write.parquet(f"{path}/movement.parquet")
    for table, records in tables:
        make_input_df(spark, table, records).write.parquet(
            f"{path}/{table.name}.parquet"
        )
    return str(path)


@pytest.fixture
def shuffles(spark, settings, folder):
    """Return a function that runs a query and lists the input columns of each shuffle."""

    def run_query(query_name: str) -> list[set[str]]:
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.enabled": "false",
            }
        )
        settings({"spark.sql.shuffle.partitions": "2"})
        spark.range(1).count()
        last_execution_id = max(get_executed_plans(spark))
        assert discover_queries()[query_name](spark, folder).toArrow().num_rows
        plans = "\n".join(get_executed_plans(spark, last_execution_id).values())
        return [
            set(re.findall(r"(\w+)#", columns))
            for columns in re.findall(r"\) Exchange\nInput (.*)", plans)
        ]

    return run_query


def count_shuffles_with_columns(column_sets: list[set[str]], *columns: str) -> int:
    return sum(column_set.issuperset(columns) for column_set in column_sets)


def test_models_with_same_design_matrix_share_one_covariance_pass(
    shuffles, monkeypatch
):
    covariances_spy = Mock(wraps=regression.clustered_covariances)
    monkeypatch.setattr(regression, "clustered_covariances", covariances_spy)
    assert (
        count_shuffles_with_columns(
            shuffles("compare_demand_models"), "log_s", "tar_mean"
        )
        == 3
    )
    assert covariances_spy.call_count == 3


def test_demand_study_shuffles_sales_once_for_fact_and_once_for_both_panels(shuffles):
    assert (
        count_shuffles_with_columns(shuffles("run_demand_study"), "store", "upc") == 2
    )


def test_streaming_fact_shuffles_sales_once_per_micro_batch(shuffles):
    assert (
        count_shuffles_with_columns(shuffles("stream_sales_fact"), "store", "upc") == 1
    )


def test_batch_fact_shuffles_sales_once(shuffles):
    assert (
        count_shuffles_with_columns(shuffles("build_sales_fact"), "store", "upc") == 1
    )


def test_first_stage_diagnostics_shuffle_each_design_matrix_once(shuffles):
    exchanges = shuffles("first_stage_diagnostics")
    assert (
        count_shuffles_with_columns(exchanges, "store", "upc") == 1
        and count_shuffles_with_columns(exchanges, "log_s", "tar_mean") == 3
    )


def test_first_stage_coefficients_shuffle_each_design_matrix_once(shuffles):
    exchanges = shuffles("first_stage_coefficients")
    assert (
        count_shuffles_with_columns(exchanges, "store", "upc") == 1
        and count_shuffles_with_columns(exchanges, "log_s", "tar_mean") == 3
    )


def test_brand_elasticities_shuffle_each_design_matrix_once(shuffles):
    exchanges = shuffles("brand_elasticity_matrix")
    assert (
        count_shuffles_with_columns(exchanges, "store", "upc") == 1
        and count_shuffles_with_columns(exchanges, "log_s", "tar_mean") == 3
    )


def test_nested_elasticities_shuffle_each_design_matrix_once(shuffles):
    exchanges = shuffles("nested_own_elasticity")
    assert (
        count_shuffles_with_columns(exchanges, "store", "upc") == 1
        and count_shuffles_with_columns(exchanges, "log_s", "tar_mean") == 2
    )


def test_product_shares_shuffle_sales_and_design_matrix_once(shuffles):
    exchanges = shuffles("flavor_policy_product_shares")
    assert (
        count_shuffles_with_columns(exchanges, "store", "upc") == 1
        and count_shuffles_with_columns(exchanges, "log_s", "tar_mean") == 1
    )


def test_equilibria_shuffle_sales_and_design_matrix_once(shuffles):
    exchanges = shuffles("flavor_policy_equilibrium")
    assert (
        count_shuffles_with_columns(exchanges, "store", "upc") == 1
        and count_shuffles_with_columns(exchanges, "log_s", "tar_mean") == 1
    )


def test_welfare_shuffles_sales_and_design_matrix_once(shuffles):
    exchanges = shuffles("flavor_policy_welfare")
    assert (
        count_shuffles_with_columns(exchanges, "store", "upc") == 1
        and count_shuffles_with_columns(exchanges, "log_s", "tar_mean") == 1
    )


def test_marginal_costs_shuffle_sales_and_design_matrix_once(shuffles):
    exchanges = shuffles("implied_marginal_costs")
    assert (
        count_shuffles_with_columns(exchanges, "store", "upc") == 1
        and count_shuffles_with_columns(exchanges, "log_s", "tar_mean") == 1
    )


def test_outside_share_shuffles_sales_and_design_matrix_once(shuffles):
    exchanges = shuffles("flavor_policy_outside_share")
    assert (
        count_shuffles_with_columns(exchanges, "store", "upc") == 1
        and count_shuffles_with_columns(exchanges, "log_s", "tar_mean") == 1
    )


def test_brand_shares_shuffle_sales_and_design_matrix_once(shuffles):
    exchanges = shuffles("flavor_policy_brand_shares")
    assert (
        count_shuffles_with_columns(exchanges, "store", "upc") == 1
        and count_shuffles_with_columns(exchanges, "log_s", "tar_mean") == 1
    )


def test_sales_are_filtered_to_unknown_upcs_before_aggregating_by_store(
    spark, settings, folder
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    unknown_df = discover_queries()["unknown_upc_sales"](spark, folder)
    aggregate_subplan = re.split(
        r"HashAggregate\(keys=\[upc#\d+, store#", physical_plan(unknown_df, "simple")
    )[-1]
    assert re.search("BroadcastHashJoin .*LeftSemi", aggregate_subplan)
    assert rows(unknown_df, "upc", "n_rows", "n_stores", "descrip") == [
        ("00000000009", 280, 35, "ACME KING")
    ]


def test_streaming_fact_does_not_shuffle_redundant_quantity_column(shuffles):
    exchanges = shuffles("stream_sales_fact")
    assert (
        count_shuffles_with_columns(exchanges, "move") == 1
        and count_shuffles_with_columns(exchanges, "quantity") == 0
    )


def test_streaming_fact_is_written_with_zstd_compression(spark, folder, tmp_path):
    tables = Tables(spark, folder)
    lookups = (tables.upc_curated, tables.store_traffic, tables.store_demographics)
    fact_df = live_sales_fact(
        tables.stream(schemas.MOVEMENT), *lookups, str(tmp_path)
    ).drain()
    assert_frames_equal(fact_df, Sales.from_raw(tables.movement, *lookups).fact())
    assert {path.suffixes[-2] for path in tmp_path.rglob("part-*")} == {".zstd"}


def test_sales_are_not_repartitioned_before_shuffle_by_store(shuffles, monkeypatch):
    monkeypatch.setattr(sizing, "_BYTES_PER_TASK", 1)
    exchanges = shuffles("build_sales_fact")
    assert (
        count_shuffles_with_columns(exchanges, "store", "upc") == 1
        and count_shuffles_with_columns(exchanges, "quantity") == 0
    )


def test_batch_fact_is_written_with_zstd_compression(spark, folder, tmp_path):
    inputs = Tables(spark, folder).read_all(*schemas.FACT_INPUTS)
    assert_frames_equal(
        write_sales_fact(*inputs, str(tmp_path)), Sales.from_raw(*inputs).fact()
    )
    assert {path.suffixes[-2] for path in tmp_path.rglob("part-*")} == {".zstd"}


@pytest.fixture
def moved_and_written(spark, settings, folder):
    """Like ``shuffles``, but keep broadcast joins enabled and also list the columns of each written table."""

    def run_query(query_name: str) -> list[list[set[str]]]:
        settings(
            {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"}
        )
        spark.range(1).count()
        last_execution_id = max(get_executed_plans(spark))
        assert discover_queries()[query_name](spark, folder).toArrow().num_rows
        plans = "\n".join(get_executed_plans(spark, last_execution_id).values())
        node_inputs = [
            re.findall(rf"\) {node}\nInput (.*)", plans)
            for node in ("Exchange", "WriteFiles")
        ]
        return [
            [set(re.findall(r"(\w+)#", columns)) for columns in matches]
            for matches in node_inputs
        ]

    return run_query


def test_first_stage_panels_reuse_sales_partitioning(moved_and_written):
    exchanges, _ = moved_and_written("first_stage_coefficients")
    assert count_shuffles_with_columns(exchanges, "total_rev") == 1


@pytest.mark.parametrize("odd", ["0", "double('nan')"])
def test_condense_preserves_moments_and_clustered_covariances(spark, odd):
    columns = ["y", "x", "z"]
    exprs = (
        "sin(id) AS y",
        "cos(id) + id % 3 AS x",
        "double(id % 3) AS z",
        f"if(id = 5, {odd}, 0D) AS odd",
    )
    full_df = spark.range(0, 3000, 1, 2).selectExpr(
        "nullif(id % 7, 0) AS store", *exprs
    )
    condensed_df = condense(full_df, "store", ["odd", *columns], {"total": "z"})
    full_moments = Moments.of(full_df, columns)
    condensed_moments = Moments.of_condensed(condensed_df, columns)
    assert (
        condensed_moments.n_rows == 3000
        and condensed_moments.matrix
        == pytest.approx(full_moments.matrix, rel=1e-10, abs=1e-10)
    )
    equations = [regression.solve(full_moments, "y", ["x"], ["z"])]
    (actual,), (expected,) = (
        regression.clustered_covariances(df, equations, "store")
        for df in (condensed_df, full_df)
    )
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)
    assert condensed_df.filter("store = 1").count() == 10 and rows(
        condensed_df.groupBy().sum("total")
    ) == [(3000.0,)]


def test_cross_brand_effects_are_aggregated_without_reshuffling_samples(
    moved_and_written,
):
    exchanges, _ = moved_and_written("brand_elasticity_matrix")
    assert (
        count_shuffles_with_columns(exchanges, "store", "share")
        == count_shuffles_with_columns(exchanges, "log_s", "tar_mean")
        == 3
    )


def test_nested_logit_means_do_not_rescan_design_rows(spark, folder):
    # One store's branded products are sold nowhere else, so that nest has no price instrument and is dropped.
    relabel_template = "if(store = 0 AND nest = 'branded', concat('own ', {0}), {0})"
    labels = {
        name: F.expr(relabel_template.format(name)) for name in ("prod_id", "brand_key")
    }
    fit = logit.fit_model(
        build_named_sample(spark, folder, "pooled").withColumns(labels),
        logit.NESTED_LOGIT_POOLED,
    )
    mean_exprs = (
        "avg(raw_price)",
        "avg(share)",
        "count(DISTINCT store, month_idx, nest) / count(*)",
    )
    expected = fit.design.rows.selectExpr(*mean_exprs).first()
    fit.design = replace(fit.design, rows=spark.range(0))
    (actual,) = rows(
        logit_tables.nested_own_elasticity(fit),
        "mean_price",
        "mean_share",
        "mean_within_share",
    )
    assert actual == pytest.approx(tuple(expected), rel=1e-12)


def test_product_shares_materialize_only_the_fitted_sample(moved_and_written):
    exchanges, writes = moved_and_written("flavor_policy_product_shares")
    assert (
        count_shuffles_with_columns(writes, "prod_id", "log_s") == 1
        and count_shuffles_with_columns(exchanges, "log_s") == 1
    )


def test_welfare_is_aggregated_without_materializing_equilibria(moved_and_written):
    _, writes = moved_and_written("flavor_policy_welfare")
    assert (
        count_shuffles_with_columns(writes, "new_share") == 0
        and count_shuffles_with_columns(writes, "packs_change") == 1
    )


def test_welfare_reports_unconverged_markets_when_equilibria_are_not_materialized(
    spark, caplog
):
    market_exprs = ("1L AS store", "1L AS month_idx", "100D AS market_size_month")
    product_exprs = (
        "string(id) AS brand_key",
        "int(id = 0) AS flavored",
        "2D + id AS price",
        "-1D - id AS log_s",
    )
    costs_df = supply.with_marginal_costs(
        spark.range(3).selectExpr(*market_exprs, *product_exprs), -1.0
    )
    welfare_df = supply.welfare_changes_by_store(
        supply.policy_equilibria(costs_df, -1.0, 0.5, max_steps=1, stored=False), -1.0
    )
    assert (
        rows(welfare_df.filter("packs_change IS NULL"), "pricing")
        == [("equilibrium",)] * 2
    )
    assert caplog.text.count("could not be found in 2 cases") == 1


def test_marginal_costs_are_computed_without_reshuffling_sample(moved_and_written):
    exchanges, writes = moved_and_written("implied_marginal_costs")
    assert (
        count_shuffles_with_columns(writes, "prod_id", "log_s") == 1
        and count_shuffles_with_columns(exchanges, "log_s") == 1
    )


def test_outside_share_skips_materialization_for_clustered_errors(
    moved_and_written, monkeypatch
):
    monkeypatch.setattr(logit, "condense", Mock(wraps=condense))
    exchanges, _ = moved_and_written("flavor_policy_outside_share")
    assert [call.kwargs["apart"] for call in logit.condense.call_args_list] == [False]
    assert count_shuffles_with_columns(exchanges, "log_s") == 1


def test_brand_shares_do_not_materialize_nested_logit_columns(moved_and_written):
    exchanges, writes = moved_and_written("flavor_policy_brand_shares")
    assert (
        count_shuffles_with_columns(writes, "prod_id", "log_s") == 1
        and count_shuffles_with_columns(writes, "ln_s_within") == 0
    )
    assert count_shuffles_with_columns(exchanges, "log_s") == 1
