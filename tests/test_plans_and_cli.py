"""Test physical plans, independence from session config, empty inputs and the CLI."""

import inspect
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfspark import cli
from shelfspark.operators.layout import parse_report
from shelfspark.sources.csv_files import read_csv
from shelfspark.tobacco import LABELS
from tests.helpers import (
    INPUT_TABLES,
    SqlResults,
    assert_frames_equal,
    physical_plan,
    rows,
)

QUERIES = cli.discover_queries()


@pytest.fixture(scope="module")
def small_dir(data_dir) -> str:
    return str(Path(data_dir).parent / "sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "report_brand_repair",
        "logit_sample",
        "logit_demeaned_design",
        "ingest_catalog_text",
    ],
)
def test_plans_have_no_python_udfs_cross_joins_or_unpartitioned_windows(
    spark, small_dir, name
):
    plan = physical_plan(QUERIES[name](spark, small_dir))
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(QUERIES["category_coverage"](spark, small_dir))
    assert re.search(
        r"PushedFilters: .*EqualTo\(ok,1\).*GreaterThan\(move,0.0\).*GreaterThan\(price,0.0\)",
        plan,
    )
    assert "ReadSchema: struct<upc:string,move:double,price:double,ok:int>" in plan


def test_all_market_windows_share_one_shuffle(spark, small_dir):
    plan = physical_plan(QUERIES["rival_instruments"](spark, small_dir))
    assert len(re.findall(r"hashpartitioning\(", plan)) == 1


@pytest.mark.parametrize(
    "name", ["enrich_catalog", "hausman_instruments", "stream_feed_quality"]
)
def test_results_do_not_depend_on_broadcasts_ansi_mode_or_time_zone(
    spark, small_dir, settings, name
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "America/Chicago",
        }
    )
    assert_frames_equal(
        QUERIES[name](spark, small_dir), SqlResults(small_dir).arrow(name)
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("run_demand_study", 9),
        ("panel_diagnostics", 2),
        ("fit_logit_two_way_effects", 2),
    ],
)
def test_queries_handle_empty_input_tables(spark, small_dir, tmp_path, name, n_rows):
    for table in INPUT_TABLES:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert QUERIES[name](spark, str(tmp_path)).toArrow().num_rows == n_rows


def test_list_command_describes_every_query(capsys):
    cli.main(["list"])
    assert all(inspect.getdoc(query) for query in QUERIES.values())
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_fact_command_reads_csv_and_stata_inputs(spark, small_dir, tmp_path):
    sql = SqlResults(small_dir)
    for name in ("movement", "upc_curated", "store_traffic", "store_demographics"):
        table = (
            sql[name]
            .sort_values("line_no")
            .drop(columns=["line_no", "loaded_at"], errors="ignore")
        )
        if name.startswith("store"):
            table.to_stata(tmp_path / f"{name}.dta", write_index=False)
        else:
            table.rename(columns=str.upper).to_csv(
                tmp_path / f"{name}.csv", index=False, encoding="latin-1"
            )
    cli.main(
        [
            "fact",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path),
            "--encoding",
            "ISO-8859-1",
        ]
    )
    expected = sql["build_sales_fact"].drop(columns="line_no")
    assert_frames_equal(
        spark.read.parquet(f"{tmp_path}/sales_fact").drop("line_no"),
        expected.mask(expected == ""),
    )


@pytest.mark.parametrize("feed", ["catalog", "traffic"])
def test_ingest_command_loads_files_from_directory(spark, small_dir, tmp_path, feed):
    (tmp_path / "in").mkdir()
    for file in (
        SqlResults(small_dir)["inbox_files"].query("feed == @feed").itertuples()
    ):
        (tmp_path / "in" / f"{file.file_id} é.dat").write_bytes(file.payload)
    cli.main(["ingest", feed, "--input", f"{tmp_path}/in", "--output", str(tmp_path)])
    expected = QUERIES[
        "ingest_catalog_text" if feed == "catalog" else "ingest_traffic_stata"
    ](spark, small_dir)
    assert_frames_equal(
        spark.read.parquet(f"{tmp_path}/{feed}_delivered").drop("file_id"),
        expected.drop("file_id"),
    )


def test_cli_exits_with_error_message_on_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="holds no table word_boxes"):
        cli.main(["report", "--input", str(tmp_path), "--output", str(tmp_path)])
