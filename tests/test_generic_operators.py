"""Test column handling, lookup joins, ranking and summary statistics."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfspark.operators import columns, lookup, statistics
from shelfspark.operators.ordering import with_rank
from shelfspark.operators.sizing import broadcast_threshold, ensure_parallelism
from shelfspark.sources.storage import create_small_dataframe
from tests.helpers import assert_frames_equal, physical_plan, rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_normalize_names_trims_lowercases_and_rejects_collisions(spark):
    df = create_small_dataframe(spark, [(1, 2)], "a int, b int")
    assert columns.normalize_names(df.toDF(" Store ", "WEEK")).columns == [
        "store",
        "week",
    ]
    with pytest.raises(ValueError, match="size"):
        columns.normalize_names(df.toDF("SIZE", "size "))


def test_find_column_prefers_exact_over_case_insensitive_and_regex_matches():
    assert columns.find_column(["Date", "week_end"], ["date", "week_end"]) == "week_end"
    assert columns.find_column(["x", "Date"], ["date"], "x") == "Date"
    assert (
        columns.find_column(["custcoup", "cust_count"], ["custcount"], "^cust.*coun")
        == "cust_count"
    )
    assert columns.find_column(["a"], ["b"]) is None


def test_coerce_returns_default_for_invalid_values_and_missing_columns(spark):
    df = create_small_dataframe(
        spark, [(" 3.0 ", 4172.0), ("10F", math.nan)], "text string, number double"
    )
    cast_specs = [
        ("text", "int", None),
        ("text", "double", 0),
        ("number", "string", None),
        ("absent", "int", 0),
    ]
    expected = [(None, 0.0, None, 0), (3, 3.0, "4172", 0)]
    assert (
        rows(df.select([columns.coerce(df, *spec) for spec in cast_specs])) == expected
    )


def test_complete_cases_requires_finite_values(spark):
    df = create_small_dataframe(
        spark, [(1.0,), (None,), (math.nan,), (-math.inf,)], "x double"
    )
    assert rows(columns.complete_cases(df, ["x"])) == [(1.0,)]


def test_deduplicate_preserves_nulls_and_first_non_null_skips_them(spark):
    df = create_small_dataframe(
        spark,
        [("k", 9, 3), ("k", 2, None), ("k", 5, 5)],
        "key string, line_no int, x int",
    )
    assert rows(lookup.deduplicate_by_key(df, ["key"])) == [("k", 2, None)]
    assert rows(df.groupBy("key").agg(lookup.first_non_null("x"))) == [("k", 5)]


def test_require_unique_raises_on_duplicate_key(spark):
    duplicate_keys_df = create_small_dataframe(spark, [(1,), (7,), (7,)], "store int")
    with pytest.raises(Exception, match='stores repeats the key {"store":7}'):
        lookup.require_unique(duplicate_keys_df, ["store"], "stores").count()


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table (key 0 in a third of rows, some null keys) and a lookup table of even keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 5000 END AS key"
    return spark.range(90_000).selectExpr("id", key_expr), spark.range(
        0, 5000, 2
    ).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, settings, how):
    settings(NO_BROADCASTS)
    fact_df, lookup_df = skewed
    assert_frames_equal(
        lookup.join_lookup(fact_df, lookup_df, ["key"], how, spread_by=["id"]),
        fact_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    ("how", "ours", "theirs"),
    [
        ("inner", "int", "bigint"),
        ("left", "bigint", "decimal(9, 1)"),
        ("left_semi", "string", "int"),
        ("left_anti", "double", "smallint"),
    ],
)
def test_broadcast_and_shuffle_joins_match_with_mixed_key_types(
    skewed, settings, how, ours, theirs
):
    fact_df, lookup_df = (
        df.withColumn("key", F.col("key").cast(dtype))
        for df, dtype in zip(skewed, (ours, theirs))
    )
    broadcast_result = lookup.join_lookup(
        fact_df, lookup_df, ["key"], how, spread_by=["id"]
    ).toArrow()
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert_frames_equal(
        lookup.join_lookup(fact_df, lookup_df, ["key"], how, spread_by=["id"]),
        broadcast_result,
    )


def test_hot_key_salts_returns_only_hot_keys_for_each_column(skewed):
    key_salts, id_salts = lookup.hot_key_salts(skewed[0], ["nvl(key, -1)", "id"])
    assert (
        key_salts.keys() == {0, -1} and key_salts[0] > key_salts[-1] and id_salts == {}
    )
    assert lookup.hot_key_salts(skewed[0].limit(0), ["id"]) == [{}]


def test_salted_join_distributes_hot_key_across_partitions(skewed, settings):
    settings(NO_BROADCASTS | NO_COALESCING | {"spark.sql.shuffle.partitions": "16"})
    joined = lookup.join_lookup(*skewed, ["key"], spread_by=["id"])
    partition_sizes = [
        row["count"]
        for row in joined.groupBy(F.spark_partition_id().alias("task"))
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 2 * 90_000 / 16


def test_join_with_key_counts_distributes_hot_key_without_sampling(skewed, settings):
    settings(NO_BROADCASTS | NO_COALESCING | {"spark.sql.shuffle.partitions": "16"})
    fact_df = skewed[0].dropna()
    joined = lookup.join_with_key_counts(
        fact_df,
        fact_df.groupBy("key").agg(F.count("*").alias("n_rows")),
        "key",
        spread_by=["id"],
    )
    partition_sizes = [
        row["count"]
        for row in joined.groupBy(F.spark_partition_id().alias("task"))
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == fact_df.count()
        and max(partition_sizes) < 2 * sum(partition_sizes) / 16
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    fact_df = spark.range(100_000).selectExpr("id", "id AS key")
    small_df = fact_df.groupBy((F.col("id") % 5).alias("key")).count()
    large_df = fact_df.groupBy("key").count()
    assert broadcast_threshold(spark) == 20 * 1024
    assert "BroadcastHashJoin" in physical_plan(
        lookup.join_lookup(fact_df, small_df, ["key"], spread_by=["id"])
    )
    assert "Broadcast" not in physical_plan(
        lookup.join_lookup(fact_df, large_df, ["key"], spread_by=["id"])
    )


def test_ensure_parallelism_does_not_repartition_tiny_or_large_inputs(spark):
    tiny_df = spark.range(10)
    large_df = spark.range(10**10)
    assert (
        ensure_parallelism(tiny_df, "id") is tiny_df
        and ensure_parallelism(large_df, "id") is large_df
    )


def test_ranks_are_consecutive_across_partitions_and_restart_per_group(spark, settings):
    settings(NO_COALESCING)
    df = spark.range(3000).selectExpr("id", "if(id < 2000, 'a', 'b') AS label")
    ranked = with_rank(df, "rank", [F.desc("id")], ["label"])
    assert rows(ranked, "id", "rank") == [
        (n, (2000 if n < 2000 else 3000) - n) for n in range(3000)
    ]


@examples(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6), min_size=2, max_size=60
    )
)
def test_summary_stats_match_numpy(spark, values):
    df = create_small_dataframe(
        spark, [(value,) for value in [*values, None, math.nan]], "x double"
    )
    (row,) = statistics.summary_stats(df, ["x"], quantiles=(0.1, 0.5, 0.9)).collect()
    expected = [
        len(values),
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, [0, 0.1, 0.5, 0.9, 1]),
    ]
    assert list(row[2:]) == pytest.approx(expected, abs=1e-8)


def test_quantiles_are_exact_across_partitions(spark, settings):
    settings(NO_COALESCING)
    df = spark.range(10_002).selectExpr("if(id % 3 = 0, 7, id * id) AS x")
    (row,) = statistics.summary_stats(df, ["x"]).collect()
    assert [row.p25, row.p50, row.p75] == list(
        np.quantile(df.toArrow()["x"], [0.25, 0.5, 0.75])
    )


def test_summary_stats_skip_all_null_and_missing_columns_and_apply_labels(spark):
    df = create_small_dataframe(spark, [(None, 1)], "nothing double, flag int")
    summary = statistics.summary_stats(
        df, ["nothing", "absent"], ["flag"], labels={"flag": "On sale"}
    )
    assert rows(summary, "variable", "is_dummy", "n", "std_dev", "p50") == [
        ("On sale", True, 1, None, 1.0)
    ]
    with pytest.raises(ValueError, match="no variables"):
        statistics.summary_stats(df, [])


def test_approximate_quantiles_ignore_nan_and_null_and_stay_within_rank_error(spark):
    df = spark.range(60_000).selectExpr(
        "CASE WHEN id < 50000 THEN id WHEN id < 55000 THEN double('nan') END AS x"
    )
    (row,) = statistics.approx_summary_stats(df, ["x"]).collect()
    assert (row.n, row.max_value) == (50_000, 49_999)
    assert (row.p25, row.p50, row.p75) == pytest.approx(
        (12_500, 25_000, 37_500), abs=51
    )
