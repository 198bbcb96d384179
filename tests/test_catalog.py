"""Test brand matching, yield imputation and product classification on small synthetic catalogs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfspark.jobs import catalog as jobs
from shelfspark.models import learning
from shelfspark.operators import brands
from shelfspark.sources.csv_files import read_csv_text
from shelfspark.sources.schemas import LAB_REPORT, UPC_CATALOG, UPC_CURATED
from tests.helpers import assert_frames_equal, make_input_df, rows


def make_catalog_df(spark, descriptions):
    return make_input_df(
        spark,
        UPC_CATALOG,
        [{"upc": str(i), "descrip": text} for i, text in enumerate(descriptions, 1)],
    )


def make_lexicon(spark, names, aliases=()):
    return brands.build_brand_lexicon(
        make_input_df(spark, LAB_REPORT, [{"brand_name": name} for name in names]),
        aliases,
    )


def test_lexicon_preserves_spelling_variants_and_drops_empty_names(spark):
    lexicon_df = make_lexicon(
        spark,
        [" Acme\t", "Acme", "ACME", "--", "", None],
        aliases=["ACME", "Top-Value"],
    )
    assert rows(lexicon_df) == [
        ("ACME", "ACME", False),
        ("Acme", "ACME", False),
        ("Top-Value", "TOP VALUE", True),
    ]


@pytest.fixture
def lab(spark):
    lab_results = [
        {"size_class": "King", "hp": " True", "sp": "1", "tar": "10", "nic": "NA"},
        {"size_class": "King", "hp": "Y", "tar": "<1", "nic": ".5"},
        {"size_class": " ", "tar": "2,", "nic": "1.5", "co": "10F"},
        {"size_class": "100", "tar": "NaN"},
        {"brand_name": "Untested"},
    ]
    return make_input_df(spark, LAB_REPORT, lab_results, brand_name="Acme")


@pytest.fixture
def learnable(spark):
    """Light cigarettes, full-flavor cigarettes and cigars; UPC 1 has null tar and the last UPC is not curated."""
    templates = [
        ("acme lights", {"brand": "Acme", "cigarettes": 1, "tar_mean": 5.0}),
        ("acme full flavor", {"brand": "Acme", "cigarettes": 1, "tar_mean": 15.0}),
        ("big cigar", {"cigar": 1}),
    ]
    products = [{"upc": str(i + 1), **templates[i % 3][1]} for i in range(59)]
    products[0]["tar_mean"] = None
    return make_catalog_df(
        spark, [templates[i % 3][0] for i in range(60)]
    ), make_input_df(spark, UPC_CURATED, products)


def test_imputed_yields_are_flagged_and_ignore_holdout_values(
    spark, learnable, tmp_path
):
    catalog_df, curated_df = learnable
    yields_df = jobs.write_imputed_catalog(curated_df, catalog_df, str(tmp_path))
    imputed_df = spark.read.parquet(f"{tmp_path}/catalog_imputed")
    (imputed_row,) = imputed_df.filter("tar_mean_imputed OR nic_mean_imputed").collect()
    assert (imputed_row.upc, imputed_row.tar_mean, imputed_row.nic_mean) == (
        "00000000001",
        pytest.approx(5, abs=0.2),
        None,
    )

    corrupted_df = curated_df.withColumn(
        "tar_mean", F.expr("if(line_no % 5 = 0, 99, tar_mean)")
    )
    assert_frames_equal(
        learning.impute_yields(corrupted_df, catalog_df).drop("observed", "filled"),
        yields_df.drop("observed", "filled"),
    )


def test_training_converges_by_default_and_warns_at_max_iterations(learnable, caplog):
    catalog_df, curated_df = learnable
    learning.impute_yields(curated_df, catalog_df)
    assert "not converged" not in caplog.text
    learning.impute_yields(curated_df, catalog_df, max_iterations=1)
    assert "tar_mean has not converged after 1 iterations" in caplog.text


def test_classifier_labels_uncurated_upcs_ignoring_case_and_holdout_labels(
    spark, learnable, tmp_path
):
    catalog_df, curated_df = learnable
    classified_df = jobs.write_proposed_labels(catalog_df, curated_df, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/proposed_labels")) == [
        ("00000000060", "cigar")
    ]

    corrupted_df = curated_df.withColumn(
        "cigar", F.expr("if(line_no % 5 = 0, 1, cigar)")
    )
    reclassified_df = learning.classify_products(
        catalog_df.withColumn("descrip", F.upper("descrip")), corrupted_df
    )
    assert_frames_equal(reclassified_df.drop("label"), classified_df.drop("label"))
    assert set(
        rows(learning.classify_products(catalog_df, curated_df.limit(0)), "predicted")
    ) == {(None,)}
