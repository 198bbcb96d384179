"""Predict manually curated product attributes from catalog text to impute missing values.

Every fifth catalog line is held out of training, and the reported errors are measured on those lines.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.functions.numbers import any_set
from shelfspark.functions.text import (
    clean_label,
    is_blank,
    normalize_text,
    null_to_empty,
    tokens,
)
from shelfspark.models.ridge import ridge_predictions
from shelfspark.operators.products import clean_products
from shelfspark.operators.sales import deduplicate_catalog
from shelfspark.session import run_concurrently
from shelfspark.sources.storage import checkpoint, stage

log = logging.getLogger(__name__)

CATEGORIES = (*tobacco.OTHER_TOBACCO, "generic", "branded", "other")

HOLD_OUT_EVERY = 5

# Terms are hashed into this many features, which bounds model size regardless of vocabulary size.
N_FEATURES = 2**22

# Training stops when the relative change in loss falls below TOLERANCE, or with a warning at MAX_ITERATIONS.
TOLERANCE = 1e-6
MAX_ITERATIONS = 2000

RIDGE_PENALTY = 0.003

# Spark ML collects one value per term to the driver on every iteration. Above this many terms,
# the same model is fitted with distributed DataFrames instead.
MAX_COLLECTED_TERMS = 8192


def impute_yields(
    curated_df: DataFrame,
    catalog_df: DataFrame,
    n_features: int = N_FEATURES,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the ``observed``, ``predicted`` and ``filled`` values, one row per cigarette and yield.

    Each yield is modeled by a ridge regression on the brand, the flags and the description tokens.
    Tokens such as ULTRA or LTS carry most of the signal.
    """
    descriptions_df = deduplicate_catalog(catalog_df).select("upc", "descrip")
    products = (
        clean_products(deduplicate_catalog(curated_df))
        .filter("cigarettes > 0")
        .join(descriptions_df, "upc", "left")
    )
    flags = [
        F.when(any_set(flag), f"flag:{flag}")
        for flag in (*tobacco.STYLE_FLAGS, *tobacco.GENERIC_FLAGS)
    ]
    brand = F.concat(F.lit("brand:"), clean_label(null_to_empty("brand")))
    terms = F.concat(_tokenize("descrip"), F.array_compact(F.array(brand, *flags)))
    products = _hash_terms(products, terms, tobacco.YIELDS, n_features)
    ranges = [
        F.array(F.min(measure), F.max(measure)).alias(measure)
        for measure in tobacco.YIELDS
    ]
    ranges = products.filter("NOT held_out").agg(*ranges).first().asDict()
    varying_measures = [
        measure for measure, (low, high) in ranges.items() if low != high
    ]

    fitted_df = None
    if (
        varying_measures
        and products.select(F.explode("slots")).distinct().count() > MAX_COLLECTED_TERMS
    ):
        labels = [
            F.when(~F.col("held_out"), F.col(measure)).alias(measure)
            for measure in varying_measures
        ]
        input_df = products.select(
            "upc", F.col("slots").cast("array<bigint>").alias("terms"), *labels
        )
        fitted_df = stage(
            ridge_predictions(
                input_df,
                "upc",
                varying_measures,
                RIDGE_PENALTY,
                tolerance,
                max_iterations,
            )
        )
    elif varying_measures:
        products = _encode_features(products, n_features)

    def predict(measure: str) -> DataFrame:
        if measure not in varying_measures:
            scored_df = products.withColumn(
                "prediction", F.lit(ranges[measure][0]).cast("double")
            )
        elif fitted_df is not None:
            scored_df = products.join(
                fitted_df.selectExpr("upc", f"{measure} AS prediction"), "upc"
            )
        else:
            train_df = products.filter(~F.col("held_out") & F.col(measure).isNotNull())
            ridge = LinearRegression(
                labelCol=measure,
                regParam=RIDGE_PENALTY,
                standardization=False,
                solver="l-bfgs",
            )
            model = ridge.setTol(tolerance).setMaxIter(max_iterations).fit(train_df)
            if model.summary.totalIterations >= max_iterations:
                log.warning(
                    "the model of %s has not converged after %d iterations",
                    measure,
                    max_iterations,
                )
            scored_df = model.transform(products)
        clipped_expr = "if(prediction < 0, 0D, prediction) AS predicted"
        return scored_df.selectExpr(
            "upc",
            f"'{measure}' AS measure",
            "held_out",
            f"{measure} AS observed",
            clipped_expr,
        )

    predictions = run_concurrently(
        curated_df.sparkSession,
        [partial(predict, measure) for measure in tobacco.YIELDS],
    )
    return reduce(DataFrame.unionByName, predictions).withColumn(
        "filled", F.coalesce("observed", "predicted")
    )


def held_out_errors(yields_df: DataFrame) -> DataFrame:
    """Compute the held-out RMSE per measure for the model and for a baseline that predicts the training mean."""
    test_filter = "FILTER (WHERE held_out)"
    train_mean = "avg(observed) FILTER (WHERE NOT held_out)"
    return yields_df.groupBy("measure").agg(
        F.expr(f"count(observed) {test_filter} AS n_held_out"),
        F.expr(f"sqrt(avg(pow(observed - predicted, 2)) {test_filter}) AS rmse"),
        F.expr(
            f"sqrt(var_pop(observed) {test_filter} + pow(avg(observed) {test_filter} - {train_mean}, 2)) AS baseline_rmse"
        ),
    )


def with_filled_yields(curated_df: DataFrame, yields_df: DataFrame) -> DataFrame:
    """Deduplicate the catalog by UPC and fill missing yields, flagging them in a ``*_imputed`` column per yield."""
    imputed_df = yields_df.filter("observed IS NULL").groupBy("upc")
    imputed_df = imputed_df.agg(
        *[
            F.expr(
                f"max(predicted) FILTER (WHERE measure = '{name}') AS {name}_imputed"
            )
            for name in tobacco.YIELDS
        ]
    )
    columns = {}
    for name in tobacco.YIELDS:
        columns |= {
            name: F.coalesce(name, f"{name}_imputed"),
            f"{name}_imputed": F.isnotnull(f"{name}_imputed"),
        }
    return (
        deduplicate_catalog(curated_df)
        .join(imputed_df, "upc", "left")
        .withColumns(columns)
    )


def classify_products(
    catalog_df: DataFrame, curated_df: DataFrame, n_features: int = N_FEATURES
) -> DataFrame:
    """Return each UPC's curated ``label``, if any, and the category ``predicted`` from its text.

    The Naive Bayes features are the description tokens, their character four-grams (which are robust
    to abbreviations and typos) and the selling unit. Training is count-based and takes a single pass.
    """
    rules = [
        *map(any_set, tobacco.OTHER_TOBACCO),
        any_set("generic_hardcoded"),
        ~is_blank("brand"),
        F.lit(True),
    ]
    label = F.coalesce(
        *[F.when(condition, category) for category, condition in zip(CATEGORIES, rules)]
    )
    labels_df = clean_products(deduplicate_catalog(curated_df)).select(
        "upc", label.alias("label")
    )
    unit = F.array(F.concat(F.lit("unit:"), normalize_text("size_carton_pack")))
    terms = F.concat(_tokenize("descrip"), _char_four_grams("descrip"), unit)
    products = _featurize(
        deduplicate_catalog(catalog_df).join(labels_df, "upc", "left"),
        terms,
        ["label"],
        n_features,
    )

    train_df = products.filter("label IS NOT NULL AND NOT held_out")
    train_labels = sorted(
        row.label for row in train_df.select("label").distinct().collect()
    )
    classes = F.lit(train_labels).cast("array<string>")
    if len(train_labels) < 2:
        scored_df = products.withColumn("prediction", F.lit(0))
    else:
        classifier = NaiveBayes(labelCol="target", smoothing=0.1)
        indexed_df = train_df.withColumn(
            "target", F.array_position(classes, F.col("label")) - 1
        )
        scored_df = classifier.fit(indexed_df).transform(products)
    return scored_df.select(
        "upc",
        "label",
        "held_out",
        F.get(classes, F.col("prediction").cast("int")).alias("predicted"),
    )


def held_out_accuracy(classified_df: DataFrame) -> DataFrame:
    """Return a single row with the number of labeled held-out UPCs and the accuracy on them."""
    test_df = classified_df.filter("held_out AND label IS NOT NULL")
    return test_df.selectExpr(
        "count(*) AS n_held_out", "avg(int(label <=> predicted)) AS accuracy"
    )


def _tokenize(text: str) -> Column:
    return tokens(normalize_text(text))


def _char_four_grams(text: str) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(" "), F.lower(normalize_text(text)), F.lit(" ")),
        F.lit("(?=(....))"),
        1,
    )


def _featurize(
    products: DataFrame, terms: Column, target_cols: Sequence[str], n_features: int
) -> DataFrame:
    return _encode_features(
        _hash_terms(products, terms, target_cols, n_features), n_features
    )


def _hash_terms(
    products: DataFrame, terms: Column, target_cols: Sequence[str], n_features: int
) -> DataFrame:
    """Hash terms into feature buckets (``slots``), then sort and checkpoint so that reruns are deterministic."""
    held_out = (F.col("line_no") % HOLD_OUT_EVERY == 0).alias("held_out")
    buckets = F.transform(
        terms, lambda term: F.pmod(F.xxhash64(term), n_features).cast("string")
    )
    return checkpoint(
        products.select(
            "upc", held_out, *target_cols, buckets.alias("slots")
        ).sortWithinPartitions("upc")
    )


def _encode_features(rows: DataFrame, n_features: int) -> DataFrame:
    """Encode ``slots`` as a binary ``features`` vector.

    Only observed hash values get a coefficient, so the unused buckets of a large ``n_features`` cost nothing.
    """
    encoder = CountVectorizer(
        inputCol="slots", outputCol="features", vocabSize=n_features, binary=True
    ).fit(rows)
    return encoder.transform(rows).drop("slots")
