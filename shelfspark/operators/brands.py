"""Match known brand names in free-text product descriptions.

Both the catalog and the brand list can grow large, so matching uses blocking to avoid a cross join:
each side derives join keys, and only candidates that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.functions.text import normalize_text, strip
from shelfspark.operators.lookup import join_lookup
from shelfspark.operators.sizing import ensure_parallelism
from shelfspark.sources.storage import create_small_dataframe

# Ascending sort key of the lexicon: longer names first, then tested brands before aliases.
PRECEDENCE = "struct(-length(brand) AS shortness, is_alias, brand)"


def build_brand_lexicon(
    lab_tests_df: DataFrame, aliases: Sequence[str] = tobacco.BRAND_ALIASES
) -> DataFrame:
    """Return the distinct lab test ``brand_name`` values and ``aliases``, with their normalized forms."""
    tested_df = lab_tests_df.select(
        strip("brand_name").alias("brand"), F.lit(False).alias("is_alias")
    )
    aliases_df = create_small_dataframe(
        lab_tests_df.sparkSession,
        [(alias, True) for alias in aliases],
        "brand string, is_alias boolean",
    )
    return (
        tested_df.unionByName(aliases_df)
        .groupBy("brand")
        .agg(F.bool_and("is_alias").alias("is_alias"))
        .select("brand", normalize_text("brand").alias("brand_norm"), "is_alias")
        .filter(F.col("brand_norm") != "")
    )


def remove_spaces(text: Column | str) -> Column:
    """Remove spaces so that a name matches its concatenated spellings."""
    return F.replace(text, F.lit(" "))


def find_longest_brand_matches(
    descriptions_df: DataFrame, lexicon_df: DataFrame
) -> DataFrame:
    """Return the longest matching brand for each distinct ``descrip_norm`` that contains one.

    A brand matches when its words appear consecutively between two word boundaries, either
    space-separated or concatenated. Descriptions are tokenized at word boundaries. From each token that
    can start a brand, n-grams up to the length of the longest such brand are joined to the lexicon
    with spaces removed. The cost is linear in the length of the description.
    """
    index_df = _build_first_token_index(lexicon_df)
    max_tokens = index_df.agg(F.max("reach")).scalar()
    padded = F.concat(F.lit(" "), "descrip_norm", F.lit(" "))
    start_tokens_df = (
        ensure_parallelism(
            descriptions_df.select("descrip_norm").distinct(), "descrip_norm"
        )
        .select(
            text_id("descrip_norm").alias("text_id"), _pieces(padded).alias("pieces")
        )
        .select("text_id", "pieces", F.posexplode_outer("pieces").alias("at", "piece"))
        .filter(F.col("piece") != " ")
        .select(
            "text_id",
            _first_token("piece").alias("opening"),
            F.slice("pieces", F.col("at") + 1, max_tokens).alias("ahead"),
        )
    )
    ngrams_df = (
        join_lookup(
            start_tokens_df, index_df, ["opening"], "inner", spread_by=["text_id"]
        )
        .withColumn("n", F.expr("explode(sequence(1, least(reach, size(ahead))))"))
        .selectExpr("text_id", "array_join(slice(ahead, 1, n), '') AS span")
        .filter(~F.col("span").endswith(" "))
        .withColumn("spelling", remove_spaces("span"))
    )
    brands_df = lexicon_df.withColumn("spelling", remove_spaces("brand_norm"))
    spacing_matches = "span IN (brand_norm, spelling) OR span RLIKE concat('^', replace(brand_norm, ' ', ' ?'), '$')"
    return (
        join_lookup(ngrams_df, brands_df, ["spelling"], "inner", spread_by=["text_id"])
        .filter(spacing_matches)
        .groupBy("text_id")
        .agg(F.expr(f"min({PRECEDENCE}).brand AS brand"))
    )


def match_brands(
    df: DataFrame, lexicon_df: DataFrame, id_cols: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Add ``brand``: the longest lexicon name that occurs in ``descrip_norm``, or null."""
    keyed_df = df.withColumn("text_id", text_id("descrip_norm"))
    return join_lookup(
        keyed_df,
        find_longest_brand_matches(df, lexicon_df),
        ["text_id"],
        spread_by=id_cols,
    ).drop("text_id")


def text_id(text: Column | str) -> Column:
    """Hash text into a compact surrogate key to avoid shuffling the full text with each of its tokens."""
    return F.unhex(F.sha2(text, 256))


def _pieces(normalized_text: Column | str) -> Column:
    """Tokenize normalized text into words and the separator runs of ``&`` and spaces between them."""
    return F.regexp_extract_all(normalized_text, F.lit("[& ]+|[^& ]+"), 0)


def _first_token(normalized_text: Column | str) -> Column:
    """Return the first word of normalized text, or ``&`` if it starts with one."""
    return F.regexp_extract(normalized_text, "^(&|[^& ]+)", 0)


def _build_first_token_index(lexicon_df: DataFrame) -> DataFrame:
    """Map each token that can start a brand, including concatenated words, to the maximum brand length in tokens."""
    return (
        lexicon_df.select(
            F.split("brand_norm", " ").alias("words"),
            F.size(_pieces("brand_norm")).alias("reach"),
        )
        .withColumn("joined", F.expr("explode(sequence(1, size(words)))"))
        .groupBy(
            _first_token(F.expr("array_join(slice(words, 1, joined), '')")).alias(
                "opening"
            )
        )
        .agg(F.max("reach").alias("reach"))
    )
