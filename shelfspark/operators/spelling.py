"""Brand suggestions for misspelled names, using an exact edit-distance join.

Two strings within ``k`` edits of each other always share a signature, so an equi-join on
signatures finds every matching pair without a cross join:

* short strings become equal after deleting at most ``k`` characters from each;
* long strings have too many deletion variants, so they are split into ``k + 1`` segments. At
  least one segment appears unchanged in the other string, shifted by at most ``k`` positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.brands import PRECEDENCE, remove_spaces
from shelfspark.operators.lookup import join_lookup
from shelfspark.sources.storage import stage

# Names longer than this use segment signatures, since their segments are long enough to be selective.
_SHORT_NAME_LENGTH = 20


def suggest_brands(
    unmatched: DataFrame, lexicon: DataFrame, max_edits: int = 2, min_length: int = 5
) -> DataFrame:
    """Return the closest brand within ``max_edits`` for each distinct first token of ``descrip_norm``."""
    tokens = stage(
        unmatched.groupBy(F.substring_index("descrip_norm", " ", 1).alias("head"))
        .agg(F.count("*").alias("n_rows"))
        .filter(F.length("head") >= min_length)
    )
    names = lexicon.select(
        remove_spaces("brand_norm").alias("name"),
        F.expr(PRECEDENCE).alias("precedence"),
    )
    names = names.groupBy("name").agg(F.min("precedence").alias("precedence"))

    short_tokens = _deletion_signatures(
        tokens.filter(F.length("head") <= _SHORT_NAME_LENGTH + max_edits),
        "head",
        max_edits,
    )
    long_tokens = _segment_signatures(
        tokens.filter(F.length("head") > _SHORT_NAME_LENGTH - max_edits),
        "head",
        max_edits,
        max_edits,
    )
    short_names = _deletion_signatures(
        names.filter(F.length("name") <= _SHORT_NAME_LENGTH), "name", max_edits
    )
    long_names = _segment_signatures(
        names.filter(F.length("name") > _SHORT_NAME_LENGTH), "name", max_edits, 0
    )
    # Size estimates ignore the row explosion from signatures, so they must not trigger a broadcast of either side.
    token_signatures = short_tokens.unionByName(long_tokens).hint("merge")
    name_signatures = stage(short_names.unionByName(long_names))
    candidates = join_lookup(
        token_signatures, name_signatures, ["signature"], "inner", spread_by=["head"]
    )
    return (
        candidates.withColumn("distance", F.levenshtein("head", "name", max_edits))
        .filter(F.col("distance") >= 0)
        .groupBy("head", "n_rows")
        .agg(F.min(F.struct("distance", "precedence")).alias("best"))
        .selectExpr(
            "head",
            "best.precedence.brand AS suggested_brand",
            "best.distance",
            "n_rows",
        )
    )


def _deletion_signatures(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Generate a signature for each way of deleting up to ``max_edits`` characters, from right to left."""
    variants = df.selectExpr(
        "*", f"{text_col} AS variant", f"length({text_col}) + 1 AS cut"
    )
    for _ in range(max_edits):
        variants = variants.withColumn(
            "cut", F.expr("explode(sequence(0, greatest(cut - 1, 0)))")
        )
        variants = variants.withColumn(
            "variant", F.expr("if(cut = 0, variant, overlay(variant, '', cut, 1))")
        )
    return variants.select(*df.columns, F.xxhash64("variant").alias("signature"))


def _segment_signatures(
    df: DataFrame, text_col: str, max_edits: int, max_offset: int
) -> DataFrame:
    """Generate a signature for each segment, varying name length and position by up to ``max_offset``."""
    num_segments = max_edits + 1
    return (
        df.withColumn(
            "size",
            F.expr(
                f"explode(sequence(length({text_col}) - {max_offset}, length({text_col}) + {max_offset}))"
            ),
        )
        .withColumn("part", F.expr(f"explode(sequence(0, {max_edits}))"))
        .withColumn("shift", F.expr(f"explode(sequence(-{max_offset}, {max_offset}))"))
        .withColumn("start", F.expr(f"part * (size div {num_segments}) + shift + 1"))
        .filter("start > 0")
        .selectExpr(
            *df.columns,
            f"xxhash64(size, part, substring({text_col}, start, size div {num_segments})) AS signature",
        )
    )
