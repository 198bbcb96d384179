"""Extract printed yield tables from word bounding boxes.

Words are only collected per printed line, so a long document or dense page is never
concentrated in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.functions.keywords import is_listed_brand, keyword_flags, parse_size
from shelfspark.functions.numbers import split_censored
from shelfspark.functions.text import (
    contains_pattern,
    fully_matches_pattern,
    strip,
    tokens,
)
from shelfspark.operators.columns import complete_cases, add_optimizer_barrier
from shelfspark.operators.lookup import join_lookup
from shelfspark.operators.sizing import ensure_parallelism

PAGE_KEYS = ("doc_id", "page")
LINE_KEYS = (*PAGE_KEYS, "line_key")
CELL_COLUMNS = ("brand", "description", *tobacco.MEASURES)
CELL_BOUNDARY_COLUMNS = ("brand_end", "desc_end", "tar_end", "nic_end")

# First and last page of the yield table in a laboratory report.
TABLE_PAGES = (10, 45)

# Header words are grouped by their top edge into horizontal bands of this height, in points.
_BAND_HEIGHT = 3

# Words on the same table line share a vertical midpoint, rounded to a fifth of a point.
_LINE_KEYS_PER_POINT = 5


def filter_valid_words(
    word_boxes: DataFrame, page_range: tuple[int, int] = TABLE_PAGES
) -> DataFrame:
    """Return trimmed, non-empty words in the page range that have a document ID and four finite coordinates."""
    in_range_df = ensure_parallelism(word_boxes, *PAGE_KEYS).filter(
        F.col("page").between(*page_range)
    )
    valid_df = complete_cases(
        in_range_df.filter("doc_id IS NOT NULL"), ["x0", "x1", "top", "bottom"]
    )
    return valid_df.withColumn("text", strip("text")).filter(F.col("text") != "")


def detect_page_headers(words: DataFrame) -> DataFrame:
    """Return the column boundaries and the header's bottom edge for each page that contains a table.

    A page qualifies when any band of words matches the header pattern and the topmost band with a
    header label has all the labels. A label in a title therefore disqualifies the page.
    """
    bands = (
        words.withColumn("label", F.lower("text"))
        .groupBy(*PAGE_KEYS, F.rint(F.col("top") / _BAND_HEIGHT).alias("band"))
        .agg(
            contains_pattern(
                _concat_in_reading_order(F.lit(True)), tobacco.TABLE_HEADER_PATTERN
            ).alias("is_header"),
            F.max(
                F.when(F.col("label").isin(*tobacco.HEADER_LABELS), F.col("bottom"))
            ).alias("header_bottom"),
            *[
                F.expr(f"min(if(label = '{label}', x0, NULL)) AS {label}")
                for label in tobacco.HEADER_LABELS
            ],
        )
    )
    labelled_band = F.when(F.col("header_bottom").isNotNull(), F.col("band"))
    topmost_labels = F.min_by(
        F.struct("header_bottom", *tobacco.HEADER_LABELS), labelled_band
    )
    headers = (
        bands.groupBy(*PAGE_KEYS)
        .agg(F.bool_or("is_header").alias("has_header"), topmost_labels.alias("labels"))
        .filter("has_header")
        .select(*PAGE_KEYS, "labels.*")
        .dropna(subset=list(tobacco.HEADER_LABELS))
    )
    left_edges = [F.least("brand", "name"), *map(F.col, CELL_COLUMNS[1:])]
    boundaries = [
        ((left + right) / 2).alias(name)
        for name, (left, right) in zip(CELL_BOUNDARY_COLUMNS, pairwise(left_edges))
    ]
    return headers.select(*PAGE_KEYS, *boundaries, "header_bottom")


def build_line_cells(words: DataFrame, headers: DataFrame) -> DataFrame:
    """Group the words below each header into lines of five text cells."""
    x_mid = (F.col("x0") + F.col("x1")) / 2
    y_mid = (F.col("top") + F.col("bottom")) / 2
    cell_no = F.coalesce(
        *[
            F.when(x_mid < F.col(boundary), i)
            for i, boundary in enumerate(CELL_BOUNDARY_COLUMNS)
        ],
        F.lit(len(CELL_BOUNDARY_COLUMNS)),
    )
    return (
        join_lookup(words, headers, PAGE_KEYS, "inner", spread_by=["word_no"])
        .filter(y_mid > F.col("header_bottom") + 1)
        .withColumns(
            {
                "line_key": F.rint(_LINE_KEYS_PER_POINT * y_mid).try_cast("bigint"),
                "cell_no": cell_no,
            }
        )
        .groupBy(*LINE_KEYS)
        .agg(
            *[
                _concat_in_reading_order(F.col("cell_no") == i).alias(cell)
                for i, cell in enumerate(CELL_COLUMNS)
            ]
        )
    )


def extract_measurement_rows(
    cells: DataFrame, measurement_pattern: str = tobacco.MEASUREMENT_PATTERN
) -> DataFrame:
    """Keep the lines that contain three measurements.

    Lines with misaligned columns fall back to token-based parsing: the last three
    measurements become the yields, the first word the brand, and the words in between
    the description.
    """
    has_tar, has_nic, has_co = (
        fully_matches_pattern(measure, measurement_pattern)
        for measure in tobacco.MEASURES
    )
    measurement_indices = F.transform(
        "words",
        lambda word, index: F.when(
            fully_matches_pattern(word, measurement_pattern), index
        ),
    )
    lines = (
        cells.withColumn("salvaged", ~(has_tar & has_nic & has_co))
        .withColumn(
            "words", F.when(F.col("salvaged"), tokens(F.concat_ws(" ", *CELL_COLUMNS)))
        )
        .withColumn("numbers_at", F.array_compact(measurement_indices))
        .filter("NOT salvaged OR size(numbers_at) >= 3")
        .withColumn(
            "leading", F.expr("slice(words, 1, try_element_at(numbers_at, -3))")
        )
    )
    fallback_exprs = {
        "brand": "coalesce(get(leading, 0), '')",
        "description": "array_join(slice(leading, 2, size(leading)), ' ')",
        **{
            name: f"get(words, try_element_at(numbers_at, {index}))"
            for index, name in enumerate(tobacco.MEASURES, -3)
        },
    }
    return lines.selectExpr(
        *LINE_KEYS,
        *[
            f"if(salvaged, {fallback_exprs[cell]}, {cell}) AS {cell}"
            for cell in CELL_COLUMNS
        ],
        "salvaged",
    )


def repair_brands(
    df: DataFrame,
    stop_words: Sequence[str] = tobacco.BRAND_STOP_WORDS,
    measurement_pattern: str = tobacco.MEASUREMENT_PATTERN,
) -> DataFrame:
    """Move brand words that overflowed into the description back to the brand, and drop repeated headers.

    An asterisk in the brand marks a manufacturer-tested variety.
    """

    def is_brand_terminator(word: Column) -> Column:
        normalized = F.upper(F.regexp_replace(word, "[^A-Za-z0-9&-]+", ""))
        return normalized.isin(*stop_words) | fully_matches_pattern(
            word, measurement_pattern
        )

    repaired_df = (
        df.filter("brand != '' OR description != ''")
        .withColumn("words", tokens("description"))
        .withColumn(
            "spilled",
            F.array_position(
                F.array_append(F.transform("words", is_brand_terminator), True), True
            )
            - 1,
        )
        .selectExpr(
            *LINE_KEYS,
            "concat_ws(' ', brand, slice(words, 1, spilled)) AS brand",
            "array_join(slice(words, spilled + 1, size(words)), ' ') AS description",
            *tobacco.MEASURES,
        )
        .select(
            *LINE_KEYS,
            strip(F.replace("brand", F.lit("*"))).alias("brand_name"),
            "description",
            *tobacco.MEASURES,
            F.col("brand").contains("*").cast("int").alias("manufacturer_tested"),
        )
    )
    return add_optimizer_barrier(repaired_df).filter(
        ~fully_matches_pattern("brand_name", r"brand\s*name")
    )


def with_variety_attributes(
    df: DataFrame, value_brands: Sequence[str] = tobacco.VALUE_BRANDS
) -> DataFrame:
    """Add size, style flags, numeric yields and the value-brand flag to repaired lines."""
    flags = keyword_flags("description", tobacco.REPORT_FLAG_PATTERNS)
    yields = {}
    for measure in tobacco.MEASURES:
        yields[f"{measure}_op"], yields[f"{measure}_value"] = split_censored(
            F.col(measure)
        )
    value_brand = is_listed_brand("brand_name", value_brands).cast("int")
    yields_df = add_optimizer_barrier(
        df.withColumns({**yields, "value_brand": value_brand})
    )
    enriched_df = yields_df.withColumns({"size": parse_size("description"), **flags})
    indicator_cols = ("manufacturer_tested", "value_brand")
    return enriched_df.select(
        *LINE_KEYS,
        "brand_name",
        "description",
        "size",
        *flags,
        *tobacco.MEASURES,
        *yields,
        *indicator_cols,
    )


def parse_report(
    word_boxes: DataFrame,
    page_range: tuple[int, int] = TABLE_PAGES,
    value_brands: Sequence[str] = tobacco.VALUE_BRANDS,
) -> DataFrame:
    """Parse any number of reports into one row per tested variety, skipping pages without a valid header."""
    words = filter_valid_words(word_boxes, page_range)
    repaired_df = repair_brands(
        extract_measurement_rows(build_line_cells(words, detect_page_headers(words)))
    )
    return with_variety_attributes(repaired_df, value_brands)


def _concat_in_reading_order(condition: Column) -> Column:
    """Return an aggregate that concatenates words matching ``condition`` in reading order, separated by spaces."""
    words = F.sort_array(
        F.collect_list(F.when(condition, F.struct("x0", "word_no", "text")))
    )
    return F.array_join(words["text"], " ")
