"""Example-based and property-based tests for scalar functions."""

import math
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.functions import codes, keywords, numbers, periods, text
from tests.helpers import apply

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

CASES = {
    text.strip: {
        f"\t a b{NO_BREAK_SPACE}\n": "a b",
        "\N{IDEOGRAPHIC SPACE}": "",
        None: None,
    },
    text.is_blank: {None: True, f" {NO_BREAK_SPACE}": True, "a": False},
    text.tokens: {f" a\tb{NO_BREAK_SPACE}c ": ["a", "b", "c"], "": []},
    text.normalize_text: {
        "Acme & Sons 100's": "ACME & SONS 100 S",
        " größe--é_½ ": "GRÖSSE É_½",
        None: "",
    },
    text.clean_label: {
        f" Acme \t{NO_BREAK_SPACE}GOLD ": "acme gold",
        "  ": "",
        None: None,
    },
    text.missing_as_null: {"": None, "NA": None, "na": "na", " ": " "},
    codes.upc_pad: {
        "123": "00000000123",
        "12-34": "00000000012",
        "7.0": "00000000007",
        "1234567890123": "1234567890123",
    },
    codes.upc_digits: {"12-34": "1234", "VOID": "", None: None},
    codes.has_digit: {
        "UPC 1": True,
        "\N{ARABIC-INDIC DIGIT THREE}": False,
        None: False,
    },
    numbers.parse_decimal: {
        ".5": 0.5,
        "-3.": -3.0,
        "1e3": 1000.0,
        "10F": None,
        "inf": None,
        "1e999": None,
        "1\n": None,
    },
    numbers.parse_number: {
        "1,234.5": 1234.5,
        " 12, ": 12.0,
        "NA": None,
        "NaN": None,
        "": None,
        None: None,
    },
    numbers.parse_whole: {
        "3.0": 3,
        "+7": 7,
        "1e2": 100,
        "2.5": None,
        "9007199254740993": 2**53 + 1,
        str(2**63): None,
    },
    numbers.coerce_binary: {
        "2": 1,
        "0.5": 1,
        " yes ": 1,
        "t": 1,
        "-1": 0,
        "B": 0,
        "NaN": 0,
        "": 0,
        None: 0,
    },
    periods.parse_date: {
        " 2021-03-04 ": date(2021, 3, 4),
        "3/4/2021": date(2021, 3, 4),
        "2021-02-30": None,
        "13/1/2021": None,
        "2021-03": None,
    },
}


@pytest.mark.parametrize("function", CASES)
def test_known_values(spark, function):
    assert (
        dict(zip(CASES[function], apply(spark, function, CASES[function])))
        == CASES[function]
    )


def test_upc_pad_returns_zeros_for_codes_without_digits(spark):
    assert apply(spark, codes.upc_pad, ["VOID", "", None]) == ["0" * 11] * 3


def test_manufacturer_prefix_skips_padding(spark):
    prefixes = apply(
        spark,
        lambda code: codes.manufacturer_prefix(code, 5),
        ["00102030405", "00042", "000", "generic"],
    )
    assert prefixes == ["10203", "42", "unk", "unk"]


def test_nan_and_infinity_are_not_positive_numbers(spark):
    values = [1.0, 0.0, math.nan, math.inf, None]
    assert apply(spark, numbers.finite, values, "double") == [
        1.0,
        0.0,
        None,
        None,
        None,
    ]
    assert apply(spark, numbers.is_positive, values, "double") == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_clip_preserves_nulls(spark):
    assert apply(
        spark, lambda x: numbers.clip(x, 0.0, 1.0), [-1.0, 0.5, 2.0, None], "double"
    ) == [0.0, 0.5, 1.0, None]


def test_split_censored_uses_bound_as_value(spark):
    parsed = apply(
        spark,
        lambda value: F.struct(*numbers.split_censored(value)),
        ["<0.5", "12", "NA", "<<1"],
    )
    assert [tuple(pair) for pair in parsed] == [
        ("<", 0.5),
        ("", 12.0),
        ("", None),
        ("<", None),
    ]


def test_retail_calendar_has_thirteen_four_week_months(spark):
    def get_month_label(week):
        return periods.retail_month_labels(periods.retail_month(week, 1))["month_label"]

    assert apply(
        spark, lambda week: periods.retail_month(week, 1), [0, 1, 4, 5, 53], "bigint"
    ) == [0, 1, 1, 2, 14]
    assert apply(spark, get_month_label, [1, 52, 53], "bigint") == [
        "Y1-M1",
        "Y1-M13",
        "Y2-M1",
    ]


def test_utc_date_ignores_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    assert apply(
        spark, periods.utc_date, [datetime(2021, 1, 1, 23, tzinfo=UTC)], "timestamp"
    ) == [date(2021, 1, 1)]


def test_size_and_pack_parsers_use_first_matching_rule(spark):
    expected = ["100", "King", "Reg"]
    assert (
        apply(
            spark,
            lambda _: keywords.parse_size("value"),
            ["KING 100S", "1000 KINGS", "120"],
        )
        == expected
    )
    assert apply(
        spark, lambda _: keywords.parse_pack("value"), ["SP BOX", "SOFTPACK", "BOXED"]
    ) == ["HP", "SP", "UNK"]


def get_matched_flags(
    spark, patterns, texts, superseded_by=tobacco.FLAG_SUPERSEDED_BY
) -> list[set[str]]:
    flag_cols = keywords.keyword_flags("value", patterns, superseded_by)
    flag_rows = apply(spark, lambda _: F.array(*flag_cols.values()), texts)
    return [
        {flag for flag, value in zip(flag_cols, values) if value}
        for values in flag_rows
    ]


def test_specific_flags_supersede_general_ones(spark):
    assert get_matched_flags(
        spark, tobacco.CATALOG_FLAG_PATTERNS, ["SUPER SLIM", "SUPER SLIMS"]
    ) == [{"supslim"}, {"slim"}]
    report_flags = get_matched_flags(
        spark, tobacco.REPORT_FLAG_PATTERNS, ["King NF Ultra-Lt", "Super Slims"]
    )
    assert report_flags == [{"nf", "ultra_lt"}, {"supslim"}]


TEXT_FRAGMENTS = [
    *"F N lt Ultra Light HP hard Pack sup er Slim S pk Carton Dlx 1 _ - & é ½".split(),
    " ",
    "\t",
    NO_BREAK_SPACE,
]
TEXT_FRAGMENTS += ["\N{COMBINING ACUTE ACCENT}", "\N{MATHEMATICAL BOLD CAPITAL A}"]


@pytest.mark.parametrize(
    "patterns", [tobacco.REPORT_FLAG_PATTERNS, tobacco.CATALOG_FLAG_PATTERNS]
)
@examples(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_keyword_flags_match_python_regex(spark, patterns, rng):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 5))) for _ in range(1500)
    ]
    expected = [
        {flag for flag, pattern in patterns.items() if re.search(pattern, value, re.I)}
        for value in texts
    ]
    assert get_matched_flags(spark, patterns, texts, superseded_by={}) == expected
