"""Functions for parsing numbers and flags from dirty data. Invalid and non-finite numbers become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.text import strip

# Matches a single decimal number. Spark's cast would also accept 10F, inf and hexadecimal floats.
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_NON_DECIMAL_PATTERN = rf"(?s)\A(?!{_DECIMAL_PATTERN}).*"

# Flag values treated as true.
_TRUE_VALUES = ("Y", "YES", "T", "TRUE")

# Common true and false literals, which can be matched without trimming or a regex.
_USUAL_YES, _USUAL_NO = (
    sorted(
        {variant for word in words for variant in (word, word.lower(), word.title())}
    )
    for words in (("1", *_TRUE_VALUES), ("0", "N", "NO", "F", "FALSE"))
)


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. False for NaN, which Spark orders above infinity; null for null input."""
    return F.abs(number) < math.inf


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def is_positive(number: Column) -> Column:
    """Check whether a number is finite and positive, using two comparisons to allow Parquet predicate pushdown."""
    return (number > 0) & (number < math.inf)


def any_set(*flags: str) -> Column:
    """Check whether any flag column is greater than 0. Never null."""
    return F.greatest(F.lit(0), *flags) > 0 if flags else F.lit(False)


def clip(number: Column, low: float, high: float) -> Column:
    """Clip values to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def parse_decimal(text: Column) -> Column:
    """Parse an already trimmed string as a finite decimal number, returning null if it is invalid."""
    number = F.regexp_replace(text, _NON_DECIMAL_PATTERN, "NaN").try_cast("double")
    # The modulo converts an overflow to NaN and, unlike a comparison, parses the text only once.
    return F.nanvl(number % math.inf, F.lit(None).cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a manually entered number, ignoring commas and surrounding whitespace."""
    return parse_decimal(strip(F.replace(text, F.lit(","))))


def whole(number: Column, dtype: str = "bigint") -> Column:
    """Cast a double to the integer type ``dtype``, returning null if it is fractional or out of range."""
    return F.when(
        (number == F.rint(number)) & (F.abs(number) < 2.0**63), number.try_cast(dtype)
    )


def parse_whole(text: Column, dtype: str = "bigint") -> Column:
    """Parse an integer such as ``3`` or ``3.0``, avoiding the precision loss of a cast to double."""
    digits = F.regexp_extract(text, r"\A([+-]?[0-9]+)(\.0*)?\z", 1)
    number = F.when(digits != "", digits.try_cast(dtype)).otherwise(
        whole(text.cast("double"), dtype)
    )
    return F.when(text.rlike(_DECIMAL_PATTERN), number)


def split_censored(text: Column) -> tuple[Column, Column]:
    """Split a measurement such as ``<0.5`` into its operator (``<`` or empty) and numeric value."""
    operator = F.when(text.startswith("<"), "<").otherwise("")
    return operator, parse_number(F.regexp_replace(text, "^<", ""))


def coerce_binary(value: Column) -> Column:
    """Return 1 for a positive number or a true literal such as ``YES``, and 0 for anything else, including null."""
    text = strip(value.cast("string"))
    return F.when(
        F.upper(text).isin(*_TRUE_VALUES) | (parse_decimal(text) > 0), 1
    ).otherwise(0)


def parse_flag(text: Column) -> Column:
    """Parse a flag: integers are preserved, blanks become null, and other values fall back to :func:`coerce_binary`."""
    fast_path = F.when(text.isin(_USUAL_NO), 0).when(text.isin(_USUAL_YES), 1)
    return F.coalesce(
        fast_path,
        parse_whole(strip(text), "int"),
        F.when(strip(text) != "", coerce_binary(text)),
    )
