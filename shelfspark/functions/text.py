"""Unicode-aware trimming, tokenization and pattern matching."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITESPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Word characters are letters, numbers and the underscore. The JVM's built-in \b also counts
# combining marks and misses numbers such as U+00BD, so the word boundary is defined explicitly. The
# lookbehind spans up to two UTF-16 code units to cover letters outside the Basic Multilingual Plane.
_WORD_CHARS = r"\p{L}\p{N}_"
_WORD_BOUNDARY = rf"(?:(?![{_WORD_CHARS}])|(?<![{_WORD_CHARS}]{{1,2}}))"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` does not remove tabs."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace. Never null."""
    return strip(null_to_empty(text)) == ""


def tokens(text: Column | str) -> Column:
    """Split the text on whitespace into an array of non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def normalize_text(text: Column | str) -> Column:
    """Convert to uppercase, single-spaced tokens of word characters and ``&``. Null becomes ``""``."""
    return F.trim(
        F.regexp_replace(F.upper(null_to_empty(text)), f"[^{_WORD_CHARS}&]+", " ")
    )


def clean_label(text: Column | str) -> Column:
    """Lowercase a label and normalize its whitespace so that variants compare equal."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def contains_pattern(text: Column | str, pattern: str) -> Column:
    r"""Search for ``pattern``, ignoring case. ``\b`` next to a word character matches a word boundary."""
    # Check a lookahead first to skip the expensive word boundary test at most positions.
    pattern = re.sub(r"\\b(?=(\w|\([^()]*\))(?![?*{]))", r"(?=\1)\\b", pattern)
    return F.rlike(text, F.lit("(?idU)" + pattern.replace(r"\b", _WORD_BOUNDARY)))


def contains_keyword(column: str, pattern: str) -> Column:
    """Apply :func:`contains_pattern` with a substring prefilter.

    Every alternative in ``pattern`` must contain a literal keyword. Most rows contain none of the
    keywords, and a substring search rules them out much faster than the regex.
    """
    keywords = dict.fromkeys(
        re.findall(r"\w+(?![?*{])", re.sub(r"\\.|\[.*?\]", " ", pattern).upper())
    )
    return F.expr(
        " OR ".join(f"contains(upper(`{column}`), '{keyword}')" for keyword in keywords)
    ) & contains_pattern(column, pattern)


def fully_matches_pattern(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``, ignoring case."""
    return contains_pattern(text, rf"\A(?:{pattern})\z")


def missing_as_null(text: Column, markers: tuple[str, ...] = ("", "NA")) -> Column:
    """Replace the missing-value markers used in text files with null."""
    return F.when(~text.isin(*markers), text)
