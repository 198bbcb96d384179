"""Keyword-based extraction of product attributes. ``text_col`` is the name of a description column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.functions.text import contains_keyword, null_to_empty, strip

# Values treated as true for the hard-pack and soft-pack flags in a laboratory table.
_TRUE_VALUES = ("1", "True", "TRUE", "true")


def first_matching_label(
    text_col: str, patterns: Mapping[str, str], default: str
) -> Column:
    """Return the label of the first matching pattern, or ``default`` if none match."""
    labels = [
        F.when(contains_keyword(text_col, pattern), label)
        for label, pattern in patterns.items()
    ]
    return F.coalesce(*labels, F.lit(default))


def parse_size(text_col: str) -> Column:
    """Extract the cigarette length: ``100``, ``King`` or ``Reg``."""
    return first_matching_label(text_col, tobacco.SIZE_PATTERNS, tobacco.DEFAULT_SIZE)


def parse_pack(text_col: str) -> Column:
    """Extract the pack type: ``HP`` (hard), ``SP`` (soft) or ``UNK``."""
    return first_matching_label(text_col, tobacco.PACK_PATTERNS, tobacco.UNKNOWN_PACK)


def pack_from_flags(hard_flag: Column, soft_flag: Column) -> Column:
    """Derive the pack type from the hard-pack and soft-pack flags. Hard pack takes precedence if both are set."""
    is_hard, is_soft = (
        strip(flag.cast("string")).isin(*_TRUE_VALUES)
        for flag in (hard_flag, soft_flag)
    )
    return F.when(is_hard, "HP").when(is_soft, "SP").otherwise(tobacco.UNKNOWN_PACK)


def keyword_flags(
    text_col: str,
    patterns: Mapping[str, str],
    superseded_by: Mapping[str, str] = tobacco.FLAG_SUPERSEDED_BY,
) -> dict[str, Column]:
    """Build one 0/1 column per pattern for use with ``withColumns``. Flags are null if the text is null."""
    matches = {
        flag: contains_keyword(text_col, pattern) for flag, pattern in patterns.items()
    }
    for flag, superseding_flag in superseded_by.items():
        if flag in matches and superseding_flag in matches:
            matches[flag] &= ~matches[superseding_flag]
    return {flag: match.cast("int") for flag, match in matches.items()}


def is_listed_brand(brand: Column | str, names: Sequence[str]) -> Column:
    """Check whether the trimmed brand is in ``names``, ignoring case. Null is treated as an empty string."""
    return F.upper(strip(null_to_empty(brand))).isin([name.upper() for name in names])
