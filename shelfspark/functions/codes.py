"""Functions for product codes (UPCs). Codes are always strings to preserve leading zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.text import null_to_empty

UPC_WIDTH = 11


def upc_pad(code: Column | str, width: int = UPC_WIDTH) -> Column:
    """Return the UPC join key: the first digit sequence, zero-padded to ``width``. Never truncated or null."""
    digits = F.regexp_extract(null_to_empty(code), "[0-9]+", 0)
    return F.lpad(digits, F.greatest(F.octet_length(digits), F.lit(width)), "0")


def upc_digits(code: Column | str) -> Column:
    """Remove all non-digit characters from a UPC."""
    return F.regexp_replace(code, "[^0-9]+", "")


def has_digit(code: Column | str) -> Column:
    """Check whether the code contains a digit and can therefore identify a product. Never null."""
    return null_to_empty(code).rlike("[0-9]")


def manufacturer_prefix(code: Column | str, length: int) -> Column:
    """Return the manufacturer prefix of up to ``length`` digits, ignoring leading zeros, or ``unk`` if none."""
    prefix = F.regexp_extract(
        upc_digits(null_to_empty(code)), f"[1-9][0-9]{{0,{length - 1}}}", 0
    )
    return F.when(prefix != "", prefix).otherwise("unk")
