"""Functions for parsing dates and grouping weeks into retail or calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.functions.text import strip

WEEKS_PER_RETAIL_MONTH = 4
RETAIL_MONTHS_PER_YEAR = 13


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``M/d/yyyy`` date, returning null for invalid dates and other formats."""
    text = strip(text)
    month_first_pattern = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    normalized_date = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text).when(
        text.rlike(month_first_pattern),
        F.regexp_replace(text, month_first_pattern, "$3-$1-$2"),
    )
    return normalized_date.try_cast("date")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def retail_month(week: Column, first_week: int) -> Column:
    """Return the four-week retail month index, with month 1 starting at ``first_week``."""
    return F.floor((week - first_week) / WEEKS_PER_RETAIL_MONTH) + 1


def retail_month_labels(month_idx: Column) -> dict[str, Column]:
    """Return the 52-week year, the month within that year and a label such as ``Y2-M1``."""
    year = F.floor((month_idx - 1) / RETAIL_MONTHS_PER_YEAR) + 1
    month = F.pmod(month_idx - 1, RETAIL_MONTHS_PER_YEAR) + 1
    label = F.concat(F.lit("Y"), year.cast("string"), F.lit("-M"), month.cast("string"))
    return {"year52": year, "m4": month, "month_label": label}


def calendar_month_index(date: Column) -> Column:
    """Return a sequential calendar month index for a date."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("bigint")


def calendar_month_labels(month_idx: Column) -> dict[str, Column]:
    """Return the year, month and a label such as ``2021-03`` for a :func:`calendar_month_index` value."""
    year = F.floor(month_idx / 12)
    month = month_idx % 12 + 1
    label = F.concat_ws(
        "-", F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0")
    )
    return {"cal_year": year, "cal_month": month, "month_label": label}
