"""Dashboard text: prefixes, shares and titles.

A missing value reads as empty text, so a card with no value shows only its
prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text(*parts: Column | str) -> Column:
    """Concatenate; strings are literals, NULL parts read as empty text."""
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.concat_ws("", *cols)


def share_percent(part: Column, total: Column) -> Column:
    """part / total * 100, NULL when total is NULL or 0 (division that never fails)."""
    return F.try_divide(part.cast("double"), F.nullif(total.cast("double"), F.lit(0.0))) * F.lit(100.0)


def whole_percent_text(part: Column, total: Column, suffix: str) -> Column:
    """The share rounded to a whole number, halves away from zero, with ',' between
    thousands, followed by ``suffix``; only the suffix when there is no share."""
    pct = F.round(share_percent(part, total), 0)
    return text(F.format_number(pct, 0), suffix)


def iso_date_text(date: Column) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(date, "yyyy-MM-dd")


def single_value(col: Column) -> Column:
    """Aggregate: the value when exactly one distinct value (NULL counting as one)
    is present, else NULL."""
    distinct_non_null = F.count_distinct(col)
    has_null = F.max(col.isNull().cast("int")) == 1
    n = distinct_non_null + F.when(has_null, 1).otherwise(0)
    return F.when(n == 1, F.max(col))


# Compares text without regard to letter case and trailing spaces, as many databases do.
IGNORE_CASE = "UTF8_LCASE_RTRIM"


def collated(df: DataFrame, collation: str) -> DataFrame:
    """The rows with all text columns under a collation: whatever groups, joins, sorts
    or compares them later follows it, and stored tables keep it."""
    return df.withColumns({name: F.collate(name, collation) for name, kind in df.dtypes if kind.startswith("string")})
