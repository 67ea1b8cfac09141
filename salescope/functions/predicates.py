"""Row filters on release years and text, written so Parquet scans can prune by them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.parsing import as_column


def in_year(c: str | Column, year: int) -> Column:
    """Dates within one calendar year, as a range (pushable, unlike ``year(c) = y``)."""
    col = as_column(c)
    return (col >= F.lit(dt.date(year, 1, 1))) & (col < F.lit(dt.date(year + 1, 1, 1)))


def since_year(c: str | Column, year: int) -> Column:
    """Dates on or after 1 January of ``year``; NULL dates never match."""
    return as_column(c) >= F.lit(dt.date(year, 1, 1))


def equals(c: str | Column, value: str) -> Column:
    """Exact, case-sensitive equality; NULL never matches."""
    return as_column(c) == F.lit(value)


def contains(c: str | Column, text: str) -> Column:
    """Case-sensitive substring test; NULL never matches."""
    return as_column(c).contains(text)


def date_text_contains(c: str | Column, text: str) -> Column:
    """Dates whose ``yyyy-MM-dd`` text contains ``text``."""
    return as_column(c).cast("string").contains(text)
