"""Turn the sales sheet's text cells into typed values.

Every parser returns NULL for text it cannot read instead of raising, so the
result is the same whether the session runs with ANSI errors on or off. Each
parser is a single regular-expression extraction followed by a ``try_cast``,
which keeps the work inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits, white space around allowed.
INT_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# Exactly four ASCII digits, white space around allowed.
YEAR_PATTERN = r"^\s*([0-9]{4})\s*$"
# A plain decimal number: digits with an optional point, no exponent,
# no thousands separator and no decimal comma.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"

DEFAULT_MEASURE_TYPE = "decimal(18,2)"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """The text as a 32-bit integer, or NULL when it is not an integer or overflows."""
    return F.regexp_extract(as_column(c), INT_PATTERN, 1).try_cast("int")


def parse_year(c: str | Column) -> Column:
    """1 January of a four-digit year, or NULL for anything else (``N/A`` included)."""
    digits = F.regexp_extract(as_column(c), YEAR_PATTERN, 1)
    return F.when(digits != "", F.concat(digits, F.lit("-01-01")).try_cast("date"))


def parse_decimal(c: str | Column, dtype: str = DEFAULT_MEASURE_TYPE) -> Column:
    """The number a plain decimal text states, or NULL (``-``, ``0,35``, ``NaN``, ``1e3``)."""
    return F.regexp_extract(as_column(c), DECIMAL_PATTERN, 1).try_cast(dtype)


def fails_to_parse(raw: str | Column, parsed: Column) -> Column:
    """True when a value is present but its parser gives NULL; a missing value is not bad."""
    return as_column(raw).isNotNull() & parsed.isNull()


def format_year(c: str | Column) -> Column:
    """A date rendered as its four-digit year."""
    return F.date_format(as_column(c), "yyyy")
