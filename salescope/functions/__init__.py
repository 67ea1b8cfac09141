"""Column expressions: parsing, text folding and the sales arithmetic."""

from salescope.functions.measures import REGION_COLUMNS, group_total, ratio, row_total, sum_as
from salescope.functions.parsing import (
    fails_to_parse,
    format_year,
    parse_decimal,
    parse_int,
    parse_year,
)
from salescope.functions.text import REGIONS, fold, region_key, strip_space

__all__ = [
    "REGIONS",
    "REGION_COLUMNS",
    "fails_to_parse",
    "fold",
    "format_year",
    "group_total",
    "parse_decimal",
    "parse_int",
    "parse_year",
    "ratio",
    "region_key",
    "row_total",
    "strip_space",
    "sum_as",
]
