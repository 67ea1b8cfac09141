"""Text normalisation used to match spellings that differ only in case or padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.parsing import as_column

# The four sales regions of the weekly feed, in the spelling the output uses.
REGIONS = ("NA", "EU", "JP", "Other")


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(as_column(c), r"^\s+|\s+$", "")


def fold(c: str | Column) -> Column:
    """Folded form: surrounding white space removed and lower-cased by Unicode rules."""
    return F.lower(strip_space(c))


def region_key(c: str | Column) -> Column:
    """Canonical region spelling for a feed region, or NULL when it is unrecognised."""
    folded = F.upper(strip_space(c))
    out = F.lit(None).cast("string")
    for r in reversed(REGIONS):
        out = F.when(folded == r.upper(), F.lit(r)).otherwise(out)
    return out
