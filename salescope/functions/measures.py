"""Sales arithmetic with the sheet's NULL rules.

Two totals exist and must not be confused:

* a *row total* adds a row's four regions and is NULL when any region is NULL;
* a *group total* adds four per-region sums; each sum skips NULLs, so the group
  total is NULL only when one region is NULL on every row of the group.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.parsing import as_column

REGION_COLUMNS = ("na_sales", "eu_sales", "jp_sales", "other_sales")
TOTAL_TYPE = "decimal(38,2)"


def row_total(parts: Sequence[str | Column] = REGION_COLUMNS, dtype: str = TOTAL_TYPE) -> Column:
    """Sum of a row's parts; NULL when any part is NULL."""
    return functools.reduce(operator.add, [as_column(p) for p in parts]).cast(dtype)


def group_total(parts: Sequence[str | Column] = REGION_COLUMNS, dtype: str = TOTAL_TYPE) -> Column:
    """Aggregate: the sum of per-part sums, each skipping NULLs."""
    return functools.reduce(operator.add, [F.sum(as_column(p)) for p in parts]).cast(dtype)


def sum_as(c: str | Column, dtype: str = TOTAL_TYPE) -> Column:
    """Aggregate: a NULL-skipping sum, NULL when every value is NULL."""
    return F.sum(as_column(c)).cast(dtype)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
