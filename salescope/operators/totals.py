"""Group totals per dimension value and their attachment back to the fact rows.

All totals are partial-then-final hash aggregates, so a value that holds a large
share of the rows (one publisher, one genre) is pre-summed in every map task
and never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.measures import REGION_COLUMNS, group_total
from salescope.operators.ranking import top_k

DIMENSIONS = ("name", "publisher", "platform", "genre")


def by_dimension(df: DataFrame, dims: Sequence[str] = DIMENSIONS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and dimension: ``(dimension, value, *keep)``.

    This is a hand-written Expand: a single scan feeds every dimension's groups.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    return df.select(F.explode(pairs).alias("_d"), *keep).select("_d.dimension", "_d.value", *keep)


def dimension_totals(
    typed: DataFrame, dims: Sequence[str] = DIMENSIONS, parts: Sequence[str] = REGION_COLUMNS
) -> DataFrame:
    """``(dimension, value, total)`` for each non-NULL value of each dimension.

    ``total`` is the group total: per-region sums added, NULL only when a region
    is NULL on every row of the group.
    """
    return (
        by_dimension(typed, dims, keep=parts)
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(group_total(parts).alias("total"))
    )


def dimension_total(
    typed: DataFrame, dim: str, out: str = "total", parts: Sequence[str] = REGION_COLUMNS
) -> DataFrame:
    """``(dim, out)``: the group total of every non-NULL value of one column."""
    return typed.where(F.col(dim).isNotNull()).groupBy(dim).agg(group_total(parts).alias(out))


def attach_dimension_totals(df: DataFrame, totals: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    """Left-join totals from a ``(dimension, value, total)`` table onto ``df``.

    ``totals`` should be materialised (checkpointed or stored): each join filters
    it to one dimension, and on a lazy plan the optimiser would push that filter
    back into the aggregate and recompute it once per dimension.
    """
    for dim, out in outputs.items():
        t = totals.where(F.col("dimension") == dim).select(F.col("value").alias(dim), F.col("total").alias(out))
        df = df.join(t, dim, "left")
    return df


def leaderboard(
    df: DataFrame, key: str, k: int | None, out: str = "total_sales", parts: Sequence[str] = REGION_COLUMNS
) -> DataFrame:
    """Every value of ``key`` with its group total, best first; the NULL key gets NULL.

    Order: total descending, then key ascending, NULLs last in both.
    """
    grouped = df.groupBy(key).agg(group_total(parts).alias(out))
    grouped = grouped.withColumn(out, F.when(F.col(key).isNotNull(), F.col(out)))
    return top_k(grouped, [(out, True), (key, False)], k)
