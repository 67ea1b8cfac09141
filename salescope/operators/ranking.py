"""Ordering operators: gap-free global numbering, top-k and top-k per group.

Orders are lists of ``(column, descending)`` pairs and always put NULLs last,
so a result never depends on Spark's NULL-first ascending default.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.sources.storage import checkpoint_root

Order = Sequence[tuple[str, bool]]

_ROW_ID = "__row_id"
_PART = "__part"
_POS = "__pos"
_OFFSET = "__offset"
_COUNT = "__count"


def sort_exprs(order: Order) -> list[Column]:
    """Sort expressions for an order, NULLs last in both directions."""
    return [F.desc_nulls_last(c) if desc else F.asc_nulls_last(c) for c, desc in order]


def top_k(df: DataFrame, order: Order, k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows, sorted, when ``k`` is None).

    ``orderBy`` directly followed by ``limit`` plans as ``TakeOrderedAndProject``:
    every partition keeps its own best ``k`` and only those reach the final merge.
    """
    ordered = df.orderBy(*sort_exprs(order))
    return ordered if k is None else ordered.limit(k)


def number_rows(df: DataFrame, order: Order, out: str = "rank") -> DataFrame:
    """Number a small, bounded DataFrame 1..n in ``order`` (e.g. the output of ``top_k``)."""
    return df.withColumn(out, F.row_number().over(Window.orderBy(*sort_exprs(order))).cast("long"))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Order, k: int, out: str = "position"
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k in ``order``.

    Spark plans ``row_number() <= k`` as a group limit that also runs before the
    shuffle, so each map task forwards at most ``k`` rows per group and a very
    large group never reaches one task whole.
    """
    w = Window.partitionBy(*groups).orderBy(*sort_exprs(order))
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k).withColumn(
        out, F.col(out).cast("int")
    )


def global_rank(
    df: DataFrame, order: Order, out: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Number every row 1..N in ``order`` with no gaps, at any partitioning.

    A window without ``partitionBy`` would pull every row into one task. Instead:

    1. each row gets a tie-breaker (its id in the input split), so the sort key
       is unique and even a huge group of identical keys is spread over ranges;
    2. one range shuffle on the full key splits the rows into contiguous,
       balanced ranges (``partitions`` of them, or the session's shuffle width
       with adaptive merging of small ranges), sorted within each range;
    3. the sorted ranges are checkpointed to the session's shared checkpoint
       folder. Range boundaries come from sampling, so evaluating the shuffle
       twice could draw them differently; the checkpoint fixes them for every
       later read and survives lost executors;
    4. a row's place in its range comes from the per-partition counter of
       ``monotonically_increasing_id``; a running sum over the rows per range
       (one row per range, so bounded by ``partitions``) gives each range its
       offset, which is broadcast and added.

    Ties in every ordering column take consecutive places in an unspecified order.
    The checkpoint runs one job when this is called. Spark owns the checkpoint
    files; ``spark.cleaner.referenceTracking.cleanCheckpoints`` lets it remove
    them once the result is no longer referenced.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = sort_exprs(order) + [F.asc(_ROW_ID)]
    keyed = df.withColumn(_ROW_ID, F.monotonically_increasing_id())
    # Without a fixed count, adaptive execution may merge neighbouring small
    # ranges; merged ranges stay contiguous and are sorted again below.
    shuffled = keyed.repartitionByRange(partitions, *keys) if partitions else keyed.repartitionByRange(*keys)
    ranged = shuffled.sortWithinPartitions(*keys).checkpoint(eager=True)
    part = F.spark_partition_id()
    placed = ranged.withColumn(_PART, part).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    )
    counts = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    return (
        placed.join(F.broadcast(offsets), _PART)
        .withColumn(out, (F.col(_OFFSET) + F.col(_POS) + 1).cast("long"))
        .drop(_ROW_ID, _PART, _POS, _OFFSET)
    )


def _default(dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return ""
    if isinstance(dtype, T.DateType):
        return dt.date(1970, 1, 1)
    if isinstance(dtype, T.TimestampType):
        return dt.datetime(1970, 1, 1)
    if isinstance(dtype, T.BooleanType):
        return False
    return 0


def _key_fields(order: Order, schema: T.StructType, value) -> list[Column]:
    """Struct fields encoding ``order``: per column a NULL flag, then a value whose
    ascending order is the wanted one (descending columns must be numeric)."""
    fields = []
    for i, (c, desc) in enumerate(order):
        dtype = schema[c].dataType
        v = value(i, c, dtype)
        fields.append(v.isNull().alias(f"n{i}"))
        filled = F.coalesce(v, F.lit(_default(dtype)).cast(dtype))
        if desc:
            if not isinstance(dtype, T.NumericType):
                raise TypeError(f"descending key {c} must be numeric")
            filled = -filled
        fields.append(filled.alias(f"v{i}"))
    return fields


def order_key(df: DataFrame, order: Order) -> Column:
    """A NULL-free struct whose ascending order is ``order`` with NULLs last."""
    return F.struct(*_key_fields(order, df.schema, lambda i, c, dtype: F.col(c)))


def order_key_of(df: DataFrame, order: Order, values: Sequence[object]) -> Column:
    """``order_key`` of one fixed key, typed like ``df``'s columns."""
    return F.struct(*_key_fields(order, df.schema, lambda i, c, dtype: F.lit(values[i]).cast(dtype)))


def rank_of_rows(df: DataFrame, chosen: DataFrame, order: Order, out: str = "rank") -> DataFrame:
    """The all-time ``global_rank`` of a few chosen rows without ranking everything.

    ``chosen`` must be small (a top-k): its rows and one count per row pass
    through the driver. One aggregate over ``df`` counts, for each chosen key,
    the rows sorting strictly ahead of it (a struct comparison decided at the
    first differing column); rows tied with it in every column take the next
    places, which is the numbering ``global_rank`` gives. Cost: the pass that
    finds ``chosen`` plus one counting pass, and no sort or shuffle of ``df``.
    """
    cols = [c for c, _ in order]
    fetched = chosen.collect()
    schema = T.StructType([*chosen.schema.fields, T.StructField(out, T.LongType(), True)])
    spark = df.sparkSession
    if not fetched:
        return spark.createDataFrame([], schema)
    keys = list(dict.fromkeys(tuple(r[c] for c in cols) for r in fetched))
    row_key = order_key(df, order).alias("_k")
    aggs = [F.count(F.when(F.col("_k") < order_key_of(df, order, k), 1)).alias(f"b{i}") for i, k in enumerate(keys)]
    before = df.select(row_key).agg(*aggs).first()
    index = {k: i for i, k in enumerate(keys)}
    placed: dict[tuple, int] = {}
    ranked = []
    for r in fetched:
        k = tuple(r[c] for c in cols)
        placed[k] = placed.get(k, 0) + 1
        ranked.append((*r, before[index[k]] + placed[k]))
    return spark.createDataFrame(ranked, schema)
