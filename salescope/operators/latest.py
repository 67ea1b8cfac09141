"""Keep one row per key: resent copies dropped, the latest correction kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row per id, for inputs whose rows sharing an id are identical copies.

    Planned as an aggregate with a map-side partial step, so a heavily resent
    id is collapsed before the shuffle.
    """
    return df.dropDuplicates([id_col])


def latest_per_key(df: DataFrame, keys: Sequence[str], precedence: Sequence[str]) -> DataFrame:
    """The row with the greatest ``precedence`` tuple per key, other columns from that row.

    ``max`` over a struct compares its fields in order, so this is an
    aggregation with partial results per map task rather than a window that
    would sort a whole key group in one task. Reapplying it to its own output,
    alone or together with older rows, changes nothing.
    """
    rest = [c for c in df.columns if c not in keys and c not in precedence]
    picked = F.max(F.struct(*[F.col(c) for c in precedence], *[F.col(c) for c in rest])).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*precedence, *rest]])
