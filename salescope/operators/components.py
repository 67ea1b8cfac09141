"""Connected components of a graph given as a table of links.

Every round moves links towards the smallest node they can reach, first from the
side of the larger nodes and then from that of the smaller ones, until each
component is a star around its smallest node. The number of rounds grows with the
logarithm of the longest chain, not with its length, and no node's neighbours are
ever gathered in one place: a round is aggregates and joins over the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.sources.storage import checkpoint_root


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each node that occurs in ``links`` with the smallest node of its component.

    Returns ``node`` and ``component``. Directions, repeated links, links of a node
    to itself and links with a missing end do not matter; a node that is only linked
    to itself is not returned.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
        .checkpoint()
    )
    before, now = None, _fingerprint(edges)
    while now != before:
        edges = _small_star(_large_star(edges)).distinct().checkpoint()
        before, now = now, _fingerprint(edges)
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("low"))
    return both.where(F.col("other") > F.col("node")).join(smallest, "node").select(F.col("other").alias("high"), "low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).where(F.col("high") != F.col("low"))
    return moved.unionByName(smallest.select("high", F.col("least").alias("low")))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())
