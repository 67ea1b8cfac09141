"""Exact k-means over embeddings that skips most distances.

Every vector carries its centroid and a lower bound on its distance to all others.
When the centroids move, that bound loosens. A plain bound loosens by the length of
the longest move. But the vectors of a cluster lie in a sphere around its centroid, and
seen from there another centroid mostly moves sideways or away, which brings it
closer by less than its move. How much less is a question of plane geometry, asked once for each
two centroids. A vector that is nearer to its own centroid than the bound stays where it is;
the others are ambiguous, and all their distances are computed.

Components are integers and sums exact, so the result does not depend on how the
vectors are spread over tasks. After each round the vectors and their bounds are written
to shared storage, and only sums per cluster reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.sources.storage import stored

#: Integers beyond this are set to it, so that squared distances of 64 components fit in 63 bits.
LARGEST = 1 << 27


def whole_numbers(vector: Column, dimensions: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless there are ``dimensions`` finite ones."""
    value = lambda x: x.cast("double")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
    number = lambda x: F.floor(F.greatest(F.least(value(x) * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    return F.when((F.size(vector) == dimensions) & finite, F.transform(vector, number))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to its row of ``centroids``, or to a single one."""
    difference = vectors - centroids
    return np.einsum("ij,ij->i", difference, difference)


def loosening(before: np.ndarray, after: np.ndarray, radius: np.ndarray, steps: int = 16) -> np.ndarray:
    """By how much the other centroids can have come closer to any vector of each cluster.

    ``radius`` is that of a sphere around ``before`` which holds the cluster. A centroid on
    its way comes closer to a point by the cosine of the angle between its course and the
    point. In the plane through the course and the sphere's centre, the sphere covers an angle
    on both sides of the centre, so the largest cosine is known. It only falls on the way,
    so taking it at the start of each of ``steps`` parts never gives too little. The
    result is negative where all others move away.
    """
    count = len(before)
    closer = np.full((count, count), -np.inf)
    for j in range(count):
        course = (after[j] - before[j]).astype(float)
        length = np.sqrt(course @ course)
        if not length:
            closer[:, j] = 0.0
            continue
        for part in range(steps):
            to_centre = before - (before[j] + course * (part / steps))
            away = np.sqrt(np.einsum("ij,ij->i", to_centre, to_centre))
            outside = away > radius
            far = np.where(outside, away, 1.0)
            off_course = np.arccos(np.clip(to_centre @ course / length / far, -1, 1))
            covered = np.arcsin(np.clip(np.where(outside, radius, 0.0) / far, 0, 1))
            cosine = np.where(outside, np.cos(np.maximum(off_course - covered, 0)), 1.0)
            closer[:, j] = (0.0 if part == 0 else closer[:, j]) + cosine * length / steps
        closer[:, j] += 1e-9 * length
    np.fill_diagonal(closer, -np.inf)
    return closer.max(axis=1, initial=-np.inf)


def assign(vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the squared distance to it, the new bound, and whether it was ambiguous.

    ``bound`` is a lower bound on the distance to every centroid but that of ``cluster``.
    Of equally near centroids the first counts.
    """
    cluster, bound = cluster.copy(), bound.copy()
    distance = squared_distances(vectors, centroids[cluster])
    # The margin covers rounding, at the price of a few more exact scans.
    ambiguous = ~(np.sqrt(distance.astype(float)) < bound - 1e-9 * np.abs(bound) - 1e-6)
    unsure = vectors[ambiguous]
    if len(unsure):
        table = np.stack([squared_distances(unsure, c) for c in centroids], axis=1)
        nearest = table.argmin(axis=1)
        cluster[ambiguous], distance[ambiguous] = nearest, table.min(axis=1)
        rest = table.astype(float)
        rest[np.arange(len(rest)), nearest] = np.inf
        bound[ambiguous] = np.sqrt(rest.min(axis=1))
    return cluster, distance, bound, ambiguous


def _assigned(state: DataFrame, centroids: np.ndarray, looser: np.ndarray, id_type: str) -> DataFrame:
    """``state`` with every vector at its nearest centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            before, bound = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            cluster, distance, bound, _ = assign(vectors, centroids, before, bound - looser[before])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cluster, pa.int32()), pa.array(bound), pa.array(distance)], names=["vec_id", "vector", "cluster", "bound", "distance"])

    return state.select("vec_id", "vector", "cluster", "bound").mapInArrow(run, f"vec_id {id_type}, vector array<int>, cluster int, bound double, distance long")


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of each cluster, rounded down, and the radius around its old centroid; an empty one stays."""
    sums = [F.sum(F.get("vector", F.lit(i)).cast("long")) for i in range(centroids.shape[1])]
    after, radius = centroids.copy(), np.zeros(len(centroids))
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)), F.max("distance"), *sums).collect():
        cluster, count, farthest, *totals = row
        after[cluster] = [total // count for total in totals]
        radius[cluster] = np.sqrt(float(farthest)) * (1 + 1e-9)
    return after, radius


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds of k-means.

    Vectors that do not have exactly ``dimensions`` components, all finite, are left out.
    Components count as ``floor(scale * x)``. The first centroids are the vectors whose ids,
    written after ``seed`` and a colon, have the smallest SHA-256; fewer vectors than
    ``clusters`` give fewer centroids, and none an empty result.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all; null beyond 63 bits) and
    ``centroid_sha256``, one row per vector. Repeated rows count as often as they occur.
    A vector without id is clustered, and starts a cluster only where ids run out.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    kept = vectors.select(F.col(id_col).alias("vec_id"), whole_numbers(F.col(vector_col), dimensions, scale).alias("vector")).where("vector is not null")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    starts = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in starts], np.int64).reshape(len(starts), dimensions)
    looser = np.zeros(len(centroids))
    state = kept.select("*", F.lit(0).alias("cluster"), F.lit(float("-inf")).alias("bound"))
    for _ in range(rounds):
        state = stored(_assigned(state, centroids, looser, id_type), "clusters")
        after, radius = _moved(state, centroids)
        centroids, looser = after, loosening(centroids, after, radius)
    state = stored(_assigned(state, centroids, looser, id_type).drop("vector", "bound"), "clusters")
    inertia = {row.cluster: int(row.inertia) for row in state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    fitting = lambda total: total if total < 1 << 63 else None
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    found = [(i, fitting(n), fitting(sum(inertia.values())), digest(centroids[i])) for i, n in inertia.items()]
    summary = state.sparkSession.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
