"""Clustering with bounds against plain k-means on whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from salescope.llm import clusters


def plain_kmeans(rows, count=16, rounds=3, dimensions=64):
    """Every vector against every centroid in every round; (id, result) pairs in input order."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, digest(f"1:{r[0]}"), r[1]))[:count]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda: [min((distance(v, c), j) for j, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        own = nearest()
        for j in range(len(centroids)):
            members = [v for (_, v), (_, k) in zip(kept, own) if k == j]
            if members:
                centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    own = nearest()
    inertia = [sum(d for d, k in own if k == j) for j in range(len(centroids))]
    return [(i, j, d, inertia[j], sum(inertia), digest(",".join(map(str, centroids[j])))) for (i, _), (d, j) in zip(kept, own)]


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(12)]
    near = lambda c: [x + rng.gauss(0, 0.08) for x in c]
    found = [(i, near(centres[i % 12])) for i in range(600)]
    found += [(1000 + i, found[3][1]) for i in range(300)]  # a third of all rows is one vector
    odd = [None, [], [0.1] * 63, [0.1] * 65, [None, *[0.1] * 63], [float("nan")] * 64, [float("inf"), *[0.0] * 63]]
    found += [(2000 + i, v) for i, v in enumerate(odd)]
    return [*found, (None, near(centres[0])), (5, found[5][1]), (5, found[6][1]), (3000, [30000.0] * 64), (3001, [0.0] * 64)]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "c", 0) for i, v in rows], "vec_id long, embedding array<double>, cluster string, distance int").repartition(5)


def test_equals_plain_kmeans(spark, rows):
    assert in_order(clusters.cluster_vectors(frame(spark, rows)).collect()) == in_order(plain_kmeans(rows))


def test_fewer_vectors_than_clusters_and_none(spark, rows):
    few = [*rows[:7], rows[0]]
    assert in_order(clusters.cluster_vectors(frame(spark, few)).collect()) == in_order(plain_kmeans(few))
    found = clusters.cluster_vectors(frame(spark, [(1, None)]))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"] and found.count() == 0


def test_huge_components_keep_their_rows(spark):
    found = clusters.cluster_vectors(frame(spark, [(1, [1e300] * 64), (2, [-1e300] * 64), (3, [0.5] * 64)]), clusters=2, rounds=1).collect()
    assert sorted(r.vec_id for r in found) == [1, 2, 3] and all(r.distance >= 0 for r in found)


def test_bounds_loosen_enough_and_by_less_than_the_drift():
    rng = np.random.default_rng(4)
    tighter = []
    for _ in range(200):
        before = rng.integers(-50, 50, (4, 3))
        after = before + rng.integers(-25, 25, (4, 3))
        radius = rng.uniform(0, 60, 4)
        found = clusters.loosening(before, after, radius)
        drift = np.sqrt(((after - before) ** 2).sum(axis=1))
        for i in range(4):
            points = rng.normal(size=(300, 3))
            points = before[i] + radius[i] * points / np.linalg.norm(points, axis=1, keepdims=True) * rng.uniform(0, 1, (300, 1)) ** 0.2
            others = [j for j in range(4) if j != i]
            closer = max((np.linalg.norm(points - before[j], axis=1) - np.linalg.norm(points - after[j], axis=1)).max() for j in others)
            assert closer <= found[i] <= drift[others].max() + 1e-6
            tighter.append(found[i] / max(drift[others].max(), 1e-9))
    assert np.mean(tighter) < 0.9


def test_most_vectors_are_not_scanned_again():
    rng = np.random.default_rng(5)
    centres = rng.integers(-60, 60, (8, 64))
    vectors = np.repeat(centres, 200, axis=0) + rng.integers(-9, 9, (1600, 64))
    centroids = centres + rng.integers(-3, 3, centres.shape)
    start = np.zeros(len(vectors), np.int64)
    own, distance, bound, ambiguous = clusters.assign(vectors, centroids, start, np.full(len(vectors), -np.inf))
    assert ambiguous.all()
    radius = np.array([np.sqrt(distance[own == j].max()) for j in range(8)])
    looser = clusters.loosening(centroids, centres, radius)
    again, _, _, ambiguous = clusters.assign(vectors, centres, own, bound - looser[own])
    assert ambiguous.mean() < 0.1 and (again == own).all()
