"""Clustering against a plain version that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from tillroll.llm.vector_clusters import centroid_digest, cluster, nearest_centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _expected(rows, clusters, rounds, dimensions):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept)
    centroids = [v for _, v in first[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found, total = assign(), {}
    for d, c in found:
        total[c] = total.get(c, 0) + d
    return sorted((i, c, d, total[c], sum(total.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for (i, _), (d, c) in zip(kept, found))


def _rows(n, dimensions, seed):
    values = np.random.default_rng(seed).integers(-3, 4, (n, dimensions)) / 8  # a coarse grid, so that many distances are equal
    return [(i, [float(x) for x in v]) for i, v in enumerate(values)]


def _found(spark, rows, **options):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in cluster(table, **options).withColumn("sha", centroid_digest()).drop("centroid").collect())


def test_equals_a_plain_version_with_odd_rows(spark):
    rows = _rows(400, 5, 1)
    rows += [(500, None), (501, []), (502, [1.0] * 4), (503, [1.0] * 6), (504, [1.0, None, 1.0, 1.0, 1.0]), (505, [float("nan")] * 5),
             (506, [float("-inf")] * 5), (507, [200_000.0] * 5), (508, [-0.001] * 5), *rows[:30]]
    options = {"clusters": 12, "rounds": 3, "dimensions": 5}
    assert _found(spark, rows, **options) == _expected(rows, **options)


def test_fewer_vectors_than_clusters_and_none(spark):
    for rows in (_rows(3, 64, 2), []):
        assert _found(spark, rows) == _expected(rows, 40, 5, 64)


def test_search_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(3)
    vectors, centroids = rng.integers(-4, 5, (3000, 3)), rng.integers(-4, 5, (60, 3))
    apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    best, distance = nearest_centroids(vectors, centroids)
    assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
