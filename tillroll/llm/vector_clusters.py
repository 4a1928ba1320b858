"""Clusters vectors around centroids, with exact whole-number arithmetic.

The nearest centroid is found by Orchard's search: every centroid has a list of the others, nearest first. A vector goes
along the list of the best centroid so far and jumps to a closer one's list as soon as it meets it. It stops where
centroids are over twice as far from the best one as the vector itself: by the triangle inequality none of them is closer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import stored

CLUSTERS, ROUNDS = 40, 5
DIMENSIONS = 64
SCALE = 256
LIMIT = 1 << 26  # of a scaled component: four times a squared distance then fits 64 bits
SEED = 2


def scaled_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``vector``, whose components are the floor of ``SCALE`` times the embedding's.

    Embeddings that are null, of another length or have a null or non-finite component are left out, and so are those with
    a component of 262,144 or more, whose distances don't fit a long.
    """
    whole = embeddings.select("vec_id", F.transform("embedding", lambda x: x.cast("double") * SCALE).alias("vector")).where(
        (F.size("vector") == dimensions) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False))))
    return whole.select("vec_id", F.transform("vector", lambda x: F.floor(x).cast("int")).alias("vector"))


def cluster(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """Per vector: ``vec_id``, ``cluster``, its squared ``distance`` from the centroid, ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all vectors) and ``centroid``, the components of the final centroid.

    The first centroids are the vectors whose ids have the smallest hashes; vectors that repeat an id count each, and those
    without an id come last. In each round every centroid moves to the floor of its vectors' mean. Equally near centroids:
    the smaller number. With fewer vectors than ``clusters``, each is a first centroid. A sum that doesn't fit a long is null.
    """
    vectors = stored(scaled_vectors(embeddings, dimensions), "vectors")
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = vectors.select("vector", order.alias("hash")).orderBy(F.col("hash").asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, dimensions)
    for _ in range(rounds):
        sums = vectors.mapInArrow(_summed(centroids), "cluster int, component int, total long").groupBy("cluster", "component").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        totals = {(r.cluster, r.component): int(r.total) for r in sums.collect()}  # one for each component of a centroid
        for c, n in [(c, n) for (c, component), n in totals.items() if component == dimensions]:
            centroids[c] = [totals[c, i] // n for i in range(dimensions)]

    assigned = stored(vectors.mapInArrow(_assigned(centroids), f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"), "clusters")
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [(c, _as_long(n), _as_long(sum(sums.values())), centroids[c].tolist()) for c, n in sums.items()]
    found = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _as_long(value: int) -> int | None:
    return value if value < 1 << 63 else None


def centroid_digest(components: str = "centroid"):
    """The SHA-256 of the components as decimal numbers joined by commas."""
    return F.sha2(F.array_join(F.transform(components, lambda x: x.cast("string")), ",").cast("binary"), 256)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each vector and their squared distance; all vectors search in step."""
    apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    neighbours = np.argsort(apart, axis=1, kind="stable")
    best, at = np.zeros(len(vectors), dtype=np.int64), np.zeros(len(vectors), dtype=np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(vectors), len(centroids)), dtype=bool)
    visited[:, 0] = True
    active = np.arange(len(vectors))
    while len(active):
        candidate = neighbours[best[active], at[active]]
        near = apart[best[active], candidate] <= 4 * distance[active]
        active, candidate = active[near], candidate[near]
        at[active] += 1
        new = ~visited[active, candidate]
        rows, candidate = active[new], candidate[new]
        visited[rows, candidate] = True
        found = ((vectors[rows] - centroids[candidate]) ** 2).sum(axis=1)
        closer = (found < distance[rows]) | (found == distance[rows]) & (candidate < best[rows])
        rows = rows[closer]
        best[rows], distance[rows], at[rows] = candidate[closer], found[closer], 0
        active = active[at[active] < len(centroids)]
    return best, distance


def _vectors_in(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def _assigned(centroids: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = nearest_centroids(_vectors_in(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(best, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return assign


def _summed(centroids: np.ndarray) -> Callable:
    """Per cluster of a task, the sum of each component and, as the component after the last, the number of vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for batch in batches:
            vectors = _vectors_in(batch, centroids.shape[1])
            best, _ = nearest_centroids(vectors, centroids)
            np.add.at(totals, best, np.pad(vectors, ((0, 0), (0, 1)), constant_values=1))
        cluster, component = totals[:, -1].nonzero()[0], np.arange(totals.shape[1])
        columns = [np.repeat(cluster, len(component)).astype(np.int32), np.tile(component, len(cluster)).astype(np.int32), totals[cluster].ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "component", "total"])

    return add
