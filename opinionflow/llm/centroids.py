"""Exact k-means over integer vectors, with most distances ruled out by Ptolemy's inequality.

For four points, the products of opposite sides bound the product of the diagonals. With two fixed
pivots p and s, the distance of a vector x to a centroid c is therefore at least
``|d(x,p) d(c,s) - d(x,s) d(c,p)| / d(p,s)``. The vectors' distances to the pivots are stored with
them once and serve every round. Only centroids whose bound does not exceed a distance already
found are compared in full, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.llm.storage import landed, stored

COMPONENTS, SCALE = 64, 256
CLUSTERS, ROUNDS, SEED = 40, 5, 2
PIVOT_PAIRS = 4
#: Vectors compared at a time.
CHUNK = 1024
#: Whole components stay below this size, so that a squared distance fits 64 bits.
LARGEST = 1 << 27
#: Bounds are lowered by this share of what they are made of, far more than rounding can add.
ROUNDING = 1e-12


class Pivots(NamedTuple):
    """``points[2 * i]`` and ``points[2 * i + 1]`` are pair ``i``; ``apart`` is the distance between them."""

    points: np.ndarray
    apart: np.ndarray


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of each vector to each point."""
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(1).astype("f8")) for p in points], 1) if len(points) else np.zeros((len(vectors), 0))


def chosen_pivots(centroids: np.ndarray, pairs: int = PIVOT_PAIRS) -> Pivots:
    """The farthest two centroids, then the farthest two of the rest, and so on."""
    apart = distances(centroids, centroids)
    chosen: list[int] = []
    while len(chosen) < 2 * pairs and apart.size and apart.max() > 0:
        pair = [int(i) for i in np.unravel_index(apart.argmax(), apart.shape)]
        chosen += pair
        apart[pair], apart[:, pair] = 0, 0
    points = centroids[chosen]
    return Pivots(points, np.array([distances(points[k:k + 1], points[k + 1:k + 2])[0, 0] for k in range(0, len(points), 2)]))


def lower_bounds(to_pivots: np.ndarray, centroids_to_pivots: np.ndarray, pivots: Pivots) -> np.ndarray:
    """What the distance of each vector to each centroid is at least."""
    bounds = np.zeros((len(to_pivots), len(centroids_to_pivots)))
    for k, apart in enumerate(pivots.apart):
        one = to_pivots[:, 2 * k, None] * centroids_to_pivots[:, 2 * k + 1]
        other = to_pivots[:, 2 * k + 1, None] * centroids_to_pivots[:, 2 * k]
        np.maximum(bounds, (np.abs(one - other) - ROUNDING * (one + other)) / apart * (1 - ROUNDING), out=bounds)
    return bounds


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the first of equals) and its squared distance."""
    bounds = lower_bounds(to_pivots, distances(centroids, pivots.points), pivots)
    likely = bounds.argmin(1)
    found = ((vectors - centroids[likely]) ** 2).sum(1)
    row, column = np.nonzero(bounds * bounds * (1 - ROUNDING) <= found[:, None])
    exact = np.full(bounds.shape, np.iinfo("i8").max)
    exact[row, column] = ((vectors[row] - centroids[column]) ** 2).sum(1)
    best = exact.argmin(1)
    return best, exact[np.arange(len(best)), best]


def _matrix(lists: pa.ListArray, width: int, kind: str) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), width)


def _pivot_batches(batches: Iterator[pa.RecordBatch], pivots: Pivots) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        far = distances(_matrix(batch.column("point"), COMPONENTS, "i8"), pivots.points)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("point"), pa.array(list(far), pa.list_(pa.float64()))],
                                         names=["id", "point", "to_pivots"])


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: Pivots) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for at in range(0, batch.num_rows, CHUNK):
        some = batch.slice(at, CHUNK)
        vectors = _matrix(some.column("point"), COMPONENTS, "i8")
        yield vectors, *nearest(vectors, _matrix(some.column("to_pivots"), len(pivots.points), "f8"), centroids, pivots)


def _sum_batches(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: Pivots) -> Iterator[pa.RecordBatch]:
    """For each centroid, the sums of its vectors' components, then their number."""
    sums = np.zeros((len(centroids), COMPONENTS + 1), "i8")
    for batch in batches:
        for vectors, best, _ in _assigned(batch, centroids, pivots):
            for k in np.unique(best):
                mine = vectors[best == k]
                sums[k] += [*mine.sum(0), len(mine)]
    used = np.flatnonzero(sums[:, -1])
    yield pa.RecordBatch.from_arrays([pa.array(used.astype("i4")), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["cluster", "sums"])


def _cluster_batches(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: Pivots) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(best, distance) for _, best, distance in _assigned(batch, centroids, pivots)]
        if found:
            best, distance = map(np.concatenate, zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best.astype("i4")), pa.array(distance)], names=["id", "cluster", "distance"])


def whole_points(vectors: DataFrame, column: str) -> DataFrame:
    """``id`` and ``point``, the whole components, of vectors with all components present and finite."""
    parts = F.transform(F.col(column), lambda x: x.cast("double"))
    usable = (F.size(parts) == COMPONENTS) & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x: Column) -> Column:
        return F.when(F.abs(x * SCALE) < LARGEST - 1, F.floor(x * SCALE).cast("int")).otherwise(
            F.raise_error(F.lit("a component is too large for exact distances")))

    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").alias("id"), F.transform(parts, whole).alias("point"))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of their ids; the driver gets ``clusters`` at most."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = points.select(key.alias("key"), "point").orderBy(F.asc_nulls_last("key"), "point").limit(clusters).collect()
    return np.array([row["point"] for row in chosen], "i8").reshape(-1, COMPONENTS)


def moved(points: DataFrame, centroids: np.ndarray, pivots: Pivots) -> np.ndarray:
    """Each centroid at the rounded-down mean of the vectors nearest to it; those without any stay."""
    parts = points.mapInArrow(partial(_sum_batches, centroids=centroids, pivots=pivots), "cluster int, sums array<bigint>")
    sums = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("sum"))
    totals = {(row["cluster"], row["pos"]): int(row["sum"]) for row in sums.collect()}
    means = [[totals[k, i] // totals[k, COMPONENTS] for i in range(COMPONENTS)] if (k, COMPONENTS) in totals else centroids[k]
             for k in range(len(centroids))]
    return np.array(means, "i8").reshape(-1, COMPONENTS)


def clustered(vectors: DataFrame, column: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
              seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each usable vector, and the centroids.

    ``vectors`` needs ``vec_id`` and ``column``; others are ignored. Vectors with missing, null or
    non-finite components, or of another length, are left out; a component of half a million or more
    is an error. Of equally near centroids the first one counts. Repeated rows weigh as often as they
    occur, a row without id can only start a cluster if too few have one, fewer vectors than
    ``clusters`` give fewer clusters, and an empty table gives no rows.
    """
    points = whole_points(vectors, column)
    centroids = first_centroids(points, clusters, seed)
    pivots = chosen_pivots(centroids)
    schema = points.select("id", "point", F.array(F.lit(0.0)).alias("to_pivots")).schema
    points = stored(points.mapInArrow(partial(_pivot_batches, pivots=pivots), schema), "pivot-distances")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(points, centroids, pivots)
    schema = points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    assigned = points.mapInArrow(partial(_cluster_batches, centroids=centroids, pivots=pivots), schema)
    return stored(assigned.withColumnRenamed("id", "vec_id"), "clusters"), centroids


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding, how far it is from the centroid, and how close its cluster is."""
    assigned, centroids = clustered(landed(spark, tables_dir, "embeddings"))
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def of_cluster(values: list, kind: str) -> Column:
        return F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1)

    return assigned.select(
        "*", of_cluster([inertia.get(k, 0) for k in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
