"""Clusters against plain k-means, on vectors made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from opinionflow.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, point int, id string"


def plain_clusters(ids, vectors, clusters, rounds):
    """Nearest centroid and squared distance of each vector."""
    order = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"2:{ids[k]}".encode()).hexdigest())
    means = vectors[order[:clusters]]
    for at in range(rounds + 1):
        apart = ((vectors[:, None] - means) ** 2).sum(2)
        best = apart.argmin(1)
        if at == rounds:
            return best, apart.min(1), means
        means = np.array([vectors[best == k].sum(0) // (best == k).sum() if (best == k).any() else means[k] for k in range(len(means))])


@pytest.mark.parametrize(("clusters", "size"), [(7, 300), (40, 25)])
def test_clusters_equal_plain_k_means(spark, clusters, size):
    rng = np.random.default_rng(3)
    values = (rng.normal(size=(5, 64))[rng.integers(0, 5, size)] + rng.normal(size=(size, 64)) / 4).astype("f4")
    values[size // 2:size // 2 + 6] = values[0]  # copies
    rows = [(k, v.tolist(), "x", 1, "y") for k, v in enumerate(values)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [1.0] * 63 + [None], [1.0] * 63 + [float("nan")], [float("inf")] * 64]
    docs = spark.createDataFrame(rows + [(1000 + k, v, "x", 1, "y") for k, v in enumerate(odd)], SCHEMA).repartition(3)
    got, means = centroids.clustered(docs, clusters=clusters)
    best, apart, wanted = plain_clusters(range(size), np.floor(256 * values.astype("f8")).astype("i8"), clusters, 5)
    assert (means == wanted).all()
    assert sorted(map(tuple, got.collect())) == [(k, int(b), int(d)) for k, (b, d) in enumerate(zip(best, apart, strict=True))]


def test_bounds_never_exceed_the_distance():
    rng = np.random.default_rng(5)
    for scale in (2, 300, 10**8):
        vectors, means = (rng.integers(-scale, scale, (n, 64)) for n in (200, 12))
        vectors[:12] = means
        pivots = centroids.chosen_pivots(means)
        bounds = centroids.lower_bounds(centroids.distances(vectors, pivots.points), centroids.distances(means, pivots.points), pivots)
        assert (bounds ** 2 <= ((vectors[:, None] - means) ** 2).sum(2)).all() and bounds.max() > 0


def test_too_few_or_too_large(spark):
    got, means = centroids.clustered(spark.createDataFrame([], SCHEMA))
    assert got.count() == 0 and len(means) == 0
    with pytest.raises(Exception, match="too large"):
        centroids.clustered(spark.createDataFrame([(1, [1e6] * 64, "", 1, "")], SCHEMA))
