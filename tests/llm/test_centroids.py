"""Clustering against the plain algorithm, and the bounds of the projection against distances."""

from __future__ import annotations

import numpy as np
import pytest

from tunescope.llm import centroids


def plain(points: np.ndarray, centres: np.ndarray, rounds: int):
    centres = centres.copy()
    nearest = lambda: ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        cluster = nearest().argmin(axis=1)
        for c in range(len(centres)):
            if (cluster == c).any():
                centres[c] = points[cluster == c].sum(axis=0) // (cluster == c).sum()
    apart = nearest()
    return apart.argmin(axis=1), apart.min(axis=1), centres


@pytest.mark.parametrize("pivots", [1, 4, 16])
def test_filter_keeps_the_nearest_centroid(pivots):
    rng = np.random.default_rng(7)
    points = rng.integers(-900, 900, (400, 12))
    simplex = centroids.Simplex(np.concatenate([points[:pivots], points[:2]]))  # repeated pivots add nothing
    assert len(simplex.pivots) == min(pivots if pivots > 1 else 2, 13)
    centres = points[50:58]
    apart = centroids._squares(points, centres)
    a, b = simplex.apexes(points), simplex.apexes(centres)
    flat = ((a[:, None, :-1] - b[None, :, :-1]) ** 2).sum(axis=2)
    lower, upper = (flat + (a[:, None, -1] + sign * b[None, :, -1]) ** 2 for sign in (-1, 1))
    assert (lower <= apart + 1e-3).all() and (upper >= apart - 1e-3).all()
    kept = centroids.candidates(a, b)
    assert kept[np.arange(len(points)), apart.argmin(axis=1)].all()
    assert (centroids.nearest(points, a, centres, b) == apart.argmin(axis=1)).all()


@pytest.mark.parametrize("kind", ["spread", "ties", "equal"])
def test_clusters_match_the_plain_algorithm(spark, kind):
    rng = np.random.default_rng(8)
    points = {"spread": rng.integers(-1000, 1000, (300, 5)), "ties": rng.integers(0, 2, (300, 3)), "equal": np.full((40, 3), 7)}[kind]
    points = points.astype(np.int64)
    starts = points[[0, 1, 2, 2]]  # an equal centroid gets nothing and stays
    frame = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], "id long, vector array<long>, cluster int")
    got, final = centroids.cluster_vectors(frame.repartition(3), starts, rounds=6)
    cluster, distance, expected = plain(points, starts, 6)
    assert (final == expected).all()
    assert sorted(map(tuple, got.collect())) == [(i, c, d) for i, (c, d) in enumerate(zip(cluster, distance))]


def test_nothing_to_cluster_and_values_out_of_range(spark):
    frame = spark.createDataFrame([(1, [1 << 28])], "id long, vector array<long>")
    found, _ = centroids.cluster_vectors(frame.limit(0), np.zeros((0,), np.int64), 3)
    assert found.collect() == []
    assert centroids.cluster_vectors(frame.limit(0), np.zeros((1, 1), np.int64), 3)[0].collect() == []
    with pytest.raises(Exception, match="too large"):
        centroids.cluster_vectors(frame, np.zeros((1, 1), np.int64), 3)
