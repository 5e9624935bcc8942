"""Clusters against a search through all centroids.  All vectors are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np

from ledgerline.llm import orchard


def brute(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def test_walks_end_at_the_nearest_centroid():
    rng = np.random.default_rng(8)
    for dimensions, spread in ((1, 3), (2, 4), (3, 100), (64, 1000)):
        centroids = rng.integers(-spread, spread, (30, dimensions))
        centroids[7] = centroids[3]
        vectors = np.concatenate([rng.integers(-spread, spread, (500, dimensions)), centroids])
        for found, wanted in zip(orchard.nearest_centroids(vectors, centroids), brute(vectors, centroids), strict=True):
            assert (found == wanted).all()


def test_few_centroids_are_visited_when_clusters_lie_apart(monkeypatch):
    rng = np.random.default_rng(9)
    centroids = rng.integers(-10**6, 10**6, (200, 2))
    vectors = centroids[rng.integers(0, 200, 1000)] + rng.integers(-10, 10, (1000, 2))
    compared = []
    monkeypatch.setattr(orchard, "squared", lambda d: compared.append(d.size // 2) or np.einsum("...i,...i->...", d, d))
    orchard.nearest_centroids(vectors, centroids)
    assert sum(compared) - 200 * 200 < 1000 * 200 / 4


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(10)
    good = [(i, (rng.normal(size=3) * 3).tolist()) for i in range(300)]
    good += [(300 + i, good[5][1]) for i in range(50)] + [good[0], (None, [1.0, 2.0, 3.0])]
    bad = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [1.0, float("nan"), 2.0]),
           (905, [float("-inf"), 1.0, 2.0]), (906, [1e300, 1.0, 2.0])]
    frame = spark.createDataFrame([(*r, 0) for r in good + bad], "vec_id long, vector array<double>, cluster int").repartition(4)
    found = orchard.cluster_vectors(frame, count=12, rounds=3, dimensions=3)
    vectors = np.floor(np.array([v for _, v in good]) * 256).astype(np.int64)
    start = sorted(range(len(good)), key=lambda i: (good[i][0] is None, hashlib.sha256(f"2:{good[i][0]}".encode()).hexdigest()))
    centroids = vectors[start[:12]]
    for _ in range(3):
        nearest, _ = brute(vectors, centroids)
        centroids = np.array([vectors[nearest == c].sum(axis=0) // max(1, (nearest == c).sum()) if (nearest == c).any() else centroids[c]
                              for c in range(12)])
    nearest, distance = brute(vectors, centroids)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    wanted = [(i, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), digests[c])
              for (i, _), c, d in zip(good, nearest, distance, strict=True)]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, wanted))


def test_small_tables(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.5])], "vec_id long, vector array<double>")
    assert orchard.cluster_vectors(frame, dimensions=2).first()["distance"] == 0
    assert orchard.cluster_vectors(frame, dimensions=3).count() == 0
    assert orchard.cluster_vectors(frame.limit(0), dimensions=2).count() == 0
