"""Clustering and its bounds against exact versions, on vectors made up for the tests."""
from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from wxcast.llm import centroid_clusters as cc

VECTORS = "vec_id long, embedding array<float>, cluster int, distance string"


def expected(rows, k, rounds, width):
    kept = [
        (i, [math.floor(64 * float(np.float32(x))) for x in v])
        for i, v in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    named = [r for r in kept if r[0] is not None]
    centroids = [v for _, v in sorted(named, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        near = [nearest(v)[1] for _, v in kept]
        for j in range(len(centroids)):
            if mine := [v for (_, v), n in zip(kept, near) if n == j]:
                centroids[j] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted(((i, *nearest(v)[::-1]) for i, v in kept), key=str), centroids


@pytest.mark.parametrize("k, rounds", [(1, 2), (5, 6), (300, 2)])
def test_clusters_equal_full_scans(spark, k, rounds):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 3, (6, 4))
    rows = [(i, (centres[i % 6] + rng.normal(0, 1, 4)).tolist()) for i in range(250)]
    rows += [(7, rows[7][1]), (8, rows[9][1]), (None, rows[3][1]), (901, None), (902, [1.0] * 3), (903, [])]
    rows += [(904, [1.0, None, 1.0, 1.0]), (905, [float("nan")] * 4), (906, [float("-inf")] * 4), (907, [0.0] * 4)]
    rows += [(i, [1e4, -1e4, 0.0, 0.0]) for i in range(1000, 1100)]  # one common vector, far from all others
    found, centroids = cc.cluster_vectors(
        spark.createDataFrame([(i, v, 9, "x") for i, v in rows], VECTORS), k, rounds, width=4
    )
    want, final = expected(rows, k, rounds, 4)
    assert sorted(map(tuple, found.collect()), key=str) == want
    assert centroids.tolist() == final


def test_no_vectors(spark):
    found, centroids = cc.cluster_vectors(spark.createDataFrame([(1, None, 1, "x")], VECTORS))
    assert found.collect() == [] and len(centroids) == 0


def test_bounds_hold_and_lose_less_than_the_whole_move():
    rng = np.random.default_rng(3)
    old = rng.normal(0, 10, (8, 5))
    new = old + rng.normal(0, 1, old.shape) * rng.choice([0, 0.1, 2], (8, 1))
    radius = rng.uniform(0, 8, 8)
    loosened = cc.loosening(old, new, radius)
    for j in range(8):
        inside = rng.normal(0, 1, (4000, 5))
        inside *= radius[j] * rng.uniform(0, 1, (4000, 1)) / np.linalg.norm(inside, axis=1, keepdims=True)
        gained = np.stack(
            [np.linalg.norm(old[j] + inside - o, axis=1) - np.linalg.norm(old[j] + inside - n, axis=1) for o, n in zip(old, new)]
        )
        gained[j] = 0
        assert gained.max() <= loosened[j] + 1e-9
    moves = np.linalg.norm(new - old, axis=1)
    others = np.array([np.delete(moves, j).max() for j in range(8)])
    assert (loosened <= others + 1e-9).all() and loosened.sum() < 0.95 * others.sum()


def test_few_vectors_are_scanned_again(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = np.eye(8) * 20
    vectors = np.floor((centres[rng.integers(0, 8, 4000)] + rng.normal(0, 1, (4000, 8))) * 64).astype(np.int64)
    first = centres.astype(np.int64) * 64 + 30
    cluster, distance, others = cc._scan(vectors, first)
    moved = np.stack([vectors[cluster == j].mean(axis=0).astype(np.int64) for j in range(8)])
    radius = np.array([np.sqrt(distance[cluster == j].max()) for j in range(8)])
    kept = np.sqrt(np.square(vectors - moved[cluster]).sum(axis=1)) < others - cc.loosening(first, moved, radius)[cluster]
    assert kept.mean() > 0.95
