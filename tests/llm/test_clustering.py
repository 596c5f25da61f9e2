"""Clusters against plain k-means in Python integers, and the curve and the boxes on their own."""

import hashlib
import math
import random
from itertools import product

import numpy as np
import pytest

from dockwise.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def _expected(rows, clusters, rounds, size):
    """One sorted row per vector as the operator returns it."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in drawn[:clusters]]

    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [(min(d), d.index(min(d))) for d in distances]

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (_, near) in zip(kept, found) if near == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[c]
    found = assign()
    inertia = [sum(d for d, near in found if near == c) for c in range(len(centroids))]
    return sorted((i, near, d, inertia[near], sum(inertia), hashlib.sha256(",".join(map(str, centroids[near])).encode()).hexdigest())
                  for (i, _), (d, near) in zip(kept, found))


@pytest.mark.parametrize("spread", [0.05, 1.0, 3000.0])
def test_clusters(spark, monkeypatch, spread):
    monkeypatch.setattr(clustering, "BLOCK_VECTORS", 20)
    pick = random.Random(5)
    homes = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + pick.gauss(0, spread) for x in pick.choice(homes)]) for i in range(500)]
    rows += [(1000 + i, [0.5] * 6) for i in range(200)] + [(2000, [0.25] * 6)] * 30
    # Made-up vectors that take no part.
    odd = [None, [], [1.0] * 5, [1.0] * 7, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("-inf")], [None] * 6]
    vectors = spark.createDataFrame([(i, v, "x", "y") for i, v in rows + list(zip(range(3000, 3010), odd))], SCHEMA)
    found = clustering.cluster_vectors(vectors, clusters=7, rounds=4, size=6)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 7, 4, 6)


def test_few_vectors_and_none(spark):
    rows = [(7, [1.0, 2.0]), (8, [-3.0, 0.0])]
    vectors = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    assert sorted(map(tuple, clustering.cluster_vectors(vectors, size=2).collect())) == _expected(rows, 8, 10, 2)
    assert clustering.cluster_vectors(vectors.limit(0), size=2).collect() == []


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_neighbours_in_turn(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)), np.uint8)
    keys = [bytes(k) for k in clustering.hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)].astype(int)
    assert len(set(keys)) == len(keys)
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_boxes_leave_out_only_far_centroids():
    pick = np.random.default_rng(1)
    left_out = 0
    for _ in range(300):
        values, centroids = pick.integers(-9, 9, (8, 3)) // pick.integers(1, 5), pick.integers(-9, 9, (6, 3))
        near = clustering.candidates(values.min(0), values.max(0), centroids)
        found = clustering.nearest(values, centroids)[0]
        assert set(found) <= set(near.tolist())
        left_out += 6 - len(near)
    assert left_out > 100
