"""Clusters of vectors equal those of a plain computation in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from stratus.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, VEC_ID string"


def plain(rows, k, rounds):
    """(vec_id, cluster, distance) by comparing every vector with every centroid in every round."""
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    ranked = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in ranked[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    place = lambda: [min(range(len(middle)), key=lambda j: (apart(v, middle[j]), j)) for _, v in kept]
    for _ in range(rounds):
        at = place()
        for j in range(len(middle)):
            inside = [v for (_, v), a in zip(kept, at, strict=True) if a == j]
            middle[j] = [sum(c) // len(inside) for c in zip(*inside, strict=True)] if inside else middle[j]
    return [(i, a, apart(v, middle[a])) for (i, v), a in zip(kept, place(), strict=True)]


def made_up(n, seed=0):
    """Vectors around a few points, with copies, ties, and rows that cannot be used."""
    rng = random.Random(seed)
    points = [[rng.gauss(0, 2) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.7) for x in rng.choice(points)]) for i in range(n)]
    rows += [(n + i, points[0]) for i in range(40)] + [(n, points[0]), (None, points[1]), (None, None), (7000, [])]
    return rows + [(8000 + i, [bad, *points[2][1:]]) for i, bad in enumerate([None, math.nan, math.inf])] + [(9000, points[0][:63])]


def found(spark, rows, **kw):
    table = spark.createDataFrame([(i, v, "other") for i, v in rows], SCHEMA)
    return centroids.group_vectors(table.repartition(5), **kw).collect()


def test_equals_full_comparison(spark):
    rows = made_up(400)
    got = found(spark, rows, k=9)
    key = lambda r: (r[0] is None, r)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in got), key=key) == sorted(plain(rows, 9, 5), key=key)
    for r in got:
        assert r.cluster_inertia == sum(o.distance for o in got if o.cluster == r.cluster)
        assert r.inertia == sum(o.distance for o in got)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(v) * 1000 for v in vector]) for i, vector in made_up(60)[:60]] + [(100, [3e5] * 64), (101, [-3e5] * 64)]
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found(spark, rows, k=5)) == sorted(plain(rows, 5, 5))


def test_few_or_no_vectors(spark):
    assert found(spark, [(1, None), (2, [1.0])]) == []
    assert [(r.vec_id, r.distance) for r in found(spark, [(1, [1.0] * 64)])] == [(1, 0)]


def test_bounds_spare_comparisons_and_change_nothing():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-500, 500, (8, 64))[rng.integers(0, 8, 900)] + rng.integers(-40, 40, (900, 64))
    rounds = [vectors[:8].copy()]
    state = np.zeros(900, np.int64), np.full(900, -1.0), np.zeros(900, np.int64)
    for _ in range(6):
        *state, own = centroids.assign(vectors, *state, centroids.History(rounds))
        full = centroids.distances(vectors, rounds[-1])
        assert (state[0] == full.argmin(1)).all() and (own == full.min(1)).all()
        rounds.append(np.array([vectors[state[0] == a].sum(0) // max(1, (state[0] == a).sum()) for a in range(8)]))
    assert (state[2] < 5).any()
