"""Clusters of vectors agree with a plain-Python version on small and odd vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from batchwork.llm.clustering import CentroidSearch, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster int, id string"


def plain_clusters(rows, clusters, dims, rounds, scale=64, seed=1):
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
             if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    def digest(row):
        named = row[0] is not None
        return not named, hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest() if named else "", row[1]

    centroids = [v for _, v in sorted(whole, key=digest)[:clusters]]
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in whole:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(column) // len(group) for column in zip(*group)] if group else c
                     for group, c in zip(groups, centroids)]
    return sorted(((i, *reversed(nearest(v))) for i, v in whole), key=str), centroids


@pytest.mark.parametrize("spread", [0.05, 1, 300])
def test_clusters_match_plain_python(spark, spread):
    # Few different values give many ties; the last rows are not vectors, or have no id.
    draw = random.Random(spread)
    rows = [(i, [round(draw.gauss(i % 3, spread), 2) for _ in range(4)]) for i in range(300)]
    rows += [(i, rows[i][1]) for i in range(20)] + [(None, rows[5][1]), (None, [0.0, -1.0, 2.0, 3.0])]
    rows += [(900, None), (901, []), (902, [1.0]), (903, [1.0, None, 1.0, 1.0]), (904, [math.nan] * 4),
             (905, [0.0, math.inf, 0.0, 0.0]), (906, [1.0] * 5)]
    table = spark.createDataFrame([(i, v, 0, "") for i, v in rows], SCHEMA).repartition(3)
    assigned, centroids = cluster_vectors(table, clusters=7, dims=4, rounds=2)
    expected, expected_centroids = plain_clusters(rows, 7, 4, 2)
    assert centroids.tolist() == expected_centroids
    assert sorted(map(tuple, assigned.collect()), key=str) == expected


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [3.0, 2.0], 0, "")], SCHEMA)
    assigned, centroids = cluster_vectors(table, clusters=5, dims=2)
    assert len(centroids) == 2 and {row.distance for row in assigned.collect()} == {0}
    assigned, centroids = cluster_vectors(table, clusters=5, dims=3)
    assert len(centroids) == 0 and assigned.collect() == []


def test_search_rules_out_no_nearest_centroid():
    draw = np.random.default_rng(3)
    for size in (1, 3, 1000, 1 << 27):
        centroids = draw.integers(-size, size, (40, 6), endpoint=True)
        centroids[20:] = centroids[:20]  # each has a twin with the same distance
        vectors = draw.integers(-size, size, (500, 6), endpoint=True)
        number, distance = CentroidSearch(centroids).nearest(vectors)
        every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
