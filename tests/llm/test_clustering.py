"""Clustering against plain k-means in Python integers."""

import hashlib

import numpy as np

from linkrank.llm.clustering import Simplex, cluster_vectors, integer_vectors, nearest, with_inertia

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_clusters(vectors, clusters, rounds):
    """{vec_id: (cluster, distance)} and the centroids, comparing every vector with every centroid."""
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = [vectors[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for i, (_, n) in assign().items():
            members[n].append(vectors[i])
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: (n, d) for i, (d, n) in assign().items()}, centroids


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    points = centres[rng.integers(0, 6, 300)] + rng.normal(size=(300, 8)) / 5
    points[::7] = np.round(points[::7])  # ties and repeated vectors
    rows = [(i, [float(x) for x in p], 0) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    integers = {r.vec_id: r.vector for r in integer_vectors(table, width=8).collect()}
    assert integers[3] == [int(np.floor(256 * float(np.float32(x)))) for x in points[3]]
    assigned, centroids = cluster_vectors(integer_vectors(table, width=8), width=8, clusters=12, rounds=3)
    expected, expected_centroids = plain_clusters(integers, 12, 3)
    found = with_inertia(assigned).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    assert centroids.tolist() == expected_centroids
    assert {r.inertia for r in found} == {sum(d for _, d in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for n, d in expected.values() if n == r.cluster)


def test_bounds_of_the_projection_hold_and_filter():
    rng = np.random.default_rng(6)
    points = (rng.normal(size=(400, 16)) * 300).astype(np.int64)
    simplex = Simplex.over(points[:40], count=6)
    apexes = simplex.apexes(simplex.distances(points))
    for a, b in rng.integers(0, 400, (200, 2)):
        true = np.linalg.norm((points[a] - points[b]).astype(float))
        flat = ((apexes[a, :-1] - apexes[b, :-1]) ** 2).sum()
        assert np.sqrt(flat + (apexes[a, -1] - apexes[b, -1]) ** 2) <= true + 1e-6
        assert np.sqrt(flat + (apexes[a, -1] + apexes[b, -1]) ** 2) >= true - 1e-6
    cluster, distance = nearest(points, apexes, points[:40], apexes[:40])
    exact = ((points[:, None] - points[None, :40]) ** 2).sum(axis=2)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [0.5, 0.25], 1),
        (1, [0.5, 0.25], 1),
        (2, [0.5, nan], 1),
        (3, [inf, 0.0], 1),
        (4, [0.5, None], 1),
        (5, None, 1),
        (6, [], 1),
        (7, [1.0, 2.0, 3.0], 1),
        (None, [-0.5, 1e30], None),
    ]
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), width=2)
    assigned, centroids = cluster_vectors(vectors, width=2, clusters=40, rounds=2)
    assert sorted((r.vec_id or 0, r.distance) for r in assigned.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert len(centroids) == 3
    assigned, centroids = cluster_vectors(vectors.limit(0), width=2)
    assert assigned.collect() == [] and len(centroids) == 0


def test_equal_vectors_share_the_first_cluster(spark):
    rows = [(i, [0.1, 0.2], 0) for i in range(9)]
    assigned, _ = cluster_vectors(integer_vectors(spark.createDataFrame(rows, SCHEMA), width=2), width=2, clusters=4, rounds=2)
    assert {(r.cluster, r.distance) for r in assigned.collect()} == {(0, 0)}
