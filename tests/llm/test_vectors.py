"""Clusters and whitening of embeddings, against plain versions."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from dialstat.llm.pivot_clusters import cluster_embeddings, nearest_centroids
from dialstat.llm.whitening import bidiagonal, directions, fit_whitening, singular_values, whiten_embeddings

COLUMNS = "vec_id long, embedding array<float>, cluster string, x int, n int, place int"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "c", 1, 2, 3) for i, v in vectors]
    return spark.createDataFrame(rows, COLUMNS).repartition(3, "vec_id")


def made_up_vectors(n, dimensions):
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 3, (5, dimensions))
    rows = [(i, (centres[i % 5] + draw.normal(0, 0.5, dimensions)).astype(np.float32).tolist()) for i in range(n)]
    # A third of the table is one vector.
    return [(i, rows[0][1] if i % 3 == 0 else v) for i, v in rows]


ODD = [(900, None), (901, []), (902, [1.0]), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [None] * 6)]


def plain_clusters(vectors, clusters, rounds, dimensions):
    good = [(i, [math.floor(256 * c) for c in v]) for i, v in vectors if v and len(v) == dimensions and all(c is not None and math.isfinite(c) for c in v)]
    centroids = [v for _, v in sorted(good, key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())[:clusters]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for _, v in good]

    for _ in range(rounds):
        near = assigned()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, at) in zip(good, near, strict=True) if at == k]
            if own:
                centroids[k] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    return sorted((i, k, d) for (i, _), (d, k) in zip(good, assigned(), strict=True)), centroids


@pytest.mark.parametrize("clusters", [1, 7, 300])
def test_clusters_equal_plain_version(spark, clusters):
    vectors = made_up_vectors(120, 6) + ODD
    found, centroids = cluster_embeddings(table(spark, vectors), clusters, rounds=3, dimensions=6)
    expected, means = plain_clusters(vectors, clusters, 3, 6)
    assert sorted(map(tuple, found.collect())) == expected
    rows = {r.cluster: r for r in centroids.collect()}
    assert [rows[k].centroid for k in range(len(means))] == means
    for k, row in rows.items():
        own = [d for _, at, d in expected if at == k]
        assert (row.n, row.inertia) == (len(own), sum(own))


def test_bounds_spare_distances_to_far_centroids():
    vectors = np.array([[0, 0], [1, 1], [1000, 1000], [1001, 1000]])
    to_pivots = np.sqrt(((vectors[:, None] - vectors[None, :1]) ** 2).sum(axis=2))
    cluster, distance, measured = nearest_centroids(vectors, to_pivots, vectors[[0, 2]], vectors[:1])
    assert (cluster.tolist(), distance.tolist(), measured) == ([0, 0, 1, 1], [0, 2, 0, 1], 4)


def test_no_vectors_no_rows(spark):
    for vectors in ([], ODD):
        found, centroids = cluster_embeddings(table(spark, vectors), 3, dimensions=6)
        assert found.count() == centroids.count() == 0
    assert whiten_embeddings(table(spark, [])).count() == 0
    assert whiten_embeddings(table(spark, ODD[:2])).count() == 0
    # Equal vectors don't differ in any direction.
    assert whiten_embeddings(table(spark, [(1, [1, 2]), (2, [1, 2])])).count() == 0


def test_too_large_components_stop_the_job(spark):
    with pytest.raises(Exception, match="65536 or more"):
        cluster_embeddings(table(spark, [(1, [1e9, 0])]), 1, dimensions=2)


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    vectors = made_up_vectors(200, 6) + ODD
    rows = whiten_embeddings(table(spark, vectors), 4).collect()
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in vectors[:200]])
    n = len(x)
    centred = (n * x - x.sum(axis=0)) / n
    values, vectors_of = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ vectors_of[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.zeros((n, 4))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - x.sum(axis=0)) ** 2).sum() and r.identity_error < 1e-10
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
    assert len(rows) == n * 4
    assert np.abs(found - expected * np.sign((found * expected).sum(axis=0))).max() < 1e-9


@pytest.mark.parametrize("kind", ["random", "equal", "missing", "graded", "split", "one"])
def test_singular_values_and_vectors(kind):
    draw = np.random.default_rng(1)
    left, right = (np.linalg.qr(draw.normal(size=(24, 24)))[0] for _ in range(2))
    sizes = {
        "random": draw.random(24) + 0.1,
        "equal": np.r_[np.full(10, 3.0), np.full(14, 1.0)],
        "missing": np.r_[draw.random(9) + 1, np.zeros(15)],
        "graded": 10.0 ** -np.arange(0, 12, 0.5),
        "split": np.ones(24),
        "one": np.r_[5.0, np.zeros(23)],
    }[kind]
    square = np.diag(np.arange(24, 0, -1.0)) if kind == "split" else left * sizes @ right
    diagonal, above, turn = bidiagonal(np.linalg.qr(square, mode="r"))
    values = singular_values(diagonal, above)
    true = np.linalg.svd(square)[1]
    assert np.abs(values - true).max() < 1e-13 * true[0] * 24
    values = values[values > 1e-10 * values[0]]
    found = turn @ directions(diagonal, above, values)
    assert np.abs(found.T @ found - np.eye(len(values))).max() < 1e-9
    assert np.abs(square.T @ (square @ found) - found * values**2).max() < 1e-11 * true[0] ** 2


def test_triangles_of_many_tasks_join(spark):
    vectors = [(i, v) for i, v in made_up_vectors(150, 3)]
    whole = spark.createDataFrame([(i, [int(64 * c) for c in v]) for i, v in vectors], "vec_id long, x array<long>")
    one, many = (fit_whitening(whole.repartition(k, "vec_id"), 3) for k in (1, 140))
    assert np.allclose(one.variances, many.variances, rtol=1e-12) and one.total_variance == pytest.approx(many.total_variance)
