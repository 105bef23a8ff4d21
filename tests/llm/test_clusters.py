"""Clusters against a plain assignment of every vector in every round."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F


def plain_clusters(vectors: np.ndarray, centroids: np.ndarray, rounds: int):
    squares = lambda: np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)
    for _ in range(rounds):
        nearest = squares().argmin(axis=1)
        centroids = np.array([vectors[nearest == i].sum(axis=0) // (nearest == i).sum() if (nearest == i).any() else centroid
                              for i, centroid in enumerate(centroids)])
    return squares().argmin(axis=1), squares().min(axis=1), centroids


def test_embeddings_equal_plain_rounds(spark, sf001):
    from custodia.llm.clusters import embedding_clusters

    rows = [row for row in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
            if row.embedding and len(row.embedding) == 64 and all(x is not None and math.isfinite(x) for x in row.embedding)]
    vectors = np.array([[math.floor(1024 * x) for x in row.embedding] for row in rows])
    first = sorted(range(len(rows)), key=lambda i: sha256(f"3:{rows[i].vec_id}".encode()).hexdigest())[:8]
    nearest, distance, centroids = plain_clusters(vectors, vectors[first], 10)
    digests = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    expected = sorted((row.vec_id, i, d, distance[nearest == i].sum(), distance.sum(), digests[i]) for row, i, d in zip(rows, nearest, distance))
    assert sorted(map(tuple, embedding_clusters(spark, sf001).collect())) == expected


def test_ties_and_odd_rows(spark):
    from custodia.llm.clusters import cluster_vectors

    draw = np.random.default_rng(3)
    points = draw.integers(-3, 4, (300, 2)).tolist()  # many equal vectors and equal distances
    odd_rows = [(None, [0.0, 0.0], 1), (900, None, 1), (901, [1.0], 1), (902, [1.0, None], 1), (903, [1.0, float("nan")], 1), (904, [float("inf"), 0.0], 1)]
    rows = spark.createDataFrame([(i, [float(x) for x in point], i) for i, point in enumerate(points)] + odd_rows,
                                 "vec_id long, embedding array<double>, cluster int")
    for clusters, rounds in ((5, 6), (1, 2), (400, 1)):
        found, centroids = cluster_vectors(rows, F.col("vec_id"), clusters=clusters, rounds=rounds, size=2, grid=1)
        vectors = np.array([*points, [0, 0]])
        nearest, distance, expected = plain_clusters(vectors, vectors[:clusters], rounds)
        assert (centroids == expected).all()
        key = lambda row: (row[0] is None, row[0] or 0)
        assert sorted(map(tuple, found.collect()), key=key) == sorted(zip([*range(300), None], nearest, distance), key=key)
    found, centroids = cluster_vectors(rows.limit(0), F.col("vec_id"), size=2)
    assert found.collect() == [] and len(centroids) == 0


def test_rounds_read_expired_vectors_only(spark, tmp_path):
    """Far groups keep their vectors, so later rounds write few entries."""
    from custodia.llm import clusters

    draw = np.random.default_rng(5)
    points = [[float(x) for x in draw.normal(2000 * (i % 4), 40, 2)] for i in range(400)]
    rows = spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<double>")
    written = []
    compared = clusters._compared
    clusters._compared = lambda entries, *rest: written.append(entries.count()) or compared(entries, *rest)
    try:
        clusters.cluster_vectors(rows, F.col("vec_id"), clusters=4, rounds=6, size=2, grid=1)
    finally:
        clusters._compared = compared
    assert written[0] == 400 and len(written) > 1 and sum(written[1:]) < 400
