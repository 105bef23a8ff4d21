"""Clusters around centroids on an integer grid, exact, with a heap of expiring bounds for each cluster.

A vector's gap is how much farther its second nearest centroid is than its own.  As centroids move the gap shrinks, by
no more than its cluster's drift: the way of the own centroid plus the longest way of another.  Each cluster orders its
vectors by gap plus the drift so far, so what a round has to look at again is the front of that order.

The heaps are tables that only grow.  A round reads the entries whose gap has expired since the round before, compares
these vectors with all centroids, and writes them as new entries.  An entry counts until the drift of its cluster passes
it, so none has to be deleted.  Entries are sorted by cluster and gap, so that Parquet can skip the rest of a heap.  The
sums of the clusters change by the vectors that moved; only sums and centroids reach the driver.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.session import scratch_dir
from custodia.sources.tables import read_table

CLUSTERS, ROUNDS, SIZE, GRID = 8, 10, 64, 1024
#: Components beyond this count as this, so that squared distances fit 64 bits.
LARGEST = float(1 << 27)
#: Allowance for rounding in bounds.  A centroid on the grid moves by 1 or more, so gaps below ``LEAST_GAP`` expire with any move.
ROUNDING, LEAST_GAP = 1e-3, 0.5


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def on_grid(vector: str, size: int, grid: int) -> tuple[Column, Column]:
    """Whether ``vector`` has ``size`` finite components, and these as ``floor(grid * x)``."""
    sound = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return sound, F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * grid, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int"))


def _compared(entries: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """New heap entries: the nearest centroid of each vector, the cluster it was in, and the drift at which it expires."""
    key_type = entries.schema["key"].dataType.simpleString()

    def task(batches):
        for batch in batches:
            vectors = _matrix(batch.column(1), centroids.shape[1])
            squares = np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)
            nearest, each = squares.argmin(axis=1), np.arange(len(vectors))  # the smaller number of equals
            roots = np.sqrt(squares)
            own = roots[each, nearest]
            roots[each, nearest] = np.inf
            expires = drift[nearest] + np.maximum(roots.min(axis=1) - own, LEAST_GAP) if len(vectors) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(nearest.astype(np.int32)), batch.column(2), pa.array(expires)],
                                             ["key", "vector", "cluster", "before", "expires"])

    return entries.select("key", "vector", "cluster").mapInArrow(
        task, f"key {key_type}, vector array<int>, cluster int, before int, expires double")


def _changes(entries: DataFrame, clusters: int, size: int) -> np.ndarray:
    """What the moved vectors add to each cluster's component sums and, in the last column, to its count."""
    def task(batches):
        total = np.zeros((clusters, size + 1), np.int64)
        for batch in batches:
            vectors = np.pad(_matrix(batch.column(0), size), ((0, 0), (0, 1)), constant_values=1)
            into, out = (batch.column(i).to_numpy() for i in (1, 2))
            for cluster in range(clusters):
                total[cluster] += vectors[into == cluster].sum(axis=0) - vectors[out == cluster].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["at", "by"])

    moved = entries.where("cluster <> before").select("vector", "cluster", "before")
    total = np.zeros(clusters * (size + 1), np.int64)
    for at, by in moved.mapInArrow(task, "at int, by long").groupBy("at").agg(F.sum("by")).collect():
        total[at] = by
    return total.reshape(clusters, size + 1)


def _between(low: np.ndarray, high: np.ndarray | None) -> Column:
    """Entries of each cluster that expire after a drift of ``low`` and not after one of ``high``."""
    heaps = []
    for cluster in range(len(low)):
        heap = (F.col("cluster") == cluster) & (F.col("expires") > float(low[cluster] + ROUNDING))
        heaps.append(heap if high is None else heap & (F.col("expires") <= float(high[cluster] + ROUNDING)))
    return reduce(Column.__or__, heaps)


def cluster_vectors(rows: DataFrame, order: Column, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, size: int = SIZE, grid: int = GRID) -> tuple[DataFrame, np.ndarray]:
    """``(key, cluster, distance)`` for each vector, with its squared distance to the nearest centroid, and the centroids.

    Vectors of another length, and those with a null or non-finite component, are left out.  The first centroids are the
    first ``clusters`` vectors by ``order``; with fewer vectors there are fewer clusters.  In each of ``rounds`` every vector
    goes to its nearest centroid, of equals to the first, and each centroid with vectors moves to the floor of their mean; then
    vectors are assigned once more.  Equal rows are separate vectors; null keys stay.  Without vectors both results are empty.
    """
    spark = rows.sparkSession
    sound, whole = on_grid(vector, size, grid)
    vectors = rows.where(sound).select(F.col(key).alias("key"), whole.alias("vector"), order.alias("_order"))
    first = vectors.orderBy(F.col("_order").asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, size)
    key_type = vectors.schema["key"].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"`{key}` {key_type}, cluster int, distance long"), centroids

    folder = scratch_dir(spark, "heaps")
    drift = passed = np.zeros(len(centroids))
    sums = np.zeros((len(centroids), size + 1), np.int64)
    expired = vectors.select("key", "vector", F.lit(-1).alias("cluster"))
    heaps: list[str] = []
    for turn in range(rounds + 1):
        heaps.append(f"{folder}/{turn}")
        _compared(expired, centroids, drift).sortWithinPartitions("cluster", "expires").write.parquet(heaps[-1])
        if turn == rounds:
            break
        sums = sums + _changes(spark.read.parquet(heaps[-1]), len(centroids), size)
        moved = np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)
        way = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        if not way.any():
            break
        others = np.array([np.delete(way, i).max(initial=0.0) for i in range(len(way))])
        centroids, passed, drift = moved, drift, drift + way + others
        expired = spark.read.parquet(*heaps).where(_between(passed, drift))

    def distances(batches):
        for batch in batches:
            own = centroids[batch.column(2).to_numpy()]
            squares = ((_matrix(batch.column(1), size) - own) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(squares)], ["key", "cluster", "distance"])

    current = spark.read.parquet(*heaps).where(_between(drift, None)).select("key", "vector", "cluster")
    found = current.mapInArrow(distances, f"key {key_type}, cluster int, distance long")
    return found.withColumnRenamed("key", key), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding: its cluster and squared distance, the sums of distances in its cluster and in all, and a digest of
    the centroid."""
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found, centroids = cluster_vectors(read_table(spark, root, "embeddings"), order)
    folder = scratch_dir(spark, "clusters")
    found.write.parquet(folder)
    found = spark.read.parquet(folder)
    # One row for each cluster; a sum beyond 64 bits is null.
    sums = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    inertia = None if None in sums.values() or sum(sums.values()) >= 1 << 63 else sum(sums.values())
    totals = spark.createDataFrame(
        [(i, sums.get(i), inertia, sha256(",".join(map(str, centroid)).encode()).hexdigest()) for i, centroid in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
