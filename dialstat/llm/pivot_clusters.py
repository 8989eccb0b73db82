"""Clusters embeddings around moving centroids, with distances to fixed pivots as bounds.

The distance of every vector to a few pivots is found once and stored with it.
By the triangle inequality, the distance between a vector and a centroid is at
least the difference of their distances to any pivot. Each round, the centroid
with the lowest bound is measured first; those whose bound is above that
distance are out, and only the others are measured. All distances that decide
are whole numbers, so the result doesn't depend on how Spark splits the table.

Vectors stay where they are: a round sends one sum per cluster and task, and the
driver sees the centroids only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialstat.llm.shared import written
from dialstat.llm.vectors import array_sums, finite, matrix, whole_numbers

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Components must stay below this after scaling, so that sums of squares fit into 64 bits.
LARGEST = 1 << 24
PIVOTS = 8


def scaled_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``x``, whole numbers, of the vectors with ``dimensions`` finite components."""
    good = finite(F.col("embedding")) & (F.size("embedding") == dimensions)
    return embeddings.where(good).select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding"), SCALE, LARGEST).alias("x"))


def first_centroids(vectors: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``seed:vec_id``, in this order."""
    place = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256)
    # At most ``clusters`` rows. Equal ids come in order of their vectors.
    rows = vectors.where("vec_id is not null").orderBy(place, "x").limit(clusters).select("x").collect()
    return np.array([row.x for row in rows], np.int64)


def far_apart(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the vectors, each as far as possible from those before it."""
    chosen = [0]
    while len(chosen) < min(n, len(vectors)):
        nearest = np.min([_distances(vectors, vectors[k]) for k in chosen], axis=0)
        chosen.append(int(np.argmax(nearest)))
    return vectors[chosen]


def _distances(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances in whole numbers."""
    apart = vectors - to
    return np.einsum("ij,ij->i", apart, apart)


def _measure_pivots(pivots: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column(1), batch.num_rows)
                to_pivots = np.sqrt(np.stack([_distances(vectors, p) for p in pivots], axis=1))
                cuts = pa.array(np.arange(batch.num_rows + 1) * len(pivots), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(cuts, pa.array(to_pivots.ravel()))], ["vec_id", "x", "to_pivots"])

    return measure


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Per vector its nearest centroid (the first of equal ones) and the squared distance, and how many were measured."""
    rows = np.arange(len(vectors))
    bounds = np.zeros((len(vectors), len(centroids)))
    for k, pivot in enumerate(pivots):
        np.maximum(bounds, np.abs(to_pivots[:, k, None] - np.sqrt(_distances(centroids, pivot))), out=bounds)
    # A little below the true bound, so that rounding never rules out the nearest one.
    bounds = bounds * (1 - 1e-9) - 1e-6
    guess = np.argmin(bounds, axis=1)
    apart = vectors - centroids[guess]
    best, cluster = np.einsum("ij,ij->i", apart, apart), guess.copy()
    left = bounds <= np.sqrt(best)[:, None]
    left[rows, guess] = False
    for number, centroid in enumerate(centroids):
        open_rows = np.flatnonzero(left[:, number])
        found = _distances(vectors[open_rows], centroid)
        closer = (found < best[open_rows]) | ((found == best[open_rows]) & (number < cluster[open_rows]))
        best[open_rows[closer]], cluster[open_rows[closer]] = found[closer], number
    return cluster, best, len(vectors) + int(left.sum())


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray):
    for batch in batches:
        if batch.num_rows:
            vectors = matrix(batch.column(1), batch.num_rows)
            yield batch, vectors, *nearest_centroids(vectors, matrix(batch.column(2), batch.num_rows), centroids, pivots)


def _sum_clusters(centroids: np.ndarray, pivots: np.ndarray):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors, cluster, _, _ in _assigned(batches, centroids, pivots):
            count += np.bincount(cluster, minlength=len(centroids))
            order = np.argsort(cluster, kind="stable")
            starts = np.flatnonzero(np.r_[True, np.diff(cluster[order]) > 0])
            total[cluster[order[starts]]] += np.add.reduceat(vectors[order], starts, axis=0)
        full = np.flatnonzero(count)
        columns = [pa.array(full.astype(np.int32)), pa.array(count[full]), pa.array(list(total[full]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "total"])

    return add_up


def _moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The mean of each cluster, rounded down by component. Empty clusters stay."""
    sums = written(vectors.mapInArrow(_sum_clusters(centroids, pivots), "cluster int, n long, total array<long>"), "cluster-sums")
    counts = sums.groupBy("cluster").agg(F.sum("n").alias("n"))
    new = centroids.copy()
    for row in array_sums(sums, "total", "decimal(38,0)", "cluster").join(counts, "cluster").collect():
        new[row.cluster, row.place] = int(row.total) // row.n
    return new


def _assign(centroids: np.ndarray, pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance, _ in _assigned(batches, centroids, pivots):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return assign


def cluster_embeddings(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: str = "2", pivots: int = PIVOTS) -> tuple[DataFrame, DataFrame]:
    """Assigns every vector to one of ``clusters`` centroids; returns vectors and centroids.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. Components
    are scaled by 256 and rounded down. The centroids start as the vectors whose
    ids have the smallest hashes with ``seed``. In each round they move to the
    mean of the vectors nearest to them, rounded down; of equally near ones, that with the
    smaller number counts, and those without vectors stay.

    The vectors come as ``vec_id, cluster, distance`` (squared), one row for each
    input row, repeats included; the centroids as ``cluster, centroid, n,
    inertia``, with a row also for those without vectors. Vectors that are NULL, of another length or hold NULL or
    non-finite components have no row. Those without an id are clustered but
    start no centroid. Fewer vectors than ``clusters`` give as many centroids as
    there are vectors with an id; without any, both tables are empty. A component of 65,536 or more
    stops the job, as its distances would not fit into 64 bits.
    """
    spark = embeddings.sparkSession
    vectors = scaled_vectors(embeddings, dimensions)
    centroids = first_centroids(vectors, clusters, seed)
    found = "vec_id long, cluster int, distance long"
    centroid_columns = "cluster int, centroid array<long>"
    if not len(centroids):
        none = spark.createDataFrame([], f"{centroid_columns}, n long, inertia long")
        return spark.createDataFrame([], found), none
    fixed = far_apart(centroids, pivots)
    vectors = written(vectors.mapInArrow(_measure_pivots(fixed), "vec_id long, x array<long>, to_pivots array<double>"), "pivot-distances")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids, fixed)
    assigned = written(vectors.mapInArrow(_assign(centroids, fixed), found), "assigned-vectors")
    sums = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("inertia"))
    table = spark.createDataFrame(list(enumerate(centroids.tolist())), centroid_columns)
    return assigned, table.join(sums, "cluster", "left").na.fill(0, ["n", "inertia"])
