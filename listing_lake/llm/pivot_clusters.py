"""Clusters of embedding vectors in whole numbers, with a table of pivot distances that spares most of the work.

Vectors are assigned to the nearest of a few centroids, and centroids move to the middle of their vectors, for a fixed
number of rounds.  A few fixed vectors serve as pivots.  Each vector's distance to them is stored once (the LAESA
table).  In every round a centroid's distance to a pivot differs from the vector's by no more than the vector and the
centroid are apart, so most centroids are ruled out by subtraction; only the rest get an exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.tables import drop, saved
from listing_lake.session import table_path

#: Components are multiplied by this before they are rounded down.
SCALE = 256

#: Scaled components from here on would have squared distances beyond a 64-bit number.
TOO_LARGE = 2**27

PIVOTS = 8


def whole_vectors(rows: DataFrame, key: str, vector: str, length: int) -> DataFrame:
    """Rows with a vector of this length whose components are all finite, in whole numbers: ``id`` and ``vector``."""
    scaled = F.transform(F.col(f"`{vector}`").cast("array<double>"), lambda x: x * SCALE)
    # A null component is not counted as small, nor is NaN, which Spark holds to be larger than any number.
    small = F.size(F.filter(scaled, lambda x: (x >= -TOO_LARGE) & (x < TOO_LARGE)))
    return (rows.where((F.size(f"`{vector}`") == length) & (small == length))
            .select(F.col(f"`{key}`").cast("long").alias("id"), F.transform(scaled, lambda x: F.floor(x).cast("int"))
                    .alias("vector")))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, one row each; a vector without an id comes last."""
    drawn = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(),
                            "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in drawn], np.int64)


def spread_pivots(centroids: np.ndarray, count: int) -> np.ndarray:
    """Centroids that lie far apart: each next one has the largest sum of distances to those before."""
    chosen, sums = [0], np.zeros(len(centroids))
    while len(chosen) < min(count, len(centroids)):
        sums += np.sqrt(((centroids - centroids[chosen[-1]]).astype(float) ** 2).sum(1))
        sums[chosen] = -1
        chosen.append(int(sums.argmax()))
    return centroids[chosen]


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances, exact."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smallest of equally near ones) and the squared distance to it.

    ``to_pivots`` holds the distance of each vector to each pivot.
    """
    pivot_rows = np.sqrt(np.stack([_distances(centroids, p) for p in pivots], axis=1).astype(float))
    bounds = np.zeros((len(centroids), len(vectors)))
    for k in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, k] - pivot_rows[:, k, None]), out=bounds)
    # Roots are rounded; a little less than the bound is safe.
    bounds = (bounds * (1 - 1e-9) - 1e-6).clip(0) ** 2
    cluster = bounds.argmin(0)
    distance = np.empty(len(vectors), np.int64)
    for number in range(len(centroids)):  # the most promising centroid first, so that it rules out many others
        own = np.flatnonzero(cluster == number)
        distance[own] = _distances(vectors[own], centroids[number])
    for number in range(len(centroids)):
        open_ = np.flatnonzero(bounds[number] <= distance)
        exact = _distances(vectors[open_], centroids[number])
        nearer = (exact < distance[open_]) | (exact == distance[open_]) & (number < cluster[open_])
        cluster[open_[nearer]], distance[open_[nearer]] = number, exact[nearer]
    return cluster, distance


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(kind)


def cluster_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", length: int = 64, clusters: int = 40,
                    rounds: int = 5, seed: int = 2) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after so many rounds.

    Returns ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid`` (its components).

    Vectors that are null, of another length, or with a component that is null, not finite or 2**19 and more in size
    are left out.  Equal vectors share a cluster unless the table repeats more of them than it has other ones to start
    from; of equally near centroids the one with the smallest number counts, so the later of two equal ones stays empty
    and keeps its place.  With fewer vectors than clusters each vector is a first centroid; an empty table gives an
    empty result.  Further columns are ignored.
    """
    vectors = whole_vectors(rows, key, vector, length)
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("id", *(F.lit(0).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"))), F.col("vector")
            .cast("array<long>").alias("centroid"))
    pivots = spread_pivots(centroids, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = _matrix(batch.column(1), np.int64)
                apart = np.sqrt(np.stack([_distances(own, p) for p in pivots], axis=1).astype(float))
                at = pa.array(np.arange(len(own) + 1) * len(pivots), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(at, pa.array(apart.reshape(-1)))],
                    ["id", "vector", "to_pivots"])

    table = saved(vectors.mapInArrow(measure, "id long, vector array<int>, to_pivots array<double>"))

    def assigned(batch: pa.RecordBatch, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _matrix(batch.column(1), np.int64)
        return own, *nearest(own, _matrix(batch.column(2), float), points, pivots)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], points: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(points.shape, np.int64), np.zeros(len(points), np.int64)
            for batch in batches:
                if len(batch):
                    own, cluster, _ = assigned(batch, points)
                    np.add.at(total, cluster, own)
                    count += np.bincount(cluster, minlength=len(points))
            held = np.flatnonzero(count)
            at = pa.array(np.arange(len(held) + 1) * points.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(held.astype(np.int32)), pa.array(count[held]),
                 pa.ListArray.from_arrays(at, pa.array(total[held].reshape(-1)))], ["cluster", "vectors", "total"])

        # Each task sends one row per cluster, and the driver gets one row per cluster.
        parts = table.mapInArrow(sums, "cluster int, vectors long, total array<long>")
        moved = parts.groupBy("cluster").agg(
            F.sum("vectors").alias("vectors"), *(F.sum(F.col("total")[i]).alias(f"x{i}") for i in range(length)))
        centroids = centroids.copy()
        for cluster, count, *total in moved.collect():
            centroids[cluster] = [x // count for x in total]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, cluster, distance = assigned(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    out = saved(table.mapInArrow(assign, "id long, cluster int, distance long"), table)
    inertia = dict(out.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = rows.sparkSession.createDataFrame(
        [(number, inertia[number], sum(inertia.values()), centroids[number].tolist()) for number in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return out.join(F.broadcast(facts), "cluster").select(  # one row per cluster
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, and a checksum of the cluster's centroid."""
    found = cluster_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
