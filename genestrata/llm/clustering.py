"""k-means over embeddings in exact integer arithmetic, assigning points with Orchard's algorithm.

Each iteration scans the materialized points once and shuffles only per-task partial sums for each
cluster. Points are never grouped by cluster, so uneven cluster sizes do not cause skew.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    every,
    isnotnull,
    lit,
    sha2,
    try_sum,
    when,
)

from genestrata.llm import lattice, tasks
from genestrata.llm.orchard import NeighborLists
from genestrata.operators.scratch import materialize

# Centroids and their neighbour lists are broadcast to every task: about 120 MB at these limits.
MAX_CLUSTERS = 2048
MAX_DIMENSIONS = 4096

_ASSIGNMENT_SCHEMA = f"vec_id long, cluster int, distance {lattice.EXACT_DECIMAL_TYPE}, centroids_visited int"


@dataclass(frozen=True)
class ClusteringConfig:
    """Configuration for k-means clustering.

    Attributes:
        dimensions: The expected vector length. Vectors of any other length are skipped.
        scale: Each component ``x`` is quantized to the integer ``floor(scale * x)``.
        seed: The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``.
    """

    clusters: int
    rounds: int
    dimensions: int
    scale: int = 64
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            1 <= self.clusters <= MAX_CLUSTERS
            and 1 <= self.dimensions <= MAX_DIMENSIONS
        ):
            raise ValueError(
                f"use 1 to {MAX_CLUSTERS} clusters, 1 to {MAX_DIMENSIONS} dimensions"
            )

    def points(self, vectors: DataFrame) -> DataFrame:
        """Quantize the valid vectors and return them as ``vec_id, point``."""
        return lattice.quantize_vectors(vectors, self.scale, dimensions=self.dimensions)


def _init_centroids(points: DataFrame, settings: ClusteringConfig) -> np.ndarray:
    sort_key = sha2(concat(lit(f"{settings.seed}:"), col("vec_id").cast("string")), 256)
    sample = (
        points.orderBy(sort_key.asc_nulls_last(), "point")
        .select("point")
        .take(settings.clusters)
    )
    return np.array([row.point for row in sample], np.int64).reshape(
        -1, settings.dimensions
    )


def _cluster_sums(points: np.ndarray, lists: Broadcast) -> np.ndarray:
    """Return one row per cluster: the sum of its points, followed by the point count."""
    dtype = lattice.select_integer_dtype(lattice.max_abs(points) * len(points))
    augmented = np.column_stack([points, np.ones(len(points), np.int64)]).astype(
        dtype, copy=False
    )
    cluster = lists.value.nearest(points).centroid
    order = np.argsort(cluster)
    starts = tasks.run_starts(cluster[order])
    sums = np.zeros((len(lists.value.centroids), augmented.shape[1]), dtype)
    sums[cluster[order[starts]]] = np.add.reduceat(augmented[order], starts)
    return sums


def _update_centroids(centroids: np.ndarray, points: DataFrame) -> np.ndarray:
    """Move each centroid to the floored mean of its points. Empty clusters keep their centroid."""
    lists = points.sparkSession.sparkContext.broadcast(NeighborLists.of(centroids))
    shape = len(centroids), centroids.shape[1] + 1
    totals = lattice.total(points, partial(_cluster_sums, lists=lists), shape)
    lists.unpersist()
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def _assign_clusters(batches: tasks.Batches, lists: Broadcast) -> tasks.Batches:
    for block, points in lattice.blocks(batches):
        nearest = lists.value.nearest(points)
        yield pa.record_batch(
            {
                "vec_id": block["vec_id"],
                "cluster": nearest.centroid.astype(np.int32),
                "distance": lattice.to_decimal_array(nearest.distance.tolist()),
                "centroids_visited": nearest.visited.astype(np.int32),
            }
        )


@dataclass(frozen=True)
class Centroids:
    """A fitted k-means model. ``points`` holds the integer centroids, indexed by cluster.

    Inputs are DataFrames of ``vec_id, embedding``; other columns are ignored. Vectors that are
    null, have the wrong length, or contain a null or non-finite component are skipped. Rows with a
    null or duplicate id each count separately; during initialisation, null ids sort last and ties
    are broken by point. With fewer vectors than clusters, the cluster count equals the vector
    count. Empty input produces empty output.
    """

    points: np.ndarray
    settings: ClusteringConfig

    @classmethod
    def fit(cls, vectors: DataFrame, settings: ClusteringConfig) -> "Centroids":
        """Fit centroids by running Lloyd's algorithm over all vectors."""
        with tasks.job_scope(vectors.sparkSession):
            points = materialize(settings.points(vectors))
            centroids = _init_centroids(points, settings)
            for _ in range(settings.rounds if len(centroids) else 0):
                centroids = _update_centroids(centroids, points)
        return cls(centroids, settings)

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, the nearest ``cluster``, squared ``distance`` and ``centroids_visited``.

        Ties go to the lower cluster index. Distances that overflow 38 digits are null.
        """
        spark = vectors.sparkSession
        if not len(self.points):
            return spark.createDataFrame([], _ASSIGNMENT_SCHEMA)
        assign_fn = partial(
            _assign_clusters,
            lists=spark.sparkContext.broadcast(NeighborLists.of(self.points)),
        )
        return tasks.map_partitions(
            self.settings.points(vectors), assign_fn, _ASSIGNMENT_SCHEMA
        )

    def describe(self, assignments: DataFrame) -> DataFrame:
        """Return one row per cluster: ``cluster, centroid, size, cluster_inertia, inertia``.

        The last two columns sum the distances in ``assignments``, per cluster and overall. Each is
        null if any of its distances is null or the sum overflows 38 digits.
        """
        distance_sum = when(every(isnotnull("distance")), try_sum("distance"))
        cluster_stats = assignments.groupBy("cluster").agg(count("*"), distance_sum)
        sizes = [0] * len(self.points)
        inertias = [0] * len(self.points)
        for cluster, size, inertia in cluster_stats.collect():
            sizes[cluster], inertias[cluster] = size, (
                None if inertia is None else int(inertia)
            )
        total_inertia = None if None in inertias else sum(inertias)
        summary = {
            "cluster": pa.array(range(len(sizes)), pa.int32()),
            "centroid": pa.array(self.points.tolist(), pa.list_(pa.int64())),
            "size": pa.array(sizes, pa.int64()),
            "cluster_inertia": lattice.to_decimal_array(inertias),
            "inertia": lattice.to_decimal_array([total_inertia] * len(sizes)),
        }
        return assignments.sparkSession.createDataFrame(pa.table(summary))
