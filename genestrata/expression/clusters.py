"""Cluster genes by their expression across tissues, with one k-means model per experiment."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_prepend,
    avg,
    col,
    collect_list,
    element_at,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
)

from genestrata.expression.baseline import GENE_KEY, build_gene_profiles
from genestrata.expression.matrices import ACCESSION
from genestrata.functions.vectors import squared_distance
from genestrata.operators.blocks import (
    BLOCK_ROWS,
    apply_to_blocks,
    as_matrix,
    reduce_groups_to_block,
    runs_on_executors,
)
from genestrata.operators.cleaning import stack
from genestrata.operators.scratch import materialize, materialize_measured

# Each block of a large experiment is reduced to this multiple of the requested centroid count.
_OVERSAMPLING_FACTOR = 8
_ROUNDING_TOLERANCE = 1e-12


@runs_on_executors
def _fit_weighted_centroids(weighted_points: np.ndarray, count: int) -> np.ndarray:
    """Run weighted k-means++ on one block. Column 0 of the input and output holds the weights."""
    weights = weighted_points[:, 0]
    points = weighted_points[:, 1:]
    rng = np.random.default_rng(0)
    seeds = []
    sampling_weights = weights
    min_sq_distances = np.inf
    while len(seeds) < count and sampling_weights.sum() > 0:
        seeds.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - seeds[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances

    centroids, cost = np.array(seeds), np.inf
    while True:
        assignments = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(
            axis=1
        )
        prev_cost = cost
        cost = weights @ ((points - centroids[assignments]) ** 2).sum(axis=1)
        membership = (np.unique(assignments)[:, None] == assignments) * weights
        cluster_weights = membership.sum(axis=1, keepdims=True)
        centroids = membership @ points / cluster_weights
        if cost >= prev_cost:
            return np.hstack([cluster_weights, centroids])


def _init_centroids(genes: DataFrame, num_clusters: int, block_rows: int) -> DataFrame:
    def summarize_block(points: np.ndarray) -> np.ndarray:
        return _fit_weighted_centroids(points, num_clusters * _OVERSAMPLING_FACTOR)

    def fit_final_centroids(block: pd.DataFrame) -> pd.DataFrame:
        centroids = _fit_weighted_centroids(as_matrix(block), num_clusters)[:, 1:]
        return pd.DataFrame(
            {ACCESSION: block[ACCESSION].iloc[0], "centres": [centroids.tolist()]}
        )

    points_df = genes.select(
        ACCESSION,
        col("gene_id").alias("point_id"),
        array_prepend("profile", 1.0).alias("point"),
    )
    return apply_to_blocks(
        reduce_groups_to_block(points_df, ACCESSION, summarize_block, block_rows),
        [ACCESSION],
        fit_final_centroids,
        f"{ACCESSION} string, centres array<array<double>>",
    )


def _compute_centroids(assignments_df: DataFrame) -> DataFrame:
    """Return each experiment's centroids (``centres``) and min gene id per cluster (``names``)."""
    centroids_df = (
        assignments_df.select(
            *GENE_KEY, "cluster", posexplode("profile").alias("place", "z_score")
        )
        .groupBy(ACCESSION, "cluster", "place")
        .agg(F.min("gene_id").alias("gene_id"), avg("z_score").alias("mean"))
        .groupBy(ACCESSION, "cluster")
        .agg(
            F.min("gene_id").alias("names"),
            sort_array(collect_list(struct("place", "mean")))["mean"].alias("centres"),
        )
    )
    sorted_clusters = sort_array(collect_list(struct("cluster", "names", "centres")))
    return centroids_df.groupBy(ACCESSION).agg(
        sorted_clusters["cluster"].alias("clusters"),
        *(sorted_clusters[n].alias(n) for n in ("names", "centres")),
    )


def _with_centroid_distances(genes: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Add squared distances to the experiment's centroids and the 1-based index of the nearest."""
    sq_distances = transform(
        "centres", lambda centroid: squared_distance(centroid, "profile")
    )
    distances_df = genes.join(materialize(centroids_df), ACCESSION).withColumn(
        "gaps", sq_distances
    )
    return distances_df.withColumn("nearest", array_position("gaps", array_min("gaps")))


def cluster_genes(
    scores_df: DataFrame,
    num_clusters: int = 8,
    min_genes: int = 40,
    block_rows: int = BLOCK_ROWS,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each complete gene's cluster and its distance to the centroid.

    A cluster is identified by its smallest gene id.

    Spark ML fits one model at a time, but each experiment needs its own. Instead, all experiments
    are initialized at once by divide and conquer (Guha et al., 2003): blocks of genes are
    clustered, followed by their weighted centroids. Lloyd iterations then run over all genes. An
    experiment converges when reassigning its genes would reduce its sum of squared distances by a
    fraction smaller than ``tolerance``.
    """
    genes = build_gene_profiles(scores_df, "z_score", min_genes)
    initial_df = _with_centroid_distances(
        genes, _init_centroids(genes, num_clusters, block_rows)
    )
    active_df = materialize(initial_df.select(*GENE_KEY, "profile", "nearest"))
    cluster_index = array_position("clusters", col("cluster")).cast("int")
    converged_dfs = []
    while True:
        assignments_df = active_df.select(
            *GENE_KEY, "profile", col("nearest").alias("cluster")
        )
        state_df = _with_centroid_distances(
            assignments_df, _compute_centroids(assignments_df)
        ).select(
            *GENE_KEY,
            "profile",
            "nearest",
            element_at("names", cluster_index).alias("cluster_id"),
            element_at("gaps", cluster_index).alias("gap"),
            array_min("gaps").alias("least_gap"),
        )
        state_df = materialize(state_df)
        is_improving = (
            avg("least_gap") < avg("gap") * (1 - tolerance) - _ROUNDING_TOLERANCE
        )
        unconverged_df = (
            state_df.groupBy(ACCESSION).agg(is_improving.alias("falls")).where("falls")
        )
        unconverged_df, metrics = materialize_measured(
            unconverged_df, open=F.count("*")
        )
        converged_dfs.append(state_df.join(unconverged_df, ACCESSION, "left_anti"))
        if not metrics["open"]:
            return stack(converged_dfs).select(
                *GENE_KEY, "cluster_id", sqrt("gap").alias("distance")
            )
        active_df = state_df.join(unconverged_df, ACCESSION, "left_semi")
