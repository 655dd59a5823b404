"""Tests for integer k-means and Orchard's nearest-centroid search."""

import hashlib
import math

import numpy as np
import pytest

from genestrata.llm import queries, sql
from genestrata.llm.clustering import Centroids, ClusteringConfig
from genestrata.llm.orchard import NeighborLists
from tests.llm.corpora import (
    create_corpus_df,
    sort_rows,
    run_corpus_sql,
    read_table_rows,
)
from tests.support import assert_same_table, data_folder, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def _nearest_centroid(point, centroids) -> tuple[int, int]:
    distances = [
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def _reference_kmeans(
    rows: list[tuple], settings: ClusteringConfig
) -> tuple[list, list[tuple]]:
    """Return the final centroids and ``vec_id, cluster, distance`` for each valid vector."""
    valid_rows = [
        (vec_id, [math.floor(settings.scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == settings.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]

    def sampling_key(row: tuple) -> tuple:
        digest = hashlib.sha256(f"{settings.seed}:{row[0]}".encode()).hexdigest()
        return row[0] is None, digest, row[1]

    centroids = [
        point for _, point in sorted(valid_rows, key=sampling_key)[: settings.clusters]
    ]
    for _ in range(settings.rounds):
        clusters = [[] for _ in centroids]
        for _, point in valid_rows:
            clusters[_nearest_centroid(point, centroids)[0]].append(point)
        centroids = [
            [sum(axis) // len(members) for axis in zip(*members)] or centroid
            for members, centroid in zip(clusters, centroids)
        ]
    return centroids, sort_rows(
        (vec_id, *_nearest_centroid(point, centroids)) for vec_id, point in valid_rows
    )


def _assert_matches_reference_kmeans(
    spark, rows: list[tuple], settings: ClusteringConfig
) -> list[tuple]:
    vectors, (centroids, expected) = create_corpus_df(
        spark, rows, SCHEMA
    ), _reference_kmeans(rows, settings)
    model = Centroids.fit(vectors, settings)
    assert model.points.tolist() == centroids
    assert (
        collect_rows(model.assign(vectors), "vec_id", "cluster", "distance") == expected
    )
    return collect_rows(model.describe(model.assign(vectors)))


def test_edge_cases_and_skewed_cluster_match_reference(spark):
    points = np.random.default_rng(0).normal(size=(300, 2)).round(1)
    points[::3] = points[0]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 20_000,
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    rows = [
        *enumerate([*points.tolist(), *invalid_vectors]),
        (5, [-0.001, 3.0]),
        (None, [2.0, 2.0]),
    ]
    summary = _assert_matches_reference_kmeans(
        spark, [*rows, rows[7]], ClusteringConfig(16, 3, 2, scale=4)
    )
    assert sum(size for _, _, size, *_ in summary) == 303
    assert {row[-1] for row in summary} == {sum(row[-2] for row in summary)}


def test_empty_cluster_keeps_centroid_and_cluster_count_is_capped_by_vector_count(
    spark,
):
    rows = [(1, [1.0]), (2, [1.0]), (None, [-3.0])]
    assert _assert_matches_reference_kmeans(
        spark, rows, ClusteringConfig(16, 2, 1)
    ) == [
        (0, [64], 2, 0, 0),
        (1, [64], 0, 0, 0),
        (2, [-192], 1, 0, 0),
    ]


def test_sums_and_distances_beyond_64_bits_are_exact(spark):
    rows = [(n, [3e16 + 4 * n, -1e15 * (n % 7)]) for n in range(40)]
    summary = _assert_matches_reference_kmeans(spark, rows, ClusteringConfig(2, 2, 2))
    assert summary[0][-1] > 2**64


def test_handles_empty_input_and_rejects_zero_clusters(spark):
    assert _assert_matches_reference_kmeans(spark, [], ClusteringConfig(4, 3, 2)) == []
    with pytest.raises(ValueError, match="clusters"):
        ClusteringConfig(0, 1, 1)


@pytest.mark.parametrize("dimensions", [1, 2, 8])
def test_search_is_exact_with_many_ties(dimensions):
    rng = np.random.default_rng(dimensions)
    centroids, points = (
        rng.integers(-3, 4, (count, dimensions)) for count in (25, 500)
    )
    result = NeighborLists.of(centroids).nearest(points)
    assert list(zip(result.centroid, result.distance)) == [
        _nearest_centroid(p, centroids) for p in points
    ]


def test_search_visits_tied_centroid_at_exactly_twice_the_distance():
    result = NeighborLists.of(np.array([[0], [4], [9]])).nearest(np.array([[2], [3]]))
    assert (result.centroid.tolist(), result.visited.tolist()) == ([0, 1], [2, 1])


def test_search_prunes_most_centroids_for_clustered_points():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (200, 4))
    true_clusters = rng.integers(200, size=2000)
    result = NeighborLists.of(centroids).nearest(
        centroids[true_clusters] + rng.integers(-9, 9, (2000, 4))
    )
    assert (result.centroid == true_clusters).all() and result.visited.mean() < 20


def test_query_matches_reference_and_sql(spark):
    folder = data_folder("sf0.001")
    rows = read_table_rows(folder, "embeddings", "vec_id", "embedding")
    centroids, assignments = _reference_kmeans(rows, queries.CLUSTERING)
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster) for cluster in range(16)
    ]
    result = queries.centroid_clusters(spark, folder)
    assert collect_rows(result) == [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert_same_table(
        result.toArrow(), run_corpus_sql(sql.CLUSTERS_AFTER_THREE_ROUNDS, folder)
    )
