"""Tests for nearest-neighbor search by inner product."""

import math
import tracemalloc
from dataclasses import replace

import numpy as np

from genestrata.llm import queries, vector_search
from genestrata.llm.kmeans_tree import KMeansTree
from genestrata.llm.vector_search import SearchConfig, nearest_neighbors
from tests.llm.corpora import create_corpus_df, read_table_rows
from tests.support import data_folder, create_df, collect_rows

SCHEMA = "vec_id long, embedding array<double>"
COLUMNS = "query_id", "rank", "vec_id", "score"


def _exact_top_k(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    neighbors = []
    for query_id, query in sorted(zip(ids.tolist(), vectors), key=lambda row: row[0]):
        if query_id % query_stride == 0:
            scores = np.cumsum(vectors * query, axis=1)[:, -1]
            order = np.lexsort((ids, -scores))
            top_k = order[ids[order] != query_id][:k]
            neighbors += [
                (query_id, rank, ids[index], scores[index])
                for rank, index in enumerate(top_k, 1)
            ]
    return neighbors


def _recall(actual: list[tuple], exact: list[tuple]) -> float:
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    neighbor_sets = (
        {(query, *neighbor) for query, _, *neighbor in rows} for rows in (actual, exact)
    )
    return len(set.intersection(*neighbor_sets)) / len(exact)


def _generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 16))[rng.integers(30, size=count)]
    return (centroids + 0.3 * rng.normal(size=(count, 16))) * rng.uniform(
        0.5, 2, (count, 1)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [9.0, 9.0]),
        (4, [-1.0]),
        (None, [5.0, 5.0]),
        *enumerate(
            [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]], 10
        ),
    ]
    vectors_df = create_corpus_df(spark, rows, SCHEMA)
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), k=20
    )
    assert collect_rows(neighbors_df, *COLUMNS) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_recall_holds_out_of_sample_with_many_duplicate_vectors(spark):
    points = _generate_clustered_vectors(3000)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = create_corpus_df(spark, rows, SCHEMA)
    config = SearchConfig(
        calibration_queries=150, sample_size=800, shard_rows=200, tile_queries=100
    )
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), 10, config
    )
    assert (
        _recall(collect_rows(neighbors_df, *COLUMNS), _exact_top_k(rows, 5, 10)) >= 0.9
    )


def test_leaf_size_and_tree_memory_stay_bounded_when_input_exceeds_sample(spark):
    rows = list(enumerate(_generate_clustered_vectors(20_000).tolist()))
    vectors_df = create_df(spark, rows, SCHEMA)
    config = SearchConfig(calibration_queries=100, sample_size=1000, leaf_size=20)
    layout = vector_search._Index.build(vectors_df, len(rows), 16, config).layout.value
    assert (
        layout.sizes.sum() == len(rows) and layout.sizes.max() <= 2 * config.leaf_size
    )
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), 10, config
    )
    assert (
        _recall(collect_rows(neighbors_df, *COLUMNS), _exact_top_k(rows, 100, 10))
        >= 0.9
    )

    capped_config = replace(config, tree_bytes=80_000)
    tree = vector_search._Index.build(
        vectors_df, len(rows), 16, capped_config
    ).layout.value.tree
    assert (
        capped_config.tree_bytes / 3
        < sum(column.nbytes for column in tree.columns())
        < capped_config.tree_bytes
    )


def test_high_dimensional_outliers_are_fully_scored_without_padding_other_vectors(
    spark,
):
    rows = list(enumerate(_generate_clustered_vectors(2000).tolist()))
    rows[:2] = [(0, [1.0] * 5000), (1, [0.0] * 16 + [2.0] * 20_000)]
    vectors_df = create_corpus_df(spark, rows, SCHEMA)
    tracemalloc.start()
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id = 0"), 1, SearchConfig(recall=1)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert collect_rows(neighbors_df, *COLUMNS) == [(0, 1, 1, 2.0 * (5000 - 16))]
    assert peak_bytes < 20 * 2**20


def test_empty_input_or_no_candidates_returns_no_rows(spark):
    for rows in ([], [(0, [1.0])]):
        vectors_df = create_corpus_df(spark, rows, SCHEMA)
        assert nearest_neighbors(vectors_df, vectors_df, k=3).count() == 0


def test_query_recall_is_at_least_90_percent(spark):
    folder = data_folder("sf0.1")
    exact = _exact_top_k(
        read_table_rows(folder, "embeddings", "vec_id", "embedding"), 20, 20
    )
    assert (
        _recall(collect_rows(queries.nearest_neighbors(spark, folder), *COLUMNS), exact)
        >= 0.9
    )


def test_best_bin_first_search_visits_all_leaves_and_reaches_best_leaf_early():
    points = _generate_clustered_vectors(3000)
    tree = KMeansTree.fit(points, branching=4, leaf_size=30, seed=0)
    leaf_ids = tree.leaf_of(points)
    best_leaf_ranks = []
    for query, visit_order in zip(points, map(list, tree.best_bins(points[:50]))):
        assert sorted(visit_order) == sorted(tree.leaves())
        best_leaf_ranks.append(visit_order.index(leaf_ids[np.argmax(points @ query)]))
    assert np.mean(best_leaf_ranks) < len(tree.leaves()) / 20
