"""Tests for the quality classifier and its gradient-boosted trees."""

import zlib

import numpy as np
import pytest

from genestrata.llm import queries
from genestrata.llm.boosting import BoostingConfig, Forest
from genestrata.llm.quality import STATISTICS, QualityModel, statistics
from tests.llm import brute_force
from tests.llm.corpora import (
    create_corpus_df,
    sort_rows,
    random_text,
    read_table_rows,
    write_table,
)
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id long, quality int"


def _generate_spam(seed: int) -> str:
    """Generate synthetic spam text."""
    return random_text(seed, 40 + seed).upper().replace(" ", "!!! $$$ ")


def test_edge_case_scores_depend_only_on_text(spark):
    examples = [
        (n, random_text(n, 40 + n) if n % 2 else _generate_spam(n)) for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    model = QualityModel.fit(
        create_corpus_df(spark, examples),
        create_corpus_df(spark, labels, LABEL_SCHEMA),
        max_examples=40,
    )
    high_quality_rows = [
        (1, random_text(70, 50)),
        (1, random_text(70, 50)),
        (None, random_text(70, 50)),
        (2, random_text(71, 200_000)),
    ]
    docs = create_corpus_df(
        spark,
        [*high_quality_rows, (3, _generate_spam(72)), (4, None), (5, ""), (6, " \n")],
    )
    scores = [score for _, score in collect_rows(model.scores(docs))]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1] == scores[-1] > 0.5 > scores[3]
        and scores[4] == scores[5]
    )

    filtered_df = model.keep_good(
        create_corpus_df(spark, [*high_quality_rows, (3, _generate_spam(72))])
    )
    assert filtered_df.columns == docs.columns
    assert sort_rows(row[:2] for row in filtered_df.collect()) == sort_rows(
        high_quality_rows
    )


def test_score_defaults_to_half_without_labels(spark):
    empty_df = create_corpus_df(spark, [])
    model = QualityModel.fit(empty_df, create_corpus_df(spark, [], LABEL_SCHEMA))
    assert collect_rows(model.scores(create_corpus_df(spark, [(1, "text")]))) == [
        (1, 0.5)
    ]
    assert model.scores(empty_df).count() == 0


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    result = queries.quality_scores(spark, data_dir).collect()
    assert len(result) == len(read_table_rows(data_dir, "documents", "doc_id"))
    for label in (0, 1):
        held_out_rows = [
            row for row in result if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_query_matches_brute_force_and_ignores_held_out_labels(spark, tmp_path):
    texts = [
        random_text(n, 30 + 7 * n, 50 + n) if n % 2 else _generate_spam(n)
        for n in range(24)
    ]
    # Use many votes per text so that each has a distinct mean label and no two splits tie.
    votes = [[1] * (3 + n * n % 41) + [0] * (53 - 2 * n) for n in range(24)]
    rng = np.random.default_rng(0)
    feature_subsets = [
        rng.permutation(len(STATISTICS))[:12].tolist()
        for _ in range(BoostingConfig().trees)
    ]
    examples = statistics([text.encode() for text in texts]).tolist()
    expected = brute_force.boosted_scores(
        examples, list(map(np.mean, votes)), feature_subsets
    )

    # Duplicate each text under a held-out id with a separate label.
    is_held_out = {n: zlib.crc32(str(n).encode()) % 3 == 1 for n in range(200)}
    ids_by_fold = sorted(is_held_out, key=is_held_out.get)
    ids = ids_by_fold[:24] + ids_by_fold[-24:]
    all_votes = [*votes, *([n % 2] for n in range(24))]
    docs = zip(ids, 2 * texts, map(str, ids), map(str, ids))
    labels = [
        (doc_id, vote)
        for doc_id, doc_votes in zip(ids, all_votes)
        for vote in doc_votes
    ]
    write_table(tmp_path, "documents", docs, "doc_id", "text", "lang", "source")
    folder = write_table(tmp_path, "labels", labels, "doc_id", "quality")
    assert collect_rows(queries.quality_scores(spark, folder)) == [
        (doc_id, is_held_out[doc_id], pytest.approx(score, abs=1e-9), int(score >= 0.5))
        for doc_id, score in sorted(zip(ids, 2 * expected))
    ]


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(STATISTICS, statistics([b"Go go go.\nno no\n\nno no"])[0], strict=True)
    )
    assert (stats["bytes"], stats["words"], stats["longest_word"]) == (22, 7, 3)
    assert (stats["upper_case"], stats["stutter"]) == (1 / 22, 3 / 7)
    assert (stats["closed_lines"], round(stats["repeated_lines"], 9)) == (
        1 / 3,
        round(1 / 3, 9),
    )


def test_forest_learns_feature_interaction_and_matches_manual_traversal():
    examples = np.random.default_rng(0).uniform(size=(3000, 4))
    labels = ((examples[:, 0] > 0.3) != (examples[:, 1] > 0.6)).astype(float)
    forest = Forest.fit(examples[:2000], labels[:2000], BoostingConfig())
    scores = forest.probabilities(examples[2000:])
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.95

    margin = forest.base
    internal_node_count = forest.features.shape[1]
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < internal_node_count:
            node = 2 * node + (
                2 if examples[2000, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - internal_node_count]
    assert np.isclose(scores[0], 1 / (1 + np.exp(-margin)))


def test_forest_handles_single_class_and_constant_features():
    forest = Forest.fit(np.ones((5, 3)), np.ones(5), BoostingConfig())
    assert (forest.probabilities(np.array([[0.0, 1.0, 2.0]])) > 0.8).all()
