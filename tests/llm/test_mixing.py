"""Tests for weighted source mixing."""

from collections import Counter
from dataclasses import replace

import pytest

from genestrata.llm import mixing, queries
from genestrata.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    build_mix_schedule,
    mix_sources,
    resample_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import create_corpus_df, sort_rows, random_text, read_table_rows
from tests.support import create_df, collect_rows

SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_DOCS = [
    *((n, random_text(n, 20 + n), "Zebra") for n in range(40)),
    (50, random_text(50, 30_000), "apple"),
    (51, "tiny", "é"),
    (52, None, "hollow"),
    (53, " ", "hollow"),
    (54, random_text(54, 6000), None),
    (54, random_text(54, 6000), None),
    (None, random_text(55, 900), ""),
]


def _assert_meets_targets(
    result: list[tuple], docs: list[tuple], config: MixConfig = MixConfig()
) -> None:
    source_by_doc_id = {doc_id: source for doc_id, _, source in docs}
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in docs:
        sizes[source] += len(brute_force.tokenize_on_whitespace(text))
    targets = brute_force.compute_mix_targets(sizes)
    expected = sort_rows(
        (doc_id, len(brute_force.tokenize_on_whitespace(text)))
        for doc_id, text, _ in docs
    )
    assert [row[:2] for row in result] == expected
    for doc_id, size, source_size, target, word_count, _ in result:
        source = source_by_doc_id[doc_id]
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= word_count <= 3 * size
        sampled_words[source] += word_count
    block_words = max(1, min(config.block_words, sizes.total() // config.min_slots))
    expected_counts = zip(
        (doc[0] for doc in docs), brute_force.select_mix_word_counts(docs, block_words)
    )
    assert sort_rows((row[0], row[4]) for row in result) == sort_rows(expected_counts)
    tolerance = 0.5 if block_words == 1 else 5 * block_words
    assert all(
        abs(sampled_words[source] - target) <= tolerance
        for source, target in targets.items()
    )


def test_edge_cases_meet_targets_regardless_of_partitioning(spark, set_conf):
    docs = create_corpus_df(spark, EDGE_CASE_DOCS, SCHEMA)
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    result = collect_rows(mix_sources(docs, weights))
    _assert_meets_targets(result, EDGE_CASE_DOCS)
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        collect_rows(
            mix_sources(create_corpus_df(spark, EDGE_CASE_DOCS[::-1], SCHEMA), weights)
        )
        == result
    )


def test_stride_determines_sampled_documents(spark, monkeypatch):
    docs = create_corpus_df(spark, EDGE_CASE_DOCS, SCHEMA)
    config = MixConfig(block_words=100, min_slots=1)
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    _assert_meets_targets(
        collect_rows(mix_sources(docs, weights, config)), EDGE_CASE_DOCS, config
    )
    monkeypatch.setattr(mixing, "golden_stride", lambda _point_count: 1)
    assert (
        collect_rows(mix_sources(docs, weights, config).filter("taken > 0"), "doc_id")
        == [(54,)] * 2
    )


def test_training_order_includes_each_row_once_and_preserves_proportions(spark):
    rows = [(n, random_text(n, 10), "abb"[n % 3]) for n in range(300)] * 2 + [
        (None, None, None)
    ]
    config = replace(queries.MIX, block_words=10, min_slots=1)
    result = collect_rows(
        mixing.compute_training_order(create_corpus_df(spark, rows, SCHEMA), config),
        "turn",
        "key.doc_id",
    )
    positions, ids = zip(*result)
    assert positions == tuple(range(601)) and Counter(ids) == Counter(
        row[0] for row in rows
    )
    assert all(
        abs(sum(n % 3 == 0 for n in ids[:position]) - position / 3) < 4
        for position in range(600)
    )
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 10


def test_query_meets_targets(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text", "source")
    _assert_meets_targets(collect_rows(queries.source_mix(spark, data_dir)), docs)


def test_schedule_has_equal_blocks_and_every_prefix_matches_weights(spark):
    docs = create_corpus_df(
        spark, [(n, random_text(n, 100), "abcd"[n % 4]) for n in range(120)], SCHEMA
    )
    weight_rows = [
        ("a", 1.0),
        ("b", 2.0),
        ("c", 1.0),
        ("c", 2.0),
        ("d", None),
        ("absent", 9.0),
    ]
    weights = create_df(spark, weight_rows, "source string, weight double")
    words_by_slot = Counter()
    source_by_slot = {}
    config = MixConfig(block_words=8, min_slots=1)
    for slot, offset, source, *_, word_count in collect_rows(
        build_mix_schedule(docs, weights, config)
    ):
        assert (
            offset == words_by_slot[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        words_by_slot[slot] += word_count
    assert words_by_slot == dict.fromkeys(range(1500), 8)
    slot_counts = Counter()
    for slot in range(1500):
        slot_counts[source_by_slot[slot]] += 1
        shares = {"a": 1 / 6, "b": 2 / 6, "c": 3 / 6}
        assert all(
            abs(slot_counts[source] - (slot + 1) * share) < 5
            for source, share in shares.items()
        )


def test_resampling_drops_and_repeats_whole_rows(spark):
    rows = [(n, random_text(n, 10), "rare" if n < 2 else "common") for n in range(12)]
    docs = create_corpus_df(spark, rows, SCHEMA)
    weights = create_df(
        spark, [("rare", 1.0), ("common", 1.0)], "source string, weight double"
    )
    resampled_df = resample_documents(docs, weights)
    assert resampled_df.columns == docs.columns
    copy_counts = Counter(tuple(row[:3]) for row in resampled_df.collect())
    assert copy_counts.keys() <= set(rows)
    assert (
        sorted(copy_counts.values()) == [1] * 6 + [3] * 2 and copy_counts[rows[0]] == 3
    )


def test_handles_empty_input(spark):
    docs = create_corpus_df(spark, [], SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3))).count() == 0
