"""Tests for finding and removing repeated byte strings."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from genestrata.llm import interval_tree, queries, suffix_array_dedup, tasks
from genestrata.llm.suffix_array_dedup import remove_repeated_bytes, repeat_groups
from tests.llm import brute_force
from tests.llm.corpora import create_corpus_df, sort_rows, random_text, read_table_rows
from tests.support import data_folder, collect_rows

PASSAGE = random_text(1, 300)
LONG = random_text(2, 15_000)
EDGE_CASE_DOCS = [
    (1, f"{random_text(3, 50)}é{PASSAGE}ü{random_text(4, 50)}"),
    (2, f"©{PASSAGE}ÿ"),
    (3, f"<{PASSAGE[100:499]}>"),
    (4, f"<{PASSAGE[100:500]}>"),
    (4, f"<{PASSAGE[:400]}{PASSAGE[700:1100]}>"),
    (5, "a" * 400),
    (6, "b" * 401),
    (7, "xyz" * 3000),
    (8, f"{random_text(5, 100)} and again {random_text(5, 100)}"),
    (9, random_text(6, 100)),
    (9, random_text(6, 100)),
    (None, random_text(7, 100) + "!"),
    (None, random_text(7, 100) + "?"),
    (10, None),
    (11, ""),
    (12, LONG),
    (13, f"start {LONG[5000:]} end"),
]


def _collect_with_span_counts(df):
    return collect_rows(df.withColumn("spans", F.size("spans")))


def _generate_near_duplicates(count: int) -> list[tuple[int, str]]:
    rng = random.Random(0)
    shared_text = "".join(rng.choices("abcdefgh", k=40))

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(20)))

    return [
        (
            n,
            generate_noise()
            + shared_text[rng.randrange(16) : rng.randrange(22, 41)]
            + generate_noise(),
        )
        for n in range(count)
    ]


def test_edge_cases_match_brute_force(spark):
    expected = sort_rows(brute_force.remove_duplicate_byte_spans(EDGE_CASE_DOCS, 400))
    assert (
        _collect_with_span_counts(
            remove_repeated_bytes(create_corpus_df(spark, EDGE_CASE_DOCS))
        )
        == expected
    )


def test_splitting_skewed_groups_matches_brute_force(spark):
    docs = _generate_near_duplicates(120)
    result_df = remove_repeated_bytes(
        create_corpus_df(spark, docs), min_bytes=16, group_pieces=24
    )
    assert _collect_with_span_counts(result_df) == sort_rows(
        brute_force.remove_duplicate_byte_spans(docs, 16)
    )


def _generate_periodic_docs(count: int) -> list[tuple[int, str]]:
    rng = random.Random(1)

    def generate_periodic_run() -> str:
        unit = "".join(rng.choices("abcdefgh", k=rng.choice([1, 1, 2, 3, 7, 30])))
        return (unit * 70)[: rng.randrange(8, 70 if len(unit) < 30 else 30)]

    return [
        (n, "".join(generate_periodic_run() for _ in range(n % 6)))
        for n in range(count)
    ]


def test_segmented_periodic_text_with_lower_report_threshold_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_array_dedup, "_SEGMENT_WINDOWS", 37)
    docs = [*_generate_periodic_docs(50), *[(7, random_text(1, 40))] * 2]
    result_df = remove_repeated_bytes(
        create_corpus_df(spark, docs), 24, group_pieces=24, report_bytes=12
    )
    dedup_rows, report_rows = (
        brute_force.remove_duplicate_byte_spans(docs, min_bytes)
        for min_bytes in (24, 12)
    )
    assert _collect_with_span_counts(result_df) == sort_rows(
        (*row, size - len(kept_bytes))
        for row, (_, size, _, kept_bytes) in zip(dedup_rows, report_rows)
    )


@pytest.mark.parametrize("unit", [" ", "ab", "€"])
def test_large_document_with_short_period_materializes_few_runs(
    spark, monkeypatch, unit
):
    run_counts = []
    original_materialize = suffix_array_dedup.materialize_measured

    def materialize_spy(df, **metrics):
        materialized_df, observed_metrics = original_materialize(df, **metrics)
        if "runs" in materialized_df.columns:
            run_counts.append(materialized_df.agg(F.sum(F.size("runs"))).first()[0])
        return materialized_df, observed_metrics

    monkeypatch.setattr(suffix_array_dedup, "materialize_measured", materialize_spy)
    text = f"<{unit * (8_400_000 // len(unit.encode()))}>"
    result_df = remove_repeated_bytes(create_corpus_df(spark, [(1, text)]))
    assert collect_rows(result_df) == [(1, 8_400_002, [(1, 8_400_001)], b"<>")]
    assert 0 < sum(run_counts) < 2000


def test_repeat_groups_are_maximal_and_list_every_occurrence(spark, monkeypatch):
    monkeypatch.setattr(suffix_array_dedup, "_SEGMENT_WINDOWS", 7)
    inner = random_text(8, 30)
    outer = random_text(9, 30)
    docs = [
        *_generate_near_duplicates(25),
        (30, f"{outer}[{inner}]"),
        (31, f"-{outer}[{inner}]-"),
        (32, inner),
    ]
    docs.append((33, f"({'xy' * 14})"))
    doc_bytes = {doc_id: text.encode() for doc_id, text in docs}
    window_positions = defaultdict(list)
    for doc_id, content in doc_bytes.items():
        for offset, window in enumerate(brute_force.sliding_windows(content, 16)):
            window_positions[window].append((doc_id, offset))
    expected = set()
    for positions in (
        positions for positions in window_positions.values() if len(positions) > 1
    ):
        left_length = len(
            os.path.commonprefix(
                [doc_bytes[doc][:offset][::-1] for doc, offset in positions]
            )
        )
        repeat = os.path.commonprefix(
            [doc_bytes[doc][offset - left_length :] for doc, offset in positions]
        )
        digest = hashlib.sha256(repeat).hexdigest()
        expected |= {
            (digest, doc, offset - left_length, len(repeat))
            for doc, offset in positions
        }

    actual = collect_rows(repeat_groups(create_corpus_df(spark, docs), min_bytes=16))
    assert expected <= set(actual)
    groups = defaultdict(list)
    for _, doc_id, start, length in actual:
        groups[doc_bytes[doc_id][start : start + length]].append((doc_id, start))
    for repeat, positions in groups.items():
        candidates = window_positions[repeat[:16]]
        assert positions == [
            (doc, offset)
            for doc, offset in candidates
            if doc_bytes[doc].startswith(repeat, offset)
        ]
        preceding_bytes = {
            doc_bytes[doc][offset - 1 : offset] or doc for doc, offset in positions
        }
        following_bytes = {
            doc_bytes[doc][offset + len(repeat) :][:1] or doc
            for doc, offset in positions
        }
        assert len(preceding_bytes) > 1 and len(following_bytes) > 1


def test_empty_input(spark):
    assert remove_repeated_bytes(create_corpus_df(spark, [])).count() == 0


def test_repeat_groups_list_duplicate_rows_once(spark):
    docs = [(1, PASSAGE), (1, PASSAGE), (None, f"<{PASSAGE}>"), (2, None), (3, "")]
    digest = hashlib.sha256(PASSAGE.encode()).hexdigest()
    size = len(PASSAGE.encode())
    groups_df = repeat_groups(create_corpus_df(spark, docs))
    assert collect_rows(groups_df) == [(digest, 1, 0, size), (digest, None, 1, size)]


def test_query_matches_brute_force(spark):
    folder = data_folder("sf0.001")
    docs = read_table_rows(folder, "documents", "doc_id", "text")
    reported_bytes = {
        row[0]: row[1] - len(row[3])
        for row in brute_force.remove_duplicate_byte_spans(docs, 200)
    }
    assert collect_rows(queries.suffix_array_dedup(spark, folder)) == sort_rows(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            spans,
            hashlib.sha256(kept_bytes).hexdigest(),
            reported_bytes[doc_id],
        )
        for doc_id, size, spans, kept_bytes in brute_force.remove_duplicate_byte_spans(
            docs, 400
        )
    )


def test_lcp_intervals_are_yielded_in_post_order():
    intervals = list(interval_tree.iter_lcp_intervals([2, 5, 5, 1, 3], min_depth=2))
    assert intervals == [(1, 4, 5), (0, 4, 2), (4, 6, 3)]


def test_maximal_repeat_groups_non_adjacent_suffixes():
    left_contexts = [b"ppp", b"qqq", b"ppp"]
    suffixes = [b"xxa", b"xxb", b"xxc"]
    assert list(interval_tree.find_maximal_repeats(left_contexts, suffixes, 2, 5)) == [
        ([0, 2], 3, 2)
    ]


def test_chaining_scales_shuffle_partitions_with_occurrence_count(spark, monkeypatch):
    rows_per_partition = []
    original_chained = suffix_array_dedup._chained
    conf_key = "spark.sql.shuffle.partitions"

    def chained_spy(sections, min_bytes):
        rows_per_partition.append(sections.count() / int(spark.conf.get(conf_key)))
        return original_chained(sections, min_bytes)

    monkeypatch.setattr(suffix_array_dedup, "_chained", chained_spy)
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 2, raising=False)
    original_partitions = spark.conf.get(conf_key)
    docs = [(n, PASSAGE[:400]) for n in range(30)]
    actual = collect_rows(
        repeat_groups(create_corpus_df(spark, docs)), "doc_id", "start", "length"
    )
    assert actual == [(n, 0, 400) for n in range(30)]
    assert rows_per_partition == [2]
    assert spark.conf.get(conf_key) == original_partitions
