"""Tests for benchmark decontamination using the positional index. All items are synthetic."""

import hashlib
import random

import pytest

from genestrata.llm import phrase_index, queries, sql
from genestrata.llm.decontamination import (
    find_benchmark_matches,
    measure_contamination,
    drop_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    create_corpus_df,
    sort_rows,
    random_text,
    run_corpus_sql,
    read_table_rows,
)
from tests.support import assert_same_table, collect_rows

ITEM_SCHEMA = "item_id long, text string"
QUESTION = random_text(1, 25)
ITEMS = [
    (10, QUESTION),
    (9, " ".join(QUESTION.split()[10:22])),
    (9, "Éclair, K-2"),
    (2, "alone"),
    (3, "la " * 12),
    (None, "an item without id"),
    (4, None),
    (5, "?!"),
    (6, "nowhere to be found"),
]
EDGE_CASE_DOCS = [
    (
        1,
        f"{random_text(2, 9)} {QUESTION.upper().replace(' ', ', _', 12)} {random_text(3, 9)}",
    ),
    (1, "the same id, and clean"),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join([*QUESTION.split()[:10], "x", *QUESTION.split()[:10]])),
    (4, "Éclair k 2"),
    (4, "Éclair k 2"),
    (5, "éclair k 2, Éclair K 2"),
    (6, "la " * 40),
    (None, "Alone, with an item without id"),
    (7, None),
    (8, ""),
    (9, f"{random_text(4, 100_000)} {QUESTION}"),
]


@pytest.mark.parametrize("broadcast_rows", [phrase_index.BROADCAST_ROWS, 0])
def test_edge_cases_match_brute_force(
    spark, monkeypatch, many_partitions, broadcast_rows
):
    monkeypatch.setattr(phrase_index, "BROADCAST_ROWS", broadcast_rows)
    result = measure_contamination(
        create_corpus_df(spark, EDGE_CASE_DOCS),
        create_corpus_df(spark, ITEMS, ITEM_SCHEMA),
    )
    assert collect_rows(result) == sort_rows(
        brute_force.compute_contamination(EDGE_CASE_DOCS, ITEMS, 10)
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = create_corpus_df(spark, EDGE_CASE_DOCS)
    clean_df = drop_contaminated(docs, create_corpus_df(spark, ITEMS, ITEM_SCHEMA))
    assert clean_df.columns == docs.columns
    expected = [EDGE_CASE_DOCS[i] for i in (1, 2, 6, 9, 10)]
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(expected)


def test_persisted_index_supports_exact_and_proximity_search(spark, tmp_path):
    texts = ["x a b c d e", "a b c x d e", "a c b d e", "a b c x x d e", "b c d e"]
    docs = create_corpus_df(spark, list(enumerate(texts)))
    items = create_corpus_df(spark, [(7, "a b c d e")], ITEM_SCHEMA)
    phrase_index.PhraseIndex.build(docs, str(tmp_path / "index"))
    index = phrase_index.PhraseIndex.open(docs, str(tmp_path / "index"))
    assert index.postings.count() == 28
    exact_matches = [(0, "7", 1, 6)]
    assert (
        collect_rows(find_benchmark_matches(docs, items, index=index)) == exact_matches
    )
    proximity_matches = find_benchmark_matches(docs, items, slop=1, index=index)
    assert collect_rows(proximity_matches) == [
        *exact_matches,
        (1, "7", 0, 5),
        (2, "7", 0, 5),
    ]


def test_search_reads_only_partitions_containing_query_terms(spark, tmp_path):
    docs = create_corpus_df(spark, [(1, f"{random_text(1, 500)} alone")])
    index = phrase_index.PhraseIndex.build(docs, str(tmp_path))
    term_partition = index.postings.filter("position = 500").first().part
    other_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != f"part={term_partition}"
    ]
    for file in other_files:
        file.write_text("spoilt on purpose")
    result = find_benchmark_matches(
        docs, create_corpus_df(spark, [(2, "Alone")], ITEM_SCHEMA), index=index
    )
    assert len(other_files) > 20 and collect_rows(result) == [(1, "2", 500, 501)]


def test_large_digit_only_document_matches_brute_force(spark):
    rng = random.Random(0)
    items = [(n, " ".join(rng.choices("0123456789", k=30))) for n in range(200)]
    docs = [(1, " ".join([*rng.choices("0123456789", k=1_000_000), items[7][1]]))]
    result = measure_contamination(
        create_corpus_df(spark, docs), create_corpus_df(spark, items, ITEM_SCHEMA)
    )
    assert collect_rows(result) == brute_force.compute_contamination(docs, items, 10)


def test_handles_empty_input(spark):
    assert (
        measure_contamination(
            create_corpus_df(spark, []), create_corpus_df(spark, ITEMS, ITEM_SCHEMA)
        ).count()
        == 0
    )
    result = measure_contamination(
        create_corpus_df(spark, [(1, "two words")]),
        create_corpus_df(spark, [], ITEM_SCHEMA),
    )
    assert collect_rows(result) == [(1, 2, 0, [])]


def test_query_matches_sql_and_brute_force(spark, data_dir):
    result = queries.benchmark_contamination(spark, data_dir).toArrow()
    assert_same_table(result, run_corpus_sql(sql.BENCHMARK_CONTAMINATION, data_dir))
    assert any(result["contaminated"].to_pylist())
    docs = sorted(read_table_rows(data_dir, "documents", "doc_id", "text"))
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    assert sorted(zip(*result.to_pydict().values())) == [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            counts[2] > 0,
        )
        for *counts, ids in brute_force.compute_contamination(docs, items, 10)
    ]
