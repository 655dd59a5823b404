"""Tests for word-level substring deduplication."""

import hashlib
import random
from collections import Counter

import numpy as np

from genestrata.llm import anchors, queries, sql, substring_dedup
from genestrata.llm.substring_dedup import maximal_repeats, remove_repeated_words
from genestrata.llm.suffix_tree import PrefixPlan, Subtree
from tests.llm import brute_force
from tests.llm.corpora import (
    create_corpus_df,
    sort_rows,
    random_text,
    run_corpus_sql,
    read_table_rows,
)
from tests.support import assert_same_table, collect_rows

PASSAGE = random_text(1, 60)
LONG = random_text(2, 40_000)
EDGE_CASE_DOCS = [
    (5, f"{random_text(3, 20)} {PASSAGE} {random_text(4, 20)}"),
    (7, PASSAGE.replace(" ", "\t\n ", 9) + " naïve end"),
    (7, f"{random_text(5, 30)} {random_text(5, 30)}"),
    (7, random_text(5, 30)),
    (8, " ".join(PASSAGE.split()[:12])),
    (9, " ".join(PASSAGE.split()[:13]) + " x " + " ".join(PASSAGE.split()[20:34])),
    (9, " ".join(PASSAGE.split()[:13]) + " x " + " ".join(PASSAGE.split()[20:34])),
    (-3, "la " * 50),
    (4, "la " * 13),
    (None, f"{PASSAGE} {random_text(6, 20)}"),
    (10, random_text(6, 20)),
    (11, None),
    (12, ""),
    (13, " \n"),
    (14, LONG),
    (15, f"start {LONG[5000:]} end"),
    (16, "do re mi " * 4 + "do fa"),
    (17, "so " * 3000 + "do re mi " * 1500 + "do fa " + "la " * 2000),
    (2**63 - 1, PASSAGE.upper()),
]


def test_edge_cases_match_brute_force(spark):
    expected = sort_rows(brute_force.remove_duplicate_ngrams(EDGE_CASE_DOCS, 13))
    assert (
        collect_rows(remove_repeated_words(create_corpus_df(spark, EDGE_CASE_DOCS)))
        == expected
    )


def test_skewed_prefixes_and_multiple_passes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_MAX_LISTED_PREFIXES", 6)
    monkeypatch.setattr(substring_dedup, "_MIN_WAVE_BYTES", 1)
    docs = [
        (n, f"{random_text(n, n % 9, 3)} a b c d e {random_text(-n, n % 7, 40)}")
        for n in range(90)
    ]
    result_df = remove_repeated_words(
        create_corpus_df(spark, docs), min_words=4, group_suffixes=16
    )
    assert collect_rows(result_df) == sort_rows(
        brute_force.remove_duplicate_ngrams(docs, 4)
    )


def test_repeats_are_reported_at_their_full_length(spark):
    words = random_text(7, 3000).split()
    docs = [
        (1, " ".join(words)),
        (2, " ".join(["x", *words, "y"])),
        (3, " ".join(words[100:150])),
    ]
    assert collect_rows(maximal_repeats(create_corpus_df(spark, docs))) == [
        (1, 0, 112, 2, 1),
        (1, 100, 150, 3, 1),
        (1, 138, 3000, 2, 1),
        (2, 1, 113, 2, 1),
        (2, 101, 151, 3, 1),
        (2, 139, 3001, 2, 1),
        (3, 0, 50, 3, 1),
    ]


def test_empty_input(spark):
    assert remove_repeated_words(create_corpus_df(spark, [])).count() == 0


def test_query_matches_sql_and_brute_force(spark, data_dir):
    actual = queries.substring_dedup(spark, data_dir).toArrow()
    assert_same_table(
        actual, run_corpus_sql(sql.WORDS_KEPT_AFTER_SUBSTRING_DEDUP, data_dir)
    )
    assert hashlib.sha256(b"").hexdigest() in actual["kept_sha256"].to_pylist()
    docs = sorted(read_table_rows(data_dir, "documents", "doc_id", "text"))
    assert sorted(zip(*actual.to_pydict().values())) == [
        (*id_and_counts, hashlib.sha256(kept_text.encode()).hexdigest())
        for *id_and_counts, kept_text in brute_force.remove_duplicate_ngrams(docs, 13)
    ]


def test_subtree_branches_where_adjacent_suffixes_differ():
    suffixes = np.array([[2, 1, 1], [1, 2, 3], [2, 1, 1], [1, 2, 1], [1, 3, 1]])
    tree = Subtree.grow(suffixes)
    assert (tree.leaves.tolist(), tree.forks.tolist()) == (
        [3, 1, 4, 0, 2],
        [-1, 2, 1, 0, 3],
    )
    assert tree.nodes_from(2).sizes.tolist() == [2, 1, 2]


def test_only_skewed_prefixes_are_extended():
    symbols = np.array([1, 2, 1, 3, 2, 3], np.uint64)
    starts = np.arange(5)
    unigram_hashes, _ = PrefixPlan((None,)).prefixes(symbols.take, starts)
    plan = PrefixPlan().extended(unigram_hashes[:1]).extended(np.empty(0, np.uint64))
    hashes, skewed = plan.prefixes(symbols.take, starts)
    assert sorted(Counter(hashes.tolist()).values()) == [1, 1, 1, 2]
    assert hashes[1] == hashes[4] and not len(skewed)


def test_each_window_has_one_anchor_shared_by_identical_windows():
    rng = random.Random(0)
    docs = [bytes(rng.choices(b"ab", k=size)) for size in (11, 12, 0, 70_000, 30)]

    def to_symbols(texts):
        return np.frombuffer(b"".join(texts), np.uint8), np.array(
            [len(text) for text in texts]
        )

    window_positions, anchor_by_window = [], {}
    for anchor in anchors.AnchorRule(to_symbols, window=12, gram=4).anchors(docs):
        for offset in range(anchor["start"], anchor["stop"]):
            window_positions.append((anchor["owner"], offset))
            anchor_key = anchor["fingerprint"], anchor["position"] - offset
            assert (
                anchor_by_window.setdefault(
                    docs[anchor["owner"]][offset : offset + 12], anchor_key
                )
                == anchor_key
            )
    assert window_positions == [
        (row, offset) for row, doc in enumerate(docs) for offset in range(len(doc) - 11)
    ]
