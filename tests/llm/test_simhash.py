"""Tests for SimHash fingerprints, bit-sliced comparison and near-duplicate grouping."""

import random
from itertools import combinations

import numpy as np
import pytest

from genestrata.llm import queries
from genestrata.llm.bit_slices import find_pairs_within_radius
from genestrata.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import create_corpus_df, sort_rows, random_text, read_table_rows
from tests.support import data_folder, collect_rows

TEXT = random_text(1, 400)
EDGE_CASE_DOCS = [
    (4, TEXT),
    (2, TEXT.upper().replace(" ", "\n\t", 5)),
    (2, TEXT.upper().replace(" ", "\n\t", 5)),
    (2, "same id, another text"),
    (None, TEXT),
    (None, "without any id"),
    (5, None),
    (6, ""),
    (7, " \n"),
    (8, "É"),
    (9, "é"),
    (10, "two words"),
    (11, random_text(2, 40_000)),
]


def _collect_unsigned_hashes(groups_df) -> list[tuple]:
    return sort_rows(
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in groups_df.collect()
    )


def test_edge_case_groups_match_brute_force(spark):
    groups_df = near_duplicate_groups(create_corpus_df(spark, EDGE_CASE_DOCS))
    assert _collect_unsigned_hashes(groups_df) == sort_rows(
        brute_force.simhash_components(EDGE_CASE_DOCS)
    )


def test_splitting_oversized_buckets_preserves_transitive_groups(spark):
    words = random_text(3, 700).split()
    docs = [(n * 37 % 151, " ".join(words[n : n + 400])) for n in range(150)]
    expected = sort_rows(brute_force.simhash_components(docs))
    assert (
        1
        < len({group for *_, group in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) / 2
    )
    assert (
        _collect_unsigned_hashes(
            near_duplicate_groups(create_corpus_df(spark, docs), bucket_size=8)
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = create_corpus_df(spark, EDGE_CASE_DOCS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [EDGE_CASE_DOCS[index] for index in (1, 3, 5, 6, 9, 10, 11, 12)]
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )


def test_empty_input(spark):
    assert near_duplicate_groups(create_corpus_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    folder = data_folder("sf0.001")
    expected = brute_force.simhash_components(
        read_table_rows(folder, "documents", "doc_id", "text")
    )
    assert collect_rows(queries.simhash_groups(spark, folder)) == [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_counters_find_exactly_the_pairs_within_radius(radius):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = [
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(300)
    ]
    buckets = np.repeat([0, 1, 2, 3], [1, 63, 170, 66])
    pair_batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), buckets, radius
    )
    assert sorted(
        pair for a, b in pair_batches for pair in zip(a.tolist(), b.tolist())
    ) == [
        (a, b)
        for a, b in combinations(range(300), 2)
        if buckets[a] == buckets[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
