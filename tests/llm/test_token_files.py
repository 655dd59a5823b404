"""Tests for tokenization, Huffman coding and token files."""

import heapq
import json
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from genestrata.errors import MissingInputError
from genestrata.llm import queries, tokenizing
from genestrata.llm.files import open_file, read_listing
from genestrata.llm.huffman import CanonicalCode, compute_code_lengths
from genestrata.llm.token_files import read_token_files, write_token_files
from genestrata.llm.token_format import TokenFile
from tests.llm.corpora import (
    create_corpus_df,
    sort_rows,
    random_text,
    read_table_rows,
    tokenizer_path,
)
from tests.support import collect_rows

BY_WORDS = "word_bpe_49k.json"
BY_BYTES = "byte_bpe_50k.json"
EDGE_CASE_DOCS = [
    (7, "Don't  STOP me\x0bnow,\n\n 1984 ΟΔΟΣ J\u030c \u0301 漢字 🙂 a<|endoftext|>b"),
    (-2, None),
    (3, ""),
    (4, " \t"),
    (5, "twice"),
    (5, "twice"),
    (5, "the same id"),
    (None, "no id"),
    (6, random_text(1, 30_000)),
    (8, "x" * 5000),
]


@pytest.mark.parametrize("name", [BY_WORDS, BY_BYTES])
def test_edge_case_round_trip_matches_tokenizer(spark, tmp_path, name):
    tokenizer = Tokenizer.from_file(path := tokenizer_path(name))
    listing_df = write_token_files(
        create_corpus_df(spark, EDGE_CASE_DOCS), str(tmp_path), path, 1, 16, 100, 50
    )
    rows = sorted(read_token_files(listing_df).collect(), key=lambda row: row.start)
    assert sort_rows((row.doc_id, row.ids) for row in rows) == sort_rows(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in EDGE_CASE_DOCS
    )
    assert [row.doc_id for row in rows] == [-2, 3, 4, 5, 5, 5, 6, 7, 8, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]

    all_tokens = [token for row in rows for token in row.ids]
    with open_file(
        max(listing_df.collect(), key=lambda row: row.n_tokens).path
    ) as source:
        token_file = TokenFile(source)
        for start, stop in [
            (0, 0),
            (99, 101),
            (4321, 7000),
            (9000, token_file.token_count),
        ]:
            assert (
                token_file.read(start, stop).tolist()
                == all_tokens[token_file.start :][start:stop]
            )


def test_empty_input(spark, tmp_path):
    listing_df = write_token_files(
        create_corpus_df(spark, []), str(tmp_path), tokenizer_path(BY_WORDS), 1
    )
    assert listing_df.count() == read_token_files(listing_df).count() == 0


def test_listing_contains_only_files_from_latest_job(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_listing(spark, str(tmp_path))
    for docs in ([(1, "first run"), (2, "stale")], [(3, "second run")], []):
        write_token_files(
            create_corpus_df(spark, docs), str(tmp_path), tokenizer_path(BY_WORDS), 1
        )
        tokens_df = read_token_files(read_listing(spark, str(tmp_path)))
        assert collect_rows(tokens_df, "doc_id") == [row[:1] for row in docs]


def test_query_matches_tokenizer(spark, data_dir):
    doc_ids, texts = zip(
        *sorted(read_table_rows(data_dir, "documents", "doc_id", "text"))
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(BY_WORDS))
    token_ids = [
        [*encoding.ids, 1]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    checksums = (
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in token_ids
    )
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert collect_rows(queries.token_round_trip(spark, data_dir)) == list(expected)


def test_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_WORDS", 20)
    tokenizer_json = Path(tokenizer_path(BY_WORDS)).read_text(encoding="utf-8")
    encoder = tokenizing.TextEncoder(tokenizer_json, 1)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word
    edge_case_chars = st.sampled_from(" \t\n\r\x0b\x0c\x1c\x85\u0301's1.,!aBÉßªΣİ")

    @settings(database=None, deadline=None, derandomize=True)
    @given(
        st.lists(st.text(edge_case_chars | st.characters(codec="utf-8")), min_size=1)
    )
    def assert_matches_tokenizer(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected

    assert_matches_tokenizer()


def test_cross_word_normalizer_disables_per_word_encoding():
    tokenizer_config = json.loads(
        Path(tokenizer_path(BY_WORDS)).read_text(encoding="utf-8")
    )
    cross_word_normalizer = {
        "type": "Replace",
        "pattern": {"String": "new york"},
        "content": "ny",
    }
    tokenizer_config["normalizer"]["normalizers"].append(cross_word_normalizer)
    encoder = tokenizing.TextEncoder(json.dumps(tokenizer_config), 1)
    full_name_ids, abbreviation_ids = encoder.encode(
        pa.array(["in New York", "in ny"])
    ).to_pylist()
    assert not encoder.by_word and full_name_ids == abbreviation_ids


def test_loose_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).zipf(1.5, 500) % 1000
    weights = sorted(counts[counts > 0].tolist())
    optimal_cost = 0
    while len(weights) > 1:
        merged = heapq.heappop(weights) + heapq.heappop(weights)
        optimal_cost += merged
        heapq.heappush(weights, merged)
    assert counts @ compute_code_lengths(counts, 24) == optimal_cost


def test_tight_length_limit_gives_optimal_length_limited_code():
    counts = np.array([1, 1, 2, 3, 5, 8, 130])
    feasible = (
        candidate
        for candidate in product(range(1, 5), repeat=7)
        if sum(0.5**n for n in candidate) <= 1
    )
    lengths = compute_code_lengths(counts, 4)
    assert lengths.max() == 4 and counts @ lengths == min(
        counts @ candidate for candidate in feasible
    )
    with pytest.raises(ValueError, match="7 ids"):
        compute_code_lengths(counts, 2)


def test_codes_are_canonical():
    code = CanonicalCode(np.array([2, 1, 0, 3, 3], np.uint8))
    stream, checkpoints = code.encode(np.array([1, 0, 3, 4]), 2)
    assert (stream, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0000000]),
        [0, 3, 9],
    )


@pytest.mark.parametrize(
    "ids", [[5], [5] * 70, np.random.default_rng(0).zipf(1.2, 50_000) % 3000]
)
def test_block_encoding_round_trips(ids):
    code = CanonicalCode(compute_code_lengths(np.bincount(ids), 13))
    stream, checkpoints = code.encode(np.array(ids), 32)
    assert code.decode(stream, checkpoints[:-1], 32)[: len(ids)].tolist() == list(ids)
