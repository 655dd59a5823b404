"""Tests for language identification by cross-parsing. The toy languages are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from genestrata.llm import queries, suffix_automaton
from genestrata.llm.language import LanguageModel, SamplingConfig
from genestrata.llm.suffix_automaton import CrossParser, arcs
from tests.llm import brute_force
from tests.llm.corpora import create_corpus_df, read_table_rows, write_table
from tests.support import data_folder, collect_rows

SCHEMA = "text string, lang string"
SYLLABLES = {
    "ka": ["ka", "ri", "to"],
    "ak": ["ak", "ir", "ot"],
    "cy": ["жа", "бу", "ше"],
}


def _generate_text(lang: str, seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(word_count)
    )


def test_edge_cases_are_identified_or_marked_undetermined(spark):
    training_rows = [
        (_generate_text(lang, seed, 50), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    training_rows += [
        (None, "xx"),
        ("123", "yy"),
        ("unlabelled", None),
        ("k", "tiny"),
        training_rows[0],
    ]
    model = LanguageModel.fit(create_corpus_df(spark, training_rows, SCHEMA))
    assert model.languages == ("ak", "cy", "ka", "tiny")
    docs = [
        (1, _generate_text("ka", 9, 8).upper() + "!!!"),
        (2, _generate_text("cy", 9, 8)),
        (2, _generate_text("cy", 9, 8)),
        (3, f"{_generate_text('ka', 9, 20_000)} {_generate_text('ak', 9, 100_000)}"),
        *enumerate([None, "", "12 + 3 €"], 4),
        (None, _generate_text("ak", 9, 8)),
    ]
    result = collect_rows(model.identify(create_corpus_df(spark, docs)))
    assert [row[1] for row in result] == [
        "ka",
        "cy",
        "cy",
        "ak",
        "und",
        "und",
        "und",
        "ak",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score, _ in result
    )


def test_fit_limits_row_count_without_truncating_texts(spark):
    texts = [_generate_text("ka", seed, 15_000) for seed in range(6)]
    model = LanguageModel.fit(
        create_corpus_df(spark, [(text, "ka") for text in texts], SCHEMA),
        SamplingConfig(3),
    )
    phrase_counts = (
        model.code_lengths([text.encode() for text in texts]) / model.phrase_bits
    )
    assert sorted(phrase_counts.ravel() == 1) == [False] * 3 + [True] * 3


def test_scales_to_thousands_of_languages(spark):
    words = ["".join(letters) for letters in product("abcdefghijklmnopqr", repeat=3)][
        :5000
    ]
    model = LanguageModel.fit(
        create_corpus_df(spark, [(f"{word} " * 5, word) for word in words], SCHEMA)
    )
    docs = create_corpus_df(
        spark, [(n, f"{words[n]} " * 4) for n in range(0, 5000, 97)]
    )
    assert [row[1] for row in collect_rows(model.identify(docs))] == words[::97]


def test_breaks_ties_alphabetically(spark):
    model = LanguageModel.fit(
        create_corpus_df(spark, [("same text", "b"), ("same text", "a")], SCHEMA)
    )
    result = model.identify(create_corpus_df(spark, [(1, "same")]))
    assert collect_rows(result, "lang_pred", "score") == [("a", 0.5)]


def test_handles_empty_input(spark):
    model = LanguageModel.fit(create_corpus_df(spark, [], SCHEMA))
    assert collect_rows(model.identify(create_corpus_df(spark, [(1, "text")]))) == [
        (1, "und", 0.0, None)
    ]
    assert model.identify(create_corpus_df(spark, [])).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    lang_by_doc_id = dict(read_table_rows(data_dir, "documents", "doc_id", "lang"))
    result = queries.language_id(spark, data_dir).collect()
    assert len(result) == len(lang_by_doc_id)
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_doc_id[row.doc_id]
                for row in result
                if row.held_out
            ]
        )
        > 0.98
    )


def test_query_matches_brute_force_and_ignores_held_out_labels(spark, tmp_path):
    rows = read_table_rows(
        data_folder("sf0.001"), "documents", "doc_id", "text", "lang"
    )
    rows = sorted(row for row in rows if len(row[1]) < 2500)[:60]
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, _, _ in rows]
    input_rows = [
        (*row[:2], "xx" if is_held_out else row[2], "en")
        for row, is_held_out in zip(rows, held_out_mask)
    ]
    folder = write_table(
        tmp_path, "documents", input_rows, "doc_id", "text", "lang", "source"
    )
    training_rows = [
        row[1:] for row, is_held_out in zip(rows, held_out_mask) if not is_held_out
    ]
    expected = brute_force.languages([row[1] for row in rows], training_rows)
    result = collect_rows(queries.language_id(spark, folder))
    assert [row[1:3] for row in result] == [
        (is_held_out, row[0]) for is_held_out, row in zip(held_out_mask, expected)
    ]
    assert np.allclose(
        [row[3:] for row in result], [row[1:] for row in expected], rtol=1e-12
    )


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize(("lane_bytes", "run_up_bytes"), [(1024, 128), (16, 8), (5, 1)])
def test_automaton_phrase_counts_match_brute_force(
    monkeypatch, seed, lane_bytes, run_up_bytes
):
    monkeypatch.setattr(suffix_automaton, "_LANE_BYTES", lane_bytes)
    monkeypatch.setattr(suffix_automaton, "_RUN_UP_BYTES", run_up_bytes)
    rng = random.Random(seed)
    samples = [
        bytes(rng.choices(alphabet, k=200)) for alphabet in (b"abc", range(256), b"a")
    ]
    assert all(len(arcs(sample)[0]) < 2 * len(sample) for sample in samples)
    texts = [bytes(rng.choices(b"aaabbbcccd", k=size)) for size in range(0, 100, 7)]
    texts += [*samples, b"a" * 3000, b"abc" * 1024, rng.randbytes(500)]
    expected = [
        [brute_force.count_phrases(text, sample) for text in texts]
        for sample in samples
    ]
    assert CrossParser.of(samples).phrase_counts(texts).tolist() == expected
