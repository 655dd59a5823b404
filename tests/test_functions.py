"""Test column functions against plain Python implementations and known values."""

import csv
import math
import random
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, when

from genestrata.functions import numbers, text
from genestrata.functions.aggregates import correlation
from genestrata.functions.delimited import (
    COMMA,
    TAB,
    first_field,
    is_well_quoted,
    split_fields,
)
from genestrata.functions.probability import (
    chi_square_tail,
    hypergeometric_tail,
    log_factorial,
)
from genestrata.functions.urls import resolve_url
from tests.support import create_df


def apply_to_values(spark, function, values) -> dict:
    """Apply a column function to each string in ``values`` and return an input-to-output dict."""
    df = create_df(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", function("value")).collect())


def test_trimming_matches_python_strip(spark):
    values = [
        f"{chr(code)}a b{chr(code)}" for code in (*range(0x3100), 0xFEFF, 0x1F600)
    ]
    expected = {value: value.strip() for value in values}
    assert apply_to_values(spark, text.trimmed, values) == expected
    assert apply_to_values(spark, text.cleaned, values) == expected
    chars = [value[0] for value in values]
    assert apply_to_values(spark, text.is_filled, chars) == {
        char: not char.isspace() for char in chars
    }


def test_missing_value_tokens_become_null_ignoring_case_and_padding(spark):
    missing = [
        "",
        " \t",
        "NONE",
        " Null ",
        "nAn",
        "NA\xa0",
        "N/A",
        "Not Available",
        None,
    ]
    preserved = ["nano", "not  available", "#N/A", "0", "n a", "na\nna", "é"]
    expected = {**dict.fromkeys(missing), **{value: value for value in preserved}}
    assert apply_to_values(spark, text.cleaned, expected) == expected


def test_null_markers_match_exactly(spark):
    expected = {"#N/A": None, "<NA>": None, "": None, " NA": " NA", "none": "none"}
    assert apply_to_values(spark, text.null_if_marker, expected) == expected


def test_exact_markers_match_only_before_trimming(spark):
    def clean(value):
        return text.cleaned(value, exact_markers=text.NULL_MARKERS)

    expected = {
        "#N/A": None,
        " #N/A": "#N/A",
        "1.#IND": None,
        "1x#IND": "1x#IND",
        " na": None,
    }
    assert apply_to_values(spark, clean, expected) == expected


def test_keys_are_normalized_to_snake_case(spark):
    expected = {
        " Long-COVID status ": "long_covid_status",
        "cell\xa0type / sub-type": "cell_type_sub_type",
        "Âge (years)": "ge_years",
        "a - (b)": "a_b",
        "?": "",
    }
    assert apply_to_values(spark, text.normalized_key, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_decimals_and_infinities_parse_as_numbers(spark, set_conf, ansi):
    set_conf({"spark.sql.ansi.enabled": ansi})
    valid = {
        "7": 7,
        "-.5": -0.5,
        "5.": 5,
        "\xa0+1E-5 ": 1e-5,
        "-Inf": -math.inf,
        "1e999": math.inf,
    }
    invalid = [
        "NaN",
        "1d",
        "2F",
        "1_000",
        "0,5",
        "0x1p3",
        ".",
        "e5",
        "1e",
        "٣",
        "1 2",
        "",
        None,
    ]
    expected = {**valid, "+INFINITY": math.inf, **dict.fromkeys(invalid)}
    assert apply_to_values(spark, numbers.number, expected) == expected
    assert apply_to_values(spark, numbers.number_or_zero, ["bad", None]) == {
        "bad": 0,
        None: 0,
    }


def test_integer_ids_are_parsed_and_canonicalized(spark):
    integer_ids = {
        "12": 12,
        "0012": 12,
        "12.0": 12,
        "1.2e1": 12,
        "-0.0": 0,
        str(2**53 - 1): 2**53 - 1,
    }
    unparseable = ["12.5", "12///121", "inf", "9007199254740992", "1e30", "abc"]
    values = [*integer_ids, *unparseable]
    assert apply_to_values(spark, numbers.whole_id, values) == {
        **integer_ids,
        **dict.fromkeys(unparseable),
    }
    canonical = {value: str(integer_ids.get(value, value)) for value in values}
    assert apply_to_values(spark, numbers.canonical_id, values) == canonical


@pytest.mark.parametrize("separator", [COMMA, TAB])
def test_splitting_matches_strict_csv_reader_on_all_short_lines(spark, separator):
    def reference_split(line):
        try:
            return next(csv.reader([line], delimiter=separator, strict=True)) or [""]
        except csv.Error:
            return None

    def spark_split(line):
        return when(is_well_quoted(line, separator), split_fields(line, separator))

    alphabet = f'é" {separator}'
    lines = [
        "".join(chars) for size in range(7) for chars in product(alphabet, repeat=size)
    ]
    assert apply_to_values(spark, spark_split, lines) == {
        line: reference_split(line) for line in lines
    }
    first_fields = {
        line: reference_split(line)[0] for line in lines if reference_split(line)
    }
    assert (
        apply_to_values(spark, lambda line: first_field(line, separator), first_fields)
        == first_fields
    )


def test_very_long_lines_do_not_overflow_the_stack(spark):
    cell = 'a""' * 100_000
    line = f'"{cell}"' + ',"x"' * 50_000
    assert apply_to_values(
        spark, lambda value: is_well_quoted(value, COMMA), [line]
    ) == {line: True}
    fields = apply_to_values(spark, lambda value: split_fields(value, COMMA), [line])[
        line
    ]
    assert fields == ['a"' * 100_000] + ["x"] * 50_000


def test_url_resolution_matches_rfc_3986_examples(spark):
    expected = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "g;x?y#s": "http://a/b/c/g;x?y#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/../x": "http://a/b/c/g#s/../x",
        "g//../h": "http://a/b/c/g/h",
        "FTP://H/x/../ y": "FTP://H/ y",
    }
    assert (
        apply_to_values(
            spark, lambda path: resolve_url(path, "http://a/b/c/d;p?q"), expected
        )
        == expected
    )


def test_base_url_must_be_absolute(spark):
    with pytest.raises(ValueError, match="scheme and a host"):
        resolve_url("value", "/gxa/")


def test_log_factorial(spark):
    df = create_df(spark, [(n,) for n in (*range(40), 1000, 10**12)], "n bigint")
    for n, value in df.select("n", log_factorial(col("n"))).collect():
        assert value == pytest.approx(math.lgamma(n + 1), rel=1e-13, abs=1e-12)


def test_chi_square_tail_is_finite_and_accurate(spark):
    def reference_tail(statistic, k):
        half = statistic / 2
        terms = [i * math.log(half) - half - math.lgamma(i + 1) for i in range(k)]
        max_term = max(terms)
        return -(
            max_term + math.log(math.fsum(math.exp(term - max_term) for term in terms))
        ) / math.log(10)

    factors = (1e-9, 0.1, 0.99, 1.0, 1.01, 3.0, 690.0)
    cases = [(2 * k * factor, k) for k in (1, 2, 7, 150, 20_000) for factor in factors]
    df = create_df(spark, [(0.0, 3), *cases], "x double, k bigint")
    tail_at_zero, *tails = df.select(chi_square_tail(col("x"), col("k"))).collect()
    assert tail_at_zero[0] == 0
    for case, (tail,) in zip(cases, tails):
        assert tail == pytest.approx(reference_tail(*case), rel=1e-9, abs=1e-9), case


def test_hypergeometric_tail_matches_exact_fractions(spark):
    def reference_tail(hits, draws, marked, total):
        favorable_outcomes = sum(
            math.comb(marked, i) * math.comb(total - marked, draws - i)
            for i in range(hits, draws + 1)
        )
        probability = Fraction(favorable_outcomes, math.comb(total, draws))
        return math.log10(probability.denominator) - math.log10(probability.numerator)

    cases = [
        (hits, draws, marked, 7)
        for draws, marked in product(range(1, 8), range(8))
        for hits in range(max(0, draws + marked - 7), min(draws, marked) + 1)
    ]
    cases += [(hits, 600, 900, 9000) for hits in (1, 40, 59, 60, 61, 90, 600)]
    df = create_df(
        spark, cases, "hits bigint, draws bigint, marked bigint, total bigint"
    )
    for *case, tail in df.select(
        "*", hypergeometric_tail(*map(col, df.columns))
    ).collect():
        assert tail == pytest.approx(reference_tail(*case), rel=1e-9, abs=1e-9), case


def test_correlation_is_null_for_a_constant_column(spark):
    rng = random.Random(1)
    rows = [("flat", 2.0, rng.random()) for _ in range(5)] + [("single", 1.0, 1.0)]
    rows += [("falling", 1e9 + step, -3.0 * step) for step in range(5)]
    grouped = create_df(spark, rows, "g string, x double, y double").groupBy("g")
    result = grouped.agg(correlation("x", "y"))
    assert dict(result.collect()) == {
        "flat": None,
        "single": None,
        "falling": pytest.approx(-1),
    }
