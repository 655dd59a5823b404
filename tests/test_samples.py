"""Sample records and clinical visits, on inputs whose results are worked out by hand."""

import pytest
from pyspark.sql.functions import col, explode, from_json

from genestrata.clinical import queries as clinical
from genestrata.clinical.visits import clean_visits
from genestrata.operators import ordered
from genestrata.operators.reshaping import DOCUMENT_COLUMN
from genestrata.operators.scratch import materialize
from genestrata.plans.context import Run
from genestrata.plans.medallion import build_table
from genestrata.samples import (
    characteristics,
    cohorts,
    jobs,
    queries,
    records,
    silver,
    sql,
)
from genestrata.sources.schemas import SOFT_LINES
from tests.examples import SOFT_FILES, INGESTED_AT
from tests.support import assert_matches_sql, to_line_rows, create_raw_df, collect_rows


def parse(spark, files):
    return materialize(
        records.parse_sample_attributes(
            create_raw_df(spark, SOFT_LINES, to_line_rows(files))
        )
    )


@pytest.fixture(scope="module")
def attributes(spark):
    return parse(spark, SOFT_FILES)


def test_records_hold_only_their_own_lines(attributes):
    wide = records.pivot_sample_attributes(attributes)
    assert "description" not in wide.columns
    shown = collect_rows(wide, *records.RECORD_KEYS, "sample_id", "title", "series_id")
    assert [row[1:] for row in shown] == [
        (3, "GSM1", "dose = high", "GSE1 || GSE3"),
        (17, "GSM2", None, None),
        (1, "GSM2", None, "GSE2"),
        (5, "", None, None),
        (6, "GSM3", None, "GSE2"),
    ]


def test_records_run_on_through_spans(spark, attributes, many_partitions, monkeypatch):
    monkeypatch.setattr(ordered, "SPAN_BITS", 1)
    assert collect_rows(parse(spark, SOFT_FILES)) == collect_rows(attributes)


def test_the_last_value_of_a_characteristic_wins(attributes):
    wide = characteristics.pivot_characteristics(attributes)
    keys = [
        "age",
        "clinical_status",
        "long_covid_status",
        "time_of_blood_draw",
        "tissue",
    ]
    assert wide.columns == [
        *records.RECORD_KEYS,
        *(f"char_{key}" for key in keys),
        DOCUMENT_COLUMN,
    ]
    assert [row[2:] for row in collect_rows(wide.drop(DOCUMENT_COLUMN))] == [
        ("45.5 years", None, "NA", "08:30", "Serum"),
        *[(None,) * 5] * 3,
        (None, "healthy", None, None, None),
    ]


def test_attributes_named_like_other_columns_can_be_stored(spark):
    lines = [
        "^SAMPLE = A",
        "!Sample_file_name = x",
        "!Sample_title = y",
        "!Sample_Title = z",
    ]
    wide = materialize(records.pivot_sample_attributes(parse(spark, {"a.gz": lines})))
    assert wide.columns[2:] == [
        "Title",
        "file_name_2",
        "sample_id",
        "title_2",
        DOCUMENT_COLUMN,
    ]
    assert collect_rows(wide.drop(DOCUMENT_COLUMN)) == [("a.gz", 1, "z", "x", "A", "y")]


def test_wide_records_turn_back_into_their_attributes(spark, data_dir):
    wide = queries.soft_sample_records(spark, data_dir)
    long = (
        wide.drop(DOCUMENT_COLUMN)
        .unpivot(records.RECORD_KEYS, None, "attribute", "value")
        .dropna()
    )
    assert_matches_sql(long, sql.SOFT_SAMPLES, data_dir)
    entries = explode(from_json(DOCUMENT_COLUMN, "map<string, string>")).alias(
        "attribute", "value"
    )
    assert_matches_sql(
        wide.select(*records.RECORD_KEYS, entries), sql.SOFT_SAMPLES, data_dir
    )


def test_stored_documents_hold_every_attribute_and_characteristic(spark, data_dir):
    stored = build_table(Run.temporary(spark, data_dir), jobs.DOCUMENTS_TABLE)
    for document, names, pairs in (
        ("attributes", ("attribute", "value"), sql.SOFT_SAMPLES),
        ("characteristics", ("char_key", "char_value"), sql.SAMPLE_CHARACTERISTICS),
    ):
        entries = explode(col(document).cast("map<string, string>")).alias(*names)
        assert dict(stored.dtypes)[document] == "variant"
        assert_matches_sql(
            stored.select(*records.RECORD_KEYS, entries), pairs, data_dir
        )


def test_wide_characteristics_turn_back_into_their_pairs(spark, data_dir):
    wide = queries.sample_characteristics_wide(spark, data_dir).drop(DOCUMENT_COLUMN)
    by_key = wide.toDF(*(name.removeprefix("char_") for name in wide.columns))
    long = by_key.unpivot(records.RECORD_KEYS, None, "char_key", "char_value").dropna()
    assert_matches_sql(long, sql.SAMPLE_CHARACTERISTICS, data_dir)


def test_an_untraceable_first_record_removes_its_sample(attributes):
    samples = silver.clean_samples(attributes, INGESTED_AT)
    assert collect_rows(
        samples, "sample_id", "is_blood_sample", "char_clinical_status"
    ) == [
        ("GSM1", True, "NA"),
        ("GSM3", False, None),
    ]
    assert [
        row[2:] for row in collect_rows(silver.find_rejected_records(attributes))
    ] == [
        ("GSM2", "no_geo_accession", None),
        ("GSM2", "duplicate", "GSE1_family.soft.gz"),
        (None, "no_sample_id", None),
    ]
    assert collect_rows(cohorts.summarize_series(samples)) == [
        ("GSE1", 1, 1, 0, 1, 45.0),
        ("GSE2", 1, 0, 0, 0, None),
        ("GSE3", 1, 1, 0, 1, 45.0),
    ]


def test_a_samples_own_status_can_be_kept_as_a_fallback(attributes):
    samples = silver.clean_samples(
        attributes, INGESTED_AT, [*silver.STATUS_KEYS, "clinical_status"]
    )
    assert collect_rows(samples, "char_clinical_status") == [("NA",), ("healthy",)]


def test_attributes_and_status_keys_that_no_record_has_do_not_apply(spark):
    lines = [
        "^SAMPLE = A",
        "!Sample_characteristics_ch1 = clinical status: ill||cell type: PBMCs",
    ]
    samples = silver.clean_samples(parse(spark, {"a.gz": lines}), INGESTED_AT)
    assert collect_rows(
        samples, "sample_id", "is_blood_sample", "char_clinical_status"
    ) == [("A", True, "ill")]


def test_visits_lose_repeats_and_empty_rows_and_then_stay_as_they_are(
    spark, example_dir
):
    visits = clinical.participant_visits_clean(spark, example_dir)
    assert collect_rows(visits, "participant_id", "pasc_status") == [
        (1, "Positive"),
        (1, "negative"),
        (1, None),
        (2, "negative"),
        (5, "negative"),
        (None, "positive"),
    ]
    assert collect_rows(clean_visits(visits)) == collect_rows(visits)


def test_each_day_counts_once_in_a_trend(spark, example_dir):
    assert collect_rows(clinical.participant_severity_trend(spark, example_dir)) == [
        (1, 2, 10, 20, 50.0, 30.0, -2.0),
        (2, 1, 3, 3, 5.0, 5.0, None),
    ]
