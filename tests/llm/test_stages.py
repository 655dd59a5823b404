"""Tests for resuming a multi-stage pipeline after a failure."""

import pytest
from pyspark.errors import PySparkException

from genestrata.llm import stages
from tests.support import collect_rows, write_files


def _make_filter_step(condition: str) -> stages.Step:
    return lambda df, _: df.filter(condition)


EVEN = ("even", _make_filter_step("id % 2 = 0"))
LARGE = ("large", _make_filter_step("id > 4"))


def _reused_stage_names(results: dict[str, stages.StageResult]) -> list[str]:
    return [name for name, stage in results.items() if stage.is_reused]


def test_resume_reruns_only_the_stage_whose_write_failed(spark, tmp_path):
    df = spark.range(10)
    failing_stage = (
        "large",
        _make_filter_step("isnull(assert_true(id < 8, 'gave up'))"),
    )
    with pytest.raises(PySparkException, match="gave up"):
        stages.run_stages(df, [EVEN, failing_stage], str(tmp_path), "a")
    results = stages.run_stages(df, [EVEN, LARGE], str(tmp_path), "a")
    assert _reused_stage_names(results) == ["even"]
    assert collect_rows(results["large"].rows) == [(6,), (8,)]


def test_results_are_keyed_by_input_fingerprint(spark, tmp_path):
    runs = [
        ("a", 10, [], [6, 8]),
        ("b", 0, [], []),
        ("a", 10, ["even", "large"], [6, 8]),
    ]
    for fingerprint, row_count, expected_reused, expected_ids in runs:
        results = stages.run_stages(
            spark.range(row_count), [EVEN, LARGE], str(tmp_path), fingerprint
        )
        assert _reused_stage_names(results) == expected_reused
        assert collect_rows(results["large"].rows) == [
            (row_id,) for row_id in expected_ids
        ]


def test_stage_reruns_when_upstream_stages_change(spark, tmp_path):
    stages.run_stages(spark.range(8), [EVEN, LARGE], str(tmp_path), "a")
    results = stages.run_stages(spark.range(8), [LARGE], str(tmp_path), "a")
    assert collect_rows(results["large"].rows) == [(5,), (6,), (7,)]


def test_input_fingerprint_depends_on_files_and_settings(spark, tmp_path):
    paths = [write_files(tmp_path, {"one": "x"})]
    original = stages.fingerprint_inputs(spark, paths, 1)
    assert (
        original
        == stages.fingerprint_inputs(spark, paths, 1)
        != stages.fingerprint_inputs(spark, paths, 2)
    )
    write_files(tmp_path, {"two": ""})
    assert original != stages.fingerprint_inputs(spark, paths, 1)
