"""Tests for counting the rows of stored tables from Parquet footer metadata."""

import pytest
from pyspark.sql.functions import col

from genestrata.plans.medallion import count_table_rows
from genestrata.sources.buckets import BucketSpec
from genestrata.sources.lake import Lake
from genestrata.studies.jobs import BRONZE
from tests.support import create_df, get_physical_plan, collect_rows


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "a lake's folder"))


def test_count_uses_aggregate_pushdown_and_restores_session_config(
    spark, lake, monkeypatch
):
    plans = []
    original_write = type(spark.range(0).write).parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    lake.overwrite("gold_x", spark.range(5000))
    original_conf = spark.conf.getAll
    monkeypatch.setattr(type(spark.range(0).write), "parquet", capture_plan_and_write)
    assert collect_rows(count_table_rows(lake, ["gold_x"])) == [
        ("gold_x", "gold", 5000)
    ]
    assert len(plans) == 1 and "PushedAggregation: [COUNT(*)]" in plans[0]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("keys", [[], [None, None], [1, None, 1, -5]])
def test_count_includes_nulls_and_duplicates_and_is_zero_for_empty_table(
    spark, lake, keys
):
    df = create_df(spark, zip(keys), "k long")
    lake.overwrite("gold_x", df)
    lake.overwrite("silver_x", df, BucketSpec(col("k"), 3, ["k"]))
    counts_df = count_table_rows(lake, ["gold_x", "silver_x"])
    assert collect_rows(counts_df, "row_count") == [(len(keys),)] * 2


def test_bronze_count_includes_only_current_data_lines(spark, lake):
    schema = "bronze_source_file string, status string"
    for rows in (
        [("a", "data"), ("b", "data"), ("b", "data")],
        [("a", "header"), ("a", None)],
    ):
        df = create_df(spark, rows, schema)
        lake.overwrite_sources(BRONZE, df, df.select("bronze_source_file").distinct())
    assert collect_rows(count_table_rows(lake, [BRONZE]), "row_count") == [(2,)]
