"""Every query that has SQL, against that SQL on the shared tables, and the plans behind them."""

import importlib
import re

import pytest

from genestrata.catalog import QUERIES
from genestrata.plans.context import Run
from genestrata.plans.medallion import build_table
from genestrata.studies import silver
from tests.support import assert_matches_sql, get_physical_plan

# Plan nodes that pair all rows, call Python per row, or run a window over a whole table.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n(.*Sort .*\n)?.*SinglePartition"


def get_reference_sql(name: str) -> str | None:
    """The SQL that lies beside a query, under the query's name in capitals."""
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), name.upper(), None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_equals_its_sql_with_plans_that_scale(spark, data_dir, written, name):
    result = QUERIES[name](spark, data_dir)
    for rows in (*written, result):
        assert not re.search(UNSCALABLE_PLAN_PATTERN, get_physical_plan(rows))
    assert_matches_sql(result, get_reference_sql(name), data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "geo_file_validation",
        "geo_column_profile",
        "study_gene_effects",
        "gene_meta_analysis",
        "panel_replication",
        "atlas_ingest_counts",
        "expression_cleaning_audit",
        "expression_value_conflicts",
        "atlas_landing_gaps",
        "expression_value_summary",
        "expression_incremental_merge",
        "edge_threshold_sweep",
        "network_gene_table",
    ],
)
def test_report_equals_its_sql_on_odd_rows(spark, example_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, example_dir), get_reference_sql(name), example_dir
    )


def test_the_plan_check_sees_a_window_over_a_whole_table(spark):
    numbered = spark.range(9, numPartitions=3).selectExpr(
        "row_number() OVER (ORDER BY id)"
    )
    assert re.search(UNSCALABLE_PLAN_PATTERN, get_physical_plan(numbered))


def test_filters_and_columns_reach_the_scans(spark, set_conf, example_dir):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    from_raw = get_physical_plan(QUERIES["unique_genes"](spark, example_dir))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in from_raw
    assert "StringEndsWith(file_name,.csv)" in from_raw

    bronze = build_table(Run.temporary(spark, example_dir), "bronze_geo_tables")
    from_bronze = get_physical_plan(silver.clean_panels(bronze))
    assert re.search(r"PartitionFilters: \[[^\]]*bronze_NOS", from_bronze)
    assert "EqualTo(status,data)" in from_bronze
