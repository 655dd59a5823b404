"""Tests that multiline CSV records reach bronze without a second shuffle. All data is synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from genestrata.plans import medallion
from genestrata.plans.context import Run
from genestrata.settings import QUERY_SETTINGS
from genestrata.studies import bronze, jobs
from tests.support import (
    EARLY,
    to_line_rows,
    get_physical_plan,
    collect_rows,
    write_files,
    write_tables,
)

MULTILINE_SETTINGS = replace(QUERY_SETTINGS, multiline_csv=True)


def test_ingest_shuffles_once_and_writes_one_file_per_source(spark, tmp_path, written):
    files = {f"geo/{number}.csv": 'h\n"a\nb"\nc' for number in range(20)}
    run = Run.open(
        spark,
        write_files(tmp_path / "raw", files),
        tmp_path / "lake",
        MULTILINE_SETTINGS,
    )
    assert jobs.ingest_csv_files(run)["rows"] == 2 * len(files)
    records_plan, parsed_plan = (
        get_physical_plan(df) for df in written if "line" in df.columns
    )
    assert records_plan.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning" not in parsed_plan
    assert len(list(Path(run.lake.path(jobs.BRONZE)).glob("*/*.parquet"))) == len(files)
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


@pytest.mark.usefixtures("many_partitions")
def test_preserves_records_with_null_duplicate_and_unterminated_lines(spark, tmp_path):
    files = {"a.csv": ["h", '"x', 'y"', None, "z", '"open'], "blank.csv": [""]}
    edge_case_rows = [("a.csv", 5, "z", EARLY), (None, 1, "h", EARLY)]
    folder = write_tables(
        tmp_path, geo_csv_lines=[*to_line_rows(files), *edge_case_rows]
    )
    bronze_df = medallion.build_table(
        Run.temporary(spark, folder, MULTILINE_SETTINGS), jobs.BRONZE
    )
    assert collect_rows(bronze_df, "bronze_source_file", "line_no", "status") == [
        ("bronze_a.csv", 1, "header"),
        ("bronze_a.csv", 2, "data"),
        ("bronze_a.csv", 4, "blank"),
        ("bronze_a.csv", 5, "data"),
        ("bronze_a.csv", 6, "broken"),
        ("bronze_blank.csv", 1, "blank"),
    ]
    assert collect_rows(bronze.to_records(bronze_df), "line_no", "cells") == [
        (2, ["x\ny"]),
        (5, ["z\nz"]),
    ]
