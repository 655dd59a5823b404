"""Tests for the bronze file manifest, which tells jobs which files exist and which may be empty.

All input files, including the deliberately corrupted ones, are synthetic.
"""

from dataclasses import replace
from pathlib import Path

import pytest

from genestrata.plans import medallion
from genestrata.plans.context import Run
from genestrata.settings import QUERY_SETTINGS
from genestrata.sources import lake as lake_module
from genestrata.studies import bronze
from genestrata.studies.jobs import BRONZE, PANELS_TABLE, STUDIES_TABLE
from tests.support import EARLY, to_line_rows, collect_rows, write_tables


@pytest.fixture
def ingest(spark, tmp_path, tmp_path_factory):
    """Return a function that ingests lines into the same lake on every call and returns the run."""

    def run_ingest(lines, **settings):
        raw_dir = write_tables(tmp_path_factory.mktemp("raw"), geo_csv_lines=lines)
        run = Run.open(spark, raw_dir, tmp_path, replace(QUERY_SETTINGS, **settings))
        medallion.run_task(run, BRONZE)
        return run

    return run_ingest


def get_absent_files(run: Run, table: str) -> list[str]:
    medallion.run_task(run, table)
    return [
        name
        for (name,) in collect_rows(run.lake.read(f"quarantine_absent_from_{table}"))
    ]


def damage(run: Run, file_name: str) -> None:
    """Corrupt the bronze partition of a source file so that any job reading it fails."""
    partition_dir = Path(
        run.lake.path(BRONZE), f"bronze_source_file=bronze_{file_name}"
    )
    (part_file,) = partition_dir.glob("*.parquet")
    part_file.write_bytes(bytes(part_file.stat().st_size))


def test_empty_file_check_skips_files_with_data(ingest, written):
    run = ingest(to_line_rows({"GSE1.csv": ["a"], "GSE2.csv": ["a", "1"]}))
    assert get_absent_files(run, STUDIES_TABLE) == ["GSE1.csv"]
    (empty_files_df,) = (df for df in written if df.columns == ["file_name"])
    damage(run, "GSE2.csv")
    assert collect_rows(empty_files_df) == [("GSE1.csv",)]


def test_ingest_does_not_read_overwritten_partitions(ingest):
    lines = to_line_rows({"GSE1.csv": ["a"], "GSE2.csv": ["a", "1"]})
    damage(ingest(lines), "GSE2.csv")
    assert ingest(lines).lake.read(BRONZE).count() == len(lines)


def test_empty_file_check_considers_all_lines_of_irregular_files(ingest):
    files = {
        "GSE_blank.csv": ["", None],
        "GSE_broken.csv": ["a", '"open'],
        "GSE_ends_wide.csv": ["a", "1", "1,2"],
        "GSE_header_twice.csv": ["a"],
        "GSE_quoted.csv": ["a", '"1,2"', None],
        "GSE_wide.csv": ["a", "1,2"],
        "NOS_dropped.csv": ["Description", "tRNA"],
        "NOS_kept.csv": ["GeneID", "7"],
    }
    invalid_lines = [
        ("GSE_header_twice.csv", 1, "a"),
        ("GSE_unnumbered.csv", None, "a"),
        (None, 1, "a"),
    ]
    run = ingest([*to_line_rows(files), *((*line, EARLY) for line in invalid_lines)])
    empty_files = [
        "GSE_blank.csv",
        "GSE_broken.csv",
        "GSE_header_twice.csv",
        "GSE_wide.csv",
    ]
    assert get_absent_files(run, STUDIES_TABLE) == empty_files
    assert get_absent_files(run, PANELS_TABLE) == ["NOS_dropped.csv"]


def test_manifest_tracks_partial_writes_and_compaction(ingest, monkeypatch):
    monkeypatch.setattr(lake_module, "MAX_PARTIAL_VERSIONS", 2)
    ingest(to_line_rows({"GSE1.csv": ["a", "1"], "GSE2.csv": ["a"]}))
    run = ingest(
        to_line_rows({"GSE1.csv": ["a"], "GSE2.csv": ["a", "2"]}), csv_files="GSE1.csv"
    )
    assert get_absent_files(run, STUDIES_TABLE) == ["GSE1.csv", "GSE2.csv"]
    ingest(to_line_rows({"GSE2.csv": ["a", "2"]}))
    assert len(run.lake.log(BRONZE).current_versions()) == 1
    manifest_df = run.lake.read_sources(BRONZE, bronze.FILE_LIST_SCHEMA)
    assert collect_rows(manifest_df) == [
        ("bronze_GSE1.csv", False),
        ("bronze_GSE2.csv", True),
    ]


def test_table_written_without_manifest_retains_its_files(ingest):
    lake = ingest(to_line_rows({"GSE1.csv": ["a", "1"], "GSE2.csv": ["a"]})).lake
    lake.publish(
        BRONZE, lake.read(BRONZE).write.partitionBy("bronze_source_file").parquet
    )
    run = ingest(to_line_rows({"GSE3.csv": ["a", "3"]}))
    assert get_absent_files(run, STUDIES_TABLE) == ["GSE2.csv"]
    assert collect_rows(lake.read(STUDIES_TABLE), "series_id") == [("GSE1",), ("GSE3",)]
