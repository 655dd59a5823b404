"""Tests for atomic table publishing and bucketed joins. Failures are injected deliberately."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import (
    assert_true,
    col,
    expr,
    isnull,
    rand,
    spark_partition_id,
)

from genestrata import MissingColumnsError, MissingInputError, cli
from genestrata.operators import keyed
from genestrata.operators.keyed import Grid, Keyed, skew_join, plan_salt_grids
from genestrata.plans import medallion
from genestrata.plans.context import Run
from genestrata.settings import QUERY_SETTINGS
from genestrata.sources import lake as lake_module
from genestrata.sources.buckets import BucketSpec
from genestrata.sources.lake import Lake
from genestrata.studies import jobs, nodes, silver
from tests.support import (
    get_final_plan,
    create_df,
    get_physical_plan,
    collect_rows,
    write_files,
)

ID_KEY = ["id"]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "a lake's folder"))


def failing(rows):
    """Return ``rows`` with an extra partition whose task fails."""
    failing_df = rows.repartition(1).filter(isnull(assert_true(rand() > 1, "stopped")))
    return rows.union(failing_df)


def test_failed_write_preserves_last_committed_version(spark, lake, capsys):
    def write_and_exit(folder: str) -> None:
        spark.range(3).write.parquet(folder)
        raise SystemExit

    with pytest.raises(SystemExit):
        lake.publish("silver_x", write_and_exit)
    with pytest.raises(MissingInputError):
        lake.read("silver_x")
    assert lake.overwrite("silver_x", spark.range(2)) == 2
    snapshot_df = lake.read("silver_x")
    with pytest.raises(Exception, match="stopped"):
        lake.overwrite("silver_x", failing(spark.range(10, 20)))
    assert collect_rows(lake.read("silver_x")) == [(0,), (1,)]

    assert lake.overwrite("silver_x", spark.range(0)) == 0
    assert lake.read("silver_x").columns == ["id"] and lake.read("silver_x").isEmpty()
    assert snapshot_df.count() == 2
    with pytest.raises(MissingColumnsError):
        lake.read("silver_x", ["geneid"])
    for options, expected_count in (([], 1), (["--superseded"], 2)):
        assert cli.main(["folders", "--lake", lake.folder, *options]) == 0
        output_lines = capsys.readouterr().out.splitlines()
        assert len(output_lines) == expected_count
        assert (f"silver_x: {lake.path('silver_x')}" in output_lines) == (not options)


def test_overwrite_sources_is_atomic(spark, lake, monkeypatch):
    def write_sources(run_id: int, sources: str, transform=lambda df: df) -> None:
        df = create_df(
            spark, [(run_id, source) for source in sources], "run int, source string"
        )
        lake.overwrite_sources("bronze_x", transform(df), df.select("source"))

    def get_table_state() -> tuple[list[int], int]:
        run_ids = [
            run_id for _, run_id in collect_rows(lake.read("bronze_x"), "source", "run")
        ]
        return run_ids, len(lake.log("bronze_x").current_versions())

    monkeypatch.setattr(lake_module, "MAX_PARTIAL_VERSIONS", 3)
    write_sources(1, "abc")
    write_sources(2, "ad")
    with pytest.raises(Exception, match="stopped"):
        write_sources(3, "bc", failing)
    write_sources(4, "d")
    assert get_table_state() == ([2, 1, 1, 4], 3)
    write_sources(5, "b")
    assert get_table_state() == ([2, 5, 1, 4], 1)
    write_sources(6, "abcde")
    assert get_table_state() == ([6] * 5, 1)


def test_partially_failed_rerun_keeps_old_rows_until_retry(
    spark, tmp_path, monkeypatch
):
    def get_ingest_timestamps() -> list[str]:
        tables = [jobs.NODES_TABLE, jobs.PANELS_TABLE, jobs.STUDIES_TABLE]
        return [
            row[2]
            for row in collect_rows(
                medallion.summarize_stored_lineage(first_run.lake, tables)
            )
        ]

    files = dict.fromkeys(["geo/GSE1.csv", "geo/NOS1.csv"], "GeneID\n7")
    first_run = Run.temporary(spark, write_files(tmp_path, files))
    old_ts = first_run.settings.ingested_at
    new_ts = "later"
    second_run = replace(
        first_run, settings=replace(first_run.settings, ingested_at=new_ts)
    )
    assert get_ingest_timestamps() == []
    medallion.build_table(first_run, jobs.NODES_TABLE)
    with monkeypatch.context() as patch:
        original_clean = silver.clean_studies
        patch.setattr(
            silver,
            "clean_studies",
            lambda bronze_df: failing(original_clean(bronze_df)),
        )
        with pytest.raises(
            medallion.RunFailedError, match="(?s)stopped.*gene_nodes is blocked"
        ):
            medallion.build_table(second_run, jobs.NODES_TABLE)
    assert get_ingest_timestamps() == [old_ts, new_ts, old_ts]
    medallion.build_table(second_run, jobs.NODES_TABLE)
    assert get_ingest_timestamps() == [new_ts] * 3


@pytest.mark.parametrize("keys", [[], [None, None], [1, 2], [1, None, 1, -5]])
def test_bucketed_table_round_trips_and_leaves_catalog_empty(spark, lake, keys):
    df = create_df(spark, list(enumerate(keys)), "id long, k long")
    assert lake.overwrite("silver_x", df, BucketSpec(col("k"), 3, ID_KEY)) == len(keys)
    for stored_df in (
        lake.read("silver_x"),
        lake.read_keyed("silver_x", col("k")).whole(),
    ):
        assert (stored_df.columns, collect_rows(stored_df)) == (
            df.columns,
            collect_rows(df),
        )
    assert not spark.catalog.listTables()


def test_non_null_ids_join_without_shuffle_and_null_ids_use_partition_pruning(
    spark, many_partitions, set_conf, tmp_path
):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    csv_text = "\n".join(
        ["GeneID", *map(str, range(40)), "007", "7.0", "none", "1///2"]
    )
    folder = write_files(
        tmp_path, dict.fromkeys(["geo/GSE1.csv", "geo/NOS1.csv"], csv_text)
    )
    run = Run.temporary(spark, folder, replace(QUERY_SETTINGS, gene_buckets=5))
    stored_df = medallion.build_table(run, jobs.NODES_TABLE)
    expected_df = nodes.gene_nodes(
        run.lake.read(jobs.STUDIES_TABLE), run.lake.read(jobs.PANELS_TABLE)
    )
    assert (
        collect_rows(stored_df) == collect_rows(expected_df)
        and stored_df.count() == 39 + 3 * 3 + 2 * 2
    )

    tables = [
        run.lake.read_keyed(name, nodes.gene_join_key())
        for name in (jobs.STUDIES_TABLE, jobs.PANELS_TABLE)
    ]
    non_null_plan = get_final_plan(nodes.gene_nodes(*tables, match_null_ids=False))
    assert (
        "Exchange" not in non_null_plan
        and "SelectedBucketsCount: 5 out of 5" in non_null_plan
    )
    scanned_partitions = re.findall(
        r"has_join_key=(\w+)", get_physical_plan(nodes.gene_nodes(*tables))
    )
    assert scanned_partitions == ["true", "true", "false", "false"]


def test_skew_join_spreads_hot_key_across_tasks(
    spark, many_partitions, lake, monkeypatch
):
    monkeypatch.setattr(keyed, "_MIN_CROWDED_PAIRS", 100)
    join_key = expr("if(id % 3 = 0, -7, id)")
    sides = []
    for name, size in (("left", 6000), ("right", 30)):
        lake.overwrite(
            f"silver_{name}", spark.range(size), BucketSpec(join_key, 8, ID_KEY)
        )
        sides.append(
            lake.read_keyed(f"silver_{name}", join_key).select(col("id").alias(name))
        )
    assert [grid.key for grid in plan_salt_grids(*sides, match_missing=True)] == [-7]
    joined_rows = collect_rows(
        skew_join(*sides, True).select("left", "right", spark_partition_id())
    )
    expected_pairs = [
        (a, b) for a in range(6000) for b in range(30) if a == b or a % 3 == b % 3 == 0
    ]
    assert [row[:2] for row in joined_rows] == expected_pairs
    assert (
        max(Counter(row[2] for row in joined_rows).values()) < len(expected_pairs) / 3
    )


def test_salt_grids_minimize_replication_whichever_side_is_larger(spark):
    assert Grid.sized(None, 3, 5, 1000) == (None, 1, 1)
    assert Grid.sized(None, 10**6, 2, 1000) == (None, 2000, 1)
    assert Grid.sized(None, 2, 10**6, 1000) == (None, 1, 2000)
    assert Grid.sized(None, 10**4, 10**4, 10**6) == (None, 10, 10)
    empty_side = Keyed.of(spark.range(0), col("id"))
    assert plan_salt_grids(empty_side, empty_side, match_missing=True) == []
