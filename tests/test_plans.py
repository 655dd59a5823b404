"""Full and incremental runs: what they write, what they report, and how they resume."""

import gzip
import json
import os
from dataclasses import replace
from pathlib import Path

import pytest

from genestrata import EmptyResultError, MissingInputError, WithLake, cli
from genestrata.catalog import QUERIES
from genestrata.expression import sql as expression_sql
from genestrata.expression.queries import load_first_hits
from genestrata.network import sql as network_sql
from genestrata.network.links import protein_network
from genestrata.plans import incremental, medallion
from genestrata.plans.context import Run
from genestrata.plans.refresh import REFRESH_JOBS, RefreshWindow
from genestrata.samples import sql as samples_sql
from genestrata.settings import QUERY_SETTINGS
from genestrata.sources import schemas
from genestrata.sources.files import open_raw
from genestrata.sources.json_answers import HIT_FIELDS, LINK_FIELDS
from genestrata.sources.lake import Lake
from genestrata.sources.versioned import VersionedTable
from genestrata.studies import sql as studies_sql
from genestrata.studies.bronze import to_cells
from tests import examples
from tests.support import (
    EARLY,
    LATE,
    assert_matches_sql,
    to_line_rows,
    create_raw_df,
    collect_rows,
    write_files,
    write_tables,
)


def example_files() -> dict[str, str | bytes]:
    """The example tables as the files that they would land as."""
    files = {
        f"geo/{name}": "\n".join(lines) for name, lines in examples.CSV_FILES.items()
    }
    for name, lines in examples.SOFT_FILES.items():
        files[f"soft/{name}"] = gzip.compress("\n".join(lines).encode())
    for accession, lines in examples.MATRICES.items():
        files[f"atlas/matrix/{accession}.tsv"] = "\n".join(lines)
    for start, hits, entries in examples.SEARCH_PAGES:
        files[f"atlas/search/{start}.json"] = json.dumps(
            {"hitCount": hits, "entries": entries}
        )
    for accession, experiment in examples.EXPERIMENTS:
        files[f"atlas/meta/{accession}.json"] = json.dumps({"experiment": experiment})
    for kind, fields, rows in (
        ("hits", HIT_FIELDS, examples.ID_HITS),
        ("links", LINK_FIELDS, examples.LINKS),
    ):
        for sequence, *values in rows:
            files[f"proteins/{kind}/{sequence}.json"] = json.dumps(
                [dict(zip(fields, values))]
            )
    return files


def get_outcome_states(outcomes: dict[str, medallion.TaskOutcome]) -> dict[str, str]:
    return {name: outcome.state for name, outcome in outcomes.items()}


@pytest.fixture
def run_on(spark, tmp_path_factory, tmp_path):
    """Runs on given files that all write to the same lake."""

    def run(files, **settings):
        landing = write_files(tmp_path_factory.mktemp("landing"), files)
        return Run.open(spark, landing, tmp_path, replace(QUERY_SETTINGS, **settings))

    return run


def test_the_command_line_builds_every_table_from_files(
    spark, example_dir, tmp_path, capsys
):
    lake = Lake(spark, str(tmp_path / "lake"))
    landing = write_files(tmp_path / "raw", example_files())
    command = ["run", "--data", landing, "--lake", lake.folder]
    command += [
        "--ingested-at",
        examples.INGESTED_AT,
        "--atlas-base-url",
        QUERY_SETTINGS.atlas_base_url,
    ]
    command += ["--tasks", *medallion.TASKS]
    assert cli.main(command) == 0
    printed = capsys.readouterr().out
    for count in (
        "'broken_lines': 2",
        "'skipped_species': 2",
        "'raw_edges': 11",
        "'unmapped': 2",
    ):
        assert count in printed

    expected = {
        "silver_study_genes": studies_sql.SILVER_STUDY_GENES,
        "silver_gene_panel": studies_sql.SILVER_GENE_PANEL,
        "gold_gene_nodes": studies_sql.GOLD_GENE_NODES,
        "quarantine_geo_lines": studies_sql.GEO_REJECTED_LINES,
        "bronze_expression": expression_sql.BRONZE_EXPRESSION,
        "silver_expression": expression_sql.SILVER_EXPRESSION,
        "silver_samples": samples_sql.SILVER_SAMPLES,
        "gold_interaction_edges": network_sql.GOLD_INTERACTION_EDGES,
    }
    for table, sql in expected.items():
        assert_matches_sql(lake.read(table), sql, example_dir)
    assert list(Path(lake.path("export_gene_nodes")).glob("*.csv"))

    assert cli.main(command) == 0
    assert capsys.readouterr().out.count(": skipped") == len(medallion.TASKS)


@pytest.mark.parametrize(
    ("table", "query", "sql"),
    [
        ("silver_study_genes", "unique_genes", network_sql),
        ("gold_gene_nodes", "panel_replication", studies_sql),
        ("silver_expression", "expression_contrasts", expression_sql),
        ("silver_samples", "series_cohort_summary", samples_sql),
    ],
)
def test_analyses_run_on_a_lake_without_its_raw_inputs(
    spark, example_dir, table, query, sql
):
    run = Run.temporary(spark, example_dir)
    medallion.build_table(run, table)
    result = QUERIES[query](spark, WithLake(raw="no such folder", lake=run.lake.folder))
    assert_matches_sql(result, getattr(sql, query.upper()), example_dir)


def test_the_command_line_lists_and_runs_queries(spark, example_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "network_pagerank: Each protein's importance" in capsys.readouterr().out
    output = str(tmp_path / "trend")
    cli.main(
        [
            "query",
            "participant_severity_trend",
            "--data",
            example_dir,
            "--parquet",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 2


def test_a_failed_task_blocks_only_its_dependents_and_a_restart_does_the_rest(run_on):
    run = run_on({"geo/GSE1.csv": "GeneID\n7"})
    tasks = medallion.resolve_task_dependencies("gold_gene_nodes")
    with pytest.raises(medallion.RunFailedError, match="no panel file") as failure:
        medallion.run_tasks(run, tasks)
    assert list(get_outcome_states(failure.value.outcomes).values()) == [
        "done",
        "done",
        "failed",
        "blocked",
    ]

    with pytest.raises(medallion.RunFailedError) as failure:
        medallion.run_tasks(run, tasks)
    assert list(get_outcome_states(failure.value.outcomes).values())[:2] == [
        "skipped",
        "skipped",
    ]

    write_files(Path(run.raw.folder), {"geo/NOS1.csv": "GeneID\n7"})
    medallion.run_task(run, "bronze_geo_tables")
    assert list(get_outcome_states(medallion.run_tasks(run, tasks)).values()) == [
        "skipped",
        *["done"] * 3,
    ]
    assert collect_rows(run.lake.read("gold_gene_nodes"), "geneid") == [(7,)]


def test_a_rerun_replaces_only_the_bronze_outputs_of_its_own_files(run_on):
    first = run_on({f"geo/{name}.csv": "x\nold" for name in "abc"}, ingested_at="first")
    second = run_on({"geo/a.csv": "x\nnew", "geo/b.csv": "x"}, ingested_at="second")
    for run in (first, second):
        medallion.run_task(run, "bronze_geo_tables")
    cells = to_cells(second.lake.read("bronze_geo_tables"))
    assert collect_rows(cells, "bronze_source_file", "value", "ingested_at") == [
        ("bronze_a.csv", "new", "second"),
        ("bronze_c.csv", "old", "first"),
    ]


def test_a_run_is_not_finished_once_another_has_overwritten_its_tables(run_on):
    first = run_on({"geo/GSE1.csv": "GeneID\n7"}, ingested_at="A")
    second = replace(first, settings=replace(first.settings, ingested_at="B"))
    for run in (first, second, first):
        studies = medallion.build_table(run, "silver_study_genes")
        assert collect_rows(studies, "ingested_at") == [(run.settings.ingested_at,)]


def test_the_command_line_passes_settings_to_a_query(spark, example_dir, tmp_path):
    options = [
        "--data",
        example_dir,
        "--required-score",
        "850",
        "--parquet",
        str(tmp_path / "out"),
    ]
    assert cli.main(["query", "network_pagerank", *options]) == 0
    ranks = dict(spark.read.parquet(options[-1]).collect())
    assert ranks == pytest.approx(
        dict.fromkeys(["P1", "P2", "P8", "P9"], 0.25), rel=1e-3
    )
    with pytest.raises(SystemExit, match="takes no settings"):
        cli.main(["query", "unique_genes", *options])


def test_a_refresh_follows_replaced_matrices_and_changed_search_pages(spark, tmp_path):
    files = {
        name: text for name, text in example_files().items() if name.startswith("atlas")
    }
    late_page = {"atlas/search/25.json": files.pop("atlas/search/25.json")}
    raw = open_raw(spark, write_files(tmp_path / "raw", files))
    for file in Path(raw.folder).rglob("*.tsv"):
        os.utime(file, (EARLY.timestamp(),) * 2)

    def refreshed(since=LATE) -> list[tuple]:
        table = REFRESH_JOBS["expression"](
            raw, str(tmp_path / "table"), RefreshWindow(since), QUERY_SETTINGS
        )
        return collect_rows(table.select("experiment_accession", "gene_id").distinct())

    assert refreshed(None) == [("E-1", "g1"), ("E-1", "g2")]
    write_files(
        Path(raw.folder), late_page | {"atlas/matrix/E-1.tsv": "id\tname\tc\ng1\tA\t1"}
    )
    assert refreshed() == [("E-1", "g1"), ("E-2", "g1"), ("E-2", "g2")]
    write_files(Path(raw.folder), dict.fromkeys(late_page, "{}"))
    assert refreshed() == [("E-1", "g1")]


def test_tasks_check_their_inputs(run_on):
    run = run_on({"geo/notes.txt": "no table"})
    with pytest.raises(MissingInputError, match="no raw CSV file"):
        medallion.run_task(run, "bronze_geo_tables")
    with pytest.raises(MissingInputError, match="unwritten tables bronze_expression"):
        medallion.run_task(run, "silver_expression")
    with pytest.raises(ValueError, match="unknown tasks"):
        medallion.run_tasks(run, ["gold_everything"])


def test_files_without_rows_are_reported_and_fail_only_a_strict_run(run_on, caplog):
    run = run_on(
        {"geo/NOS1.csv": "description\ntRNA-Ala", "geo/NOS2.csv": "description\nkinase"}
    )
    outcomes = medallion.run_tasks(
        run, medallion.resolve_task_dependencies("silver_gene_panel")
    )
    assert outcomes["silver_gene_panel"].report == {"rows": 1, "files_without_rows": 1}
    assert "NOS1.csv" in caplog.text
    strict = replace(run, settings=replace(run.settings, strict=True))
    with pytest.raises(EmptyResultError, match=r"NOS1\.csv"):
        medallion.run_task(strict, "silver_gene_panel")
    assert run.lake.read("silver_gene_panel").count() == 1


def test_an_empty_ingest_keeps_its_columns_and_fails_only_a_strict_run(spark, tmp_path):
    run = Run.open(spark, write_tables(tmp_path / "raw"), tmp_path / "lake")
    silver = medallion.build_table(run, "silver_expression")
    assert silver.isEmpty() and "expression_value_numeric" in silver.columns
    strict = replace(run, settings=replace(run.settings, strict=True))
    with pytest.raises(EmptyResultError):
        medallion.run_task(strict, "silver_expression")


def test_a_refresh_can_be_repeated_and_removes_rows_that_no_longer_read(spark):
    files = {
        "GSE1.csv": ["GeneID", "GeneID,Symbol", "1,A"],
        "GSE2.csv": ["GeneID", "2"],
    }
    lines = create_raw_df(spark, schemas.GEO_CSV_LINES, to_line_rows(files))
    is_late = "file_name = 'GSE1.csv' AND line_no = 1"
    table = VersionedTable.temporary(spark, incremental.STUDY_KEYS)
    early = f"NOT ({is_late})"
    incremental.refresh_studies(
        table, lines.filter(early), lines.filter(early), "first"
    )
    assert collect_rows(table.read(), "geneid") == [("1",), ("2",)]
    for _ in range(2):
        incremental.refresh_studies(table, lines, lines.filter(is_late), "second")
        assert collect_rows(table.read(), "geneid", "ingested_at") == [("2", "first")]


def test_the_first_gene_name_removes_nameless_cells_of_other_experiments(
    spark, example_dir
):
    matrices = {"E-1": ["id\tname\tc", "g1\t\t1"], "E-2": ["id\tname\tc", "g2\tB\t2"]}
    lines = create_raw_df(spark, schemas.ATLAS_MATRIX_LINES, to_line_rows(matrices))
    early, late = (
        lines.filter(lines["accession"] == accession) for accession in matrices
    )
    hits = load_first_hits(spark, example_dir)
    table = VersionedTable.temporary(spark, incremental.EXPRESSION_KEYS)
    incremental.refresh_expression(table, early, early, hits, examples.INGESTED_AT)
    assert collect_rows(table.read(), "gene_id") == [("g1",)]
    for _ in range(2):
        incremental.refresh_expression(table, lines, late, hits, examples.INGESTED_AT)
        assert collect_rows(table.read(), "gene_id") == [("g2",)]


def test_upserting_the_same_links_again_writes_nothing(spark):
    network = protein_network(
        create_raw_df(spark, schemas.PROTEIN_LINKS, examples.LINKS)
    )
    table = VersionedTable.temporary(spark, incremental.LINK_KEYS)
    for _ in range(2):
        incremental.upsert_best_links(table, network)
    assert len(table.versions()) == 1


def test_the_command_line_refreshes_from_the_files_changed_in_a_period(spark, tmp_path):
    landing = Path(write_files(tmp_path / "raw", example_files()))
    for old in (landing / "geo/GSE1.csv", landing / "proteins/links/1.json"):
        os.utime(old, (EARLY.timestamp(),) * 2)

    def refresh(name, keys, *options):
        table = str(tmp_path / name)
        assert (
            cli.main(
                ["refresh", name, "--data", str(landing), "--table", table, *options]
            )
            == 0
        )
        return VersionedTable(spark, table, keys).read()

    first = "--until", "2025-05-01", "--ingested-at", "first"
    second = "--since", "2025-05-01", "--ingested-at", "second"
    refresh("studies", incremental.STUDY_KEYS, *first)
    stamps = refresh("studies", incremental.STUDY_KEYS, *second).select(
        "series_id", "ingested_at"
    )
    assert collect_rows(stamps.distinct()) == [
        ("GSE1", "first"),
        ("GSE2", "second"),
        ("GSE3", "second"),
    ]

    before, after = (
        refresh("network", incremental.LINK_KEYS, *run) for run in (first, second)
    )
    assert collect_rows(before, "protein_b", "escore", "score") == [("P2", 0.1, 0.5)]
    winners = [("P2", 0.0, 0.9), ("P7", 0.5, 0.8), ("P9", 0.0, 1.5)]
    assert collect_rows(after, "protein_b", "escore", "score") == winners
