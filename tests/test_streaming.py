"""Streams must end equal to their batch jobs, whatever the order, batches and restarts."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from genestrata import cli
from genestrata.expression import sql as expression_sql
from genestrata.expression.queries import load_first_hits
from genestrata.expression.silver import clean_matrices, build_silver_cells
from genestrata.network import sql as network_sql
from genestrata.network.edges import EDGE_KEY
from genestrata.network.queries import resolved_genes
from genestrata.operators.scratch import materialize
from genestrata.plans import incremental
from genestrata.samples import sql as samples_sql
from genestrata.settings import QUERY_SETTINGS
from genestrata.sources import schemas
from genestrata.sources.versioned import VersionedTable
from genestrata.streaming import lines, links, sql
from genestrata.streaming.archive import get_covering_index_batches
from genestrata.streaming.feeds import read_input_stream
from genestrata.streaming.jobs import STREAM_JOBS
from genestrata.studies import sql as studies_sql
from tests.examples import LINKS, INGESTED_AT, TABLES
from tests.support import assert_matches_sql, to_line_rows, create_raw_df, collect_rows


class FailAfterUpdateTable(VersionedTable):
    """Fails right after each update, before the stream can note that its batch is done."""

    def replace(self, keys, rows):
        super().replace(keys, rows)
        raise OSError("stopped")

    def upsert(self, rows):
        super().upsert(rows)
        raise OSError("stopped")


def make_out_of_order_batches(rows: list) -> list[list]:
    """Two random batches, and a last one with the headers and records that should come first."""
    is_first = [
        min(value for value in row if isinstance(value, int)) <= 2 for row in rows
    ]
    others = [row for row, first in zip(rows, is_first) if not first]
    random.Random(4).shuffle(others)
    return [
        others[::2],
        others[1::2],
        [row for row, first in zip(rows, is_first) if first],
    ]


@pytest.fixture
def replay(spark, tmp_path):
    """Stream an example table through a job that is restarted for each batch and fails once."""

    def run(name, keys, maintain):
        inbox = str(tmp_path / "inbox")
        folder = str(tmp_path / "table")
        table = VersionedTable(spark, folder, keys)
        batches = make_out_of_order_batches(TABLES[name])
        for batch in batches:
            create_raw_df(spark, name, batch).write.parquet(inbox, mode="append")
            feed = read_input_stream(spark, inbox, name)
            if batch is batches[-1]:
                with pytest.raises(StreamingQueryException, match="stopped"):
                    maintain(
                        feed, FailAfterUpdateTable(spark, folder, keys)
                    ).awaitTermination()
            maintain(feed, table).awaitTermination()
        return table.read()

    return run


def test_studies(replay, example_dir):
    maintain = partial(lines.maintain_studies, ingested_at=INGESTED_AT)
    stored = replay(schemas.GEO_CSV_LINES, lines.STUDY_KEYS, maintain)
    assert_matches_sql(
        stored.drop("batch_id"), studies_sql.SILVER_STUDY_GENES, example_dir
    )


def test_expression(spark, replay, example_dir):
    hits = materialize(load_first_hits(spark, example_dir))
    maintain = partial(lines.maintain_expression, hits=hits, ingested_at=INGESTED_AT)
    stored = replay(schemas.ATLAS_MATRIX_LINES, lines.EXPRESSION_KEYS, maintain)
    assert_matches_sql(stored, expression_sql.SILVER_EXPRESSION, example_dir)


def test_samples(replay, example_dir):
    stored = replay(schemas.SOFT_LINES, lines.SAMPLE_KEYS, lines.maintain_samples)
    assert_matches_sql(stored, samples_sql.SOFT_SAMPLES, example_dir)


def test_edges(spark, replay, example_dir):
    genes = materialize(resolved_genes(spark, example_dir))
    maintain = partial(links.maintain_edges, genes=genes, settings=QUERY_SETTINGS)
    stored = replay(schemas.PROTEIN_LINKS, EDGE_KEY, maintain)
    assert_matches_sql(
        stored.drop("link_seq"), network_sql.GOLD_INTERACTION_EDGES, example_dir
    )


def test_daily_counts_go_by_utc_in_any_session(replay, example_dir, set_conf):
    set_conf({"spark.sql.session.timeZone": "America/Los_Angeles"})
    maintain = partial(links.maintain_daily_counts, settings=QUERY_SETTINGS)
    stored = replay(schemas.PROTEIN_LINKS, links.DAILY_KEYS, maintain)
    assert_matches_sql(stored, sql.LINK_DAILY_COUNTS, example_dir)


def test_a_running_job_takes_in_files_batch_by_batch(spark, tmp_path, example_dir):
    inbox = str(tmp_path / "inbox")
    for rows in (LINKS[:5], LINKS[5:]):
        create_raw_df(spark, schemas.PROTEIN_LINKS, rows).coalesce(1).write.parquet(
            inbox, "append"
        )
    feed = read_input_stream(spark, inbox, schemas.PROTEIN_LINKS, max_bytes_per_batch=1)
    table = VersionedTable(spark, str(tmp_path / "table"), links.DAILY_KEYS)
    job = links.maintain_daily_counts(
        feed, table, QUERY_SETTINGS, every="100 milliseconds"
    )
    job.processAllAvailable()
    job.stop()
    assert len(table.versions()) == 2
    assert_matches_sql(table.read(), sql.LINK_DAILY_COUNTS, example_dir)


def test_the_command_line_catches_up_under_its_settings(spark, tmp_path, example_dir):
    inbox = str(tmp_path / "inbox")
    table = str(tmp_path / "table")
    command = [
        "stream",
        "edges",
        "--data",
        example_dir,
        "--inbox",
        inbox,
        "--table",
        table,
    ]
    for rows in (LINKS[2:], LINKS[:2]):
        create_raw_df(spark, schemas.PROTEIN_LINKS, rows).write.parquet(inbox, "append")
        assert cli.main([*command, "--required-score", "900"]) == 0
    edges = collect_rows(
        STREAM_JOBS["edges"].read(spark, table), "geneid", "node2", "combined_score"
    )
    assert edges == [("10", "NA1", 0.9), ("11", "P2", 0.9), ("12", "NA1", 0.9)]


def get_last_written_values(spark, table: VersionedTable, column: str) -> list:
    """The values of ``column`` in the rows that the latest update wrote."""
    update = spark.read.parquet(str(Path(table.folder, "data", table.versions()[-1])))
    return [value for (value,) in collect_rows(update.dropna(subset=[column]), column)]


def test_lines_in_order_do_not_rewrite_the_rest_of_their_study(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), lines.STUDY_KEYS)
    rows = to_line_rows({"GSE1.csv": ["GeneID", "1", "2", "3"]})
    for batch_id, batch in enumerate([rows[:3], [], rows[3:]]):
        lines.update_studies(
            table,
            create_raw_df(spark, schemas.GEO_CSV_LINES, batch),
            batch_id,
            INGESTED_AT,
        )
    assert collect_rows(table.read(), "geneid") == [("1",), ("2",), ("3",)]
    assert get_last_written_values(spark, table, "geneid") == ["3"]


def test_a_late_matrix_line_rewrites_only_its_own_gene(spark, tmp_path, example_dir):
    table = VersionedTable(spark, str(tmp_path), lines.EXPRESSION_KEYS)
    hits = materialize(load_first_hits(spark, example_dir))
    header, late, *others = to_line_rows(
        {"E-1": ["id\tname\tc", "g\tA\t1", " g\tA\t2", "h\tB\t3"]}
    )
    for batch_id, batch in enumerate([[header, *others], [late]]):
        batch = create_raw_df(spark, schemas.ATLAS_MATRIX_LINES, batch)
        lines.update_expression(table, batch, batch_id, hits, INGESTED_AT)
    assert collect_rows(table.read(), "gene_id", "expression_value") == [
        ("g", "1"),
        ("h", "3"),
    ]
    assert get_last_written_values(spark, table, "expression_value") == ["1"]


def test_a_batch_of_a_long_matrix_reads_only_the_earlier_lines_of_its_genes(
    spark, tmp_path, example_dir, monkeypatch
):
    given = []
    replace_genes = incremental.replace_genes

    def noting(table, deciding, *others):
        folders = {
            Path(file).parent.name
            for file in deciding.inputFiles()
            if "/lines/" in file
        }
        given.append(
            (sorted(row.line_no for row in deciding.collect()), sorted(folders))
        )
        return replace_genes(table, deciding, *others)

    monkeypatch.setattr(incremental, "replace_genes", noting)
    table = VersionedTable(spark, str(tmp_path), lines.EXPRESSION_KEYS)
    hits = materialize(load_first_hits(spark, example_dir))
    rows = to_line_rows(
        {"E-1": ["id\tname\tc", *(f"{g}\tN\t{n}" for n, g in enumerate("pqrstur"))]}
    )
    for batch_id, batch in enumerate([rows[:3], rows[3:5], rows[5:7], rows[7:]]):
        batch = create_raw_df(spark, schemas.ATLAS_MATRIX_LINES, batch)
        lines.update_expression(table, batch, batch_id, hits, INGESTED_AT)
    assert given == [
        ([1, 4, 5], ["batch-1"]),
        ([1, 6, 7], ["batch-2"]),
        ([1, 4, 8], ["batch-1", "batch-3"]),
    ]
    assert collect_rows(table.read(), "gene_id", "expression_value") == list(
        zip("pqrstu", "012345")
    )


def test_matrices_whose_accessions_differ_in_padding_compete_for_cells(
    spark, tmp_path, example_dir
):
    table = VersionedTable(spark, str(tmp_path), lines.EXPRESSION_KEYS)
    hit = load_first_hits(spark, example_dir).filter("experiment_accession = 'E-1'")
    both = "stack(2, 1, ' E-1', 2, 'E-1') AS (hit_rank, experiment_accession)"
    hits = materialize(
        hit.selectExpr("* EXCEPT (hit_rank, experiment_accession)", both)
    )
    plain = to_line_rows({"E-1": ["id\tname\tc", "g\tA\t1", "h\tB\t2", "k\tC\t3"]})
    padded = to_line_rows(
        {" E-1": ["# no header yet", "id\tname\tc", "h\tB\t4", "k\tC\t5"]}
    )
    landed = []
    for batch_id, batch in enumerate([plain[:3], padded[:1], padded[1:], plain[3:]]):
        landed += batch
        batch, whole = (
            create_raw_df(spark, schemas.ATLAS_MATRIX_LINES, r) for r in (batch, landed)
        )
        lines.update_expression(table, batch, batch_id, hits, INGESTED_AT)
        at_once = build_silver_cells(clean_matrices(whole, hits, INGESTED_AT))
        cell = table.read().columns
        assert collect_rows(table.read(), *cell) == collect_rows(at_once, *cell)
    assert collect_rows(table.read(), "gene_id", "expression_value") == list(
        zip("ghk", "145")
    )


def test_few_merged_indexes_cover_every_batch_once():
    covered = {}
    for batch_id in range(1000):
        runs = get_covering_index_batches(batch_id + 1)
        merged = get_covering_index_batches(batch_id) - runs
        covered[batch_id] = [batch_id, *(n for run in merged for n in covered[run])]
        assert sorted(n for run in runs for n in covered[run]) == list(
            range(batch_id + 1)
        )
        assert len(runs) <= 10


def test_a_late_section_cuts_its_record_short_and_leaves_the_others_unwritten(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), lines.SAMPLE_KEYS)
    text = [
        "^SAMPLE = A",
        "^SAMPLE = B",
        "!Sample_x=1",
        "^SERIES",
        "!Sample_x=2",
        "^SAMPLE = C",
    ]
    rows = to_line_rows({"a.gz": text})
    for batch_id, batch in enumerate([rows[:3], rows[4:], rows[3:4]]):
        lines.update_samples(
            table, create_raw_df(spark, schemas.SOFT_LINES, batch), batch_id
        )
    assert collect_rows(table.read(), "value") == [("1",), ("A",), ("B",), ("C",)]
    assert get_last_written_values(spark, table, "value") == ["1", "B"]
