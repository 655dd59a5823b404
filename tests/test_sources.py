"""Reading landed files, and storing and exporting tables.

The damaged files below are made up for the tests.
"""

import csv
import gzip
import json
import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from genestrata import MissingInputError
from genestrata.sources import json_answers, schemas
from genestrata.sources.csv_export import read_csv, write_csv
from genestrata.sources.files import RawFiles, open_raw, read_raw
from genestrata.sources.tables import RawTables
from genestrata.sources.text_files import read_lines
from genestrata.sources.versioned import VersionedTable
from tests.support import get_final_plan, create_df, collect_rows, write_files


def test_line_numbers_run_on_through_the_splits_of_a_file(spark, set_conf, tmp_path):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        name: [f"{name} é {n}" for n in range(size)]
        for name, size in (("a", 900), ("b", 3))
    }
    folder = write_files(
        tmp_path, {name: "\r\n".join(lines) for name, lines in files.items()}
    )
    expected = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    assert (
        collect_rows(read_lines(spark, folder), "file_name", "line_no", "line")
        == expected
    )


def test_gzipped_chunks_odd_names_and_invalid_text_are_read(spark, tmp_path):
    files = {
        "a b+c%20.soft.gz/1.gz": gzip.compress(b"one\n\nbad \xff byte\n"),
        "a b+c%20.soft.gz/4.gz": gzip.compress(b"four"),
        "other.txt": "skipped",
    }
    lines = read_lines(spark, write_files(tmp_path, files), "*.gz")
    texts = ["one", "", "bad \N{REPLACEMENT CHARACTER} byte", "four"]
    expected = [("a b+c%20.soft.gz", n, line) for n, line in enumerate(texts, 1)]
    assert collect_rows(lines, "file_name", "line_no", "line") == expected


def test_no_file_is_lost_or_merged_and_only_line_feeds_end_lines(spark, tmp_path):
    text = "\ufeffa\rb\r\n\nc".encode()
    names = [
        "GSE1.gz",
        "GSE1@2024.gz",
        "_GPL.gz",
        ".hidden.gz",
        "GSE2 12:30.gz",
        "[x]{y}*.gz",
    ]
    files = dict.fromkeys(
        [*names, "_chunked.gz/1.gz", "folder/other.gz"], gzip.compress(text)
    )
    lines = read_lines(spark, write_files(tmp_path, files | {"empty.gz": b""}), "*.gz")
    each = [(1, "a\rb"), (2, ""), (3, "c")]
    expected = [(name, *line) for name in (*names, "_chunked.gz") for line in each]
    assert collect_rows(lines.drop("landed_at")) == sorted(
        [*expected, ("empty.gz", 1, "")]
    )


def test_search_pages_and_descriptions_are_named_by_their_files(spark, tmp_path):
    page = {"hitCount": "many", "entries": [{"id": "E-1", "extra": 1}, None]}
    files = {
        "atlas/search/25.json": json.dumps(page, indent=2),
        "atlas/meta/E-1.json": json.dumps({"experiment": {"urls": {"download": "x"}}}),
        "atlas/meta/E-2.json": "{}",
    }
    raw = open_raw(spark, write_files(tmp_path, files))
    assert isinstance(raw, RawFiles)
    pages = raw.read(schemas.ATLAS_SEARCH_PAGES)
    experiments = raw.read(schemas.ATLAS_EXPERIMENTS)
    assert collect_rows(pages, "page_start", "hit_count", "entries.id") == [
        (25, None, ["E-1", None])
    ]
    described = collect_rows(experiments, "accession", "experiment.urls.download")
    assert described == [("E-1", "x"), ("E-2", None)]


def test_a_search_page_needs_its_offset_as_its_name(spark, tmp_path):
    pages = json_answers.read_search_pages(
        spark, write_files(tmp_path, {"first.json": "{}"})
    )
    with pytest.raises(Exception, match="not named by its offset: first"):
        pages.collect()


def test_answers_keep_their_order_and_corrupt_ones_are_skipped(spark, tmp_path, caplog):
    files = {
        "10.json": json.dumps(
            [{"stringId_A": "third", "score": "0.9", "ncbiTaxonId": 9606}]
        ),
        "9.json": json.dumps(
            [{"stringId_A": "first", "score": 0.5}, {"stringId_A": "second"}]
        ),
        "11.json": '[{"stringId_A": "cut off"}, {"stri',
        "12.json": '{"Error": "not a list"}',
        "13.json": "[]",
    }
    links = json_answers.read_links(spark, write_files(tmp_path, files))
    in_order = collect_rows(links, "link_seq", "string_id_a", "score", "ncbi_taxon_id")
    received = [row[1:] for row in in_order]
    assert received == [
        ("first", "0.5", None),
        ("second", None, None),
        ("third", "0.9", "9606"),
    ]
    assert "Skipped 2 corrupt answers" in caplog.text


def test_links_are_counted_while_they_are_parsed(spark, tmp_path):
    files = {
        "1.json": "[{}, {}]",
        "_2.json": "[{}]",
        "3.json": "[]",
        "4.json": "[{",
        "5.json": "",
    }
    for name, answers, size in (("some", files, 3), ("none", {"1.json": "{}"}, 0)):
        links, count = json_answers.read_counted_links(
            spark, write_files(tmp_path / name, answers)
        )
        assert count == links.count() == size


def test_visits_are_read_by_column_name(spark, tmp_path):
    text = "sex,participant_id,collection_date,age\nf,7,2025-01-02,old\n"
    folder = write_files(tmp_path, {"clinical/site.csv": text})
    visits = read_raw(spark, folder, schemas.PARTICIPANT_VISITS)
    assert collect_rows(visits) == [
        (7, None, None, None, None, None, "f", date(2025, 1, 2))
    ]


def test_missing_inputs_are_named(spark, tmp_path):
    with pytest.raises(MissingInputError, match="geo"):
        RawFiles(spark, str(tmp_path)).read(schemas.GEO_CSV_LINES)
    with pytest.raises(MissingInputError, match="soft_lines.parquet"):
        RawTables(spark, str(tmp_path)).read(schemas.SOFT_LINES)


def test_a_sorted_export_reads_back_unchanged(spark, many_partitions, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        " padded\t",
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#x",
    ]
    texts += ["naïve ☃", "NA", "null", None]
    scores = [1e-5, -0.0, 0.1 + 0.2, math.inf, -math.inf, None]
    rows = [
        (str(n), texts[n % len(texts)], scores[n % len(scores)]) for n in range(120)
    ]
    table = create_df(spark, rows, "id string, text string, score double")
    write_csv(table, tmp_path, sort_by=["id"], mode="overwrite")

    expected = [(place, *row) for place, row in enumerate(sorted(rows), 1)]
    assert collect_rows(read_csv(spark, tmp_path, table.schema, "row_no")) == expected
    parts = sorted(tmp_path.glob("*.csv"))
    assert len(parts) > 1
    exported = []
    for part in parts:
        with part.open(newline="") as lines:
            exported += [
                (row["id"], row["text"] or None) for row in csv.DictReader(lines)
            ]
    assert exported == [row[:2] for row in sorted(rows)]


def test_an_empty_export_has_its_header(spark, tmp_path):
    write_csv(
        create_df(spark, [], "a string, b double"),
        tmp_path,
        sort_by=["a"],
        mode="overwrite",
    )
    assert [part.read_text() for part in tmp_path.glob("*.csv")] == ["a,b\n"]
    assert read_csv(spark, tmp_path, "a string, b double", "row_no").isEmpty()


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path), ["k"], max_partial_versions=2)
    table.overwrite(
        create_df(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4)], "k string, v int")
    )
    return table


def test_replacing_keys_leaves_other_rows_and_earlier_readers_alone(spark, table):
    before = table.read()
    files = set(Path(table.folder).rglob("*.parquet"))
    keys = create_df(spark, [("a",), ("b",)], "k string")
    table.replace(keys, create_df(spark, [("a", 9)], "k string, v int"))
    assert collect_rows(table.read()) == [("a", 9), ("c", 4)]
    assert before.count() == 4
    assert all(file.exists() for file in files)


def test_an_upsert_replaces_its_own_keys_and_an_empty_one_adds_no_version(spark, table):
    rows = create_df(spark, [("a", 9), ("d", 5)], "k string, v int")
    table.upsert(rows)
    table.upsert(rows.filter("v < 0"))
    assert collect_rows(table.read()) == [("a", 9), ("b", 3), ("c", 4), ("d", 5)]
    assert len(table.versions()) == 2


def test_a_small_update_does_not_make_readers_shuffle_the_table(
    spark, set_conf, tmp_path
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    large = VersionedTable(spark, str(tmp_path), ["id"])
    large.overwrite(spark.range(200_000))
    large.upsert(spark.range(3))
    assert "Exchange hashpartitioning" not in get_final_plan(large.read())


def test_a_stopped_update_is_never_seen(spark, table):
    failing = when(col("id") < 7, 0).otherwise(raise_error("stopped")).cast("int")
    rows = spark.range(8).select(lit("a").alias("k"), failing.alias("v"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(rows, rows)
    assert collect_rows(table.read()) == [("a", 1), ("a", 2), ("b", 3), ("c", 4)]


def test_many_updates_are_folded_into_one_version(spark, table):
    for value in range(3):
        rows = create_df(spark, [("a", value)], "k string, v int")
        table.replace(rows, rows)
    assert collect_rows(table.read()) == [("a", 2), ("b", 3), ("c", 4)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    superseded = table.superseded_folders()
    assert len(superseded) == 4
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )
