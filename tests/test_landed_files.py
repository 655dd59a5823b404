"""Tests for folder manifests and range-based reads of large files.

All test files are synthetic, including the deliberately corrupted ones.
"""

import bz2
import gzip
import json
import random
import tracemalloc
from collections import Counter
from itertools import batched

import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id

from genestrata import MissingInputError
from genestrata.catalog import QUERIES
from genestrata.plans import medallion
from genestrata.plans.context import Run
from genestrata.plans.landing import LANDED_FILES
from genestrata.sources import schemas
from genestrata.sources.files import RawFiles
from genestrata.sources.json_answers import Answers
from genestrata.sources.manifest import Manifest, _list_entries
from genestrata.sources.tables import RawTables
from genestrata.sources.text_files import LineIndex, read_lines
from tests.support import (
    create_df,
    to_line_rows,
    create_raw_df,
    collect_rows,
    write_files,
)

FIELDS = {"a": "a"}
LINES = [f"é{n}" * (n % 5) for n in range(1500)] + ["x" * 3000, "", "the end"]
TEXT = "\r\n".join(LINES).encode()


def members(content: bytes, size: int) -> bytes:
    return b"".join(gzip.compress(bytes(chunk)) for chunk in batched(content, size))


def build_line_index(spark, folder: str, range_bytes: int) -> LineIndex:
    return LineIndex.of(Manifest.of(spark, folder), range_bytes)


def assert_has_all_lines(index: LineIndex, *file_names: str) -> None:
    expected = [
        (name, *line) for name in sorted(file_names) for line in enumerate(LINES, 1)
    ]
    assert collect_rows(index.read().drop("landed_at")) == expected


def test_manifest_assigns_file_numbers_and_lists_chunks(spark, tmp_path):
    files = {
        "10.a": "xy",
        "9.a": "",
        "_:.a": "z",
        "c.a/1.a": "1",
        "c.a/7.a": "22",
        "c.a/_OK": "!",
    }
    manifest = Manifest.of(
        spark, write_files(tmp_path, files | {"b": "", "d.a/.x": "?"}), "*.a"
    )
    assert collect_rows(
        manifest.files, "file_no", "file_name", "path", "first_line", "size"
    ) == [
        (0, "9.a", "9.a", 1, 0),
        (1, "c.a", "c.a/1.a", 1, 1),
        (1, "c.a", "c.a/7.a", 7, 2),
        (2, "d.a", "d.a", 1, 0),
        (3, "10.a", "10.a", 1, 2),
        (4, "_:.a", "_:.a", 1, 1),
    ]
    assert (manifest.count, manifest.total_bytes, manifest.largest) == (6, 6, 2)
    with pytest.raises(Exception, match="not named by its first line: c.a/last.a"):
        Manifest.of(spark, write_files(tmp_path, {"c.a/last.a": "3"}))


def test_non_local_filesystem_listing_matches_local_listing(tmp_path):
    folder = write_files(tmp_path, {"a": "xy", "_b": "", "c/1": "z"})
    local_fs = fs.LocalFileSystem()
    subtree_fs = fs.SubTreeFileSystem(str(tmp_path.parent), local_fs)
    assert sorted(_list_entries(subtree_fs, tmp_path.name)) == sorted(
        _list_entries(local_fs, folder)
    )


def test_reads_many_json_responses_without_collecting_file_names_to_driver(
    spark, tmp_path
):
    for number in range(100_000):
        name = f"{'_' * (number % 7 == 0)}{number:050}.json"
        (tmp_path / name).write_text("" if number % 10 == 0 else f'[{{"a": {number}}}]')
    Answers.read(spark, write_files(tmp_path / "imports", {"1.json": ""}), FIELDS)
    tracemalloc.start()
    responses = Answers.read(spark, str(tmp_path), FIELDS)
    totals = responses.records("seq").agg(count_distinct("seq"), F.sum("a")).first()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert tuple(totals) == (
        90_000,
        sum(number for number in range(100_000) if number % 10),
    )
    assert responses.pieces.filter("status = 'not_json'").count() == 10_000
    assert peak_bytes < 1_000_000


def test_records_file_changes_since_previous_run(spark, tmp_path):
    def detect_changes() -> dict[str, str]:
        report = medallion.run_task(run, LANDED_FILES)
        changes = dict(collect_rows(run.lake.read(LANDED_FILES), "file_name", "change"))
        assert +Counter(report) == Counter(changes.values(), rows=len(changes))
        return changes

    run = Run.temporary(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="no files have landed"):
        detect_changes()
    write_files(tmp_path, {"geo/a": "1", "geo/b": "1", "atlas/meta/c": ""})
    assert detect_changes() == dict.fromkeys("abc", "new")
    write_files(tmp_path, {"geo/b": "22"})
    (tmp_path / "atlas/meta/c").rename(tmp_path / "atlas/meta/d")
    assert detect_changes() == {
        "a": "unchanged",
        "b": "changed",
        "c": "gone",
        "d": "new",
    }
    assert detect_changes() == dict.fromkeys("abd", "unchanged")


@pytest.mark.parametrize("hits", [0, 3, 50_000])
def test_prunes_unrequested_matrices_for_any_hit_count(
    spark, many_partitions, tmp_path, hits
):
    files = {
        "E-1.tsv": "wanted",
        "E-49999.tsv": "too",
        "other.tsv/1.gz": "this is no gzip",
    }
    write_files(tmp_path / "atlas/matrix", files)
    lines_df = create_raw_df(
        spark, schemas.ATLAS_MATRIX_LINES, to_line_rows({"E-1": ["wanted"]})
    )
    table_path = tmp_path / f"{schemas.ATLAS_MATRIX_LINES}.parquet"
    lines_df.write.partitionBy("accession").parquet(str(table_path))
    write_files(
        table_path, {"accession=other/part.parquet": "this is no Parquet" * 10**6}
    )

    requested_df = (
        spark.range(60_000)
        .filter(col("id") < hits)
        .selectExpr("'E-' || id AS accession")
    )
    expected = [("E-1", "wanted"), ("E-49999", "too")][: (hits > 1) + (hits > 49_999)]
    for source_cls, rows in ((RawFiles, expected), (RawTables, expected[:1])):
        assert (
            collect_rows(
                source_cls(spark, str(tmp_path)).read_matrices(requested_df),
                "accession",
                "line",
            )
            == rows
        )


@pytest.mark.parametrize("range_bytes", [1, 7, 1000])
def test_reads_large_hidden_file_in_parallel_without_copying(
    spark, written, tmp_path, range_bytes
):
    files = {"_x.csv": b"\xef\xbb\xbf" + TEXT, "ended.csv": TEXT + b"\n"}
    index = build_line_index(spark, write_files(tmp_path, files), range_bytes)
    assert_has_all_lines(index, *files)
    hidden_df = (
        index.read()
        .withColumn("task", spark_partition_id())
        .filter("file_name = '_x.csv'")
    )
    assert hidden_df.select("task").distinct().count() > 1
    assert not any("line" in table.columns for table in written)


def test_splits_gzip_only_at_member_boundaries(spark, tmp_path):
    files = {
        "blocks.gz": gzip.compress(b"") + members(TEXT, 100) + gzip.compress(b""),
        "one.gz": gzip.compress(TEXT),
        "other.bz2": bz2.compress(TEXT),
        "uneven.gz": gzip.compress(TEXT[:9000]) + members(TEXT[9000:], 1000),
    }
    index = build_line_index(spark, write_files(tmp_path, files), 300)
    assert_has_all_lines(index, *files)
    split_counts = dict(collect_rows(index.parts.groupBy("file_name").count()))
    assert split_counts["blocks.gz"] >= len(files["blocks.gz"]) // 300
    assert (
        split_counts["one.gz"]
        == split_counts["other.bz2"]
        == 1
        < split_counts["uneven.gz"]
    )


def test_nested_gzip_member_is_not_a_split_boundary(spark, tmp_path):
    nested = gzip.compress(
        b"pad\n" * 100 + members(b"inner\n" * 50, 30), compresslevel=0
    )
    folder = write_files(
        tmp_path, {"a.gz": members(TEXT, 2000) + nested + members(TEXT, 2000)}
    )
    index = build_line_index(spark, folder, 100)
    unsplit_df = read_lines(spark, folder)
    assert index.parts.count() > 5
    assert collect_rows(index.read()) == collect_rows(unsplit_df)


def test_read_fails_on_corrupt_or_modified_files(spark, tmp_path):
    corrupted = bytearray(members(TEXT, 500))
    corrupted[len(corrupted) // 2] ^= 0xFF
    for name, content in (
        ("flipped", bytes(corrupted)),
        ("short", members(TEXT, 500)[:-3]),
    ):
        with pytest.raises(Exception, match="OSError"):
            build_line_index(
                spark, write_files(tmp_path / name, {"a.gz": content}), 300
            ).read().count()
    lines_df = read_lines(spark, write_files(tmp_path / "changed", {"a": "one"}))
    write_files(tmp_path / "changed", {"a": "another"})
    with pytest.raises(Exception, match="has changed since"):
        lines_df.count()


def test_fetch_reads_only_ranges_containing_requested_lines(spark, tmp_path):
    content = members(TEXT + b"\n", 100) * 9
    index = build_line_index(spark, write_files(tmp_path, {"a.gz": content}), 300)
    first_lines = [row[0] for row in collect_rows(index.parts, "first_line")]
    third = len(content) // 3
    write_files(
        tmp_path, {"a.gz": content[:third] + bytes(third) + content[2 * third :]}
    )
    line_numbers = [1, first_lines[2] - 1, first_lines[4], 9 * len(LINES)]
    requested = [("a.gz", n) for n in (0, *line_numbers, 1, 10**6)] + [("absent", 1)]
    fetched_df = index.fetch(
        create_df(spark, requested, "file_name string, line_no long")
    )
    assert collect_rows(fetched_df, "line_no", "line") == [
        (n, (9 * LINES)[n - 1]) for n in line_numbers
    ]


def test_rejected_line_context_includes_adjacent_lines(spark, tmp_path):
    folder = write_files(
        tmp_path, {"geo/a.csv": 'h\n1\n2\n"torn\n\n3\n4,5', "geo/b.csv": "h"}
    )
    assert [
        row[1:]
        for row in collect_rows(QUERIES["geo_rejected_line_context"](spark, folder))
    ] == [
        (4, "broken", 3, "2"),
        (4, "broken", 4, '"torn'),
        (7, "too_wide", 6, "3"),
        (7, "too_wide", 7, "4,5"),
    ]


def _generate_edge_case_records(rng: random.Random, count: int) -> list[dict]:
    def random_text() -> str:
        return "".join(rng.choices('\\\\"[]{},:é x\n', k=rng.randrange(12)))

    return [
        {"b": [{"c": random_text()}, [1, 2.5e-7, None]], "a": random_text()}
        for _ in range(count)
    ]


def _reference_parse_json(text: str) -> tuple[str, list]:
    try:
        value = json.loads(text)
    except ValueError:
        return "not_json", []
    return ("ok", value) if isinstance(value, list) else ("not_list", [])


@pytest.mark.parametrize("piece_bytes", [5, 97])
def test_chunked_json_parsing_matches_reference_parser(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes)
    good = json.dumps(_generate_edge_case_records(rng, 8), ensure_ascii=False)
    texts = [
        good,
        good[:-1],
        f"{good},{good}",
        f"{good}\n{good}",
        f'{{"error": {good}, "x": 1}}',
    ]
    texts += [
        '[   ,{"a": "1"}]',
        '[{"a": "1"},   ]',
        '[{"a": "1"},  ,{}]',
        '"long, plain text"',
    ]
    texts += [
        json.dumps([{"a": "\\" * 5000}, {}], indent=3),
        '{"x": [1, 2, 3, 4, 5}]',
        " " * 20,
    ]
    for pos in rng.sample(range(len(good)), 60):
        texts.append(
            good[:pos] + rng.choice(['"', "", ",", "}", "[", "\\"]) + good[pos + 1 :]
        )
    files = {f"{number}.json": text for number, text in enumerate(texts, 100)}
    folder = write_files(tmp_path, files | {"100.json": "\ufeff" + good})
    responses = Answers.read(spark, folder, FIELDS, piece_bytes)

    reference = {name: _reference_parse_json(text) for name, text in files.items()}
    expected_summaries = [
        (name, status, len(records)) for name, (status, records) in reference.items()
    ]
    assert (
        collect_rows(responses.accounts(lit(True)).drop("usable_records"))
        == expected_summaries
    )
    expected_values = [
        record.get("a") for _, records in reference.values() for record in records
    ]
    assert [
        value for _, value in collect_rows(responses.records("seq"), "seq", "a")
    ] == expected_values
    assert responses.record_count == len(expected_values)
    corrupt_texts = dict.fromkeys(
        (name for name in files if reference[name][0] != "ok"), ""
    )
    for name, _, _, text in collect_rows(responses.corrupt_texts()):
        corrupt_texts[name] += text
    assert corrupt_texts == {name: files[name] for name in corrupt_texts}


def test_splits_large_json_response_into_bounded_chunks_even_if_corrupt(
    spark, tmp_path
):
    good = json.dumps(_generate_edge_case_records(random.Random(0), 3000))
    files = {
        "1.json": good,
        "cut off.json": good[:-1],
        "wrapped.json": f'{{"error": {{"list": {good}}}}}',
        "stray quotes.json": f'["{good[1:-1]}"]',
    }
    folder = write_files(tmp_path, files)
    chunked, unsplit = (
        Answers.read(spark, folder, FIELDS, size) for size in (2000, 10**9)
    )
    assert chunked.pieces.agg(F.max(col("stop") - col("start"))).first()[0] < 4000
    assert collect_rows(chunked.records("seq")) == collect_rows(unsplit.records("seq"))
    assert collect_rows(chunked.accounts(lit(True))) == collect_rows(
        unsplit.accounts(lit(True))
    )
    assert chunked.record_count == 3000
