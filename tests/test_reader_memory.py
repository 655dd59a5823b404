"""Tasks hold little of a landed file at a time, whatever its shape. All input is made up."""

import tracemalloc

import pytest

from genestrata.sources.files import RawFiles
from genestrata.sources.text_files import read_lines
from genestrata.studies import queries
from tests.support import collect_rows, write_files

MAX_BATCH_BYTES = 2**20
MAX_HELD_BYTES = 2**21
LONG_NAME = f"GSE1_{'n' * 100}.csv"
ROW_COUNT = 20_000


@pytest.fixture(autouse=True)
def small_batches_only(spark, monkeypatch) -> None:
    """Fail any task whose Python builds a batch of more than ``MAX_BATCH_BYTES``."""
    frame_type = type(spark.range(0))
    map_in_arrow = frame_type.mapInArrow

    def small(batch):
        if batch.nbytes > MAX_BATCH_BYTES:
            raise MemoryError(f"{batch.nbytes} bytes in one batch")
        return batch

    def watched(rows, work, schema):
        return map_in_arrow(rows, lambda batches: map(small, work(batches)), schema)

    monkeypatch.setattr(frame_type, "mapInArrow", watched)


@pytest.fixture
def narrow_file(tmp_path) -> str:
    """A landing folder with a CSV file of one column, whose rows count from 1."""
    text = "\ufeffn\r\n" + "".join(f"{row}\r\n" for row in range(1, ROW_COUNT + 1))
    return write_files(tmp_path, {f"geo/{LONG_NAME}": text})


def test_short_lines_are_ingested_in_small_batches(spark, narrow_file):
    cells = queries.bronze_geo_tables(spark, narrow_file)
    expected = [(row + 1, "n", str(row)) for row in range(1, ROW_COUNT + 1)]
    assert collect_rows(cells, "line_no", "column_name", "value") == expected


def test_the_chunks_of_a_long_file_are_listed_in_small_batches(spark, tmp_path):
    chunks = {
        f"soft/GSE1_family.soft/{line_no}.soft": "x\n"
        for line_no in range(1, ROW_COUNT + 1)
    }
    folder = write_files(tmp_path, chunks | {"soft/GSE2_family.soft/_SUCCESS": ""})
    assert collect_rows(RawFiles(spark, folder).inventory(), "file_name", "size") == [
        ("GSE1_family.soft", 2 * ROW_COUNT),
        ("GSE2_family.soft", 0),
    ]


def test_short_lines_are_exported_in_order_from_small_batches(spark, narrow_file):
    rows = queries.bronze_csv_export(spark, narrow_file).selectExpr(
        "row_no", "cells[0]"
    )
    assert collect_rows(rows) == [
        (0, "n"),
        *((row, str(row)) for row in range(1, ROW_COUNT + 1)),
    ]


@pytest.fixture
def small_heaps_only(spark, small_batches_only, monkeypatch) -> None:
    """Fail any task whose Python holds more than ``MAX_HELD_BYTES`` on its way to a batch."""
    frame_type = type(spark.range(0))
    map_in_arrow = frame_type.mapInArrow

    def traced(batches):
        try:
            for batch in batches:
                if (peak := tracemalloc.get_traced_memory()[1]) > MAX_HELD_BYTES:
                    raise MemoryError(f"{peak} bytes held at once")
                # Tracing begins after the first batch, for which modules are still imported.
                tracemalloc.start()
                yield batch
        finally:
            tracemalloc.stop()

    def watched(rows, work, schema):
        return map_in_arrow(rows, lambda batches: traced(work(batches)), schema)

    monkeypatch.setattr(frame_type, "mapInArrow", watched)


def test_a_long_file_is_exported_in_little_python_memory(
    spark, tmp_path, small_heaps_only
):
    values = [f"{row}🧬{'x' * 100}" for row in range(1, 30_001)]
    folder = write_files(tmp_path, {"geo/GSE1.csv": "\r\n".join(["n", *values])})
    rows = queries.bronze_csv_export(spark, folder).selectExpr("row_no", "cells[0]")
    assert collect_rows(rows) == list(enumerate(["n", *values]))


def test_valid_and_invalid_blocks_of_a_file_are_decoded_alike(spark, tmp_path):
    # Corrupted for the test: cut, overlong, surrogate and out-of-range sequences.
    invalid = [
        b"a\xe2\x9c\r\n",
        b"\xc0\xaf\n",
        b"\xed\xa0\x80\r\r\n",
        b"\xf4\x90\x80\x80\n",
    ]
    valid = "\ufeffé✓\r🧬\r\r\n".encode() * ROW_COUNT
    content = valid.join([b"", *invalid, b"\xf0\x9f"])
    expected = content.decode("utf-8-sig", "replace").replace("\r\n", "\n").split("\n")
    lines = read_lines(spark, write_files(tmp_path, {"a.csv": content}))
    assert collect_rows(lines, "line_no", "line") == list(enumerate(expected, 1))
