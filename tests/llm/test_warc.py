"""Tests for writing, normalizing and reading WARC files. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pyarrow as pa
import pytest

from genestrata.llm import queries, warc, warc_format
from tests.llm.corpora import create_corpus_df, sort_rows, random_text, read_table_rows
from tests.support import create_df, collect_rows, write_files

SCHEMA = "page_id long, url string, html string"
WARC_LIKE_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (3, "http://example.com/a", WARC_LIKE_HTML),
    (1, "http://example.com/b\r\nWARC-Type: revisit", WARC_LIKE_HTML),
    (None, "http://example.com/c", WARC_LIKE_HTML),
    (4, None, None),
    (5, "", ""),
    (-6, "http://example.com/twice", "twice"),
    (-6, "http://example.com/twice", "twice"),
    (7, "http://example.com/long", random_text(1, 400_000)),
]


def _payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _round_trip(pages_df, folder: Path, **options):
    archives_df = warc.write_archives(pages_df, str(folder / "written"), **options)
    normalized_df = warc.normalize_archives(archives_df, str(folder / "seek able"))
    return archives_df, warc.read_records(warc.read_index(normalized_df))


def _build_record(record_id: int) -> bytes:
    block = random_text(record_id, 200).encode()
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: urn:%d\r\n" % record_id
    )
    return header + b"content-length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def _to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    archives_df, records_df = _round_trip(
        create_corpus_df(spark, PAGES, SCHEMA), tmp_path
    )
    original_ids = [1, None, 1, None, 4, None, None, None]
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_rows(records_df, *columns) == sort_rows(
        (
            (page_id, *_payload_length_and_digest(html), "revisit", original_id, None)
            if original_id
            else (
                page_id,
                *_payload_length_and_digest(html),
                "response",
                None,
                (html or "").encode(),
            )
        )
        for (page_id, _, html), original_id in zip(PAGES, original_ids)
    )
    urls = dict(collect_rows(records_df, "page_id", "url"))
    assert urls[1] == "http://example.com/b%0D%0AWARC-Type:%20revisit"
    assert urls[4] == urls[5] == "about:blank"
    for (path,) in collect_rows(archives_df, "path"):
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(_to_local_path(path).read_bytes())
            and not decompressor.unused_data
        )


def test_small_payloads_are_not_deduplicated_and_archives_roll_over(spark, tmp_path):
    pages_df = create_corpus_df(spark, PAGES, SCHEMA)
    archives_df, records_df = _round_trip(
        pages_df, tmp_path, min_revisit_bytes=1, archive_bytes=1
    )
    assert archives_df.count() == len(PAGES)
    assert collect_rows(records_df.filter("record_type = 'revisit'"), "page_id") == [
        (3,),
        (None,),
    ]


def test_normalizes_any_layout_to_one_gzip_member_per_record(spark, tmp_path):
    records = [_build_record(record_id) for record_id in range(300)]
    uncompressed = b"".join(records)
    # The last two files are intentionally corrupt.
    sources = {
        "whole.warc.gz": gzip.compress(uncompressed),
        "cut_anywhere.warc.gz": gzip.compress(uncompressed[:1000])
        + gzip.compress(uncompressed[1000:]),
        "plain.warc": uncompressed,
        "empty.warc.gz": b"",
        "truncated.warc.gz": gzip.compress(uncompressed)[:-5000],
        "garbled.warc": records[0] + b"this is no record\r\n" + records[1],
    }
    folder = write_files(tmp_path / "sources", sources)
    paths = [(f"{folder}/{name}",) for name in [*sources, "plain.warc"]] + [(None,)]
    paths_df = create_df(spark, paths, "path string")
    with pytest.raises(Exception, match="DamagedArchiveError.*(truncated|garbled)"):
        warc.normalize_archives(paths_df, str(tmp_path / "strict"))
    normalized_df = warc.normalize_archives(
        paths_df, str(tmp_path / "out"), skip_damage=True
    )
    rows_by_source = {
        Path(row.source).name.partition(".")[0]: row for row in normalized_df.collect()
    }
    assert {name for name, row in rows_by_source.items() if row.error} == {
        "truncated",
        "garbled",
    }
    record_counts = {name: row.records for name, row in rows_by_source.items()}
    assert 250 < record_counts.pop("truncated") < 300
    assert record_counts == {
        "whole": 300,
        "cut_anywhere": 300,
        "plain": 300,
        "empty": 0,
        "garbled": 2,
    }
    for row in rows_by_source.values():
        archive = _to_local_path(row.path).read_bytes()
        entries = map(
            json.loads, _to_local_path(row.index_path).read_text().splitlines()
        )
        members = [archive[entry["offset"] :][: entry["length"]] for entry in entries]
        assert b"".join(members) == archive
        assert [zlib.decompress(member, 31) for member in members] == records[
            : row.records
        ]
    filtered_index_df = warc.read_index(normalized_df).filter("url = 'urn:299'")
    assert (
        collect_rows(warc.read_records(filtered_index_df), "payload")
        == [(random_text(299, 200).encode(),)] * 3
    )


def test_reads_very_long_headers(spark, tmp_path):
    pages = [
        (n, "http://example.com/" + "x" * (n == 2) * 17 * 2**20, str(n))
        for n in range(10)
    ]
    _, records_df = _round_trip(create_df(spark, pages, SCHEMA).coalesce(1), tmp_path)
    assert collect_rows(records_df, "page_id", "url") == [page[:2] for page in pages]


def test_record_count_mismatch_fails_the_job(spark, tmp_path):
    pages_df = create_df(spark, PAGES[:3], SCHEMA).coalesce(1)
    archives_df = warc.write_archives(pages_df, str(tmp_path / "written"))
    normalized_df = warc.normalize_archives(archives_df, str(tmp_path / "whole"))
    _to_local_path(archives_df.first().path).write_bytes(
        gzip.compress(_build_record(1))
    )
    with pytest.raises(Exception, match="1 records were read, but 3 are listed"):
        warc.normalize_archives(archives_df, str(tmp_path / "short"))
    _to_local_path(normalized_df.first().index_path).write_text("")
    with pytest.raises(Exception, match="does not list all records"):
        warc.read_index(normalized_df).count()


# Each of these records is intentionally malformed.
MALFORMED_RECORDS = {
    "no length": b"WARC/1.1\r\nContent-Length: many\r\n\r\nblock\r\n\r\n",
    "too short": b"WARC/1.1\r\nContent-Length: 2\r\n\r\nblock\r\n\r\n",
    "too long": b"WARC/1.1\r\nContent-Length: 3000\r\n\r\nblock\r\n\r\n",
    "beyond the end": b"WARC/1.1\r\nContent-Length: 99999999999\r\n\r\nblock\r\n\r\n",
    "endless head": b"WARC/1.1\r\nContent-Length: 0\r\n",
    "noise": bytes(range(256)) * 9,
}


@pytest.mark.parametrize("block_bytes", [7, 2**18])
@pytest.mark.parametrize("damage", [*MALFORMED_RECORDS, "gzip"])
def test_recovers_all_records_after_a_corrupt_record(monkeypatch, damage, block_bytes):
    monkeypatch.setattr(warc_format, "_BLOCK_BYTES", block_bytes)
    records = [_build_record(record_id) for record_id in range(8)]
    errors = []
    members = list(map(gzip.compress, records))
    members.insert(
        2,
        (
            gzip.compress(MALFORMED_RECORDS[damage])
            if damage in MALFORMED_RECORDS
            else members[0][:300]
        ),
    )
    recovered = warc_format.iter_record_members(
        pa.BufferReader(b"".join(members)), 1, errors.append
    )
    assert [gzip.decompress(member) for _, member in recovered] == records
    assert errors


def test_large_payloads_flush_batches_early():
    records = [{"payload": b"x" * size} for size in (4, 5, 1, 30, 2)] + [
        {"payload": None}
    ] * 300
    batches = list(warc.batch_records(records, payload_bytes=10))
    assert [len(batch) for batch in batches] == [3, 1, 256, 45]
    assert sum(batches, []) == records


def test_overflowing_or_non_numeric_page_ids_are_null(spark, tmp_path):
    ids = [-(2**63), 2**63 - 1, 2**63, "seven"]
    records = (
        f"WARC/1.1\r\nPage-ID: {page_id}\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
        for page_id in ids
    )
    folder = write_files(tmp_path / "sources", {"ids.warc": "".join(records).encode()})
    paths_df = create_df(spark, [(f"{folder}/ids.warc",)], "path string")
    index_df = warc.read_index(warc.normalize_archives(paths_df, str(tmp_path / "out")))
    assert collect_rows(warc.read_records(index_df), "page_id") == [
        (ids[0],),
        (ids[1],),
        (None,),
        (None,),
    ]


def test_empty_input(spark, tmp_path):
    archives_df, records_df = _round_trip(create_corpus_df(spark, [], SCHEMA), tmp_path)
    assert archives_df.count() == records_df.count() == 0


def test_query_returns_every_page(spark, data_dir):
    pages = sorted(read_table_rows(data_dir, "pages", "page_id", "html"))
    first_id_by_html = {html: page_id for page_id, html in reversed(pages)}
    assert collect_rows(queries.warc_round_trip(spark, data_dir)) == [
        (
            (page_id, *_payload_length_and_digest(html), "response", None)
            if first_id_by_html[html] == page_id
            else (
                page_id,
                *_payload_length_and_digest(html),
                "revisit",
                first_id_by_html[html],
            )
        )
        for page_id, html in pages
    ]


@pytest.mark.usefixtures("many_partitions")
def test_duplicate_payloads_do_not_skew_write_tasks(spark, set_conf, tmp_path):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    pages = [
        (n, f"http://example.com/{n}", "gone" if n % 4 else f"page {n}")
        for n in range(800)
    ]
    archives_df, records_df = _round_trip(create_df(spark, pages, SCHEMA), tmp_path)
    assert max(row.records for row in archives_df.collect()) < 200
    assert collect_rows(
        records_df, "page_id", "payload_bytes", "payload_digest", "refers_to"
    ) == [
        (n, *_payload_length_and_digest(html), 1 if n > 1 and n % 4 else None)
        for n, _, html in pages
    ]
