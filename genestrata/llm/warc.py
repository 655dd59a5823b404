"""Write pages to WARC archives, make archives seekable, and read records through an index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. ``normalize_archives`` decompresses it once, writes each record as a separate gzip member,
and stores the member offsets in a sidecar index. Any task can then read any record.

Each write step returns a listing of its output files. Later applications can load that listing
with ``files.read_listing``.
"""

import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    length,
    lit,
    sha1,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from genestrata import filesystem
from genestrata.llm import rows, tasks, warc_format
from genestrata.llm.files import PendingFile, open_file
from genestrata.llm.warc_format import GZIP
from genestrata.operators.joins import lookup_skewed
from genestrata.operators.partitioning import shuffle_partition_count
from genestrata.operators.scratch import materialize

INDEX_SUFFIX = ".index.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"

_ROWS_PER_BATCH = 256
_PAYLOAD_BYTES_PER_BATCH = 2**24
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")

_LONG, _STRING = pa.int64(), pa.string()
_WRITTEN_SCHEMA = pa.schema({"path": _STRING, "records": _LONG, "bytes": _LONG})
_NORMALIZED_SCHEMA = pa.schema(
    [*_WRITTEN_SCHEMA, ("index_path", _STRING), ("source", _STRING), ("error", _STRING)]
)
_INDEX_SCHEMA = pa.schema(
    {"path": _STRING, "offset": _LONG, "length": _LONG}
    | dict.fromkeys(("record_id", "record_type", "url"), _STRING)
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        ("record_id", "record_type", "url", "date", "payload_digest"), _STRING
    )
    | dict.fromkeys(("page_id", "refers_to", "payload_bytes"), _LONG)
    | {"payload": pa.binary()}
)


class DamagedArchiveError(ValueError):
    """Raised when an archive or its index is missing records or contains malformed data."""


def batch_records(
    records: Iterable[dict], payload_bytes: int = _PAYLOAD_BYTES_PER_BATCH
) -> Iterator[list[dict]]:
    """Group records into small batches, each under ``payload_bytes`` excluding its last record."""
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record.get("payload") or b"")
        if len(batch) == _ROWS_PER_BATCH or size >= payload_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _map_rows(df: DataFrame, work, schema: pa.Schema) -> DataFrame:
    """Stream each partition through ``work``, which takes and yields rows as dictionaries."""

    def process_partition(batches: tasks.Batches) -> tasks.Batches:
        input_rows = (
            row
            for batch in batches
            for offset in range(0, batch.num_rows, _ROWS_PER_BATCH)
            for row in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
        )
        for output_rows in batch_records(work(input_rows)):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    return tasks.map_partitions(df, process_partition, from_arrow_schema(schema))


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``size`` and ``sha1``. For revisits, set the ``original`` id and null the ``payload``."""
    payload = coalesce("html", lit("")).cast("binary")
    # SHA-1 collisions can be crafted, so deduplicate on a second hash as well.
    digests = {"sha1": unhex(sha1(payload)), "check": xxhash64(payload)}
    hashed_df = (
        rows.project_with_row(pages, page_id="long", url="string", html="string")
        .withColumns({"payload": payload, "size": length(payload), **digests})
        .drop("html", "row")
    )
    duplicates_df = materialize(
        hashed_df.where(col("size") >= min_revisit_bytes)
        .groupBy(*digests)
        .agg(F.min("page_id").alias("original"), count("*").alias("count"))
        .where("count > 1 AND original IS NOT NULL")
    )
    is_revisit = isnotnull("original") & ~col("original").eqNullSafe(col("page_id"))
    payload_override = {"payload": when(~is_revisit, col("payload"))}
    joined_df = lookup_skewed(
        hashed_df,
        duplicates_df,
        list(digests),
        "original",
        ["page_id", "url"],
        payload_override,
    )
    return joined_df.withColumns(
        {"original": when(is_revisit, col("original")), **payload_override}
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    digest = warc_format.format_sha1_base32(page["sha1"])
    original_id = page["original"]
    url = _UNSAFE_URL_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", page["url"] or PLACEHOLDER_URL
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % page["size"]
    )
    if original_id is None:
        return warc_format.format_record(fields, http_header + page["payload"])
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, digest),
        "Refers-To-Page-ID": original_id,
    }
    return warc_format.format_record(fields, http_header)


def _write_pages(
    pages: Iterator[dict], folder: str, date: str, archive_bytes: int, level: int
) -> Iterator[dict]:
    for file_number, first_page in enumerate(pages):
        file = PendingFile(folder)
        compressor = zlib.compressobj(level, wbits=GZIP)
        record_count = 0
        for page in chain([first_page], pages):
            file.write(compressor.compress(_format_page_record(page, date)))
            record_count += 1
            if file.size >= archive_bytes:
                break
        file.write(compressor.flush())
        path = file.publish(
            f"pages-{TaskContext.get().partitionId():05}-{file_number:04}", ".warc.gz"
        )
        yield {"path": path, "records": record_count, "bytes": file.size}


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    archive_bytes: int = 2**28,
    level: int = 1,
) -> DataFrame:
    """Write ``page_id, url, html`` rows to WARC archives, each a single gzip stream.

    Returns ``path, records, bytes``. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ``page_id`` becomes a response record, and the others
    become revisit records that refer to it and have no payload.

    A null ``html`` is written as an empty payload, and payloads are never truncated. A null or
    empty ``url`` becomes ``about:blank``; control characters and spaces are percent-encoded. Rows
    that tie for the smallest id are all responses; null ids sort last. Other columns are ignored;
    an empty input produces no archives.
    """
    spark = pages.sparkSession
    write_partition = partial(
        _write_pages,
        folder=filesystem.qualify(spark, folder),
        date=(date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        archive_bytes=archive_bytes,
        level=level,
    )
    return tasks.run_write_job(
        spark,
        folder,
        lambda: _map_rows(
            _mark_revisits(pages, min_revisit_bytes), write_partition, _WRITTEN_SCHEMA
        ),
    )


def _extract_index_fields(fields: dict[str, str]) -> dict:
    field_names = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
    }
    return {column: fields.get(name) for column, name in field_names.items()}


def _normalize_archive(
    listing_row: dict, folder: str, level: int, skip_damage: bool
) -> dict:
    source_path, expected_count, error = (
        listing_row["path"],
        listing_row["records"],
        None,
    )

    def on_corruption(message: str) -> None:
        nonlocal error
        if not skip_damage:
            raise DamagedArchiveError(f"{source_path}: {message}")
        error = error or message

    archive, index, record_count = PendingFile(folder), PendingFile(folder), 0
    with open_file(source_path) as source:
        for fields, member in warc_format.iter_record_members(
            source, level, on_corruption
        ):
            entry = {
                "offset": archive.size,
                "length": len(member),
                **_extract_index_fields(fields),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            archive.write(member)
            record_count += 1
    if expected_count not in (None, record_count):
        on_corruption(
            f"{record_count} records were read, but {expected_count} are listed"
        )
    stem = posixpath.basename(source_path).removesuffix(".gz").removesuffix(".warc")
    path = archive.publish(stem, ".warc.gz")
    return {
        "path": path,
        "records": record_count,
        "bytes": archive.size,
        "index_path": index.publish_as(posixpath.basename(path) + INDEX_SUFFIX),
        "source": source_path,
        "error": error,
    }


def normalize_archives(
    archives: DataFrame, folder: str, level: int = 1, skip_damage: bool = False
) -> DataFrame:
    """Rewrite the archives at ``path`` with one gzip member per record, and index them.

    A source may be a single gzip stream, gzip members with arbitrary boundaries, or uncompressed.
    Sources are streamed, so a task holds one compressed record in memory at a time; headers may be
    of any length. Returns ``path, records, bytes, index_path, source, error``. Null and duplicate
    paths are skipped; an empty source produces an empty archive.

    The job fails on any corruption, or if a source's record count differs from its ``records``
    value in ``archives``. With ``skip_damage``, reading instead resumes at the next complete record
    or gzip member, and ``error`` describes the first problem found in each source.
    """
    spark = archives.sparkSession
    output_dir = filesystem.qualify(spark, folder)

    def normalize_partition(listing_rows: Iterator[dict]) -> Iterator[dict]:
        return (
            _normalize_archive(row, output_dir, level, skip_damage)
            for row in listing_rows
        )

    listing_df = rows.project_with_row(
        archives.selectExpr("*", "NULL AS records"), path="string", records="long"
    )
    by_path = (
        listing_df.dropna(subset="path")
        .repartition(shuffle_partition_count(spark), "path")
        .groupBy("path")
    )
    paths_df = by_path.agg(F.max("records").alias("records"))
    return tasks.run_write_job(
        spark,
        folder,
        lambda: _map_rows(paths_df, normalize_partition, _NORMALIZED_SCHEMA),
    )


def _read_index_entries(archives: Iterator[dict]) -> Iterator[dict]:
    for archive in archives:
        entry_count = 0
        with open_file(archive["index_path"]) as index:
            for entry_count, line in enumerate(io.BufferedReader(index), 1):
                yield {"path": archive["path"], **json.loads(line)}
        if entry_count != archive["records"]:
            raise DamagedArchiveError(
                f"{archive['index_path']} does not list all records"
            )


def read_index(normalized_df: DataFrame) -> DataFrame:
    """Read the sidecar indexes as ``path, offset, length, record_id, record_type, url``."""
    listing_df = normalized_df.select("path", "index_path", "records")
    listing_df = listing_df.repartition(
        shuffle_partition_count(listing_df.sparkSession), "path"
    )
    return _map_rows(listing_df, _read_index_entries, _INDEX_SCHEMA)


def _parse_long(text: str | None) -> int | None:
    is_long = (
        text and re.fullmatch(r"-?\d{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_long else None


def _parse_record(member: bytes) -> dict:
    (fields, payload), http_fields = warc_format.parse_member(member), {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
        http_fields = warc_format.parse_fields(http_header)
    if fields.get("warc-type") == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        payload = None
        size = _parse_long(http_fields.get("content-length"))
    else:
        digest = warc_format.payload_digest(payload)
        size = len(payload)
    return _extract_index_fields(fields) | {
        "date": fields.get("warc-date"),
        "payload_digest": digest,
        "page_id": _parse_long(fields.get("page-id")),
        "refers_to": _parse_long(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload": payload,
    }


def _fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
    for path, archive_entries in groupby(entries, itemgetter("path")):
        with open_file(path) as file:
            archive = io.BufferedReader(file, 2**18)
            for entry in archive_entries:
                archive.seek(entry["offset"])
                yield _parse_record(archive.read(entry["length"]))


def read_records(index_df: DataFrame, split_bytes: int = 2**22) -> DataFrame:
    """Read the records referenced by ``read_index`` rows; filter the index to read a subset.

    Archives are divided into splits of ``split_bytes``, so a large archive is read in parallel.
    Returns ``record_id, record_type, url, date, payload_digest, page_id, refers_to,
    payload_bytes, payload``. The digest and size are computed from the payload as read. A revisit
    has a null payload, and the digest and size of the page that it ``refers_to``. Page ids and
    revisit sizes are null if the corresponding header is not a valid 64-bit integer.
    """
    split_id = floor(col("offset") / split_bytes)
    entries_df = (
        index_df.select("path", "offset", "length")
        .repartition(shuffle_partition_count(index_df.sparkSession), "path", split_id)
        .sortWithinPartitions("path", "offset")
    )
    return _map_rows(entries_df, _fetch_records, _RECORD_SCHEMA)
