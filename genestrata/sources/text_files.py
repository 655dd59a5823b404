"""Read folders of text files as numbered lines.

Spark's CSV reader applies one header to all files and provides no line numbers, but here each file
has its own header and deduplication depends on line order. Files are therefore read as plain lines,
and headers, quoting and records are parsed from the resulting DataFrame.

Large files are split into byte ranges, and the newlines in each range are counted once. A running
sum of the counts gives each range its first line number, so tasks can number lines as they read
them without materializing or shuffling any text.
"""

from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    regexp_extract,
    when,
    zeroifnull,
)

from genestrata.operators.blocks import runs_on_executors
from genestrata.operators.cleaning import stack
from genestrata.operators.ordered import assign_spans_by_position, with_running_max
from genestrata.operators.scratch import materialize
from genestrata.sources import ranges
from genestrata.sources.compression import (
    CODECS,
    GZIP_SUFFIX,
    content,
    find_first_gzip_member,
)
from genestrata.sources.manifest import Batches, Manifest
from genestrata.sources.ranges import opened

_LINE_TYPES = {
    "file_name": "string",
    "line_no": "long",
    "line": "string",
    "landed_at": "timestamp",
}
# Keep blocks small: a task holds several copies of each, and the worker retains that memory.
_BLOCK_BYTES = 2**17
_LINES_PER_BATCH = 4096
_LOOK_AHEAD_BYTES = 2**14


def _read_range_blocks(file: pa.NativeFile, part: dict) -> Iterator[bytes]:
    """Yield the blocks of text for the lines that belong to a range.

    A line belongs to the range containing the preceding newline. The first line of a file belongs
    to its first range.
    """
    found_line_start = part["start"] == 0
    for block in content(file, part["path"], part["start"], part["stop"], _BLOCK_BYTES):
        if not found_line_start:
            _, found_line_start, block = block.partition(b"\n")
        yield block
    if found_line_start:
        for block in content(
            file, part["path"], part["stop"], part["size"], _LOOK_AHEAD_BYTES
        ):
            line_tail, newline, _ = block.partition(b"\n")
            yield line_tail + newline
            if newline:
                return


def _align_to_newlines(blocks: Iterable[bytes], at_least_one: bool) -> Iterator[bytes]:
    """Regroup ``blocks`` so that each one ends with a newline."""
    pending = []
    for block in blocks:
        complete_lines, newline, remainder = block.rpartition(b"\n")
        if newline:
            yield b"".join([*pending, complete_lines, newline])
            pending, at_least_one = [], False
        pending.append(remainder)
    if any(pending) or at_least_one:
        yield b"".join([*pending, b"\n"])


def _decode_block(block: bytes) -> pa.Array:
    """Decode a block as UTF-8, replacing invalid bytes.

    Only invalid blocks go through a Python string, which can take four times the block's size.
    """
    try:
        return pa.array([block], pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([block.decode(errors="replace")], pa.string())


def _iter_line_batches(file: pa.NativeFile, part: dict) -> Iterator[pa.Array]:
    """Yield a range's lines in batches.

    The file name is added to every line, so a block of short lines is too large for one batch.
    """
    is_first_block = part["start"] == 0
    for block in _align_to_newlines(
        _read_range_blocks(file, part), at_least_one=is_first_block
    ):
        block = block.removeprefix(BOM_UTF8 if is_first_block else b"").replace(
            b"\r\n", b"\n"
        )
        lines = pc.split_pattern(_decode_block(block), "\n").values[:-1]
        for offset in range(0, len(lines), _LINES_PER_BATCH):
            yield lines.slice(offset, _LINES_PER_BATCH)
        is_first_block = False


@runs_on_executors
def _read_lines(batches: Batches, folder: str) -> Batches:
    for batch in batches:
        for (file, part), landed_at in zip(opened(folder, batch), batch["landed_at"]):
            line_no = part["first_line"]
            for lines in _iter_line_batches(file, part):
                file_names, timestamps = (
                    pa.repeat(value, len(lines))
                    for value in (part["file_name"], landed_at)
                )
                line_numbers = np.arange(line_no, line_no + len(lines))
                yield pa.record_batch(
                    [file_names, line_numbers, lines, timestamps], list(_LINE_TYPES)
                )
                line_no += len(lines)


def _find_gzip_member_start(file: pa.NativeFile, part: dict) -> tuple[int | None]:
    return (
        part["start"] and find_first_gzip_member(file, part["start"], part["stop"]),
    )


def _count_newlines(file: pa.NativeFile, part: dict) -> tuple[int | None]:
    """Count the newlines in a range.

    The count is ``None`` for a file's last range, where it is not needed, and for a range that ends
    inside a gzip member.
    """
    if part["stop"] == part["size"]:
        return (None,)
    try:
        blocks = content(file, part["path"], part["start"], part["stop"], _BLOCK_BYTES)
        return (sum(block.count(b"\n") for block in blocks),)
    except OSError:
        return (None,)


def _with_first_line_numbers(manifest: Manifest, ranges_df: DataFrame) -> DataFrame:
    """Compute each range's ``first_line``.

    A file's first range without a newline count is extended to the end of the file, and the ranges
    after it are dropped.
    """
    counts_df = ranges.inspect_ranges(
        manifest, ranges_df, _count_newlines, feeds=pa.int64()
    )
    numbered_df = counts_df.withColumns(
        {
            "first_line": col("first_line")
            + zeroifnull(ranges.before(F.sum("feeds")) + 1),
            "stop": when(isnull("feeds"), col("size")).otherwise(col("stop")),
            "uncounted": ranges.before(count_if(isnull("feeds"))),
        }
    )
    return numbered_df.filter("uncounted = 0").select(*ranges_df.columns)


@dataclass(frozen=True)
class LineIndex:
    """An index of a manifest's files. ``parts`` holds each byte range with its ``first_line``."""

    manifest: Manifest
    parts: DataFrame

    @classmethod
    def of(cls, manifest: Manifest, range_bytes: int | None = None) -> "LineIndex":
        """Split the files into ranges of about ``range_bytes`` (default: Spark's split size).

        Files that fit in one range are not opened. Gzip files are split at member boundaries, so
        single-member files are not split, and neither are files that use other codecs.
        """
        files_df = manifest.files
        range_bytes = range_bytes or ranges.get_default_split_size(manifest)
        if manifest.largest <= range_bytes:
            return cls(manifest, ranges.whole_file_ranges(files_df))
        extension = regexp_extract("path", r"\.[^.]*\z", 0)
        is_gzip = extension == GZIP_SUFFIX
        should_split = (col("size") > range_bytes) & (
            is_gzip | ~extension.isin(*CODECS)
        )
        splits_df = ranges.cut(files_df.filter(should_split), range_bytes)
        members_df = ranges.inspect_ranges(
            manifest,
            splits_df.filter(is_gzip),
            _find_gzip_member_start,
            member=pa.int64(),
        )
        ranges_df = _with_first_line_numbers(
            manifest,
            stack(
                [
                    splits_df.filter(~is_gzip),
                    ranges.realign_ranges(members_df, "member"),
                ]
            ),
        )
        return cls(
            manifest,
            materialize(
                stack(
                    [
                        ranges.whole_file_ranges(files_df.filter(~should_split)),
                        ranges_df,
                    ]
                )
            ),
        )

    def read(self) -> DataFrame:
        """Read all lines as ``file_name, line_no, line, landed_at``; see ``read_lines``."""
        return ranges.distribute_ranges(self.manifest, self.parts).mapInArrow(
            partial(_read_lines, folder=self.manifest.folder),
            ", ".join(map(" ".join, _LINE_TYPES.items())),
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up lines by ``file_name, line_no``, reading only the ranges that contain them."""
        keys_df = materialize(keys_df.select("file_name", "line_no").distinct())
        # The sort key puts each range immediately before its first line.
        starts_df = self.parts.select(
            "file_name", "first_line", expr("2 * first_line AS place")
        )
        requested_df = keys_df.withColumn("place", expr("2 * line_no + 1"))
        combined_df = assign_spans_by_position(
            stack([starts_df, requested_df]), "place"
        )
        filled_df = with_running_max(
            combined_df, ["file_name"], "place", holder=col("first_line")
        )
        range_keys_df = filled_df.dropna(subset="line_no").selectExpr(
            "file_name", "holder AS first_line"
        )
        ranges_df = self.parts.join(range_keys_df, range_keys_df.columns, "left_semi")
        return (
            LineIndex(self.manifest, ranges_df)
            .read()
            .join(keys_df, keys_df.columns, "left_semi")
        )


def read_lines(
    spark: SparkSession, folder: str, *globs: str, only: DataFrame | None = None
) -> DataFrame:
    """Read only the files selected by ``Manifest.of``, as ``file_name, line_no, line, landed_at``.

    An empty file produces one empty line, so that it still appears in the output. Lines end with LF
    or CRLF, which is stripped. Invalid UTF-8 is replaced with U+FFFD, and ``landed_at`` is the
    file's modification time. Each task reads whole ranges, so its lines are grouped by file.
    """
    return LineIndex.of(Manifest.of(spark, folder, *globs, only=only)).read()
