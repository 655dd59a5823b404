"""File manifests: listings of a landing folder, built on executors as DataFrames.

Spark's built-in readers list a folder on the driver and skip empty files and names that start
with ``_`` or ``.``. Here the listing is an ordinary DataFrame, so a join can select files before
any is opened, and an anti-join can detect missing or changed files.
"""

import os
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain
from operator import or_

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from genestrata import filesystem
from genestrata.errors import MissingInputError
from genestrata.filesystem import arrow_location
from genestrata.functions.text import matches_glob
from genestrata.operators.blocks import runs_on_executors
from genestrata.operators.partitioning import shuffle_partition_count
from genestrata.operators.scratch import materialize_measured

Batches = Iterator[pa.RecordBatch]

CHANGE_TYPES = ("new", "changed", "unchanged", "gone")

_FILES_PER_BATCH = 8192
_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size": pa.int64(),
        "landed_at": pa.timestamp("us", "UTC"),
    }
)
_MANIFEST_SCHEMA = pa.schema(
    [
        *_LISTING_SCHEMA,
        ("file_no", pa.int64()),
        ("path", pa.string()),
        ("first_line", pa.int64()),
    ]
)

runs_on_executors(arrow_location)


def require_folder(spark: SparkSession, folder: str) -> str:
    """Return ``folder``, or raise ``MissingInputError`` if it does not exist."""
    if not filesystem.exists(spark, folder):
        raise MissingInputError(f"there is no folder at {folder}")
    return str(folder)


def _list_entries(
    arrow_fs: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield the name, size and modification time of each entry. Subfolders have size ``None``."""
    if not isinstance(arrow_fs, fs.LocalFileSystem):
        for entry in arrow_fs.get_file_info(fs.FileSelector(folder)):
            yield entry.base_name, entry.size, entry.mtime_ns and entry.mtime_ns // 1000
        return
    # Unlike PyArrow, os.scandir does not load the entire listing into memory.
    with os.scandir(folder.encode()) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                size = None if entry.is_dir() else entry.stat().st_size
                yield entry.name.decode(
                    errors="replace"
                ), size, entry.stat().st_mtime_ns // 1000


@runs_on_executors
def _list_folder(_start: Batches, folder: str) -> Batches:
    for entries in batched(_list_entries(*arrow_location(folder)), _FILES_PER_BATCH):
        yield pa.record_batch(list(zip(*entries)), _LISTING_SCHEMA)


def _iter_file_chunks(
    arrow_fs: fs.FileSystem, root: str, file_name: str
) -> Iterator[dict]:
    for name, size, landed_at in _list_entries(arrow_fs, f"{root}/{file_name}"):
        path = f"{file_name}/{name}"
        stem = name.partition(".")[0]
        if size and not name.startswith((".", "_")):
            if not stem.isdecimal():
                raise ValueError(f"chunk not named by its first line: {path}")
            yield {
                "path": path,
                "first_line": int(stem),
                "size": size,
                "landed_at": landed_at,
            }


def _list_chunks(batches: Batches, folder: str) -> Batches:
    """Stream each file's chunks as they are listed. A file with no chunks is treated as empty."""
    arrow_fs, root = arrow_location(folder)
    for file in (file for batch in batches for file in batch.to_pylist()):
        chunk_iter = _iter_file_chunks(arrow_fs, root, file["file_name"])
        for chunks in batched(
            chain([next(chunk_iter, {"size": 0})], chunk_iter), _FILES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(
                [file | chunk for chunk in chunks], _MANIFEST_SCHEMA
            )


def _materialize_with_stats(files_df: DataFrame) -> tuple[DataFrame, dict]:
    counts = {"count": F.count("*"), "folders": count_if(isnull("size"))}
    return materialize_measured(
        files_df, total=F.sum("size"), largest=F.max("size"), **counts
    )


@dataclass(frozen=True)
class Manifest:
    """A snapshot of the files in a folder at listing time.

    Attributes:
        folder: The folder's fully qualified path.
        files: The materialized ``file_name, size, landed_at, file_no, path, first_line``.
            ``file_no`` numbers files from 0, ordered by name length and then name, so that ``9``
            comes before ``10``. A file may be a folder of chunks, each named after its first line
            number, as in ``a.gz/500001.gz``. It then has one row per chunk, with ``path`` relative
            to ``folder``.
        count, total_bytes, largest: The row count, total size and maximum size of ``files``.
    """

    folder: str
    files: DataFrame
    count: int
    total_bytes: int
    largest: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        folder: str,
        *globs: str,
        only: DataFrame | None = None,
    ) -> "Manifest":
        """List the files matching any of ``globs``, limited to ``only.file_name`` if given.

        In a glob, ``*`` matches any text and all other characters are literal. With no globs, all
        files match.
        """
        folder = filesystem.qualify(spark, require_folder(spark, folder))
        listing_df = (
            spark.range(1, numPartitions=1)
            .mapInArrow(
                partial(_list_folder, folder=folder), from_arrow_schema(_LISTING_SCHEMA)
            )
            .where(
                reduce(
                    or_, (matches_glob("file_name", glob) for glob in globs or ["*"])
                )
            )
            .sortWithinPartitions(length("file_name"), "file_name")
            .withColumn("file_no", monotonically_increasing_id())
            .selectExpr("*", "file_name AS path", "1L AS first_line")
        )
        if only is not None:
            listing_df = listing_df.join(
                only.select("file_name"), "file_name", "left_semi"
            )
        files_df, stats = _materialize_with_stats(listing_df)
        if stats["folders"]:
            folders_df = files_df.where(isnull("size")).repartition(
                shuffle_partition_count(spark)
            )
            chunks_df = folders_df.mapInArrow(
                partial(_list_chunks, folder=folder), files_df.schema
            )
            files_df, stats = _materialize_with_stats(
                files_df.dropna(subset="size").union(chunks_df)
            )
        return cls(
            folder, files_df, stats["count"], stats["total"] or 0, stats["largest"] or 0
        )

    def whole_files(self) -> DataFrame:
        """Return ``file_name, size, landed_at`` for each file, aggregated over its chunks."""
        by_file = self.files.groupBy("file_name")
        return by_file.agg(
            F.sum("size").alias("size"), F.max("landed_at").alias("landed_at")
        )


def diff_listings(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare two listings, joining on all columns except ``size`` and ``landed_at``.

    Returns every file in either listing with a ``change`` column, one of ``CHANGE_TYPES``.
    """
    join_keys = [
        column for column in current_df.columns if column not in ("size", "landed_at")
    ]
    state = struct("size", "landed_at")
    change_type = when(isnull("was"), "new").when(col("was") == state, "unchanged")
    present_df = current_df.join(
        previous_df.select(*join_keys, state.alias("was")), join_keys, "left"
    )
    deleted_df = previous_df.join(current_df, join_keys, "left_anti").select(
        *current_df.columns, lit("gone")
    )
    return present_df.select(
        *current_df.columns, change_type.otherwise("changed").alias("change")
    ).union(deleted_df)
