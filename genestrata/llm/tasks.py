"""Helpers for running NumPy code in Spark tasks and for jobs with corpus-sized intermediate data."""

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from genestrata import filesystem
from genestrata.llm.files import write_listing
from genestrata.operators.partitioning import shuffle_partition_count
from genestrata.operators.scratch import (
    application_folder,
    materialize_scoped,
    scratch_scope,
)
from genestrata.session import RUNTIME_DEFAULTS, configured

Batches = Iterator[pa.RecordBatch]
RECORD_BUNDLES = "group long, records binary"
ROWS_PER_TASK = 2**19
TEXT_BYTES_PER_TASK = 2**23

_GROUPS_PER_TASK = 8
_JOB_SETTINGS = RUNTIME_DEFAULTS | {
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "24m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def run_job(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize and return the result of ``build``, freeing intermediate tables and shuffles."""
    with configured(spark, _JOB_SETTINGS):
        return materialize_scoped(spark, build)


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Free the block's scratch tables and shuffle files. Results must be written elsewhere."""
    with configured(spark, _JOB_SETTINGS), scratch_scope(spark):
        yield


@contextmanager
def sized_for(
    spark: SparkSession, rows: int = 0, text_bytes: int = 0
) -> Iterator[None]:
    """Size the block's partitions for the given number of narrow ``rows`` or ``text_bytes``.

    Spark uses a fixed number of shuffle partitions and sizes tasks by compressed bytes. Similar
    rows compress so well that a single task would otherwise have to sort many millions of them.
    """
    min_partitions = math.ceil(
        max(rows / ROWS_PER_TASK, text_bytes / TEXT_BYTES_PER_TASK)
    )
    partition_count = str(max(shuffle_partition_count(spark), min_partitions))
    settings = {
        "spark.sql.shuffle.partitions": partition_count,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": partition_count,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.files.maxPartitionBytes": "8m",
        "spark.sql.files.maxRecordsPerFile": str(ROWS_PER_TASK),
    }
    with configured(spark, settings):
        yield


def run_job_to_folder(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> None:
    """Like ``run_job``, but write the result to a new ``folder`` that outlives the application."""
    with job_scope(spark):
        build().write.parquet(folder)


def run_write_job(
    spark: SparkSession, folder: str, write: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job that writes files to ``folder`` and persist its result as their listing."""
    with job_scope(spark):
        return write_listing(write(), folder)


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so it does not need to be installed there."""
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    path = filesystem.join(application_folder(spark), f"library-{uuid.uuid4().hex}.zip")
    filesystem.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def map_partitions(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``work`` with ``mapInArrow``, making this package available on the executors first."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(work, schema)


def map_batches(
    rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but ``work`` maps each input batch to one output batch."""
    return map_partitions(rows, lambda batches: map(work, batches), schema)


def map_groups(
    rows: DataFrame, group_count: int, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``work`` to the rows of each ``group``. The caller must bound the group size."""
    ship_library(rows.sparkSession)
    # Each task sorts its entire input, so keep to a few groups per task regardless of input size.
    target_partitions = max(
        shuffle_partition_count(rows.sparkSession), group_count // _GROUPS_PER_TASK
    )
    repartitioned_df = rows.repartition(min(group_count, target_partitions), "group")
    return repartitioned_df.groupBy("group").applyInArrow(
        lambda table: work(table), schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches into slices of at most ``max_bytes`` of ``column``, not counting the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        for start, stop in pairwise([*run_starts(slice_ids), batch.num_rows]):
            yield batch.slice(start, stop - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(lengths.sum())


def collect_by_group(
    groups: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return one row per ``group``, with each column's values collected into a list."""
    order = np.argsort(groups, kind="stable")
    starts = run_starts(groups[order])
    offsets = pa.array(np.r_[starts, len(order)], pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, pc.take(values, order))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"group": groups[order[starts]].astype(np.int64), **list_columns}
    )


def split_bytes(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a buffer at ``offsets`` into a binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_records_by_group(
    groups: np.ndarray, record_array: np.ndarray
) -> pa.RecordBatch:
    """Pack each ``group`` into one binary ``records`` value, far cheaper to shuffle than rows."""
    order = np.argsort(groups, kind="stable")
    starts = run_starts(groups[order])
    packed = split_bytes(
        record_array.take(order), np.append(starts, len(order)) * record_array.itemsize
    )
    return pa.record_batch(
        {"group": groups[order[starts]].astype(np.int64), "records": packed}
    )


def records(packed: pa.Array | pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    """Unpack a column produced by ``pack_records_by_group`` into an array of dtype ``kind``."""
    return np.frombuffer(bytearray().join(packed.to_pylist()), kind)
