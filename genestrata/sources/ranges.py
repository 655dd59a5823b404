"""Split the files in a manifest into byte ranges and read them on executors.

A *range* is a manifest row with ``start`` and ``stop`` offsets. Spark distributes the ranges and
handles any logic that spans adjacent ones. Tasks only read bytes, using PyArrow.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, explode, lead, least, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from genestrata.filesystem import arrow_location
from genestrata.operators.blocks import runs_on_executors
from genestrata.sources.manifest import Batches, Manifest

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 2**18
_BYTES_PER_BATCH = 2**22

# Takes an open file and a range, and returns one value per new column.
RangeInspector = Callable[[pa.NativeFile, dict], tuple]


def _get_sql_conf(manifest: Manifest):
    return manifest.files.sparkSession._jsparkSession.sessionState().conf()


def get_default_split_size(manifest: Manifest) -> int:
    """Return the split size Spark would use for these files under the session's configuration."""
    conf = _get_sql_conf(manifest)
    sc = manifest.files.sparkSession.sparkContext
    bytes_per_core = max(
        manifest.total_bytes // sc.defaultParallelism, conf.filesOpenCostInBytes()
    )
    return max(1, min(bytes_per_core, conf.filesMaxPartitionBytes()))


def whole_file_ranges(files_df: DataFrame) -> DataFrame:
    """Return one range per file, covering the entire file."""
    return files_df.withColumns({"start": lit(0).cast("long"), "stop": col("size")})


def cut(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Split non-empty files into ranges of ``range_bytes``. A file's last range may be shorter."""
    start_offsets = sequence(lit(0), col("size") - 1, lit(range_bytes))
    exploded_df = files_df.withColumn("start", explode(start_offsets))
    return exploded_df.withColumn("stop", least(col("start") + range_bytes, "size"))


def file_range_window() -> WindowSpec:
    """Return a window over each file's ranges, ordered by offset.

    Even a terabyte-sized file has few enough ranges for a single window partition.
    """
    return Window.partitionBy("path").orderBy("start")


def before(aggregate: Column) -> Column:
    """Apply ``aggregate`` over the preceding ranges of the same file."""
    return aggregate.over(
        file_range_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def realign_ranges(ranges: DataFrame, start_col: str) -> DataFrame:
    """Start each range at ``start_col``. Where that is null, merge it into the preceding range."""
    aligned_df = (
        ranges.dropna(subset=start_col)
        .withColumn("start", col(start_col))
        .drop(start_col)
    )
    return aligned_df.withColumn(
        "stop", coalesce(lead("start").over(file_range_window()), "size")
    )


def distribute_ranges(manifest: Manifest, ranges: DataFrame) -> DataFrame:
    """Repartition ranges round-robin based on total size, with at least one partition per core."""
    cost_bytes = manifest.total_bytes + manifest.count * _FILE_OPEN_COST_BYTES
    num_cores = ranges.sparkSession.sparkContext.defaultParallelism
    bytes_per_task = max(
        _get_sql_conf(manifest).filesMaxPartitionBytes(), _FILE_OPEN_COST_BYTES
    )
    return ranges.repartition(max(num_cores, math.ceil(cost_bytes / bytes_per_task)))


@runs_on_executors
def opened(folder: str, ranges: pa.RecordBatch) -> Iterator[tuple[pa.NativeFile, dict]]:
    """Yield ``(open file, range)`` pairs. Raise if a file's size has changed since it was listed."""
    arrow_fs, root = arrow_location(folder)
    for byte_range in ranges.drop_columns("landed_at").to_pylist():
        path = f"{root}/{byte_range['path']}"
        with (
            arrow_fs.open_input_file(path)
            if byte_range["size"]
            else pa.BufferReader(b"")
        ) as file:
            if file.size() != byte_range["size"]:
                raise OSError(f"{path} has changed since its folder was listed")
            yield file, byte_range


def read_range(file: pa.NativeFile, byte_range: dict) -> bytes:
    """Read the bytes of one range."""
    return file.read_at(byte_range["stop"] - byte_range["start"], byte_range["start"])


def _inspect_batches(
    batches: Batches, folder: str, inspection: RangeInspector, added: pa.Schema
) -> Batches:
    for batch in batches:
        results, pending_bytes = [], 0
        for num_processed, (file, byte_range) in enumerate(opened(folder, batch), 1):
            results.append(inspection(file, byte_range))
            pending_bytes += byte_range["stop"] - byte_range["start"]
            if pending_bytes >= _BYTES_PER_BATCH or num_processed == batch.num_rows:
                input_columns = batch.slice(
                    num_processed - len(results), len(results)
                ).columns
                new_columns = map(pa.array, zip(*results), added.types)
                yield pa.record_batch(
                    [*input_columns, *new_columns], [*batch.column_names, *added.names]
                )
                results, pending_bytes = [], 0


def inspect_ranges(
    manifest: Manifest,
    ranges: DataFrame,
    inspection: RangeInspector,
    **column_types: pa.DataType,
) -> DataFrame:
    """Run ``inspection`` on each range and append its results as the ``column_types`` columns."""
    added_schema = pa.schema(column_types)
    inspect_fn = partial(
        _inspect_batches,
        folder=manifest.folder,
        inspection=inspection,
        added=added_schema,
    )
    output_schema = StructType(
        [*ranges.schema.toNullable(), *from_arrow_schema(added_schema)]
    )
    return distribute_ranges(manifest, ranges).mapInArrow(inspect_fn, output_schema)
