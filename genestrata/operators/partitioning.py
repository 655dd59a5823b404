"""Repartitioning helpers for cases where Spark's size-based partitioning performs poorly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor

_LINES_PER_BLOCK = 100_000
_MIN_REPARTITION_BYTES = 100 * 2**10
_BUSY_BYTES_PER_CORE = 32 * 2**20


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, size_bytes: int, *partition_keys: Column | str) -> DataFrame:
    """Repartition a scan across all cores, unless it is tiny or large enough to use them all.

    Text compresses so well that a table can take minutes to parse yet occupy only a few row
    groups, which a scan cannot split. Large tables have enough row groups and are never shuffled
    here.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        _MIN_REPARTITION_BYTES < size_bytes < cores * _BUSY_BYTES_PER_CORE
    )
    return df.repartition(cores, *partition_keys) if should_repartition else df


def repartition_by_source(
    lines: DataFrame, source_column: str, block_column: str | None = None
) -> DataFrame:
    """Repartition lines by source, keeping short sources whole and splitting long ones into blocks.

    Blocks are derived from the line number unless ``block_column`` provides block numbers.
    """
    return lines.repartition(
        col(source_column), block_column or floor(col("line_no") / _LINES_PER_BLOCK)
    )
