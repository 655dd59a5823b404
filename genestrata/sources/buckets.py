"""Read and write Parquet folders bucketed by a key, so they can be joined without a shuffle.

Spark only supports bucketing for catalog tables. Each folder is therefore registered as a temporary
external table while it is written or opened, and its bucket count is stored in a marker file.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit, xxhash64

from genestrata import filesystem
from genestrata.operators.keyed import KEY, Keyed
from genestrata.operators.projection import with_columns_once

HAS_KEY_COLUMN = f"has_{KEY}"
_BUCKET_COUNT_MARKER = "_BUCKETS_"


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"genestrata_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _partition_path(folder: str, has_key: bool) -> str:
    return filesystem.join(folder, f"{HAS_KEY_COLUMN}={str(has_key).lower()}")


@dataclass(frozen=True)
class BucketSpec:
    """Table layout with ``count`` buckets on an integer ``key`` and a partition for null keys.

    Rows with a null key are distributed across files by a hash of their ``identity`` columns.
    """

    key: Column
    count: int
    identity: Sequence[str]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by bucket key. Skewed buckets are split across multiple tasks."""
        key_columns = {
            KEY: coalesce(KEY, xxhash64(*self.identity)),
            HAS_KEY_COLUMN: isnotnull(KEY),
        }
        keyed_df = with_columns_once(df, **{KEY: self.key}).withColumns(key_columns)
        return keyed_df.hint("rebalance", self.count, KEY)

    def write(self, rebalanced_df: DataFrame, folder: str) -> None:
        """Write the output of ``arrange`` as a bucketed table to a new ``folder``."""
        spark = rebalanced_df.sparkSession
        writer = (
            rebalanced_df.write.partitionBy(HAS_KEY_COLUMN)
            .bucketBy(self.count, KEY)
            .sortBy(KEY)
        )
        with _temp_external_table(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=filesystem.qualify(spark, folder)
            )
        # Always create the null-key partition, so the schema is preserved even for an empty table.
        if not filesystem.exists(spark, _partition_path(folder, False)):
            rebalanced_df.drop(HAS_KEY_COLUMN).limit(0).write.parquet(
                _partition_path(folder, False)
            )
        if filesystem.exists(spark, _partition_path(folder, True)):
            filesystem.touch(
                spark, filesystem.join(folder, f"{_BUCKET_COUNT_MARKER}{self.count}")
            )


def read_bucketed_table(spark: SparkSession, folder: str) -> Keyed | None:
    """Read a table written by ``BucketSpec``, or return ``None`` if ``folder`` has no buckets."""
    file_names = filesystem.list_names(spark, folder)
    marker = next(
        (name for name in file_names if name.startswith(_BUCKET_COUNT_MARKER)), None
    )
    if marker is None:
        return None
    null_key_df = spark.read.parquet(_partition_path(folder, False))
    bucket_folder = filesystem.qualify(spark, _partition_path(folder, True))
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({null_key_df.schema.toDDL()}) USING parquet CLUSTERED BY ({KEY})"
            f" INTO {marker.removeprefix(_BUCKET_COUNT_MARKER)} BUCKETS LOCATION {{folder}}",
            folder=bucket_folder,
        )
        bucketed_df = spark.table(table_name)
    keyed_df = spark.read.schema(null_key_df.schema).parquet(bucket_folder)
    return Keyed(
        keyed_df, null_key_df.withColumn(KEY, lit(None).cast("long")), bucketed_df
    )
