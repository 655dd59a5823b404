"""Reading corpus tables from a data folder, where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from genestrata import filesystem
from genestrata.errors import MissingInputError
from genestrata.operators.partitioning import spread

_MIN_REPARTITION_BYTES = 2 * 2**20


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a table, raising ``MissingInputError`` if it does not exist."""
    path = filesystem.join(folder, f"{name}.parquet")
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"there is no table at {path}")
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning a small one with few files so it does not run on one core."""
    path = table_path(spark, folder, name)
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes, file_count = filesystem.usage(spark, path)
    return (
        spread(df, size_bytes)
        if file_count < parallelism and size_bytes > _MIN_REPARTITION_BYTES
        else df
    )
