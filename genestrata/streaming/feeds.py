"""Helpers for reading a raw input as a stream and starting a streaming query on it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from genestrata import filesystem
from genestrata.operators.scratch import scratch_scope
from genestrata.sources.schemas import SCHEMAS
from genestrata.sources.versioned import VersionedTable


def read_input_stream(
    spark: SparkSession,
    input_folder: str,
    name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``input_folder``, using the schema of input ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(str(input_folder))


def start_update_stream(
    stream_df: DataFrame,
    table: VersionedTable,
    update_fn: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``update_fn`` on each micro-batch, checkpointing alongside ``table``.

    By default the query processes the available data and stops. With a ``trigger_interval``, such
    as ``"5 minutes"``, it keeps running. In both cases a restart resumes from the checkpoint. Spark
    replays any interrupted batch, so ``update_fn`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            update_fn(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", filesystem.join(table.folder, "stream"))
        .trigger(**trigger)
        .start()
    )
