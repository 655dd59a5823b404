"""Create a Spark session for the library, or configure one supplied by the caller."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Optimize skewed joins even at the cost of an extra shuffle: a single study, matrix or protein
    # can account for a third of the rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Apply dynamic partition pruning even when the other side of the join is not broadcast.
    "spark.sql.optimizer.dynamicPartitionPruning.reuseBroadcastOnly": "false",
    # The JVM does not JIT-compile larger methods, so such a stage would run ten times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Shuffled text is CPU-intensive for its size, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let identical loop iterations reuse one generated class, compiled and warmed up only once.
    "spark.sql.codegen.useIdInClassName": "false",
}

STARTUP_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each streaming query gets its own class loader and recompiles all its code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_V1_SOURCES = "spark.sql.sources.useV1SourceList"

# Compressed text is so CPU-intensive per byte that a default-sized task runs for a minute.
_SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def _get_listing_parallelism(spark: SparkSession) -> str:
    """Return the maximum number of tasks to use for partition discovery.

    Bronze has one folder per source file, and by default Spark lists each in a separate task.
    """
    return str(max(spark.sparkContext.defaultParallelism, 16))


def prepare(spark: SparkSession) -> SparkSession:
    """Apply any runtime defaults the session has not set. They never affect results."""
    for key, value in (
        RUNTIME_DEFAULTS | {_LISTING_TASKS: _get_listing_parallelism(spark)}
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    missing_conf = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return configured(spark, missing_conf)


def batched_file_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily batch file listing into fewer tasks, even if ``prepare`` was not called."""
    return _with_default_conf(spark, {_LISTING_TASKS: _get_listing_parallelism(spark)})


def small_partition_sizes(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use smaller partitions to avoid stragglers. Explicitly set sizes are kept."""
    return _with_default_conf(spark, _SMALL_TASKS)


def one_file_per_task(spark: SparkSession) -> AbstractContextManager:
    """Temporarily disable file packing in scans, for files already sized by a shuffle."""
    return _with_default_conf(spark, {"spark.sql.files.openCostInBytes": "128m"})


def parquet_count_pushdown(spark: SparkSession) -> AbstractContextManager:
    """Temporarily compute full-table row counts from Parquet footers.

    The table must be both opened and counted inside the context. Only Spark's V2 reader supports
    this pushdown, and it returns null rather than 0 for an empty table.
    """
    v1_sources = [
        name
        for name in spark.conf.get(_V1_SOURCES).split(",")
        if name.strip() != "parquet"
    ]
    settings = {
        _V1_SOURCES: ",".join(v1_sources),
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    return configured(spark, settings)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults.

    If ``master`` is omitted, the one passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("genestrata")
    if master:
        builder = builder.master(master)
    return prepare(
        builder.config(map={**STARTUP_DEFAULTS, **(conf or {})}).getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to jobs run inside the context, then restore the previous values."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions in parallel threads so that their Spark jobs share the cluster.

    Jobs inherit the caller's job group and scheduler pool. Results are returned in input order.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
