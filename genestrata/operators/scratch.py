"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Results that are read more than once, or carried between loop iterations, are written as Parquet
under ``spark.checkpoint.dir``. They survive executor loss and give Spark accurate size statistics
for choosing broadcast joins. Each application uses its own folder, which is deleted on exit.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from genestrata import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHARED_FOLDER_HINT = f"set {CHECKPOINT_SETTING} to a folder that all executors share"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to the temp directory."""
    if (
        root := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root
    if not _is_local_mode(spark):
        raise RuntimeError(_SHARED_FOLDER_HINT)
    return tempfile.gettempdir()


def require_shared_folder(spark: SparkSession, folder: str) -> None:
    """Raise unless one task per core can read a probe file that the driver writes to ``folder``."""
    probe_path = filesystem.join(folder, "probe")
    filesystem.write_bytes(spark, probe_path, b"shared")
    try:
        spark.read.text([probe_path] * spark.sparkContext.defaultParallelism).count()
    except (Py4JJavaError, PySparkException) as error:
        raise RuntimeError(_SHARED_FOLDER_HINT) from error


@cache
def _application_folder(spark: SparkSession, root: str) -> str:
    folder = filesystem.qualify(
        spark, filesystem.join(root, f"genestrata-{uuid.uuid4().hex}")
    )
    file_system, path = filesystem.get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    # A file: path may be either a shared mount or each node's local disk.
    if folder.startswith("file:") and not _is_local_mode(spark):
        require_shared_folder(spark, folder)
    return folder


def application_folder(spark: SparkSession) -> str:
    """The folder that all executors share until the application ends."""
    return _application_folder(spark, get_checkpoint_root(spark))


def scratch_folder(spark: SparkSession, prefix: str = "table") -> str:
    """A new path that all executors share. It lasts until the application or scope ends."""
    parent = _scope_folder.get() or application_folder(spark)
    return filesystem.join(parent, f"{prefix}-{uuid.uuid4().hex}")


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    file_system, path = filesystem.get_filesystem_and_path(spark, folder)
    file_system.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Use this for work that writes its result elsewhere, such as a job or a streaming micro-batch.
    """
    folder = scratch_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _remove_scratch(spark, folder)


def _store(
    rows: DataFrame, folder: str, measures: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    if measures:
        rows = rows.observe(
            observation, *(value.alias(name) for name, value in measures.items())
        )
    rows.write.parquet(folder)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return materialized, observation.get if measures else {}


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating the lineage."""
    return _store(rows, scratch_folder(rows.sparkSession), {})[0]


def materialize_measured(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return the named aggregates, computed in the same pass."""
    return _store(rows, scratch_folder(rows.sparkSession), measures)


def materialize_scoped(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    folder = scratch_folder(spark)
    with scratch_scope(spark):
        return _store(build_fn(), folder, {})[0]


class IterationCheckpointer:
    """Checkpoint the state of an iterative computation, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest_folder: str | None = None

    def save(
        self, state: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint ``state`` and return it along with the named aggregates of its rows."""
        folder = scratch_folder(state.sparkSession, "state")
        result = _store(state, folder, measures)
        if self._latest_folder:
            _remove_scratch(state.sparkSession, self._latest_folder)
        self._latest_folder = folder
        return result


Step = Callable[[DataFrame], DataFrame]


def repeat(
    state: DataFrame, step: Step, iterations: int, steps_per_save: int = 8
) -> DataFrame:
    """Apply ``step`` a fixed number of times, truncating lineage periodically and at the end."""
    checkpointer = IterationCheckpointer()
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % steps_per_save == 0 or iteration == iterations:
            state, _ = checkpointer.save(state)
    return state


def iterate_until_converged(
    state: DataFrame, step: Step, steps_per_save: int = 6
) -> DataFrame:
    """Apply ``step`` until no row has ``changed`` set to true. There is no iteration limit.

    ``step`` must read its input only once, or the plan doubles with every step between checkpoints.
    """
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(steps_per_save):
            state = step(state)
        state, metrics = checkpointer.save(state, changed=count_if("changed"))
        if not metrics["changed"]:
            return state.drop("changed")
