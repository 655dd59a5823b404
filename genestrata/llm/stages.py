"""Checkpointed pipeline stages that let a new application resume after a failed run.

Each stage attempt writes to a new folder, so nothing is ever overwritten or deleted. On success it
writes a marker identifying its upstream: the input fingerprint or the previous stage's attempt id.
An attempt is reused only while its upstream is unchanged, so rerunning a stage also reruns all
downstream stages.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from genestrata import filesystem
from genestrata.llm import tasks

ROWS_SUBDIR = "rows"

# A step takes the previous stage's output and a folder for any additional files it writes.
Step = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """A stage's output ``rows``, its ``folder``, and whether it was reused from an earlier run."""

    rows: DataFrame
    folder: str
    is_reused: bool


def fingerprint_inputs(
    spark: SparkSession, paths: Iterable[str], settings: object
) -> str:
    """Hash ``settings`` and each path's qualified name, size, file count and modification time."""
    metadata_getters = (filesystem.qualify, filesystem.usage, filesystem.changed_at)
    path_metadata = [
        [getter(spark, path) for getter in metadata_getters] for path in paths
    ]
    return hashlib.sha256(repr((path_metadata, settings)).encode()).hexdigest()[:32]


def run_stages(
    docs: DataFrame, steps: Iterable[tuple[str, Step]], folder: str, upstream_id: str
) -> dict[str, StageResult]:
    """Run the named steps in order, skipping those already checkpointed in ``folder``.

    ``upstream_id`` is the ``fingerprint_inputs`` digest of everything the steps read. Results are
    returned in step order.
    """
    spark, results = docs.sparkSession, {}
    for name, step in steps:
        stage_path, marker = (
            partial(filesystem.join, folder, name),
            f"_AFTER_{upstream_id}",
        )
        attempts = filesystem.list_names(spark, stage_path())
        completed_id = next(
            (
                attempt
                for attempt in attempts
                if filesystem.exists(spark, stage_path(attempt, marker))
            ),
            None,
        )
        attempt_id = completed_id or uuid.uuid4().hex
        if not completed_id:
            tasks.run_job_to_folder(
                spark,
                stage_path(attempt_id, ROWS_SUBDIR),
                partial(step, docs, stage_path(attempt_id)),
            )
            filesystem.touch(spark, stage_path(attempt_id, marker))
        docs = spark.read.parquet(stage_path(attempt_id, ROWS_SUBDIR))
        upstream_id = attempt_id
        results[name] = StageResult(docs, stage_path(attempt_id), bool(completed_id))
    return results
