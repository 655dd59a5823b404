"""The full, resumable medallion pipeline from raw inputs to gold."""

import hashlib
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from genestrata import filesystem
from genestrata.errors import MissingInputError
from genestrata.expression import jobs as expression
from genestrata.network import jobs as network
from genestrata.operators.cleaning import stack
from genestrata.operators.scratch import materialize, scratch_scope
from genestrata.plans import landing
from genestrata.plans.context import Report, Run
from genestrata.samples import jobs as samples
from genestrata.session import (
    run_concurrently,
    parquet_count_pushdown,
    small_partition_sizes,
    batched_file_listing,
)
from genestrata.sources.lake import LAYERS, Lake, get_table_layer
from genestrata.studies import jobs as studies
from genestrata.studies.bronze import data_rows

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Task:
    """A job and the upstream tables it reads from earlier layers."""

    job: Callable[[Run], Report]
    reads: tuple[str, ...] = ()


# Each task is named after its output table.
CORE_TASKS = {
    studies.BRONZE: Task(studies.ingest_csv_files),
    expression.BRONZE: Task(expression.ingest_matrices),
    studies.STUDIES_TABLE: Task(studies.build_studies, (studies.BRONZE,)),
    studies.PANELS_TABLE: Task(studies.build_panels, (studies.BRONZE,)),
    expression.SILVER: Task(expression.build_expression, (expression.BRONZE,)),
    studies.NODES_TABLE: Task(
        studies.build_nodes, (studies.STUDIES_TABLE, studies.PANELS_TABLE)
    ),
    network.EDGES: Task(network.build_edges, (studies.STUDIES_TABLE,)),
}
TASKS = {
    **CORE_TASKS,
    landing.LANDED_FILES: Task(landing.record_landed_files),
    samples.BRONZE_TABLE: Task(samples.ingest_metadata),
    samples.SILVER_TABLE: Task(samples.build_samples, (samples.BRONZE_TABLE,)),
    samples.DOCUMENTS_TABLE: Task(samples.build_documents, (samples.BRONZE_TABLE,)),
    studies.QUARANTINE: Task(studies.quarantine_lines),
    network.QUARANTINE_TABLE: Task(network.quarantine_answers),
    studies.CSV_EXPORT_TABLE: Task(studies.export_csv_tables, (studies.BRONZE,)),
    network.EDGE_EXPORT: Task(
        network.export_gold, (studies.NODES_TABLE, network.EDGES)
    ),
}


@dataclass(frozen=True)
class TaskOutcome:
    """A task's final state: ``done``, ``skipped`` (already complete), ``failed`` or ``blocked``."""

    state: str
    report: Report | None = None
    error: Exception | None = None


class RunFailedError(RuntimeError):
    """One or more tasks failed. Tasks that did not depend on them still ran; see ``outcomes``."""

    def __init__(self, outcomes: dict[str, TaskOutcome]) -> None:
        failures = [
            f"{name}: {outcome.error}"
            for name, outcome in outcomes.items()
            if outcome.error
        ]
        blocked = [
            f"{name} is blocked"
            for name, outcome in outcomes.items()
            if outcome.state == "blocked"
        ]
        super().__init__("; ".join(failures + blocked))
        self.outcomes = outcomes


def _success_marker_path(run: Run, name: str) -> str:
    """Return the task's success marker path, keyed by the settings and current table versions."""
    versions = [
        run.lake.log(table).versions()[-1:] for table in (name, *TASKS[name].reads)
    ]
    digest = hashlib.sha256(repr((run.settings, versions)).encode()).hexdigest()[:32]
    return filesystem.join(run.lake.log(name).folder, "finished", digest)


def run_task(run: Run, name: str) -> Report:
    """Run a single task after checking that its input tables exist."""
    task, spark = TASKS[name], run.lake.spark
    missing = [table for table in task.reads if not run.lake.has(table)]
    if missing:
        raise MissingInputError(
            f"{name} needs the unwritten tables {', '.join(missing)}"
        )
    with scratch_scope(spark), batched_file_listing(spark), small_partition_sizes(
        spark
    ):
        report = task.job(run)
    filesystem.touch(spark, _success_marker_path(run, name))
    return report


def _try_run_task(run: Run, name: str, earlier: dict[str, TaskOutcome]) -> TaskOutcome:
    upstream_states = {
        earlier[table].state for table in TASKS[name].reads if table in earlier
    }
    if upstream_states & {"failed", "blocked"}:
        logger.error(
            "Task %s is blocked, as a table that it reads was not renewed", name
        )
        return TaskOutcome("blocked")
    if filesystem.exists(run.lake.spark, _success_marker_path(run, name)):
        return TaskOutcome("skipped")
    try:
        return TaskOutcome("done", run_task(run, name))
    except Exception as error:
        logger.exception("Task %s failed", name)
        return TaskOutcome("failed", error=error)


def run_tasks(
    run: Run, task_names: Iterable[str] = CORE_TASKS
) -> dict[str, TaskOutcome]:
    """Run the named tasks layer by layer, concurrently within each layer.

    A run is identified by its settings, including the timestamp. Restarting with the same settings
    skips completed tasks and reruns the rest. A failed task blocks only its downstream tasks;
    ``RunFailedError`` is raised after all other tasks have been attempted.
    """
    task_names = list(dict.fromkeys(task_names))
    if unknown := [name for name in task_names if name not in TASKS]:
        raise ValueError(f"unknown tasks {unknown}; choose from {list(TASKS)}")
    outcomes: dict[str, TaskOutcome] = {}
    for layer in LAYERS:
        layer_tasks = [name for name in task_names if get_table_layer(name) == layer]
        task_fns = (partial(_try_run_task, run, name, outcomes) for name in layer_tasks)
        with batched_file_listing(run.lake.spark), small_partition_sizes(
            run.lake.spark
        ):
            outcomes.update(
                zip(layer_tasks, run_concurrently(run.lake.spark, *task_fns))
            )
    if errors := [outcome.error for outcome in outcomes.values() if outcome.error]:
        raise RunFailedError(outcomes) from errors[0]
    return outcomes


def resolve_task_dependencies(name: str) -> list[str]:
    """Return all upstream tasks of ``name`` in dependency order, followed by ``name`` itself."""
    return [
        *(
            task
            for table in TASKS[name].reads
            for task in resolve_task_dependencies(table)
        ),
        name,
    ]


def build_table(run: Run, table: str) -> DataFrame:
    """Run any incomplete tasks needed to build ``table``, then return the stored table."""
    run_tasks(run, resolve_task_dependencies(table))
    return run.lake.read(table)


def count_table_rows(lake: Lake, tables: Iterable[str] = CORE_TASKS) -> DataFrame:
    """Return the number of data rows in each stored table.

    Counts come from Parquet footers. Only the bronze CSV table is scanned, because not all of its
    lines are data rows.
    """

    def count_rows(table: str) -> DataFrame:
        df = (
            data_rows(lake.read(table)) if table == studies.BRONZE else lake.read(table)
        )
        return df.agg(
            lit(table).alias("task"),
            lit(get_table_layer(table)).alias("layer"),
            count("*").alias("row_count"),
        )

    with batched_file_listing(lake.spark), parquet_count_pushdown(lake.spark):
        counts = stack(
            run_concurrently(
                lake.spark, *(partial(count_rows, table) for table in tables)
            )
        )
        return materialize(counts).fillna({"row_count": 0})


def summarize_stored_lineage(lake: Lake, tables: Iterable[str]) -> DataFrame:
    """Return the ``row_count`` per table, source file and ingestion timestamp.

    After a failed run, this shows which tables still hold data from the previous run. Tables that
    have never been written are omitted.
    """
    lineage_columns = "bronze_source_file", "ingested_at"
    empty_df = lake.spark.range(0).select(
        *(lit("").alias(n) for n in ("table_name", *lineage_columns))
    )
    table_dfs = (
        lake.read(name).select(lit(name), *lineage_columns)
        for name in filter(lake.has, tables)
    )
    combined = reduce(DataFrame.union, table_dfs, empty_df)
    return combined.groupBy(*combined.columns).agg(count("*").alias("row_count"))
