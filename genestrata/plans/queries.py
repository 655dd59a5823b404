"""Pipeline queries over a data directory. Each writes to temporary storage and returns a result."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from genestrata.operators.scratch import scratch_folder
from genestrata.plans import incremental, medallion, refresh
from genestrata.plans.context import Run
from genestrata.plans.refresh import RefreshWindow
from genestrata.settings import QUERY_SETTINGS, Settings
from genestrata.sources.files import open_raw
from genestrata.sources.lake import get_table_layer

# Cutoff between the initial load and the refresh in the incremental queries.
EARLIER_RUN = datetime(2025, 5, 1, tzinfo=timezone.utc)


def medallion_full_run(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Run the bronze tasks, then the full pipeline, and return row counts for all seven tables."""
    run = Run.temporary(spark, data_dir, settings)
    medallion.run_tasks(
        run,
        [name for name in medallion.CORE_TASKS if get_table_layer(name) == "bronze"],
    )
    medallion.run_tasks(run)
    return medallion.count_table_rows(run.lake)


def study_incremental_refresh(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Load the study table as of ``earlier_run``, refresh it with later lines and return it.

    Each row keeps the ingestion timestamp of the run that last processed its source file.
    """
    raw = open_raw(spark, data_dir)
    table_dir = scratch_folder(spark)
    earlier_settings = replace(QUERY_SETTINGS, ingested_at=earlier_run.isoformat())
    refresh.studies(raw, table_dir, RefreshWindow(until=earlier_run), earlier_settings)
    return refresh.studies(
        raw, table_dir, RefreshWindow(since=earlier_run), QUERY_SETTINGS
    )


def expression_incremental_merge(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Load the expression table as of ``earlier_run``, merge later lines and return the changes."""
    raw = open_raw(spark, data_dir)
    table_dir = scratch_folder(spark)
    before = refresh.expression(
        raw, table_dir, RefreshWindow(until=earlier_run), QUERY_SETTINGS
    )
    after = refresh.expression(
        raw, table_dir, RefreshWindow(since=earlier_run), QUERY_SETTINGS
    )
    return incremental.expression_changes(before, after)


def network_edge_upsert(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Load the network as of ``earlier_run``, upsert later records and tag edges by change type."""
    raw = open_raw(spark, data_dir)
    table_dir = scratch_folder(spark)
    before = refresh.network(
        raw, table_dir, RefreshWindow(until=earlier_run), QUERY_SETTINGS
    )
    after = refresh.network(
        raw, table_dir, RefreshWindow(since=earlier_run), QUERY_SETTINGS
    )
    return incremental.link_changes(before, after)
