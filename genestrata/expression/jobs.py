"""Jobs that write the bronze and silver expression tables."""

import logging

from pyspark.sql import DataFrame

from genestrata.expression import catalog, matrices, reports, silver
from genestrata.operators.cleaning import has_rows
from genestrata.operators.scratch import materialize_measured
from genestrata.plans.context import Report, Run
from genestrata.session import run_concurrently
from genestrata.sources.schemas import ATLAS_EXPERIMENTS, ATLAS_SEARCH_PAGES

logger = logging.getLogger(__name__)

BRONZE = "bronze_expression"
SILVER = "silver_expression"


def _read_matrices(run: Run, hits: DataFrame) -> DataFrame:
    lines_df = run.raw.read_matrices(
        hits.withColumnRenamed(matrices.ACCESSION, "accession")
    )
    return (
        matrices.merge_multiline_records(lines_df)
        if run.settings.multiline_matrices
        else lines_df
    )


def ingest_matrices(run: Run) -> Report:
    """Overwrite the bronze table with matrix cells from the search hits for the target species."""
    settings = run.settings
    hits, experiments_df = run_concurrently(
        run.lake.spark,
        lambda: catalog.extract_search_hits(run.raw.read(ATLAS_SEARCH_PAGES)),
        lambda: run.raw.read(ATLAS_EXPERIMENTS),
    )
    hits = catalog.limit_hits(hits, settings.max_experiments)
    selection_df, hit_counts = materialize_measured(
        catalog.select_experiments(hits, experiments_df, settings),
        **reports.hit_count_aggregates(),
    )
    cells_df = matrices.build_bronze_cells(
        _read_matrices(run, catalog.processed(selection_df)),
        catalog.processed(selection_df),
        settings.ingested_at,
        settings.max_cells_per_experiment,
    )
    report = {"rows": run.lake.overwrite(BRONZE, cells_df), **hit_counts}
    logger.info(
        "Found %(hits_found)d experiments: %(processed)d processed, %(skipped_species)d of other "
        "species, %(no_download)d without a download; wrote %(rows)d cells",
        report,
    )
    return report


def build_expression(run: Run) -> Report:
    """Rebuild the silver table from bronze. In strict mode, an empty result is never written."""
    cleaned_cells = silver.clean_bronze(run.lake.read(BRONZE, matrices.BRONZE_COLUMNS))
    skip_write = run.settings.strict and not has_rows(cleaned_cells.valid())
    rows_written = (
        0
        if skip_write
        else run.lake.overwrite(SILVER, silver.build_silver_cells(cleaned_cells))
    )
    if not rows_written:
        run.report_empty(f"No rows of {BRONZE} are left after cleaning")
    return {"rows": rows_written}
