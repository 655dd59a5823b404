"""Jobs that write the study, panel and node tables."""

import logging
from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull

from genestrata import filesystem
from genestrata.errors import MissingInputError
from genestrata.operators.cleaning import has_rows, stack
from genestrata.operators.multiline import join_records
from genestrata.operators.partitioning import (
    repartition_by_source,
    spread,
    shuffle_partition_count,
)
from genestrata.operators.scratch import materialize, materialize_measured
from genestrata.plans.context import Report, Run
from genestrata.session import run_concurrently, one_file_per_task
from genestrata.settings import ALL_CSV_FILES
from genestrata.sources.buckets import BucketSpec
from genestrata.sources.files import RawFiles
from genestrata.studies import bronze, csv_tables, nodes, quality, routing, silver

logger = logging.getLogger(__name__)

BRONZE = "bronze_geo_tables"
STUDIES_TABLE = "silver_study_genes"
PANELS_TABLE = "silver_gene_panel"
NODES_TABLE = "gold_gene_nodes"
QUARANTINE = "quarantine_geo_lines"
CSV_EXPORT_TABLE = "export_geo_tables"


def _read_records(run: Run, glob: str = ALL_CSV_FILES) -> DataFrame:
    lines = run.raw.read_csv_files(glob)
    return materialize(join_records(lines)) if run.settings.multiline_csv else lines


def ingest_csv_files(run: Run) -> Report:
    """Write one bronze output per raw CSV file, preserving the outputs of files not in this run."""
    glob = run.settings.csv_files
    multiline = run.settings.multiline_csv
    lines = _read_records(run, glob)
    file_headers = bronze.extract_file_headers(lines, "last_line")
    headers, metrics = materialize_measured(file_headers, files=F.count("*"))
    if not metrics["files"]:
        raise MissingInputError(
            f"there is no raw CSV file named {glob} in {run.raw.folder}"
        )
    # Multiline and file input is already grouped. Shuffle other input before parsing enlarges it.
    if not (multiline or isinstance(run.raw, RawFiles)):
        lines = repartition_by_source(lines, "file_name")
    parsed = bronze.parse_lines(lines, run.settings.ingested_at, headers)
    status = col("status")
    # Write tasks sort their rows, so limit each to the records materialized by one upstream task.
    with one_file_per_task(run.lake.spark) if multiline else nullcontext():
        report = run.lake.overwrite_sources(
            BRONZE,
            bronze.drop_redundant_raw_text(parsed),
            bronze.build_file_list(headers),
            rows=count_if(status == "data"),
            **{
                f"{kind}_lines": count_if(status == kind)
                for kind in bronze.UNREADABLE_STATUSES
            },
        )
    if report["broken_lines"] or report["too_wide_lines"]:
        logger.warning(
            "Could not read %(broken_lines)d badly quoted and %(too_wide_lines)d too wide lines; "
            "bronze keeps their text",
            report,
        )
    return report


def _read_bronze(
    run: Run, file_filter: Callable[[DataFrame], DataFrame], file_type: str
) -> tuple[DataFrame, DataFrame]:
    """Return the file list and lines of the bronze files selected by ``file_filter``."""
    files = file_filter(run.lake.read_sources(BRONZE, bronze.FILE_LIST_SCHEMA))
    if not has_rows(files):
        raise MissingInputError(f"{BRONZE} holds no {file_type} file")
    return files, file_filter(run.lake.read(BRONZE))


def _repartition_lines(run: Run, files: DataFrame) -> DataFrame:
    log = run.lake.log(BRONZE)
    folders = map(log.data_folder, log.current_versions())
    size = sum(filesystem.usage(log.spark, folder)[0] for folder in folders)
    return spread(files, size, "bronze_source_file", "line_no")


def _quarantine_empty_files(run: Run, table: str, files: DataFrame) -> int:
    """Quarantine and report the ``files`` that add no rows to ``table``, and return their count."""
    quarantine_table = f"quarantine_absent_from_{table}"
    observation = Observation()
    if count := run.lake.overwrite(
        quarantine_table, files.observe(observation, F.min("file_name").alias("one"))
    ):
        suffix = (
            f" and {count - 1} more, listed in {quarantine_table}" if count > 1 else ""
        )
        run.report_empty(
            f"No rows are left after cleaning in {observation.get['one']}{suffix}"
        )
    return count


def _write_silver(
    run: Run, table: str, rows: DataFrame, empty_files: DataFrame
) -> Report:
    """Write ``table`` bucketed by gene and quarantine its ``empty_files``.

    The two steps run concurrently, except in strict mode, where the empty-file check runs first.
    """
    num_buckets = run.settings.gene_buckets or shuffle_partition_count(run.lake.spark)
    buckets = BucketSpec(
        nodes.gene_join_key(), num_buckets, ["bronze_source_file", "line_no"]
    )
    check = partial(_quarantine_empty_files, run, table, empty_files)
    write = partial(run.lake.overwrite, table, rows, buckets)
    if run.settings.strict:
        empty_file_count, rows_written = check(), write()
    else:
        empty_file_count, rows_written = run_concurrently(run.lake.spark, check, write)
    return {"rows": rows_written, "files_without_rows": empty_file_count}


def build_studies(run: Run) -> Report:
    """Overwrite the silver study table from the bronze outputs of all study files."""
    files, lines = _read_bronze(run, silver.study_files, "study")
    rows = silver.clean_studies(_repartition_lines(run, lines))
    # Bronze is partitioned by file, so this join lets Spark prune the files known to have data.
    possibly_empty = files.filter("ends_in_data IS NOT TRUE").select(
        routing.to_raw_name().alias("file_name")
    )
    empty_files = quality.files_without_rows(lines, col("status") == "data")
    return _write_silver(
        run,
        STUDIES_TABLE,
        rows,
        empty_files.join(possibly_empty, "file_name", "left_semi"),
    )


def build_panels(run: Run) -> Report:
    """Overwrite the silver panel table from the bronze outputs of all panel files."""
    files, lines = _read_bronze(run, silver.panel_files, "panel")
    rows = materialize(silver.clean_panels(_repartition_lines(run, lines)))
    empty_files = quality.files_without_rows(
        stack([files, rows]), isnotnull("dataset_id")
    )
    return _write_silver(run, PANELS_TABLE, rows, empty_files)


def build_nodes(run: Run) -> Report:
    """Overwrite the gold node table from the two silver tables."""
    read = partial(run.lake.read_keyed, key=nodes.gene_join_key(), required=["geneid"])
    tables = run_concurrently(
        run.lake.spark, partial(read, STUDIES_TABLE), partial(read, PANELS_TABLE)
    )
    rows = nodes.gene_nodes(*tables, run.settings.match_null_ids)
    return {"rows": run.lake.overwrite(NODES_TABLE, rows)}


def quarantine_lines(run: Run) -> Report:
    """Overwrite the quarantine table with the raw lines rejected during parsing or cleaning."""
    parsed = bronze.parse_lines(_read_records(run), run.settings.ingested_at)
    return {"rows": run.lake.overwrite(QUARANTINE, quality.find_rejected_lines(parsed))}


def export_csv_tables(run: Run) -> Report:
    """Export this run's bronze outputs as CSV tables, preserving the exports of other files."""
    run_lines = run.lake.read(BRONZE).filter(
        col("ingested_at") == run.settings.ingested_at
    )
    headerless_files = quality.files_without_rows(run_lines, col("status") == "header")
    headerless_count = _quarantine_empty_files(run, CSV_EXPORT_TABLE, headerless_files)
    records = csv_tables.to_csv_records(run_lines)
    rows_written = run.lake.export_sources(
        CSV_EXPORT_TABLE, records, csv_tables.SOURCE_FILE_COLUMN
    )
    return {"rows": rows_written, "files_without_header": headerless_count}
