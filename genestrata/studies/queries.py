"""Predefined study and panel queries. Each takes a Spark session and a raw input directory."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from genestrata.plans.context import Run
from genestrata.plans.medallion import build_table, run_tasks, resolve_task_dependencies
from genestrata.samples.queries import series_cohort_summary
from genestrata.session import run_concurrently
from genestrata.settings import QUERY_SETTINGS, Settings
from genestrata.sources.files import DataDir, get_configured_lake, open_raw, read_raw
from genestrata.sources.lake import Lake
from genestrata.sources.schemas import GEO_CSV_LINES
from genestrata.studies import (
    bronze,
    comparison,
    csv_tables,
    effects,
    enrichment,
    evidence,
    imputation,
    jobs,
    nodes,
    quality,
    recovery,
    routing,
    silver,
)


def load_bronze(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse all CSV files into bronze rows without writing them."""
    return bronze.parse_lines(
        read_raw(spark, data_dir, GEO_CSV_LINES), QUERY_SETTINGS.ingested_at
    )


def _read_stored_studies(lake: Lake, columns: Iterable[str]) -> DataFrame:
    return lake.read(jobs.STUDIES_TABLE).drop(
        *set(silver.STUDY_ALIASES).difference(columns)
    )


def load_studies(
    spark: SparkSession,
    data_dir: DataDir,
    columns: Iterable[str] = silver.STUDY_ALIASES,
) -> DataFrame:
    """Load the silver study rows from the lake if one is configured, otherwise from raw lines.

    The result has the lineage columns and ``columns``. Fewer columns mean less cleaning work.
    """
    if lake := get_configured_lake(spark, data_dir):
        return _read_stored_studies(lake, columns)
    return silver.clean_studies(
        load_bronze(spark, data_dir), silver.select_aliases(columns)
    )


def load_studies_and_panels(
    spark: SparkSession,
    data_dir: DataDir,
    columns: Iterable[str] = silver.STUDY_ALIASES,
) -> tuple[DataFrame, DataFrame]:
    """Load the study rows as in ``load_studies``, plus the silver panel rows with all columns."""
    if lake := get_configured_lake(spark, data_dir):
        return _read_stored_studies(lake, columns), lake.read(jobs.PANELS_TABLE)
    parsed = load_bronze(spark, data_dir)
    return silver.clean_studies(
        parsed, silver.select_aliases(columns)
    ), silver.clean_panels(parsed)


def _load_effects_and_panels(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, DataFrame]:
    studies, panels = load_studies_and_panels(spark, data_dir, effects.EFFECT_COLUMNS)
    return effects.compute_gene_effects(studies), panels


def bronze_geo_tables(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Ingest the raw CSV files and return the written bronze outputs with one row per cell."""
    run = Run.temporary(spark, data_dir)
    jobs.ingest_csv_files(run)
    return bronze.to_cells(run.lake.read(jobs.BRONZE))


def bronze_multiline_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Ingest CSV files with line breaks in quoted cells, and return the written records."""
    run = Run.temporary(spark, data_dir, replace(QUERY_SETTINGS, multiline_csv=True))
    return bronze.to_records(build_table(run, jobs.BRONZE))


def bronze_csv_export(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Export each raw CSV file as its own table with ingestion metadata, and read the rows back."""
    run = Run.temporary(spark, data_dir, settings)
    run_tasks(run, resolve_task_dependencies(jobs.CSV_EXPORT_TABLE))
    return csv_tables.read_rows(
        spark, run.lake.path(jobs.CSV_EXPORT_TABLE), settings.multiline_csv
    )


def silver_study_genes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build and return the silver study table from the raw study files."""
    settings = replace(QUERY_SETTINGS, csv_files=routing.STUDY_FILE_GLOB)
    return build_table(Run.temporary(spark, data_dir, settings), jobs.STUDIES_TABLE)


def silver_gene_panel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build and return the silver panel table from the raw panel files."""
    settings = replace(QUERY_SETTINGS, csv_files=routing.PANEL_FILE_GLOB)
    return build_table(Run.temporary(spark, data_dir, settings), jobs.PANELS_TABLE)


def gold_gene_nodes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build and return the gold node table, running its upstream jobs first."""
    return build_table(Run.temporary(spark, data_dir), jobs.NODES_TABLE)


def identified_gene_nodes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the gene nodes, excluding matches on null gene ids."""
    return nodes.gene_nodes(
        *load_studies_and_panels(spark, data_dir), match_null_ids=False
    )


def geo_rejected_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Quarantine the rejected raw lines and return them with their rejection reasons."""
    return build_table(Run.temporary(spark, data_dir), jobs.QUARANTINE)


def geo_rejected_line_context(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each unreadable line with its adjacent non-empty lines, which often show the cause."""
    lake = get_configured_lake(spark, data_dir)
    columns = ["file_name", "rejected_line", "reason"]
    rejected = (
        lake.read(jobs.QUARANTINE) if lake else geo_rejected_lines(spark, data_dir)
    )
    line_numbers = quality.get_context_line_numbers(
        rejected.filter(rejected["reason"].isin(*bronze.UNREADABLE_STATUSES))
    )
    lines = open_raw(spark, data_dir).fetch_csv_lines(line_numbers).filter("line != ''")
    return line_numbers.join(lines, ["file_name", "line_no"]).select(
        *columns, "line_no", "line"
    )


def geo_file_validation(
    spark: SparkSession, data_dir: DataDir, strict: bool = False
) -> DataFrame:
    """Route and validate every raw file. With ``strict``, raise an error naming any empty files."""
    lines = read_raw(spark, data_dir, GEO_CSV_LINES)
    report = quality.validate_files(
        lines, bronze.parse_lines(lines, QUERY_SETTINGS.ingested_at)
    )
    if strict:
        quality.require_non_empty_files(report)
    return report


def geo_column_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile each raw file's columns: silver mapping and non-null, numeric and distinct counts."""
    return quality.profile_raw_columns(load_bronze(spark, data_dir))


def study_layout_catalog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the header layouts of the study files with their unmapped and missing columns."""
    return quality.build_layout_catalog(load_bronze(spark, data_dir))


def gene_symbol_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find gene ids with multiple symbols, and symbols shared by multiple ids."""
    return quality.find_symbol_conflicts(
        load_studies(spark, data_dir, silver.GENE_COLUMNS)
    )


def study_gene_id_recovery(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each study row's gene id, looking up missing ids by accession or symbol."""
    return recovery.recover_gene_ids(
        load_studies(spark, data_dir, recovery.RECOVERY_COLUMNS)
    )


def study_gene_effects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one effect per study and gene, classified as up, down or neither."""
    return effects.compute_gene_effects(
        load_studies(spark, data_dir, effects.EFFECT_COLUMNS)
    )


def study_regulation_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize each study's measured, regulated and panel genes."""
    return effects.summarize_regulation(*_load_effects_and_panels(spark, data_dir))


def study_top_genes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each study's 25 most strongly up- and down-regulated genes."""
    return effects.get_top_genes(study_gene_effects(spark, data_dir))


def study_fdr_adjustment(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Recompute FDR-adjusted p-values for every study."""
    return effects.adjust_pvalues(load_studies(spark, data_dir, ["pvalue", "padj"]))


def gene_meta_analysis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each gene's mean effect and combined p-value across studies."""
    return evidence.run_meta_analysis(study_gene_effects(spark, data_dir))


def panel_replication(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the studies that confirm or contradict each panel gene's direction."""
    return evidence.summarize_replication(*_load_effects_and_panels(spark, data_dir))


def blood_study_gene_evidence(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each panel gene's effects in blood studies with its effects in other studies."""
    (gene_effects, panels), cohorts = run_concurrently(
        spark,
        partial(_load_effects_and_panels, spark, data_dir),
        partial(series_cohort_summary, spark, data_dir),
    )
    return evidence.summarize_evidence_by_compartment(gene_effects, panels, cohorts)


def panel_overrepresentation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Test whether each panel is overrepresented among each study's regulated genes."""
    return enrichment.compute_overrepresentation(
        *_load_effects_and_panels(spark, data_dir)
    )


def panel_rank_enrichment(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each panel's enrichment at the top or bottom of each study's gene ranking."""
    return enrichment.compute_rank_enrichment(
        *_load_effects_and_panels(spark, data_dir)
    )


def study_pair_correlation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Correlate fold changes for every pair of studies that share at least 30 genes."""
    return comparison.compute_pair_correlations(study_gene_effects(spark, data_dir))


def approx_similar_studies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find pairs of studies with nearly identical sets of regulated genes."""
    return comparison.find_similar_studies(study_gene_effects(spark, data_dir))


def fold_change_imputation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict the fold change of every tenth line with a model trained on the remaining lines."""
    return imputation.evaluate(study_gene_effects(spark, data_dir))
