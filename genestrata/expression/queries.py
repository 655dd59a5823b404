"""Predefined expression queries. Each takes a Spark session and a raw input directory."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from genestrata.expression import (
    baseline,
    catalog,
    clusters,
    contrasts,
    crosswalk,
    jobs,
    matrices,
    neighbors,
    pca,
    reports,
    silver,
)
from genestrata.operators.cleaning import stack
from genestrata.operators.profiling import profile_columns
from genestrata.operators.scratch import materialize
from genestrata.plans.context import Run
from genestrata.plans.medallion import build_table
from genestrata.session import run_concurrently
from genestrata.settings import (
    DEFAULT_MAX_CELLS_PER_EXPERIMENT,
    QUERY_SETTINGS,
    Settings,
)
from genestrata.sources.files import DataDir, get_configured_lake, open_raw, read_raw
from genestrata.sources.schemas import (
    ATLAS_EXPERIMENTS,
    ATLAS_MATRIX_LINES,
    ATLAS_SEARCH_PAGES,
)
from genestrata.studies import jobs as study_jobs
from genestrata.studies.queries import load_studies_and_panels
from genestrata.studies.silver import STUDY_ALIASES


def load_first_hits(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Load the experiments selected for ingestion, deduplicated by accession."""
    hits = catalog.deduplicate_hits(read_raw(spark, data_dir, ATLAS_SEARCH_PAGES))
    experiments = read_raw(spark, data_dir, ATLAS_EXPERIMENTS)
    return catalog.processed(catalog.select_experiments(hits, experiments, settings))


def _load_clean_cells(spark: SparkSession, data_dir: DataDir) -> silver.CleanCells:
    lines = read_raw(spark, data_dir, ATLAS_MATRIX_LINES)
    hits = load_first_hits(spark, data_dir)
    return silver.clean_matrices(lines, hits, QUERY_SETTINGS.ingested_at)


def load_expression(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the silver expression table from the lake if configured, or build it from raw lines."""
    if lake := get_configured_lake(spark, data_dir):
        return lake.read(jobs.SILVER)
    return silver.build_silver_cells(_load_clean_cells(spark, data_dir))


def _load_silver_tables(
    spark: SparkSession, data_dir: DataDir, study_columns: Iterable[str] = STUDY_ALIASES
) -> dict[str, DataFrame]:
    (studies, panels), expression = run_concurrently(
        spark,
        partial(load_studies_and_panels, spark, data_dir, study_columns),
        partial(load_expression, spark, data_dir),
    )
    return {
        study_jobs.STUDIES_TABLE: studies,
        study_jobs.PANELS_TABLE: panels,
        jobs.SILVER: expression,
    }


def atlas_search_hits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the experiments found by the search, ranked in result order."""
    return catalog.extract_search_hits(read_raw(spark, data_dir, ATLAS_SEARCH_PAGES))


def atlas_experiment_selection(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return each search hit with its metadata, ingestion status and download URL."""
    experiments = read_raw(spark, data_dir, ATLAS_EXPERIMENTS)
    return catalog.select_experiments(
        atlas_search_hits(spark, data_dir), experiments, settings
    )


def atlas_landing_gaps(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """List the matrices that are selected but not downloaded, or downloaded but not selected."""
    selection = materialize(atlas_experiment_selection(spark, data_dir, settings))
    return reports.find_landing_mismatches(
        selection, open_raw(spark, data_dir).matrix_accessions()
    )


def bronze_expression(
    spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Ingest the matrices of all human experiments found and return the written bronze table."""
    return build_table(Run.temporary(spark, data_dir, settings), jobs.BRONZE)


def bronze_expression_capped(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run a quick ingestion, limited to the first 20 search hits and first 5000 cells of each."""
    return bronze_expression(spark, data_dir, QUERY_SETTINGS.capped())


def silver_expression(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run the jobs up to the silver expression table and return it."""
    return build_table(Run.temporary(spark, data_dir), jobs.SILVER)


def matrix_cells(
    spark: SparkSession,
    data_dir: DataDir,
    max_cells: int | None = None,
    settings: Settings = QUERY_SETTINGS,
) -> DataFrame:
    """Unpivot all landed matrices, regardless of species, into one long table of cells."""
    lines = read_raw(spark, data_dir, ATLAS_MATRIX_LINES)
    if settings.multiline_matrices:
        lines = matrices.merge_multiline_records(lines)
    lines = matrices.gene_lines(lines)
    return matrices.unpivot(
        matrices.limit_cells(lines, matrices.ACCESSION, max_cells)
    ).select(
        col(matrices.ACCESSION).alias("accession"),
        "line_no",
        "position",
        "gene_id",
        "gene_name",
        "comparison_label",
        "expression_value",
    )


def matrix_cells_capped(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the first 5000 cells of each landed matrix, taken in row-major order."""
    return matrix_cells(spark, data_dir, DEFAULT_MAX_CELLS_PER_EXPERIMENT)


def matrix_multiline_cells(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return all matrix cells, allowing line breaks inside quoted labels and values."""
    return matrix_cells(
        spark, data_dir, settings=replace(QUERY_SETTINGS, multiline_matrices=True)
    )


def atlas_ingest_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the search hits that ingestion processes or skips, and the cells it writes."""
    selection = atlas_experiment_selection(spark, data_dir)
    return reports.compute_ingest_counts(
        selection, read_raw(spark, data_dir, ATLAS_MATRIX_LINES)
    )


def expression_cleaning_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the incomplete, duplicate and retained bronze cells of each experiment."""
    lines = read_raw(spark, data_dir, ATLAS_MATRIX_LINES)
    return reports.audit_cleaning(lines, load_first_hits(spark, data_dir))


def expression_value_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return duplicate cells with conflicting values, and the value kept in the silver table."""
    return silver.find_conflicting_cells(_load_clean_cells(spark, data_dir))


def expression_preview(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the first ten rows of the silver expression table in input order."""
    return silver.preview(_load_clean_cells(spark, data_dir))


def expression_value_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles, per experiment and overall."""
    return reports.summarize_values(load_expression(spark, data_dir))


def approx_expression_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate percentiles of the expression values, per experiment and overall."""
    return reports.estimate_quantiles(load_expression(spark, data_dir))


def approx_distinct_genes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the distinct gene count per experiment, per experiment type and overall."""
    return reports.estimate_gene_coverage(load_expression(spark, data_dir))


def silver_table_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile the three silver tables: shape, and populated and distinct counts per column."""
    return stack(
        profile_columns(df).select(lit(table_name).alias("table_name"), "*")
        for table_name, df in _load_silver_tables(spark, data_dir).items()
    )


def gene_identifier_crosswalk(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group related gene identifiers across studies, panels and experiments."""
    tables = _load_silver_tables(spark, data_dir, crosswalk.STUDY_COLUMNS)
    return crosswalk.build_identifier_crosswalk(*tables.values())


def expression_contrasts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the fold change and p-value for each gene and contrast."""
    return contrasts.contrasts(load_expression(spark, data_dir))


def panel_atlas_evidence(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize the differential expression evidence for each panel gene."""
    tables = _load_silver_tables(spark, data_dir)
    gene_contrasts = contrasts.contrasts(tables[jobs.SILVER])
    return contrasts.summarize_panel_evidence(
        gene_contrasts, tables[study_jobs.PANELS_TABLE]
    )


def expression_zscores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return baseline expression levels, log-transformed and standardized per gene."""
    return baseline.compute_z_scores(load_expression(spark, data_dir))


def expression_quantile_normalized(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Quantile-normalize baseline expression levels across the tissues of each experiment."""
    return baseline.quantile_normalize(expression_zscores(spark, data_dir))


def gene_tissue_specificity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the tissue specificity of each gene, per baseline experiment."""
    levels = baseline.standardize_levels(load_expression(spark, data_dir))
    return baseline.compute_tissue_specificity(levels)


def expression_pca(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the top three principal components across each baseline experiment's tissues."""
    return pca.compute_principal_components(expression_zscores(spark, data_dir))


def expression_gene_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group each baseline experiment's genes into up to eight clusters by expression profile."""
    return clusters.cluster_genes(expression_zscores(spark, data_dir))


def approx_coexpression_neighbors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find each gene's approximate top five co-expressed genes, per baseline experiment."""
    return neighbors.find_coexpression_neighbors(expression_zscores(spark, data_dir))
