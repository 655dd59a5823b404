"""Predefined sample queries. Each takes a Spark session and a directory of raw inputs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from genestrata.operators.reshaping import DOCUMENT_COLUMN
from genestrata.operators.scratch import materialize
from genestrata.samples import (
    characteristics,
    cohorts,
    differential,
    jobs,
    measurements,
    records,
    sheets,
    silver,
    tissue_model,
)
from genestrata.session import run_concurrently
from genestrata.settings import QUERY_SETTINGS
from genestrata.sources.files import DataDir, get_configured_lake, read_raw
from genestrata.sources.schemas import GEO_CSV_LINES, SOFT_LINES
from genestrata.studies.bronze import parse_lines


def _serialize_variant_columns(df: DataFrame) -> DataFrame:
    """Serialize the VARIANT document column to JSON so that any output format can store it."""
    return df.withColumn(DOCUMENT_COLUMN, to_json(DOCUMENT_COLUMN))


def load_samples(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read silver samples from the lake if one is configured, or else build them from raw lines."""
    lake = get_configured_lake(spark, data_dir)
    return lake.read(jobs.SILVER_TABLE) if lake else silver_samples(spark, data_dir)


def soft_samples(
    spark: SparkSession, data_dir: DataDir, names: Sequence[str] | None = None
) -> DataFrame:
    """Return the attributes of every sample record, optionally filtered to ``names``."""
    return records.parse_sample_attributes(read_raw(spark, data_dir, SOFT_LINES), names)


def soft_sample_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per record, with the most frequent attributes as columns and all as JSON."""
    return _serialize_variant_columns(
        records.pivot_sample_attributes(materialize(soft_samples(spark, data_dir)))
    )


def silver_samples(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one cleaned row per biological sample, with clinical attributes and a blood flag."""
    attributes = soft_samples(spark, data_dir, silver.ATTRIBUTES)
    return silver.clean_samples(attributes, QUERY_SETTINGS.ingested_at)


def silver_sample_sheets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one cleaned row per sample in each wide CSV sheet, using the silver sample schema."""
    lines = read_raw(spark, data_dir, GEO_CSV_LINES)
    ingested_at = QUERY_SETTINGS.ingested_at
    bronze_df = parse_lines(
        lines.filter(lines["file_name"].endswith(sheets.SHEET_SUFFIX)), ingested_at
    )
    return sheets.clean_sheets(sheets.extract_sample_sheets(bronze_df), ingested_at)


def soft_sample_measurements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the probe measurements from the data tables of all sample records."""
    return measurements.sample_measurements(read_raw(spark, data_dir, SOFT_LINES))


def sample_differential_expression(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Test each series' probes for differential expression in long COVID cases versus controls."""
    lines = read_raw(spark, data_dir, SOFT_LINES)
    ingested_at = QUERY_SETTINGS.ingested_at
    attributes = records.parse_sample_attributes(lines, silver.ATTRIBUTES)
    measurements_df, samples_df = run_concurrently(
        spark,
        partial(measurements.sample_measurements, lines),
        partial(
            silver.clean_samples, attributes, ingested_at, lineage=records.RECORD_KEYS
        ),
    )
    return differential.compute_differential_expression(measurements_df, samples_df)


def sample_rejected_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the sample records dropped during cleaning, with their rejection reasons."""
    return silver.find_rejected_records(
        soft_samples(spark, data_dir, silver.VALIDATED_ATTRIBUTES)
    )


def sample_characteristics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each record's characteristics as key-value rows with normalized keys."""
    attributes = soft_samples(
        spark, data_dir, [characteristics.CHARACTERISTICS_ATTRIBUTE]
    )
    return characteristics.characteristics(attributes)


def sample_characteristics_wide(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each record's characteristics, with the most frequent as columns and all as JSON."""
    attributes = soft_samples(
        spark, data_dir, ["sample_id", characteristics.CHARACTERISTICS_ATTRIBUTE]
    )
    return _serialize_variant_columns(
        characteristics.pivot_characteristics(materialize(attributes))
    )


def characteristic_key_catalog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return every characteristic key in use, with its coverage and most frequent value."""
    return characteristics.build_key_catalog(sample_characteristics(spark, data_dir))


def series_cohort_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return summary statistics for the samples in each series."""
    return cohorts.summarize_series(load_samples(spark, data_dir))


def sample_cohort_cube(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sample counts by tissue, clinical status and gender, with all subtotals."""
    return cohorts.build_cohort_cube(load_samples(spark, data_dir))


def sample_tissue_model(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each sample's tissue as predicted from free text, alongside its reported tissue."""
    return tissue_model.evaluate(load_samples(spark, data_dir))
