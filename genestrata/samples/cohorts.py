"""Cohort summaries that aggregate samples by series and by clinical attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    coalesce,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    regexp_substr,
    transform,
)

from genestrata.functions.text import cleaned, normalize_category, trimmed
from genestrata.samples.characteristics import COLUMN_PREFIX, split_values

CUBE_DIMENSIONS = ("tissue", "clinical_status", "gender")


def parse_series_ids() -> Column:
    """Parse a sample's ``series_id`` into an array of distinct, non-empty series IDs."""
    return array_remove(
        array_distinct(transform(split_values("series_id"), trimmed)), ""
    )


def summarize_series(samples: DataFrame) -> DataFrame:
    """Return sample counts (total, blood, with status), tissue count and mean age per series.

    A sample is counted once in each series it belongs to. Age is parsed from the leading digits
    of ``char_age``.
    """
    age = regexp_substr("char_age", lit(r"\A[0-9]+")).cast("double")
    return (
        samples.withColumn("series_id", explode(parse_series_ids()))
        .groupBy("series_id")
        .agg(
            count("*").alias("samples"),
            count_if("is_blood_sample").alias("blood_samples"),
            count(cleaned("char_clinical_status")).alias("status_samples"),
            count_distinct(normalize_category("char_tissue")).alias("tissues"),
            avg(age).alias("mean_age"),
        )
    )


def build_cohort_cube(samples: DataFrame) -> DataFrame:
    """Sample counts by tissue, clinical status and gender. In subtotals, empty text means all."""
    dimensions = {
        name: coalesce(normalize_category(COLUMN_PREFIX + name), lit("unknown"))
        for name in CUBE_DIMENSIONS
    }
    return (
        samples.withColumns(dimensions)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            count("*").alias("samples"),
            count_if("is_blood_sample").alias("blood_samples"),
        )
        .fillna("", list(CUBE_DIMENSIONS))
    )
