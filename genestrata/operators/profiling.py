"""Column profiles, summary statistics and single-row reports for any table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    stddev_samp,
    when,
)
from pyspark.sql.types import DoubleType, StructField

from genestrata.functions.text import named
from genestrata.operators.cleaning import stack
from genestrata.operators.ordered import exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _cast_to_string(field: StructField) -> Column:
    value = named(field.name)
    # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
    return (value + 0.0 if isinstance(field.dataType, DoubleType) else value).cast(
        "string"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with the table's shape and the non-null and distinct counts.

    Every column is reported, even if the table is empty.
    """
    column_names = df.columns
    cells = df.select(
        posexplode(array(*map(_cast_to_string, df.schema))).alias("place", "value")
    )
    zero_counts = df.sparkSession.range(len(column_names), numPartitions=1).select(
        col("id").cast("int").alias("place"), lit(0).alias("count")
    )
    is_not_null = col("value").isNotNull()
    return (
        stack([cells.groupBy("place", "value").count(), zero_counts])
        .groupBy(get(lit(column_names), "place").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            lit(len(column_names)).alias("column_count"),
            F.sum(when(is_not_null, col("count")).otherwise(0)).alias("filled_count"),
            count("value").alias("distinct_count"),
        )
    )


def describe_numeric(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group."""
    stats = df.groupBy(*keys).agg(
        count(value_column).alias("value_count"),
        avg(value_column).alias("mean_value"),
        stddev_samp(value_column).alias("std_value"),
        F.min(value_column).alias("min_value"),
        F.max(value_column).alias("max_value"),
    )
    return stats.join(
        exact_quantiles(df, keys, value_column, QUARTILES), list(keys), "left"
    ).select(
        *keys,
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value"
    )


def combine_counts(*reports: DataFrame) -> DataFrame:
    """Merge single-row count tables into one row, replacing nulls with 0."""
    counts = stack(reports)
    return counts.agg(
        *(coalesce(F.max(name), lit(0)).alias(name) for name in counts.columns)
    )
