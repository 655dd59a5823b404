"""Clean clinical visits and compute per-participant severity trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, min_by, regr_slope

from genestrata.operators.cleaning import clean_text_columns, drop_empty_rows


def clean_visits(visits: DataFrame) -> DataFrame:
    """Normalize missing values, drop empty rows and deduplicate.

    Visits have no unique key, so rows are deduplicated on all columns.
    """
    return drop_empty_rows(clean_text_columns(visits)).distinct()


def compute_severity_trends(visits: DataFrame) -> DataFrame:
    """Compute each participant's first and last severity and its least-squares slope per day.

    Visits on the same day since infection are averaged first, so each day counts once.
    """
    daily_severity_df = (
        visits.dropna(
            subset=["participant_id", "severity_score", "days_since_acute_infection"]
        )
        .groupBy("participant_id", col("days_since_acute_infection").alias("day"))
        .agg(avg("severity_score").alias("severity"))
    )
    return daily_severity_df.groupBy("participant_id").agg(
        count("*").alias("visit_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        min_by("severity", "day").alias("first_severity"),
        max_by("severity", "day").alias("last_severity"),
        regr_slope("severity", "day").alias("slope_per_day"),
    )
