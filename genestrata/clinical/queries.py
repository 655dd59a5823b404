"""Built-in queries on clinical visits. Each takes a session and a raw input directory."""

from pyspark.sql import DataFrame, SparkSession

from genestrata.clinical import status_model, visits
from genestrata.sources.files import read_raw
from genestrata.sources.schemas import PARTICIPANT_VISITS


def participant_visits_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with missing values normalized and empty or duplicate rows removed."""
    return visits.clean_visits(read_raw(spark, data_dir, PARTICIPANT_VISITS))


def participant_severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's symptom severity trend over the days since infection."""
    return visits.compute_severity_trends(participant_visits_clean(spark, data_dir))


def participant_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of post-acute sequelae (PASC) for a 20% holdout of participants."""
    return status_model.predict_holdout(participant_visits_clean(spark, data_dir))
