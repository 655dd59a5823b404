"""Predict post-acute sequelae (PASC) status from a participant's visits."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exp,
    isnotnull,
    lit,
    log,
    lower,
    pmod,
    sequence,
    transform,
    when,
)

from genestrata.functions.vectors import dot
from genestrata.operators.scratch import materialize

NUMERIC_FEATURES = ("mean_severity", "peak_severity", "last_day", "age", "log_visits")

# Symptom cluster and sex are free text, so they are feature-hashed into this many buckets.
NUM_CATEGORY_BUCKETS = 128


def build_participant_features(visits: DataFrame) -> DataFrame:
    """Aggregate visits into one row of features and a ``label`` per participant.

    The label is 1 if any visit is positive, else 0 if any is negative, else null.
    """
    status = lower("pasc_status")
    category_buckets = (
        collect_set(pmod(F.hash(lit(name), lower(name)), lit(NUM_CATEGORY_BUCKETS)))
        for name in ("symptom_cluster", "sex")
    )
    return (
        visits.filter(isnotnull("participant_id"))
        .groupBy("participant_id")
        .agg(
            F.max(when(status == "positive", 1).when(status == "negative", 0)).alias(
                "label"
            ),
            avg("severity_score").alias("mean_severity"),
            F.max("severity_score").alias("peak_severity"),
            F.max("days_since_acute_infection").alias("last_day"),
            avg("age").alias("age"),
            log(count("*")).alias("log_visits"),
            concat(*category_buckets).alias("categories"),
        )
    )


def _feature_vector(means: dict[str, float]) -> Column:
    imputed_features = array(
        *(coalesce(name, lit(mean)) for name, mean in means.items())
    )
    buckets = sequence(lit(0), lit(NUM_CATEGORY_BUCKETS - 1))
    indicators = transform(
        buckets, lambda bucket: array_contains("categories", bucket).cast("int")
    )
    return concat(imputed_features, indicators)


@dataclass(frozen=True)
class StatusModel:
    """Logistic regression model that imputes missing numeric features with the training means.

    If the training set has fewer than two classes, there are no weights and the model predicts
    ``base_rate``.
    """

    means: dict[str, float]
    base_rate: float | None
    weights: tuple[float, ...] = ()
    intercept: float = 0.0

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "StatusModel":
        """Fit the model on labelled rows from ``build_participant_features``."""
        base_rate, *averages = labelled_df.agg(
            *map(avg, ("label", *NUMERIC_FEATURES))
        ).first()
        means = {
            name: average or 0.0 for name, average in zip(NUMERIC_FEATURES, averages)
        }
        if base_rate in (None, 0.0, 1.0):
            return cls(means, base_rate)
        train_df = labelled_df.select(
            "label", array_to_vector(_feature_vector(means)).alias("features")
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        weights = tuple(model.coefficients.toArray().tolist())
        return cls(means, base_rate, weights, model.intercept)

    def probability(self) -> Column:
        """Return the predicted PASC probability for a row from ``build_participant_features``."""
        if not self.weights:
            return lit(self.base_rate).cast("double")
        log_odds = (
            dot(_feature_vector(self.means), lit(list(self.weights))) + self.intercept
        )
        return 1 / (1 + exp(-log_odds))


def predict_holdout(visits: DataFrame) -> DataFrame:
    """Score labelled participants whose id is divisible by 5 with a model trained on the rest."""
    labelled_df = materialize(
        build_participant_features(visits).filter(isnotnull("label"))
    )
    is_holdout = col("participant_id") % 5 == 0
    probability = (
        StatusModel.fit(labelled_df.filter(~is_holdout))
        .probability()
        .alias("probability")
    )
    return labelled_df.filter(is_holdout).select("participant_id", "label", probability)
