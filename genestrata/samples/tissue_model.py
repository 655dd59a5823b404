"""Infer a sample's tissue from the tokens in its free-text fields.

The model is a table of weights that measure how strongly each token predicts a tissue. Both the
vocabulary and the set of tissue labels grow with the data, so training and inference use joins and
the model never has to fit in memory on a single machine.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    isnull,
    lit,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from genestrata.functions.text import normalize_category
from genestrata.operators.joins import join_lookup
from genestrata.operators.scratch import materialize

TEXT_COLUMNS = ("title", "source_name_ch1", "description")

# Minimum fraction of a token's samples that a tissue must account for. This filters out
# uninformative tokens such as "donor" and limits each token to at most ten tissues.
MIN_SHARE = 0.1

# Pseudocount added to each token's total frequency to down-weight rare tokens.
SMOOTHING = 2.0


def _words() -> Column:
    text = lower(concat_ws(" ", *TEXT_COLUMNS))
    tokens = regexp_extract_all(text, lit(r"\p{L}[\p{L}\p{N}]*+"), 0)
    return explode(array_distinct(tokens)).alias("word")


@dataclass(frozen=True)
class TissueModel:
    """Token-to-tissue weights (``evidence``) and a fallback tissue for samples with no match."""

    evidence: DataFrame
    commonest_tissue: str | None

    @classmethod
    def fit(cls, samples_df: DataFrame) -> "TissueModel":
        """Train on samples that have the text columns and a non-null ``tissue``."""
        counts_df = materialize(
            samples_df.select(_words(), "tissue").groupBy("word", "tissue").count()
        )
        token_totals_df = counts_df.groupBy("word").agg(F.sum("count").alias("uses"))
        smoothed_prob = col("count") / (col("uses") + SMOOTHING)
        # Decimal sums are exact, so tie-breaking is deterministic regardless of partitioning.
        weight = (-log1p(-smoothed_prob)).cast("decimal(18, 9)")
        weights_df = (
            join_lookup(counts_df, token_totals_df, "word")
            .filter(col("count") >= MIN_SHARE * col("uses"))
            .select("word", "tissue", weight.alias("weight"))
        )
        most_common = (
            samples_df.groupBy("tissue")
            .count()
            .orderBy(desc("count"), "tissue")
            .first()
        )
        return cls(materialize(weights_df), most_common.tissue if most_common else None)

    def predict(self, samples_df: DataFrame) -> DataFrame:
        """Add ``predicted_tissue``, the tissue with the highest noisy-OR score over the tokens."""
        top_tissue_df = (
            samples_df.select("sample_id", _words())
            .join(self.evidence, "word")
            .groupBy("sample_id", "tissue")
            .agg((-F.sum("weight")).alias("doubt"))
            .groupBy("sample_id")
            .agg(min_by("tissue", struct("doubt", "tissue")).alias("best"))
        )
        prediction = coalesce("best", lit(self.commonest_tissue)).alias(
            "predicted_tissue"
        )
        return samples_df.join(top_tissue_df, "sample_id", "left").select(
            *samples_df.columns, prediction
        )


def evaluate(samples_df: DataFrame) -> DataFrame:
    """Predict every sample's tissue, holding out labeled samples whose ID ends in 0 or 5."""
    dataset_split = (
        when(isnull("tissue"), "unlabeled")
        .when(col("sample_id").rlike(r"[05]\z"), "test")
        .otherwise("train")
    )
    dataset_df = samples_df.withColumn(
        "tissue", normalize_category("char_tissue")
    ).withColumn("role", dataset_split)
    model = TissueModel.fit(dataset_df.filter(col("role") == "train"))
    return model.predict(dataset_df).select(
        "sample_id", "role", "tissue", "predicted_tissue"
    )
