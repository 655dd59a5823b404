"""Tests for the ML models: holdout accuracy, target leakage and empty training sets."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from genestrata.clinical import status_model
from genestrata.clinical.queries import (
    participant_status_model,
    participant_visits_clean,
)
from genestrata.network import queries as network
from genestrata.network import score_model
from genestrata.operators.scratch import materialize
from genestrata.samples import queries as samples
from genestrata.samples import tissue_model
from genestrata.sources.files import read_raw
from genestrata.sources.schemas import PROTEIN_LINKS
from genestrata.studies import imputation
from genestrata.studies import queries as studies
from tests.support import collect_rows


def root_mean_square(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean(skipna=False)))


def overwrite_held_out_targets(df, holdout_condition: str, target_col: str, value):
    """Set ``target_col`` to ``value`` in the rows that match ``holdout_condition``."""
    return df.withColumn(
        target_col, when(expr(holdout_condition), value).otherwise(col(target_col))
    )


def assert_same_predictions(left_df, right_df, *columns: str) -> None:
    """Assert that the last of ``columns`` is approximately equal, keyed by the other columns."""
    predictions = [
        {row[:-1]: row[-1] for row in collect_rows(df, *columns)}
        for df in (left_df, right_df)
    ]
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-6)


def test_fold_change_model_beats_gene_mean_baseline(spark, data_dir):
    effects_df = materialize(studies.study_gene_effects(spark, data_dir))
    result_df = studies.fold_change_imputation(spark, data_dir)
    predictions = result_df.toPandas()
    train = effects_df.where("line_no % 10 != 0").toPandas()
    gene_means = predictions["geneid"].map(
        train.groupby("geneid")["log2foldchange"].mean()
    )
    rmse = root_mean_square(
        predictions["predicted_log2foldchange"] - predictions["log2foldchange"]
    )
    assert len(predictions) >= 500
    assert rmse <= 0.8 * root_mean_square(gene_means - predictions["log2foldchange"])

    masked_df = imputation.evaluate(
        overwrite_held_out_targets(
            effects_df, "line_no % 10 = 0", "log2foldchange", 99.0
        )
    )
    assert_same_predictions(
        result_df, masked_df, "series_id", "geneid", "predicted_log2foldchange"
    )


def test_score_model_beats_mean_baseline(spark, data_dir):
    result_df = network.edge_score_model(spark, data_dir)
    predictions = result_df.toPandas()
    assert predictions["predicted_score"].between(0, 1).all()
    rmse = root_mean_square(predictions["predicted_score"] - predictions["score"])
    assert rmse <= 0.6 * predictions["score"].std()

    edges_df = network.protein_network_edges(spark, data_dir)
    masked_df = score_model.evaluate(
        overwrite_held_out_targets(edges_df, "link_seq % 5 = 0", "score", 0.5)
    )
    assert_same_predictions(
        result_df, masked_df, "protein_a", "protein_b", "predicted_score"
    )
    untrained_df = score_model.evaluate(edges_df.where("link_seq % 5 = 0"))
    assert collect_rows(untrained_df.select("predicted_score").distinct()) == [(None,)]


def test_unparseable_scores_are_estimated(spark, data_dir):
    records_df = read_raw(spark, data_dir, PROTEIN_LINKS)
    corrupted_df = overwrite_held_out_targets(
        records_df, "link_seq % 3 = 0", "score", "?"
    )
    estimates_df = score_model.estimate_missing_scores(corrupted_df)
    scores = (
        estimates_df.join(records_df, "link_seq")
        .select("estimated_score", "score")
        .toPandas()
    )
    errors = (
        scores["estimated_score"] - pd.to_numeric(scores["score"], errors="coerce")
    ).dropna()
    assert len(errors) > 1000
    assert root_mean_square(errors) < 0.1


def test_only_valid_unscored_records_are_estimated(spark, example_dir):
    estimates_df = network.unscored_link_estimates(spark, example_dir)
    assert collect_rows(estimates_df, "link_seq", "protein_a", "protein_b") == [
        (9, "P7", "P8")
    ]


def test_pasc_status_model_meets_auc_threshold(spark, data_dir):
    result_df = participant_status_model(spark, data_dir)
    predictions = result_df.toPandas()
    negative_probs, positive_probs = (
        probs.to_numpy() for _, probs in predictions.groupby("label")["probability"]
    )
    assert (positive_probs[:, None] > negative_probs).mean() >= 0.7

    visits_df = participant_visits_clean(spark, data_dir)
    flip_condition = "participant_id % 5 = 0 AND lower(pasc_status) = 'negative'"
    masked_df = status_model.predict_holdout(
        overwrite_held_out_targets(visits_df, flip_condition, "pasc_status", "positive")
    )
    assert_same_predictions(result_df, masked_df, "participant_id", "probability")


def test_status_model_handles_missing_measures_single_class_and_no_training_data(
    spark, example_dir
):
    visits_df = participant_visits_clean(spark, example_dir)
    [(_, _, probability)] = collect_rows(status_model.predict_holdout(visits_df))
    assert 0 < probability < 1
    assert collect_rows(
        status_model.predict_holdout(visits_df.where("participant_id != 2"))
    ) == [(5, 0, 1.0)]
    assert collect_rows(
        status_model.predict_holdout(visits_df.where("participant_id = 5"))
    ) == [(5, 0, None)]


def test_tissues_are_inferred_from_free_text(spark, data_dir):
    result_df = samples.sample_tissue_model(spark, data_dir)
    predictions = result_df.toPandas()
    train, test = (
        predictions[predictions["role"] == role] for role in ("train", "test")
    )
    assert set(predictions["predicted_tissue"]) <= set(train["tissue"])
    assert (test["predicted_tissue"] == test["tissue"]).mean() >= 0.7

    silver_df = samples.silver_samples(spark, data_dir)
    masked_df = tissue_model.evaluate(
        overwrite_held_out_targets(
            silver_df, "sample_id RLIKE '[05]$'", "char_tissue", "leak"
        )
    )
    assert_same_predictions(result_df, masked_df, "sample_id", "predicted_tissue")
    untrained_df = tissue_model.evaluate(
        overwrite_held_out_targets(silver_df, "true", "char_tissue", "NA")
    )
    assert collect_rows(untrained_df.select("role", "predicted_tissue").distinct()) == [
        ("unlabeled", None)
    ]


def test_gene_factors_are_solved_per_block_and_materialized_once(
    spark, monkeypatch, written
):
    effects_df = spark.range(200).selectExpr(
        "string(id % 5) AS series_id",
        "id DIV 5 AS geneid",
        "sin(id DIV 5) AS log2foldchange",
    )
    single_block_df = imputation.FoldChangeModel.fit(effects_df, tolerance=0.5).predict(
        effects_df
    )
    assert sum({"geneid", "factors"} <= set(df.columns) for df in written) == 1
    monkeypatch.setattr(imputation, "BLOCK_EFFECTS", 70)
    multi_block_df = imputation.FoldChangeModel.fit(effects_df, tolerance=0.5).predict(
        effects_df
    )
    assert multi_block_df.count() == 200
    assert_same_predictions(
        single_block_df,
        multi_block_df,
        "series_id",
        "geneid",
        "predicted_log2foldchange",
    )
