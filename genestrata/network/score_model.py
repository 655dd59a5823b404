"""Estimate an interaction's combined score from its three evidence scores."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, isnotnull, isnull, least, lit

from genestrata.functions.numbers import number, number_or_zero
from genestrata.functions.text import trimmed
from genestrata.network.links import EVIDENCE_SCORES, PAIR_KEY, is_confident, is_valid
from genestrata.operators.scratch import materialize
from genestrata.settings import HUMAN_TAXON

_ALL_SCORES = (*EVIDENCE_SCORES, "score")

# Regression terms: the intercept, each evidence score and all their interactions. These can
# represent the standard noisy-OR combination of independent evidence, 1 - prod(1 - score).
_TERMS = [
    " * ".join(("1D", *scores))
    for degree in range(len(EVIDENCE_SCORES) + 1)
    for scores in combinations(EVIDENCE_SCORES, degree)
]


@dataclass(frozen=True)
class ScoreModel:
    """Least-squares model over evidence score products. ``weights`` is empty if fit on no data."""

    weights: tuple[float, ...]

    @classmethod
    def fit(cls, links: DataFrame) -> "ScoreModel":
        """Fit on links with all four scores, computing the normal equations in one aggregation."""
        sum_exprs = (
            f"sum({left} * {right})" for left in _TERMS for right in (*_TERMS, "score")
        )
        moments = links.agg(expr(f"array({', '.join(sum_exprs)})")).first()[0]
        if moments[0] is None:
            return cls(())
        equations = np.reshape(moments, (len(_TERMS), -1))
        weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-10)[0]
        return cls(tuple(weights.tolist()))

    def predicted_score(self) -> Column:
        """Return the predicted score clamped to [0, 1], or null if there was no training data."""
        if not self.weights:
            return lit(None).cast("double")
        estimate = sum(
            expr(term) * weight for term, weight in zip(_TERMS, self.weights)
        )
        return greatest(least(estimate, lit(1.0)), lit(0.0))


def _filter_valid_scores(links: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    return links.filter((least(*score_cols) >= 0) & (greatest(*score_cols) <= 1))


def evaluate(network: DataFrame) -> DataFrame:
    """Predict scores for holdout edges (``link_seq`` divisible by 5), training on the rest."""
    edges = materialize(_filter_valid_scores(network, _ALL_SCORES))
    is_holdout = col("link_seq") % 5 == 0
    predicted = ScoreModel.fit(edges.filter(~is_holdout)).predicted_score()
    return edges.filter(is_holdout).select(
        *PAIR_KEY, "score", predicted.alias("predicted_score")
    )


def estimate_missing_scores(
    raw_links: DataFrame, taxon: int = HUMAN_TAXON
) -> DataFrame:
    """Estimate the combined score of valid raw links whose score is missing or unparseable.

    The network treats such scores as 0 and drops the links; ``is_confident`` flags those worth
    refetching. The model is trained on links with a parseable score, with no confidence threshold.
    """
    endpoints = trimmed("string_id_a"), trimmed("string_id_b")
    links = materialize(
        raw_links.filter(is_valid(taxon)).select(
            "link_seq",
            least(*endpoints).alias("protein_a"),
            greatest(*endpoints).alias("protein_b"),
            *(number_or_zero(name).alias(name) for name in EVIDENCE_SCORES),
            number("score").alias("score"),
        )
    )
    model = ScoreModel.fit(
        _filter_valid_scores(links.filter(isnotnull("score")), _ALL_SCORES)
    )
    estimate = model.predicted_score()
    return links.filter(isnull("score")).select(
        "link_seq",
        *PAIR_KEY,
        estimate.alias("estimated_score"),
        is_confident(estimate).alias("is_confident"),
    )
