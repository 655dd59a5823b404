"""Validate, filter and deduplicate raw interaction records to one record per protein pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, greatest, least, when

from genestrata.functions.numbers import number_or_zero
from genestrata.functions.text import is_filled, null_if_blank, trimmed
from genestrata.operators.projection import with_columns_once
from genestrata.operators.selection import top_per_group
from genestrata.settings import HUMAN_TAXON, MEDIUM_CONFIDENCE

PAIR_KEY = ("protein_a", "protein_b")
EVIDENCE_SCORES = ("escore", "dscore", "tscore")
NETWORK_COLUMNS = (*PAIR_KEY, *EVIDENCE_SCORES, "score", "link_seq")


def is_valid(taxon: int = HUMAN_TAXON) -> Column:
    """Check that a raw record matches ``taxon`` and has both protein ids."""
    matches_taxon = trimmed("ncbi_taxon_id") == str(taxon)
    return matches_taxon & is_filled("string_id_a") & is_filled("string_id_b")


def is_confident(
    score: Column, required_score: int | Column = MEDIUM_CONFIDENCE
) -> Column:
    """Check that a score on the 0-1 scale meets a threshold on the 0-1000 scale."""
    return score >= required_score / 1000


def confident_links(
    links: DataFrame, taxon: int = HUMAN_TAXON, required_score: int = MEDIUM_CONFIDENCE
) -> DataFrame:
    """Return the valid, confident records, normalized so that ``protein_a`` is the smaller id.

    Unparseable scores default to 0.0. Blank ``name_a`` and ``name_b`` values become null.
    """
    scored = with_columns_once(links, score=number_or_zero("score"))
    valid_links = with_columns_once(
        scored.filter(is_confident(col("score"), required_score)),
        is_valid=is_valid(taxon),
        id_a=trimmed("string_id_a"),
        id_b=trimmed("string_id_b"),
    ).filter("is_valid")
    is_ordered = col("id_a") <= col("id_b")
    name_a = col("preferred_name_a")
    name_b = col("preferred_name_b")
    return valid_links.select(
        least("id_a", "id_b").alias("protein_a"),
        greatest("id_a", "id_b").alias("protein_b"),
        null_if_blank(when(is_ordered, name_a).otherwise(name_b)).alias("name_a"),
        null_if_blank(when(is_ordered, name_b).otherwise(name_a)).alias("name_b"),
        *(number_or_zero(name).alias(name) for name in EVIDENCE_SCORES),
        "score",
        "link_seq",
    )


def best_link_per_pair(links: DataFrame) -> DataFrame:
    """Deduplicate by protein pair, keeping the highest-scoring row, or the earliest on a tie."""
    return top_per_group(links, PAIR_KEY, [desc("score"), "link_seq"], 1, "_rank").drop(
        "_rank"
    )


def protein_network(
    links: DataFrame, taxon: int = HUMAN_TAXON, required_score: int = MEDIUM_CONFIDENCE
) -> DataFrame:
    """Build the undirected network from the best confident link per pair, excluding self-loops."""
    confident = confident_links(links, taxon, required_score)
    without_self_loops = confident.filter(col("protein_a") != col("protein_b"))
    return best_link_per_pair(without_self_loops.select(*NETWORK_COLUMNS))
