"""Over-representation and gene set enrichment analysis of panels within each study."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    try_divide,
)

from genestrata.functions.probability import hypergeometric_tail
from genestrata.operators.joins import join_lookup
from genestrata.operators.ordered import (
    assign_spans_by_position,
    with_place_in_group,
    with_running_sums,
)
from genestrata.operators.scratch import materialize
from genestrata.studies.effects import is_regulated
from genestrata.studies.silver import get_panel_members

MIN_PANEL_GENES = 5


def compute_overrepresentation(
    effects: DataFrame, panels: DataFrame, min_genes: int = MIN_PANEL_GENES
) -> DataFrame:
    """Run an exact hypergeometric test for an excess of regulated genes, per study and panel."""
    regulation_calls = materialize(effects.select("series_id", "geneid", "regulation"))
    measured_count = count("*")
    regulated_count = count_if(is_regulated())
    study_counts = regulation_calls.groupBy("series_id").agg(
        measured_count.alias("measured"), regulated_count.alias("regulated")
    )
    panel_counts = (
        regulation_calls.join(get_panel_members(panels), "geneid")
        .groupBy("series_id", "dataset_id")
        .agg(
            measured_count.alias("panel_measured"),
            regulated_count.alias("panel_regulated"),
        )
        .filter(col("panel_measured") >= min_genes)
    )
    population = col("measured")
    successes = col("regulated")
    draws = col("panel_measured")
    hits = col("panel_regulated")
    return join_lookup(panel_counts, study_counts, "series_id").select(
        "series_id",
        "dataset_id",
        population,
        successes,
        draws,
        hits,
        try_divide(hits / draws, successes / population).alias("fold_enrichment"),
        hypergeometric_tail(hits, draws, successes, population).alias("neg_log10_p"),
    )


def compute_rank_enrichment(
    effects: DataFrame, panels: DataFrame, min_genes: int = MIN_PANEL_GENES
) -> DataFrame:
    """Compute the maximum and minimum GSEA running enrichment score per study and panel.

    With genes ranked by descending fold change, the score increases at panel genes and decreases
    by a constant step at all others. Its maximum therefore occurs just after a panel gene and its
    minimum just before one, so only the panel genes and their ranks need to be evaluated.
    """
    ranked = with_place_in_group(
        effects.select("series_id", "geneid", "log2foldchange"),
        ["series_id"],
        [desc("log2foldchange"), "geneid"],
        "rank",
        size_name="measured",
    )
    hits = materialize(
        ranked.join(get_panel_members(panels), "geneid").withColumns(
            {"hits": lit(1), "weight": F.abs("log2foldchange")}
        )
    )
    group_keys = ["series_id", "dataset_id"]
    running_sums = with_running_sums(
        assign_spans_by_position(hits, "rank"), group_keys, "rank", ["hits", "weight"]
    )

    total_misses = col("measured") - col("hits_total")
    miss_penalty = (col("rank") - col("hits_so_far")) / total_misses
    score_after_hit = col("weight_so_far") / col("weight_total") - miss_penalty
    score_before_hit = score_after_hit - col("weight") / col("weight_total")
    return (
        running_sums.filter((col("hits_total") >= min_genes) & (total_misses > 0))
        .filter(col("weight_total") > 0)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("panel_measured"),
            least(greatest(F.max(score_after_hit), lit(0.0)), lit(1.0)).alias(
                "max_score"
            ),
            greatest(least(F.min(score_before_hit), lit(0.0)), lit(-1.0)).alias(
                "min_score"
            ),
        )
    )
