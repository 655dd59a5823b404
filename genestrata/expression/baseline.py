"""Normalize per-tissue expression levels from baseline experiments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    log2,
    min_by,
    sort_array,
    stddev_samp,
    struct,
)

from genestrata.expression.matrices import ACCESSION
from genestrata.functions.numbers import is_finite
from genestrata.operators.joins import join_lookup
from genestrata.operators.ordered import with_place_in_group
from genestrata.operators.projection import with_columns_once
from genestrata.operators.scratch import materialize

GENE_KEY = (ACCESSION, "gene_id")
TISSUE_KEY = (ACCESSION, "comparison_label")

MIN_TISSUES = 3
MIN_STDDEV = 1e-6


def standardize_levels(expression_df: DataFrame) -> DataFrame:
    """Convert baseline levels to ``log2(1 + level)`` and to z-scores across each gene's tissues.

    Genes with too few tissues or near-zero variance have no z-scores and are dropped. A gene has
    at most one level per matrix column, so each window partition is bounded by the matrix width.
    """
    level = col("level")
    is_baseline = col("experiment_type").contains("BASELINE")
    log_levels_df = (
        with_columns_once(expression_df, level=col("expression_value_numeric"))
        .filter(is_baseline & is_finite(level) & (level >= 0))
        .select(
            *GENE_KEY,
            "comparison_label",
            "gene_name",
            log2(1 + level).alias("log_value")
        )
    )
    gene_window = Window.partitionBy(*GENE_KEY)
    stats_df = log_levels_df.withColumns(
        {
            "tissues": count("*").over(gene_window),
            "mean": avg("log_value").over(gene_window),
            "deviation": stddev_samp("log_value").over(gene_window),
        }
    )
    z_score = (col("log_value") - col("mean")) / col("deviation")
    return stats_df.filter(
        (col("tissues") >= MIN_TISSUES) & (col("deviation") > MIN_STDDEV)
    ).select(*log_levels_df.columns, z_score.alias("z_score"), "tissues")


def compute_z_scores(expression_df: DataFrame) -> DataFrame:
    """Return standardized levels with an ``is_complete`` flag.

    A gene is complete if it has a value for every tissue in its experiment's standardized levels.
    """
    levels_df = materialize(standardize_levels(expression_df))
    tissue_counts_df = levels_df.groupBy(ACCESSION).agg(
        count_distinct("comparison_label").alias("in_use")
    )
    return (
        levels_df.join(materialize(tissue_counts_df), ACCESSION)
        .withColumn("is_complete", col("tissues") == col("in_use"))
        .drop("tissues", "in_use")
    )


def compute_tissue_specificity(levels_df: DataFrame) -> DataFrame:
    """Compute ``top_tissue`` and the ``tau`` index (Yanai et al., 2005) per experiment and gene.

    ``tau`` is near 0 for a uniformly expressed gene and 1 for a gene expressed in a single tissue,
    so high values identify candidate tissue markers.
    """
    tissue_count = count("*")
    max_log_value = F.max("log_value")
    sort_key = struct(-col("log_value"), "comparison_label")
    return levels_df.groupBy(*GENE_KEY).agg(
        tissue_count.alias("tissues"),
        min_by("comparison_label", sort_key).alias("top_tissue"),
        (
            (tissue_count - F.sum("log_value") / max_log_value) / (tissue_count - 1)
        ).alias("tau"),
    )


def build_gene_profiles(
    scores_df: DataFrame, value_col: str, min_genes: int
) -> DataFrame:
    """Build one vector per complete gene, for experiments with at least ``min_genes`` such genes.

    ``profile`` holds the gene's ``value_col`` values sorted by label, and ``genes`` is the number
    of complete genes in the experiment.
    """
    sorted_by_label = sort_array(collect_list(struct("comparison_label", value_col)))
    profiles_df = materialize(
        scores_df.filter("is_complete")
        .groupBy(*GENE_KEY)
        .agg(sorted_by_label[value_col].alias("profile"))
    )
    gene_counts_df = profiles_df.groupBy(ACCESSION).agg(count("*").alias("genes"))
    return profiles_df.join(
        materialize(gene_counts_df.filter(col("genes") >= min_genes)), ACCESSION
    )


def quantile_normalize(scores_df: DataFrame) -> DataFrame:
    """Quantile-normalize log levels so all tissues in an experiment share one distribution.

    The target at each rank is the mean of the tissues' values at that rank. Tied values get the
    mean of the targets at their ranks. Only complete genes are included.
    """
    levels_df = scores_df.filter("is_complete").select(
        *GENE_KEY, "comparison_label", "log_value"
    )
    ranked_df = with_place_in_group(
        levels_df, TISSUE_KEY, ["log_value", "gene_id"], "rank"
    )
    target = avg("log_value").over(Window.partitionBy(ACCESSION, "rank"))
    normalized_df = (
        ranked_df.withColumn("target", target)
        .groupBy(*TISSUE_KEY, "log_value")
        .agg(avg("target").alias("normalized_value"))
    )
    return join_lookup(levels_df, normalized_df, [*TISSUE_KEY, "log_value"]).select(
        *levels_df.columns, "normalized_value"
    )
