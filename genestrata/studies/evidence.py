"""Per-gene evidence aggregated across studies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log,
    min_by,
    stddev_samp,
    try_divide,
    when,
)

from genestrata.functions.probability import chi_square_tail
from genestrata.operators.joins import join_lookup
from genestrata.studies.effects import direction_counts

# Upstream tools report 0 when a p-value underflows. Clamp it, or its log would dominate the sum.
MIN_PVALUE = 1e-300


def run_meta_analysis(effects: DataFrame) -> DataFrame:
    """Compute the mean effect and Fisher's combined p-value for genes in two or more studies."""
    log_pvalue = log(greatest("pvalue", lit(MIN_PVALUE)))
    neg_log10_p = chi_square_tail(col("fisher_statistic"), col("studies"))
    return (
        effects.groupBy("geneid")
        .agg(
            count("*").alias("studies"),
            *direction_counts("studies"),
            avg("log2foldchange").alias("mean_log2foldchange"),
            stddev_samp("log2foldchange").alias("sd_log2foldchange"),
            F.abs(2 * F.sum(log_pvalue)).alias("fisher_statistic"),
        )
        .filter(col("studies") >= 2)
        .withColumn("neg_log10_combined_p", neg_log10_p)
    )


def summarize_replication(effects: DataFrame, panels: DataFrame) -> DataFrame:
    """Count the studies that confirm or contradict the panel's direction, per panel and gene."""
    panel_effects = (
        panels.filter(isnotnull("geneid"))
        .groupBy("dataset_id", "geneid")
        .agg(min_by("log2foldchange", "line_no").alias("panel_log2foldchange"))
    )
    study_counts = effects.groupBy("geneid").agg(
        count("*").alias("studies"), *direction_counts("studies")
    )
    panel_log2fc = col("panel_log2foldchange")

    def select_by_direction(if_up: str, if_down: str) -> Column:
        return (
            when(panel_log2fc > 0, col(if_up))
            .when(panel_log2fc < 0, col(if_down))
            .otherwise(0)
        )

    agreeing = select_by_direction("up_studies", "down_studies")
    opposing = select_by_direction("down_studies", "up_studies")
    return (
        join_lookup(panel_effects, study_counts, "geneid", "left")
        .fillna(0, ["studies", "up_studies", "down_studies"])
        .select(
            *panel_effects.columns,
            "studies",
            agreeing.alias("agreeing"),
            opposing.alias("opposing"),
            try_divide(agreeing, agreeing + opposing).alias("agreement"),
        )
    )


def summarize_evidence_by_compartment(
    effects: DataFrame, panels: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Summarize each panel gene's effects by compartment: ``blood``, ``other`` or ``unknown``.

    ``cohorts`` holds the ``samples`` and ``blood_samples`` counts of each series. A series is
    classified as ``blood`` if more than half of its samples are blood samples.
    """
    is_mostly_blood = col("blood_samples") * 2 > col("samples")
    compartment = (
        when(is_mostly_blood, "blood")
        .when(~is_mostly_blood, "other")
        .otherwise("unknown")
    )
    panel_gene_effects = join_lookup(
        effects, panels.select("geneid").distinct(), "geneid"
    )
    return (
        join_lookup(panel_gene_effects, cohorts, "series_id", "left")
        .groupBy("geneid", compartment.alias("compartment"))
        .agg(
            count("*").alias("studies"),
            *direction_counts("studies"),
            avg("log2foldchange").alias("mean_log2foldchange"),
        )
    )
