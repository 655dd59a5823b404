"""Extract fold changes and p-values per contrast from differential experiments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    min_by,
    regexp_replace,
    upper,
    when,
)

from genestrata.functions.numbers import is_finite
from genestrata.functions.text import trimmed
from genestrata.operators.joins import join_lookup
from genestrata.studies.effects import direction_counts, regulation

# The ``comparison_label`` suffix that identifies each measure.
LABEL_SUFFIXES = {"log2foldchange": ".foldChange", "pvalue": ".pValue"}


def contrasts(expression_df: DataFrame) -> DataFrame:
    """Pivot to one row per experiment, gene and contrast, with fold change and p-value columns.

    If labels differ only in whitespace padding, the value comes from the label that sorts first.
    """
    label = col("comparison_label")
    is_fold_change, is_pvalue = (
        label.endswith(suffix) for suffix in LABEL_SUFFIXES.values()
    )
    contrast = trimmed(regexp_replace(label, r"\.[A-Za-z]++\z", ""))

    def pivot_measure(is_measure: Column) -> Column:
        return min_by("expression_value_numeric", when(is_measure, label))

    return (
        expression_df.filter(
            (is_fold_change | is_pvalue) & is_finite("expression_value_numeric")
        )
        .groupBy("experiment_accession", "gene_id", contrast.alias("contrast"))
        .agg(
            F.min("gene_name").alias("gene_name"),
            pivot_measure(is_fold_change).alias("log2foldchange"),
            pivot_measure(is_pvalue).alias("pvalue"),
        )
    )


def summarize_panel_evidence(
    contrasts_df: DataFrame, panels_df: DataFrame
) -> DataFrame:
    """Summarize differential expression results per panel and upper-cased gene symbol.

    Contrasts are pre-aggregated by symbol to avoid join fan-out for genes on many panels.
    """
    evidence_df = (
        contrasts_df.filter(isnotnull("log2foldchange"))
        .withColumn("regulation", regulation("log2foldchange", "pvalue"))
        .groupBy(upper("gene_name").alias("symbol"))
        .agg(
            count_distinct("experiment_accession").alias("experiments"),
            count("*").alias("contrasts"),
            *direction_counts("contrasts"),
            avg("log2foldchange").alias("mean_log2foldchange"),
        )
    )
    panel_genes_df = (
        panels_df.select("dataset_id", upper("symbol").alias("symbol"))
        .dropna()
        .distinct()
    )
    return (
        join_lookup(panel_genes_df, evidence_df, "symbol", "left")
        .select("dataset_id", *evidence_df.columns)
        .fillna(0, ["experiments", "contrasts", "up_contrasts", "down_contrasts"])
    )
