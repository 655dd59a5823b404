"""Gene effects (one row per study and gene) and the per-study summaries derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from genestrata.functions.numbers import is_finite, whole_id
from genestrata.operators.false_discovery import adjust_distinct_pvalues
from genestrata.operators.joins import join_lookup
from genestrata.operators.ordered import exact_quantiles
from genestrata.operators.projection import with_columns_once
from genestrata.operators.scratch import materialize
from genestrata.operators.selection import first_per_key, top_per_group

SIGNIFICANCE_LEVEL = 0.05
MIN_LOG2_FOLD_CHANGE = 1.0

# Study columns needed to compute gene effects.
EFFECT_COLUMNS = ("geneid", "symbol", "log2foldchange", "pvalue", "padj")


def regulation(log2foldchange_col: str, pvalue_col: str) -> Column:
    """Classify a significant change of at least twofold as ``up`` or ``down``, else ``none``."""
    log2fc = col(log2foldchange_col)
    is_significant = col(pvalue_col) < SIGNIFICANCE_LEVEL
    return (
        when(is_significant & (log2fc >= MIN_LOG2_FOLD_CHANGE), "up")
        .when(is_significant & (log2fc <= -MIN_LOG2_FOLD_CHANGE), "down")
        .otherwise("none")
    )


def is_regulated() -> Column:
    """Return whether an effect is classified as ``up`` or ``down``."""
    return col("regulation") != "none"


def direction_counts(suffix: str) -> list[Column]:
    """Return the count aggregates ``up_<suffix>`` and ``down_<suffix>``."""
    return [
        count_if(col("regulation") == direction).alias(f"{direction}_{suffix}")
        for direction in ("up", "down")
    ]


def compute_gene_effects(studies: DataFrame) -> DataFrame:
    """Deduplicate probes and repeated rows, keeping the lowest p-value per study and gene.

    Only rows with an integer gene ID, a p-value from 0 to 1 and a finite fold change are
    considered; ``source_rows`` counts them.
    """
    columns = [
        "series_id",
        "geneid",
        "line_no",
        "symbol",
        "log2foldchange",
        "pvalue",
        "padj",
    ]
    valid_rows = with_columns_once(
        studies,
        geneid=whole_id("geneid"),
        pvalue=col("pvalue"),
        log2foldchange=col("log2foldchange"),
    ).filter(
        isnotnull("geneid") & col("pvalue").between(0, 1) & is_finite("log2foldchange")
    )
    deduplicated = first_per_key(
        valid_rows.select(*columns),
        ["series_id", "geneid"],
        ["pvalue", "line_no"],
        source_rows=count("*"),
    )
    regulation_label = regulation("log2foldchange", "padj").alias("regulation")
    return deduplicated.select(*columns, regulation_label, "source_rows")


def summarize_regulation(effects: DataFrame, panels: DataFrame) -> DataFrame:
    """Return each study's measured, up, down and panel gene counts and exact median fold change."""
    effects = materialize(effects.drop("symbol"))
    panel_genes = panels.select("geneid", lit(True).alias("in_panel")).distinct()
    counts = (
        join_lookup(effects, panel_genes, "geneid", "left")
        .groupBy("series_id")
        .agg(
            count("*").alias("genes"),
            *direction_counts("genes"),
            count_if(isnull("padj")).alias("unadjusted_genes"),
            count("in_panel").alias("panel_genes"),
            count_if(col("in_panel") & is_regulated()).alias("regulated_panel_genes"),
        )
    )
    quantiles = {"median_log2foldchange": 0.5}
    medians = exact_quantiles(effects, ["series_id"], "log2foldchange", quantiles)
    return counts.join(medians, "series_id")


def get_top_genes(effects: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the ``top_n`` most strongly regulated genes per study and direction."""
    group_keys = ["series_id", "regulation"]
    order_by = [F.abs("log2foldchange").desc(), "pvalue", "geneid"]
    top_genes = top_per_group(
        effects.filter(is_regulated()), group_keys, order_by, top_n, "gene_rank"
    )
    return top_genes.select(
        *group_keys, "gene_rank", "geneid", "symbol", "log2foldchange", "pvalue", "padj"
    )


def adjust_pvalues(studies: DataFrame) -> DataFrame:
    """Compute Benjamini-Hochberg adjusted p-values consistently for every study."""
    valid_rows = materialize(
        with_columns_once(studies, pvalue=col("pvalue"))
        .filter(col("pvalue").between(0, 1))
        .select("series_id", "line_no", "pvalue", "padj")
    )
    adjusted = valid_rows.join(
        adjust_distinct_pvalues(valid_rows, ["series_id"]), ["series_id", "pvalue"]
    )
    return adjusted.select(*valid_rows.columns, "tests", "p_rank", "bh_padj")
