"""Map study genes to proteins."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from genestrata.functions.numbers import canonical_id
from genestrata.functions.text import null_if_blank, trimmed
from genestrata.operators.cleaning import require_columns
from genestrata.operators.joins import join_lookup
from genestrata.operators.projection import with_columns_once
from genestrata.operators.scratch import materialize
from genestrata.operators.selection import first_per_key

STUDY_ORDER = ("bronze_source_file", "line_no")


def unique_genes(studies: DataFrame) -> DataFrame:
    """Deduplicate genes by canonical ID, keeping the first symbol in study order (empty if none)."""
    require_columns(studies, ["geneid", "symbol", *STUDY_ORDER], "the study table")
    genes = with_columns_once(
        studies, geneid=canonical_id("geneid"), symbol=null_if_blank("symbol")
    )
    symbol_sort_key = when(isnotnull("symbol"), struct(*STUDY_ORDER))
    return (
        genes.filter(col("geneid") != "")
        .groupBy("geneid")
        .agg(
            coalesce(min_by("symbol", symbol_sort_key), lit("")).alias("symbol"),
            count("*").alias("study_rows"),
        )
    )


def best_hits(hits: DataFrame) -> DataFrame:
    """Keep the first valid hit per query ``term``, as the service returns the best match first."""
    valid_hits = hits.select(
        null_if_blank("query_item").alias("term"),
        null_if_blank("string_id").alias("string_id"),
        coalesce(trimmed("preferred_name"), lit("")).alias("preferred_name"),
        "hit_seq",
    ).dropna()
    return first_per_key(valid_hits, ["term"], ["hit_seq"]).drop("hit_seq")


def look_up_genes(genes: DataFrame, hits: DataFrame) -> DataFrame:
    """Map each gene to a protein by gene ID, falling back to its symbol.

    ``resolved_by`` records which key matched. It and the protein columns are null if neither did.
    """
    proteins = best_hits(hits).select("term", struct("string_id", "preferred_name"))
    id_matches = join_lookup(genes, proteins.toDF("geneid", "by_id"), "geneid", "left")
    # Give genes without a symbol a unique join key to avoid skew. The leading space ensures it
    # matches no term.
    term = when(col("symbol") != "", col("symbol")).otherwise(
        concat(lit(" "), "geneid")
    )
    id_matches = id_matches.withColumn("term", term)
    all_matches = join_lookup(
        id_matches, proteins.toDF("term", "by_symbol"), "term", "left"
    )
    resolved_by = when(isnotnull("by_id"), "geneid").when(
        isnotnull("by_symbol"), "symbol"
    )
    return all_matches.withColumn("protein", coalesce("by_id", "by_symbol")).select(
        *genes.columns, "protein.*", resolved_by.alias("resolved_by")
    )


def filter_resolved(gene_mappings: DataFrame) -> DataFrame:
    """Keep the genes that mapped to a protein. Several genes may map to the same protein."""
    return gene_mappings.filter(isnotnull("resolved_by")).drop("study_rows")


def _label_unmapped_genes(gene_mappings: DataFrame) -> DataFrame:
    label = concat_ws(":", "geneid", "symbol").alias("label")
    return gene_mappings.filter(isnull("resolved_by")).select(
        "geneid", "symbol", "study_rows", label
    )


def unmapped_preview(gene_mappings: DataFrame, limit: int = 10) -> list[Row]:
    """Return the first ``limit`` unmapped genes, sorted lexicographically by gene ID."""
    return _label_unmapped_genes(gene_mappings).orderBy("geneid").take(limit)


def unmapped(gene_mappings: DataFrame) -> DataFrame:
    """Return all unmapped genes, with ``in_preview`` flagging those listed in the job log."""
    unmapped_genes = materialize(gene_mappings.filter(isnull("resolved_by")))
    preview_ids = [row.geneid for row in unmapped_preview(unmapped_genes)]
    return _label_unmapped_genes(unmapped_genes).withColumn(
        "in_preview", col("geneid").isin(preview_ids)
    )


def gene_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions counting all, mapped (by ID or symbol) and unmapped genes."""
    resolved_by = col("resolved_by")
    return {
        "input_genes": count("*"),
        "mapped": count(resolved_by),
        "by_geneid": count_if(resolved_by == "geneid"),
        "by_symbol": count_if(resolved_by == "symbol"),
        "unmapped": count_if(resolved_by.isNull()),
    }


def resolution_counts(gene_mappings: DataFrame) -> DataFrame:
    """Return one row with ``gene_count_aggregates`` and the mapped and shared protein counts."""
    counts = gene_count_aggregates()
    per_protein = gene_mappings.groupBy("string_id").agg(
        *(c.alias(name) for name, c in counts.items())
    )
    return per_protein.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts),
        count("string_id").alias("proteins"),
        count_if(col("mapped") > 1).alias("shared_proteins"),
    )


def join_protein_ids(df: DataFrame, genes: DataFrame) -> DataFrame:
    """Add ``string_id`` by inner-joining the integer ``geneid`` to the resolved ``genes``."""
    proteins = genes.select(col("geneid").alias("_geneid"), "string_id")
    keyed_df = df.withColumn("_geneid", col("geneid").cast("string"))
    return join_lookup(keyed_df, proteins, "_geneid").drop("_geneid")
