"""Network construction reports and the node attribute table for a network viewer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from genestrata.functions.numbers import is_finite, number_or_zero
from genestrata.network.edges import filter_resolved_links
from genestrata.network.links import (
    PAIR_KEY,
    confident_links,
    is_confident,
    is_valid,
    protein_network,
)
from genestrata.network.resolution import filter_resolved
from genestrata.operators.cleaning import stack
from genestrata.operators.joins import join_lookup
from genestrata.operators.profiling import combine_counts
from genestrata.operators.scratch import materialize
from genestrata.operators.selection import first_per_key
from genestrata.settings import HUMAN_TAXON, MEDIUM_CONFIDENCE
from genestrata.studies.nodes import gene_nodes

# Maps each evidence type to its link score column.
EVIDENCE_KINDS = {
    "experimental": "escore",
    "database": "dscore",
    "textmining": "tscore",
}


def edge_counts(
    links: DataFrame,
    genes: DataFrame,
    taxon: int = HUMAN_TAXON,
    required_score: int = MEDIUM_CONFIDENCE,
) -> DataFrame:
    """Return one row with the record count at each stage of building the gold edge table."""
    valid = is_valid(taxon)
    input_counts = links.agg(
        count("*").alias("received_links"),
        count_if(valid).alias("valid_links"),
        count_if(valid & is_confident(number_or_zero("score"), required_score)).alias(
            "confident_links"
        ),
    )
    pairs = confident_links(links, taxon, required_score).groupBy(*PAIR_KEY).count()
    genes_per_protein = materialize(genes.groupBy("string_id").count())
    for endpoint in "ab":
        protein_col = f"protein_{endpoint}"
        pairs = pairs.join(
            genes_per_protein.toDF(protein_col, f"genes_{endpoint}"), protein_col
        )
    reverse_edge_count = when(
        col("protein_a") != col("protein_b"), col("genes_b")
    ).otherwise(0)
    resolved_counts = pairs.agg(
        F.sum("count").alias("resolved_links"),
        count("*").alias("distinct_pairs"),
        F.sum(col("genes_a") + reverse_edge_count).alias("final_edges"),
    )
    return combine_counts(input_counts, resolved_counts)


def threshold_sweep(
    links: DataFrame,
    thresholds: Sequence[int] = range(100, 1000, 100),
    taxon: int = HUMAN_TAXON,
) -> DataFrame:
    """Count the network's edges, proteins and edges per evidence type at each score threshold.

    The network is built only once, at the lowest threshold: a pair's best link is the same at
    every threshold it meets, and a protein is included whenever its best link is.
    """
    edges = materialize(protein_network(links, taxon, min(thresholds)))
    proteins = edges.select(explode(array(*PAIR_KEY)).alias("protein"), "score")
    proteins = proteins.groupBy("protein").agg(F.max("score").alias("score"))
    threshold_col = explode(lit(list(thresholds))).alias("required_score")
    passing_rows = (
        stack([edges, proteins])
        .select("*", threshold_col)
        .filter(is_confident(col("score"), col("required_score")))
    )
    all_thresholds = links.sparkSession.range(1, numPartitions=1).select(threshold_col)
    return (
        stack([passing_rows, all_thresholds])
        .groupBy("required_score")
        .agg(
            count("link_seq").alias("edge_count"),
            count("protein").alias("protein_count"),
            *(
                count_if(col(score_col) > 0).alias(f"{kind}_edges")
                for kind, score_col in EVIDENCE_KINDS.items()
            ),
        )
    )


def _aggregate_gene_evidence(studies: DataFrame, panels: DataFrame) -> DataFrame:
    """Aggregate gold nodes per gene, deduplicating panel rows so each study row counts once."""
    panel_genes = first_per_key(
        panels,
        ["geneid"],
        ["dataset_id", "line_no"],
        panels=count_distinct("dataset_id"),
    )
    finite_fold_change = when(is_finite("log2foldchange"), col("log2foldchange"))
    return (
        gene_nodes(studies, panel_genes, match_null_ids=False)
        .groupBy("geneid")
        .agg(
            count_distinct("series_id").alias("studies"),
            F.max("panels").alias("panels"),
            avg(finite_fold_change).alias("mean_log2foldchange"),
            F.min("padj").alias("min_padj"),
        )
    )


def build_gene_summary(
    studies: DataFrame, panels: DataFrame, gene_mappings: DataFrame, network: DataFrame
) -> DataFrame:
    """Return one row per measured panel gene with its evidence, protein and gold edge statistics.

    Duplicate panel rows and genes that share a protein cause nodes and edges to fan out, so both
    are aggregated from their inputs, per gene and per protein, without building the full tables.
    """
    evidence = _aggregate_gene_evidence(studies, panels)
    partners = (
        filter_resolved_links(network, filter_resolved(gene_mappings))
        .select(explode(array(*PAIR_KEY)).alias("string_id"), "score")
        .groupBy("string_id")
        .agg(count("*").alias("partners"), F.max("score").alias("best_score"))
    )
    keyed_evidence = evidence.withColumn("geneid", col("geneid").cast("string"))
    return join_lookup(
        keyed_evidence.join(gene_mappings, "geneid", "left"),
        partners,
        "string_id",
        "left",
    ).select(
        col("geneid").cast("bigint"),
        "symbol",
        "string_id",
        *evidence.columns[1:],
        coalesce("partners", lit(0)).alias("partners"),
        "best_score",
    )
