"""Build the gold edge table, which holds the interactions of each studied gene."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from genestrata.operators.joins import join_lookup

# Maps each score column of the gold table to its source column in the links.
SCORE_COLUMNS = {
    "experimentally_determined_interaction": "escore",
    "database_annotated": "dscore",
    "automated_textmining": "tscore",
    "combined_score": "score",
}
EDGE_KEY = ("geneid", "node1_string_id", "node2_string_id")


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Emit each link in both directions in a single scan. Self-loops are emitted once, from ``a``.

    ``node2`` is the target protein's name in that link, falling back to its id.
    """
    directions = [
        struct(
            col(f"protein_{src}").alias("node1_string_id"),
            col(f"protein_{dst}").alias("node2_string_id"),
            coalesce(f"name_{dst}", f"protein_{dst}").alias("node2"),
        )
        for src, dst in ("ab", "ba")
    ]
    is_self_loop = col("protein_a") == col("protein_b")
    return links.select(
        "*",
        inline(when(is_self_loop, array(directions[0])).otherwise(array(directions))),
    )


def filter_resolved_links(links: DataFrame, genes: DataFrame) -> DataFrame:
    """Keep the links whose endpoints are both proteins of the resolved ``genes``."""
    proteins = genes.select("string_id").distinct()
    a_resolved = join_lookup(links, proteins.toDF("protein_a"), "protein_a")
    return join_lookup(a_resolved, proteins.toDF("protein_b"), "protein_b").select(
        *links.columns
    )


def gene_edges_with_neighbors(
    best_links: DataFrame, genes: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per link and gene resolved to either endpoint, plus the ``keep`` columns.

    ``node2_resolved`` indicates whether the target protein also belongs to a resolved gene. Links
    are deduplicated before the join fans them out to the genes that share a protein.
    """
    source_genes = genes.select("geneid", col("string_id").alias("node1_string_id"))
    resolved_targets = genes.select(
        col("string_id").alias("node2_string_id"), lit(True).alias("is_resolved")
    ).distinct()
    flagged = join_lookup(
        symmetrize_links(best_links), resolved_targets, "node2_string_id", "left"
    )
    return flagged.join(source_genes, "node1_string_id").select(
        "geneid",
        "node2",
        "node1_string_id",
        "node2_string_id",
        *(
            col(source_col).alias(gold_col)
            for gold_col, source_col in SCORE_COLUMNS.items()
        ),
        *keep,
        isnotnull("is_resolved").alias("node2_resolved"),
    )


def gene_edges(
    best_links: DataFrame,
    genes: DataFrame,
    include_neighbors: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the gold edges between the proteins of the resolved genes.

    With ``include_neighbors``, edges from those proteins to any other protein are included too.
    """
    edges = gene_edges_with_neighbors(best_links, genes, keep)
    return (edges if include_neighbors else edges.filter("node2_resolved")).drop(
        "node2_resolved"
    )
