"""Neighborhood analysis of panel and study genes in the protein network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, least, lit, struct

from genestrata.graph.components import connected_components
from genestrata.graph.edges import (
    to_bidirectional_arcs,
    compute_degrees,
    induced_edges,
    orient_by_degree,
)
from genestrata.graph.model import Graph
from genestrata.network.resolution import join_protein_ids
from genestrata.operators.partitioning import shuffle_partition_count
from genestrata.operators.scratch import materialize, materialize_measured
from genestrata.operators.selection import top_per_group
from genestrata.studies.effects import is_regulated

_ARCS_PER_BLOCK = 256


def weighted_edges(network: DataFrame) -> DataFrame:
    """Convert the network to an edge list for the graph algorithms, capping weights at 1."""
    return network.select(
        col("protein_a").alias("a"),
        col("protein_b").alias("b"),
        least("score", lit(1.0)).alias("weight"),
    )


def panel_proteins(panels: DataFrame, genes: DataFrame) -> DataFrame:
    """Map panels to distinct ``dataset_id`` and protein ``name`` pairs via resolved ``genes``."""
    members = join_protein_ids(panels.select("dataset_id", "geneid"), genes)
    return members.select("dataset_id", col("string_id").alias("name")).distinct()


def active_proteins(effects: DataFrame, genes: DataFrame) -> DataFrame:
    """Return distinct ``series_id`` and protein ``name`` pairs for each study's regulated genes."""
    regulated = join_protein_ids(
        effects.filter(is_regulated()).select("series_id", "geneid"), genes
    )
    return regulated.select("series_id", col("string_id").alias("name")).distinct()


def panel_connectivity(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Compare each panel's internal edge count with the count expected from node degrees alone.

    The sum of pairwise degree products is computed as ``(sum(d) ** 2 - sum(d ** 2)) / 2``,
    which avoids enumerating the pairs.
    """
    degrees, metrics = materialize_measured(
        compute_degrees(edges), ends=F.sum("degree")
    )
    degree = col("degree").cast("double")
    pair_products = (F.pow(F.sum(degree), 2) - F.sum(degree * degree)) / 2
    panels = (
        members.join(degrees, "name")
        .groupBy("dataset_id")
        .agg(
            count("*").alias("proteins"),
            (pair_products / metrics["ends"]).alias("expected"),
        )
        .filter(col("proteins") >= 2)
    )
    panel_edges = induced_edges(orient_by_degree(edges, degrees), members, "dataset_id")
    observed = coalesce("count", lit(0))
    return panels.join(
        panel_edges.groupBy("dataset_id").count(), "dataset_id", "left"
    ).select(
        "dataset_id",
        "proteins",
        observed.alias("observed_edges"),
        col("expected").alias("expected_edges"),
        (observed / col("expected")).alias("enrichment"),
    )


def neighbor_candidates(
    edges: DataFrame, members: DataFrame, top_n: int = 20, min_neighbors: int = 2
) -> DataFrame:
    """Return, per panel, the ``top_n`` non-member proteins adjacent to the most members.

    Ties go to the protein with the lower degree, as it is more specific to the panel.
    A hub's arcs are replicated for every panel that contains it, so the join key is salted to
    avoid skew.
    """
    degrees = materialize(compute_degrees(edges))
    salt_counts = degrees.selectExpr(
        "name AS src", f"ceil(degree / {_ARCS_PER_BLOCK}) AS strips"
    )
    arcs = to_bidirectional_arcs(edges).join(salt_counts, "src")
    arcs = arcs.selectExpr("src", "dst", "pmod(hash(dst), strips) strip")
    salted_members = members.withColumnRenamed("name", "src").join(salt_counts, "src")
    salted_members = salted_members.selectExpr(
        "dataset_id", "src", "explode(sequence(0, strips - 1)) strip"
    )
    neighbor_counts = (
        arcs.repartition(shuffle_partition_count(edges.sparkSession), "src", "strip")
        .join(salted_members, ["src", "strip"])
        .groupBy("dataset_id", col("dst").alias("name"))
        .agg(count("*").alias("panel_neighbors"))
        .filter(col("panel_neighbors") >= min_neighbors)
        .join(members, ["dataset_id", "name"], "left_anti")
    )
    candidates = neighbor_counts.join(degrees, "name").withColumnRenamed(
        "name", "string_id"
    )
    sort_order = [desc("panel_neighbors"), "degree", "string_id"]
    return top_per_group(
        candidates, ["dataset_id"], sort_order, top_n, "candidate_rank"
    ).select("dataset_id", "candidate_rank", "string_id", "panel_neighbors", "degree")


def active_modules(edges: DataFrame, active: DataFrame) -> DataFrame:
    """Find the connected components of interacting active proteins in each study.

    All studies are processed as a single graph with (study, protein) nodes, so paths never
    cross studies and no study has to fit in a single task.
    """
    active_edges = induced_edges(
        orient_by_degree(edges, materialize(compute_degrees(edges))),
        active,
        "series_id",
    )
    endpoints = (
        struct("series_id", col(arc_col).alias("string_id")).alias(edge_col)
        for arc_col, edge_col in (("src", "a"), ("dst", "b"))
    )
    graph = Graph.from_edges(active_edges.select(*endpoints, lit(1.0).alias("weight")))
    return connected_components(graph).select(
        "name.*",
        col("group.string_id").alias("module_id"),
        col("size").alias("module_size"),
        expr("degree_sum div 2").alias("module_edges"),
    )
