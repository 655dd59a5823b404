"""Exact per-protein graph metrics for the network defined by a run's settings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from genestrata.graph.components import connected_components
from genestrata.graph.cores import core_numbers
from genestrata.graph.diffusion import pagerank
from genestrata.graph.edges import with_triangles
from genestrata.graph.model import Graph
from genestrata.network.links import protein_network
from genestrata.network.neighborhoods import weighted_edges
from genestrata.operators.scratch import scratch_scope
from genestrata.plans.context import Run
from genestrata.session import run_concurrently
from genestrata.sources.schemas import PROTEIN_LINKS


def protein_measures(edges: DataFrame) -> DataFrame:
    """Compute each node's degree, triangle count, connected component, core number and PageRank."""
    graph = Graph.from_edges(edges)
    triangles, components, cores, ranks = run_concurrently(
        edges.sparkSession,
        partial(with_triangles, graph.nodes, graph.blocks.edges, "id"),
        *(
            partial(algorithm, graph)
            for algorithm in (connected_components, core_numbers, pagerank)
        ),
    )
    joined = triangles.join(components, "name").join(
        cores[["name", "core_number"]], "name"
    )
    return joined.join(ranks, "name").select(
        col("name").alias("string_id"),
        "degree",
        "triangles",
        col("group").alias("component_id"),
        col("size").alias("component_size"),
        "core_number",
        "pagerank",
    )


def analyze_network(run: Run) -> DataFrame:
    """Write the metrics to a separate table per taxon and required score, and return that table."""
    taxon = run.settings.taxon
    min_score = run.settings.required_score
    table_name = f"gold_protein_measures_{taxon}_{min_score}"
    with scratch_scope(run.lake.spark):
        edges = weighted_edges(
            protein_network(run.raw.read(PROTEIN_LINKS), taxon, min_score)
        )
        metrics = protein_measures(edges).select(
            lit(min_score).alias("required_score"), "*"
        )
        run.lake.overwrite(table_name, metrics)
    return run.lake.read(table_name)
