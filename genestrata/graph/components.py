"""Connected components in a logarithmic number of iterations, even for long chains."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from genestrata.graph.edges import to_bidirectional_arcs
from genestrata.graph.model import Graph, with_group_stats
from genestrata.operators.scratch import materialize, materialize_measured, repeat

_MAX_HOPS = 6


def _label_by_local_minimum(graph: Graph, seed: int) -> DataFrame:
    """Label each node with the id that has the smallest seeded hash within ``_MAX_HOPS`` hops."""
    min_hash_label = min_by("label", xxhash64(lit(seed), "label")).alias("label")
    return repeat(
        graph.nodes.select("id", col("id").alias("label")),
        lambda state: graph.send(state).groupBy("id").agg(min_hash_label),
        _MAX_HOPS,
    )


def _contract_edges(graph: Graph, labels: DataFrame) -> DataFrame:
    edges = graph.arcs.filter(col("src").between(1, col("dst") - 1))
    return (
        edges.join(labels.toDF("src", "x"), "src")
        .join(labels.toDF("dst", "y"), "dst")
        .filter(col("x") != col("y"))
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .distinct()
        .withColumn("weight", lit(1.0))
    )


def label_connected_components(graph: Graph, depth: int = 0) -> DataFrame:
    """Return each node's ``id`` and ``label``, the id of its component's representative node."""
    labels = _label_by_local_minimum(graph, seed=depth)
    contracted_edges, metrics = materialize_measured(
        _contract_edges(graph, labels), edges=count("*")
    )
    if not metrics["edges"]:
        return labels
    supernodes = (
        to_bidirectional_arcs(contracted_edges)
        .select(col("src").alias("id"))
        .distinct()
    )
    merged_labels = label_connected_components(
        Graph.from_ids(supernodes, contracted_edges), depth + 1
    )
    return materialize(
        labels.join(merged_labels.toDF("label", "merged"), "label", "left").select(
            "id", coalesce("merged", "label").alias("label")
        )
    )


def connected_components(graph: Graph) -> DataFrame:
    """Return each node's ``name`` and its component's minimum name (``group``), size and degree sum.

    Nodes that share a local minimum are contracted into one, which shortens even a chain by a
    factor of about ``_MAX_HOPS``. Contraction is applied recursively until no edges remain.
    """
    return with_group_stats(graph, label_connected_components(graph))
