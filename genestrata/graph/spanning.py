"""Minimum spanning forests and approximate Steiner forests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    struct,
    when,
)

from genestrata.graph.components import label_connected_components
from genestrata.graph.model import Graph, own
from genestrata.operators.cleaning import stack
from genestrata.operators.scratch import (
    materialize,
    materialize_measured,
    iterate_until_converged,
)


def _keep_min_cost_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the minimum ``edge`` for each pair of distinct endpoints ``x, y``."""
    endpoints = least("x", "y").alias("x"), greatest("x", "y").alias("y")
    min_edges = (
        edges.filter("x != y").groupBy(*endpoints).agg(F.min("edge").alias("edge"))
    )
    materialized, metrics = materialize_measured(min_edges, edges=count("*"))
    return materialized, metrics["edges"]


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the ``edge`` values in the minimum spanning forest of edges ``x, y, edge``.

    Endpoints must be positive integers. ``edge`` is any value that orders edges by cost without
    ties, such as a struct. In each round of Boruvka's algorithm, every node selects its cheapest
    edge and the resulting components are contracted, which at least halves the node count.
    """
    (edges, edge_count), forest_edges = _keep_min_cost_edges(edges), [
        edges.select("edge").limit(0)
    ]
    while edge_count:
        incident = edges.withColumn("id", explode(array("x", "y")))
        min_edges = incident.groupBy("id").agg(
            F.min(struct("edge", "x", "y")).alias("choice")
        )
        min_edges = materialize(min_edges.select("id", "choice.*"))
        forest_edges.append(min_edges.select("edge"))
        merge_edges = min_edges.selectExpr(
            "x AS a", "y AS b", "1D AS weight"
        ).distinct()
        labels = label_connected_components(
            Graph.from_ids(min_edges.select("id"), merge_edges)
        )
        for endpoint in "xy":
            edges = edges.join(labels.toDF(endpoint, "label"), endpoint).withColumn(
                endpoint, col("label")
            )
            edges = edges.drop("label")
        edges, edge_count = _keep_min_cost_edges(edges)
    return stack(forest_edges).distinct()


def _compute_voronoi_regions(graph: Graph, terminals: DataFrame) -> DataFrame:
    """Return each reachable ``id`` with its nearest ``terminal``, ``distance`` and ``next`` hop."""
    next_hop = when(col("is_self"), col("next")).otherwise(col("src")).alias("next")
    candidate = struct(
        (col("distance") + col("weight")).alias("distance"), "terminal", next_hop
    )

    def relax(state: DataFrame) -> DataFrame:
        candidates = (
            graph.send(state, "changed").withColumn("offer", candidate).groupBy("id")
        )
        best = candidates.agg(
            F.min("offer").alias("best"), own("offer").alias("before")
        )
        return best.selectExpr("id", "best.*", "NOT best <=> before AS changed")

    initial_state = graph.nodes.join(terminals, "name", "left_semi").selectExpr(
        "id", "0D AS distance", "id AS terminal", "id AS next", "true AS changed"
    )
    return iterate_until_converged(initial_state, relax)


def _find_boundary_edges(graph: Graph, regions: DataFrame) -> DataFrame:
    """Map each edge to its endpoints' nearest terminals ``x, y`` and the path cost between them."""
    nearest = regions.select("id", "terminal", "distance")
    cost = (col("to_x") + col("weight") + col("to_y")).alias("cost")
    return (
        graph.arcs.filter(col("src").between(1, col("dst") - 1))
        .join(nearest.toDF("src", "x", "to_x"), "src")
        .join(nearest.toDF("dst", "y", "to_y"), "dst")
        .select("x", "y", struct(cost, "src", "dst").alias("edge"))
    )


def _trace_paths_to_terminals(start_nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the edges ``id, next`` on the path from each start node to its terminal."""
    next_hops = regions.select("id", "next")
    current_and_next = expr("stack(2, id, true, next, false) AS (id, is_known)")

    def follow_next_hops(visited: DataFrame) -> DataFrame:
        expanded = visited.select("id").join(next_hops, "id").select(current_and_next)
        return expanded.groupBy("id").agg((~F.max("is_known")).alias("changed"))

    return next_hops.join(
        iterate_until_converged(start_nodes, follow_next_hops), "id"
    ).filter("id != next")


def approximate_steiner_forest(graph: Graph, terminals: DataFrame) -> DataFrame:
    """Return the edges ``a, b`` of a low-cost forest connecting the nodes named in ``terminals``.

    Edge weights are treated as costs. They must be positive integers, so that sums are exact and
    tie-breaking is deterministic. Every leaf is a terminal, and ``a`` is the smaller name.

    Uses Mehlhorn's Steiner tree approximation (1988). A multi-source shortest-path search assigns
    each node to its nearest terminal. A minimum spanning forest over the edges between these
    Voronoi regions is also one over the terminals' distances, so no pairwise search is needed. The
    result costs no more than that forest, and less than twice the optimum.
    """
    regions = _compute_voronoi_regions(graph, terminals)
    spanning_forest = minimum_spanning_forest(_find_boundary_edges(graph, regions))
    boundary_edges = materialize(spanning_forest.select("edge.src", "edge.dst"))
    endpoints = boundary_edges.select(
        explode(array("src", "dst")).alias("id")
    ).distinct()
    steiner_edges = boundary_edges.union(_trace_paths_to_terminals(endpoints, regions))
    canonical_edges = steiner_edges.selectExpr(
        "least(src, dst) AS first", "greatest(src, dst) AS second"
    )
    return graph.named(graph.named(canonical_edges, "first", "a"), "second", "b")
