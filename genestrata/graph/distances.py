"""Shortest-path distance from every node to its nearest seed node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from genestrata.graph.model import Graph, own
from genestrata.operators.scratch import iterate_until_converged


def find_nearest_seeds(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Return each node's ``name``, the ``nearest`` node in ``seeds`` and the ``hops`` to it.

    Runs a multi-source breadth-first search until no new nodes are reached. Ties are broken by the
    smallest seed name. ``hops`` and ``nearest`` are null if no seed is reachable.
    """
    is_new = own("hops").isNull()
    update_aggs = (
        coalesce(own("hops"), F.min("hops") + 1).alias("hops"),
        coalesce(own("seed"), F.min("seed")).alias("seed"),
        is_new.alias("changed"),
    )
    initial_state = graph.nodes.join(seeds, "name", "left_semi").select(
        "id", lit(0).alias("hops"), col("id").alias("seed"), lit(True).alias("changed")
    )
    visited = iterate_until_converged(
        initial_state,
        lambda state: graph.send(state, "changed").groupBy("id").agg(*update_aggs),
    )
    return graph.nodes.join(
        graph.named(visited, "seed", "nearest"), "id", "left"
    ).select("name", "hops", "nearest")
