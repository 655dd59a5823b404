"""Community detection by label propagation (Raghavan et al., 2007)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
)

from genestrata.graph.model import Graph, with_group_stats, own
from genestrata.operators.scratch import repeat

_FULL_VOTE_WEIGHT = 1000
_STEPS_PER_CHECK = 4

# Above this multiple of the mean degree, a node's vote weight is inversely proportional to degree.
_HUB_DEGREES = 4


def _scaled_modularity(graph: Graph, state: DataFrame) -> int:
    """Return the labels' modularity times the squared arc count, which is an exact integer."""
    grouped = graph.send(state).groupBy("id", "label")
    node_stats = grouped.agg(
        count_if(~col("is_self")).alias("inside"), own("degree").alias("degree")
    )
    internal_arcs, degree_sum = (
        F.sum(name).cast("decimal(18)") for name in ("inside", "degree")
    )
    gain = internal_arcs * (2 * graph.edge_count) - degree_sum * degree_sum
    gains = node_stats.dropna().groupBy("label").agg(gain.alias("gain"))
    return int(gains.agg(F.sum("gain")).first()[0] or 0)


def detect_communities(graph: Graph) -> DataFrame:
    """Return each node's ``name`` and its community's minimum name (``group``), size and degree sum.

    In each iteration, every node adopts the label with the most votes among itself and its
    neighbours. Hubs are adjacent to all communities, so their votes are down-weighted to stop their
    labels from dominating. Votes are integers and ties are broken by label hash, so the result is
    deterministic on any cluster. Labels can oscillate indefinitely, so iteration stops when
    modularity no longer improves.
    """
    hub_threshold = _HUB_DEGREES * 2 * graph.edge_count / max(graph.node_count, 1)
    vote_weight = ceil(
        least(hub_threshold / col("degree"), lit(1.0)) * _FULL_VOTE_WEIGHT
    )
    vote_aggs = (
        F.sum(vote_weight).alias("votes"),
        count_if(~col("is_self")).alias("neighbors"),
    )
    label_aggs = (
        max_by("label", struct("votes", xxhash64("label"))).alias("label"),
        F.sum("neighbors").alias("degree"),
    )

    def step(state: DataFrame) -> DataFrame:
        return (
            graph.send(state)
            .groupBy("id", "label")
            .agg(*vote_aggs)
            .groupBy("id")
            .agg(*label_aggs)
        )

    best_state = graph.nodes.select("id", col("id").alias("label"), "degree")
    best_score = -math.inf
    while True:
        state = repeat(best_state, step, _STEPS_PER_CHECK)
        score = _scaled_modularity(graph, state)
        if score <= best_score:
            return with_group_stats(graph, best_state)
        best_state, best_score = state, score
