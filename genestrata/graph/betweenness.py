"""Approximate betweenness centrality from all shortest paths between sampled node pairs.

Each pair is explored with a balanced bidirectional BFS that expands the side with fewer frontier
arcs (Borassi and Natale, 2016). A side that reaches a hub therefore pauses while the other expands,
and in a small-world graph the two meet after visiting only a small fraction of the nodes. Searches
``2p`` and ``2p + 1`` are the two sides of pair ``p``. All searches run together, as rows
``(search, id, hops, paths, degree, is_frontier)``, where ``paths`` counts the shortest paths from
the search's source to the node.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    product,
    shiftright,
)

from genestrata.graph.model import Graph, own
from genestrata.operators.cleaning import stack
from genestrata.operators.joins import join_lookup
from genestrata.operators.scratch import materialize, materialize_measured, repeat

# Also expand the larger frontier if its arc count is within this factor of the other's, or small.
_IMBALANCE_FACTOR = 2
_SMALL_FRONTIER_ARCS = 64

# Each pair has two expansion rows of three small values, so this caps the broadcast at about 30 MB.
_MAX_BROADCAST_PAIRS = 500_000

# Sentinel search ID for a path share that has been credited to a node.
_CREDITED = -1


def _pair_id() -> Column:
    return shiftright("search", 1).alias("pair")


def _sample_pairs(graph: Graph, pair_count: int) -> DataFrame:
    """Sample one ``(pair, ends)`` row from each of ``pair_count`` equal strata of node pairs."""
    node_count = max(graph.node_count, 2)
    pair_id = col("id")
    total_pairs = math.comb(node_count, 2)
    pair_index = expr(
        f"(id * {total_pairs}BD + pmod(xxhash64(id), {total_pairs})) DIV {max(pair_count, 1)}"
    )
    first = pair_index % node_count
    offset = call_function("div", pair_index, lit(node_count))
    endpoints = array(first + 1, (first + offset + 1) % node_count + 1)
    return graph.nodes.sparkSession.range(pair_count).select(
        pair_id.alias("pair"), endpoints.alias("ends")
    )


def _plan_expansions(state_df: DataFrame) -> DataFrame:
    """Flag whether each search has ``met`` the opposite side and whether it ``advances`` next.

    A pair is dropped once either side exhausts its connected component without meeting the other.
    """
    frontier_arcs = [
        expr(f"sum(if(is_frontier AND search % 2 = {side}, degree, 0))")
        for side in (0, 1)
    ]
    has_met = col("met")
    min_arcs = array_min("ahead")
    is_cheap = col("arcs") <= greatest(
        min_arcs * _IMBALANCE_FACTOR, lit(_SMALL_FRONTIER_ARCS)
    )
    return (
        state_df.groupBy(_pair_id(), "id")
        .agg(
            count("*").alias("ends"),
            frontier_arcs[0].alias("first"),
            frontier_arcs[1].alias("second"),
        )
        .groupBy("pair")
        .agg(
            (F.max("ends") == 2).alias("met"),
            expr("array(sum(first), sum(second)) AS ahead"),
        )
        .filter(has_met | (min_arcs > 0))
        .select("*", posexplode("ahead").alias("end", "arcs"))
        .select(
            expr("2 * pair + end AS search"),
            has_met,
            (~has_met & is_cheap).alias("advances"),
        )
    )


def _expand_frontiers(
    state_df: DataFrame, arcs_df: DataFrame, pair_count: int
) -> DataFrame:
    """Flag the searches that have ``met`` and expand the advancing ones by one BFS level."""
    expansions_df = _plan_expansions(state_df)
    if pair_count <= _MAX_BROADCAST_PAIRS:
        expansions_df = broadcast(expansions_df)
    visited_df = state_df.join(expansions_df, "search").withColumns(
        {"is_frontier": col("is_frontier") & ~col("advances"), "is_self": lit(True)}
    )
    # A semi-join keeps Spark's size estimate for the frontier small, so the arcs are not shuffled.
    neighbors_df = (
        state_df.filter("is_frontier")
        .join(expansions_df.filter("advances"), "search", "left_semi")
        .selectExpr("search", "id AS src", "hops + 1 AS hops", "paths", "false AS met")
        .join(arcs_df, "src")
    )
    agg_exprs = (
        F.min("hops").alias("hops"),
        coalesce(own("paths"), F.sum("paths")).alias("paths"),
        F.max("degree").alias("degree"),
        coalesce(own("is_frontier"), lit(True)).alias("is_frontier"),
        F.max("met").alias("met"),
    )
    return stack([visited_df, neighbors_df]).groupBy("search", "id").agg(*agg_exprs)


def _run_bidirectional_bfs(
    graph: Graph, pair_count: int, arcs_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the final state of all searches that met, and an upper bound on their BFS depth."""
    pairs_df = _sample_pairs(graph, pair_count)
    sources_df = pairs_df.select("pair", posexplode("ends").alias("end", "id")).join(
        graph.nodes, "id"
    )
    initial_df = sources_df.selectExpr(
        "2 * pair + end AS search",
        "id",
        "0 AS hops",
        "1D AS paths",
        "degree",
        "true is_frontier",
    )
    state_df = materialize(initial_df)
    finished_dfs = []
    while True:
        expanded_df = _expand_frontiers(state_df, arcs_df, pair_count)
        materialized_df, metrics = materialize_measured(
            expanded_df, open=count_if(~col("met"))
        )
        finished_dfs.append(materialized_df.filter("met"))
        if not metrics["open"]:
            return materialize(stack(finished_dfs)), len(finished_dfs) - 1
        state_df = materialized_df.filter("NOT met").drop("met")


def _find_meeting_nodes(visited_df: DataFrame) -> DataFrame:
    """Return each pair's meeting nodes at one BFS level, with their ``share`` of shortest paths."""
    position = expr(
        "struct(sum(hops) AS length, min_by(hops, search) AS hops) AS place"
    )
    overlap_df = materialize(
        visited_df.groupBy(_pair_id(), "id")
        .agg(position, product("paths").alias("paths"), count("*").alias("ends"))
        .filter(col("ends") == 2)
    )
    meeting_levels_df = (
        overlap_df.groupBy("pair", "place")
        .agg(F.sum("paths").alias("total"))
        .groupBy("pair")
        .agg(F.min("place").alias("place"), min_by("total", "place").alias("total"))
    )
    return join_lookup(overlap_df, meeting_levels_df, ["pair", "place"]).selectExpr(
        "pair",
        "id",
        "paths / total AS share",
        "place.hops NOT IN (0, place.length) AS is_inside",
        "place.length - 1 AS inner_nodes",
    )


def _find_predecessors(visited_df: DataFrame, arcs_df: DataFrame) -> DataFrame:
    """Return each visited node's ``parent`` nodes and the path fraction (``part``) through each.

    A share passed to a parent is both propagated further and credited to that parent, so each arc
    is emitted twice. A search's source is excluded as a parent because it is not an interior node.
    """
    parents_df = visited_df.filter("NOT is_frontier AND hops > 0").selectExpr(
        "search", "id AS src", "hops + 1 AS hops", "paths AS parent_paths"
    )
    traversed_arcs_df = parents_df.join(arcs_df, "src").join(
        visited_df, ["search", "id", "hops"]
    )
    return traversed_arcs_df.selectExpr(
        "search",
        "id",
        "src AS parent",
        "parent_paths / paths AS part",
        f"explode(array(search, {_CREDITED})) AS onward",
    )


def _accumulate_path_shares(
    meeting_nodes_df: DataFrame, predecessors_df: DataFrame, depth: int
) -> DataFrame:
    """Propagate path shares from the meeting nodes back to both endpoints and sum them per node."""
    credited_expr = f"if(is_inside, {_CREDITED}, NULL)"
    initial_df = meeting_nodes_df.selectExpr(
        f"explode(array_compact(array(2 * pair, 2 * pair + 1, {credited_expr}))) search",
        "id",
        "share",
    )
    group_keys = expr("coalesce(onward, search) AS search"), expr(
        "coalesce(parent, id) AS id"
    )
    share = F.sum(col("share") * coalesce("part", lit(1.0))).alias("share")

    def propagate(state_df: DataFrame) -> DataFrame:
        return (
            state_df.join(predecessors_df, ["search", "id"], "left")
            .groupBy(*group_keys)
            .agg(share)
        )

    return repeat(initial_df, propagate, max(depth - 1, 1)).filter(
        col("search") == _CREDITED
    )


def _required_sample_size(
    meeting_nodes_df: DataFrame, pair_count: int, sum_error: float, failure_prob: float
) -> int | None:
    """Estimate the number of pairs needed to meet ``sum_error``, from the sample variance.

    Each pair contributes the number of interior nodes on its shortest paths. Returns ``None`` if
    no sampled pair has any, since the relative variance is then undefined.
    """
    inner_nodes = col("inner_nodes")
    share = col("share")
    total, sum_squares = meeting_nodes_df.agg(
        F.sum(share * inner_nodes), F.sum(share * inner_nodes * inner_nodes)
    ).first()
    if not total:
        return None
    relative_variance = pair_count * sum_squares / total**2 - 1
    return math.ceil(
        relative_variance * (NormalDist().inv_cdf(failure_prob / 2) / sum_error) ** 2
    )


def betweenness(
    graph: Graph,
    error: float = 0.05,
    sum_error: float = 0.15,
    failure_prob: float = 1e-3,
) -> DataFrame:
    """Return each node's ``name`` and estimated ``betweenness``, normalized to [0, 1].

    Betweenness is the mean, over pairs of other nodes, of the fraction of their shortest paths
    that pass through the node. Enough pairs are sampled that all estimates are within ``error``
    (by Hoeffding's bound) and their sum is within a relative error of ``sum_error`` (by the sample
    variance). Each guarantee fails with probability at most ``failure_prob``. While no sampled
    path has an interior node, the sample grows up to the size of the graph. A node on no sampled
    path scores exactly 0; a smaller ``error`` gives more nodes a nonzero score.
    """
    node_count = graph.node_count
    non_loop_arcs_df = graph.arcs.filter(~col("is_self")).select(
        "src", col("dst").alias("id")
    )
    arcs_df = materialize(
        non_loop_arcs_df.join(graph.nodes.select("id", "degree"), "id")
    )
    required_pairs = math.ceil(
        math.log(2 * max(node_count, 1) / failure_prob) / (2 * error**2)
    )
    pair_count = -1
    while pair_count < min(required_pairs, math.comb(node_count, 2)):
        pair_count = min(max(required_pairs, 2 * pair_count), math.comb(node_count, 2))
        visited_df, depth = _run_bidirectional_bfs(graph, pair_count, arcs_df)
        meeting_nodes_df = materialize(_find_meeting_nodes(visited_df))
        required_pairs = _required_sample_size(
            meeting_nodes_df, pair_count, sum_error, failure_prob
        )
        if required_pairs is None:
            required_pairs = node_count + graph.edge_count
    shares_df = _accumulate_path_shares(
        meeting_nodes_df, materialize(_find_predecessors(visited_df, arcs_df)), depth
    )

    pairs_excluding_node = (
        pair_count * (node_count - 2) / node_count if node_count > 2 else 1.0
    )
    estimate = least(coalesce("share", lit(0.0)) / pairs_excluding_node, lit(1.0))
    # Round to single precision to drop the low-order bits, which depend on summation order.
    rounded_estimate = estimate.cast("float").cast("double").alias("betweenness")
    return graph.nodes.join(shares_df, "id", "left").select("name", rounded_estimate)
