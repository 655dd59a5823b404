"""Diffusion over weighted edges: PageRank and random walk with restart."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, when

from genestrata.graph.blocks import Block
from genestrata.graph.model import Graph
from genestrata.operators.blocks import runs_on_executors
from genestrata.operators.scratch import materialize_measured, repeat


def _send_flows(
    block: Block, value: np.ndarray, previous: np.ndarray, momentum: np.ndarray
) -> None:
    normalized = value / block["strength"]
    block.keep(value=value, previous=previous, momentum=momentum)
    block.lend("guest_share", normalized)
    flows = np.bincount(block["guest"], block["weight"] * normalized[block["node"]])
    block.deal(block["owner"], flow=flows)


def _init_diffusion(block: Block) -> None:
    _send_flows(block, block["source"], np.zeros_like(block["source"]), np.array([2.0]))


@runs_on_executors
def _step_diffusion(block: Block, damping: float) -> None:
    flows = np.r_[block["weight"] * block["guest_share"][block["guest"]], block["flow"]]
    jacobi_update = block["source"] + damping * np.bincount(
        np.r_[block["node"], block["lent"]], flows
    )
    momentum = 1 / (1 - block["momentum"] * (damping**2 / 4))
    previous = block["previous"]
    _send_flows(
        block,
        previous + momentum * (jacobi_update - previous),
        block["value"],
        momentum,
    )


def diffuse(
    graph: Graph, sources: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve ``value = source + damping * inflow``, to within ``tolerance`` at every node.

    A node's value flows to its neighbours in proportion to the edge weights. ``sources`` must
    contain the ``id``, ``strength`` and non-negative ``source`` of every node.

    On an undirected graph the system's eigenvalues are real and at most ``damping`` in magnitude,
    so Chebyshev's semi-iterative method applies. It needs about a third as many iterations as the
    Jacobi method, and its error bound determines the iteration count in advance.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1; got {damping}")
    source = col("source")
    strength = col("strength")
    initial_state, metrics = materialize_measured(
        sources.select("id", "strength", "source"),
        scale=sqrt(F.max(strength) * F.sum(source * source / strength)),
    )
    initial_error = (metrics["scale"] or 0.0) / (1 - damping)
    iterations = math.ceil(
        math.acosh(max(initial_error / tolerance, 1.0)) / math.acosh(1 / damping)
    )

    blocks = graph.blocks.with_columns(initial_state, "strength", "source")
    step = partial(blocks.answer, work=partial(_step_diffusion, damping=damping))
    messages = repeat(
        blocks.start(_init_diffusion), step, iterations - 1, steps_per_save=12
    )
    solution = initial_state.join(blocks.kept(messages, "value"), "id")
    return solution.select("id", "source", greatest("value", "source").alias("value"))


def pagerank(
    graph: Graph, damping: float = 0.85, relative_error: float = 1e-3
) -> DataFrame:
    """Return each node's ``name`` and weighted ``pagerank``. The ranks sum to 1."""
    min_rank = (1 - damping) / max(graph.node_count, 1)
    sources = graph.nodes.withColumn("source", lit(min_rank))
    ranks = diffuse(graph, sources, damping, tolerance=relative_error * min_rank)
    return graph.nodes.join(ranks, "id").select("name", col("value").alias("pagerank"))


def random_walk_with_restart(
    graph: Graph, seeds: DataFrame, damping: float = 0.5, tolerance: float = 1e-6
) -> DataFrame:
    """Return each node's ``name``, ``is_seed`` flag and ``heat`` score.

    The random walk restarts at the nodes whose ``name`` is in ``seeds``. The scores sum to the
    number of seed nodes.
    """
    seed_flags = seeds.select("name", lit(True).alias("is_seed")).distinct()
    nodes = graph.nodes.join(seed_flags, "name", "left").fillna(False, ["is_seed"])
    sources = nodes.withColumn(
        "source", when(col("is_seed"), 1 - damping).otherwise(0.0)
    )
    heat = diffuse(graph, sources, damping, tolerance)
    return graph.nodes.join(heat, "id").select(
        "name", (col("source") > 0).alias("is_seed"), col("value").alias("heat")
    )
