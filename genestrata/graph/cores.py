"""K-core decomposition: the largest ``k`` for which each node belongs to the graph's k-core."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from genestrata.graph.blocks import Block
from genestrata.graph.model import Graph
from genestrata.operators.blocks import runs_on_executors
from genestrata.operators.scratch import iterate_until_converged


def _send_bounds(block: Block, bound: np.ndarray) -> None:
    """Send the upper bounds, pre-aggregated per ghost node into a neighbour count per bound."""
    block.keep(bound=bound)
    block.lend("guest_bound", bound)
    pairs, counts = np.unique(
        block["guest"] << 32 | bound[block["node"]], return_counts=True
    )
    ghost_idx, owner = pairs >> 32, block["owner"]
    block.deal(owner, tallies=np.bincount(ghost_idx))
    block.deal(owner[ghost_idx], tallied_bound=pairs % 2**32, neighbors=counts)


@runs_on_executors
def _tighten_bounds(block: Block) -> None:
    node = np.r_[block["node"], np.repeat(block["lent"], block["tallies"])]
    bound = np.r_[block["guest_bound"][block["guest"]], block["tallied_bound"]]
    neighbor_counts = np.r_[np.ones_like(block["node"]), block["neighbors"]]
    order = np.argsort((node << 32) - bound)
    node = node[order]
    bound = bound[order]
    degree = block["degree"]
    cumulative_counts = (
        np.cumsum(neighbor_counts[order]) - (np.cumsum(degree) - degree)[node]
    )
    new_bound = np.zeros_like(degree)
    np.maximum.at(new_bound, node, np.minimum(bound, cumulative_counts))
    if np.any(new_bound < block["bound"]):
        block.keep(changed=np.ones(1, bool))
    _send_bounds(block, new_bound)


def core_numbers(graph: Graph) -> DataFrame:
    """Return each node's ``name``, ``degree`` and exact ``core_number``.

    Starting from its degree, each node lowers its bound to the largest ``k`` for which ``k``
    neighbours have a bound of at least ``k``; this converges to the core numbers (Montresor et al.,
    2013). Each block pre-aggregates neighbour counts by bound. Bounds never exceed degrees, so even
    a hub receives at most ``2 * sqrt(edges)`` distinct bounds from a block.
    """
    blocks = graph.blocks.unweighted().with_columns(graph.nodes, "degree")

    def step(messages: DataFrame) -> DataFrame:
        return blocks.answer(messages, _tighten_bounds).withColumn(
            "changed", col("topic") == "changed"
        )

    initial_messages = blocks.start(lambda block: _send_bounds(block, block["degree"]))
    bounds = blocks.kept(
        iterate_until_converged(initial_messages, step, steps_per_save=8), "bound"
    )
    return graph.nodes.join(bounds, "id").select(
        "name", "degree", col("bound").cast("int").alias("core_number")
    )
