"""Approximate Steiner forest that connects panel proteins through high-confidence interactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, rint

from genestrata.graph.model import Graph
from genestrata.graph.spanning import approximate_steiner_forest
from genestrata.network.neighborhoods import weighted_edges
from genestrata.operators.scratch import materialize

# Costs are expressed in millionths, and scores are clamped to a minimum of one millionth.
_COST_UNITS = 1_000_000


def connecting_subnetwork(network: DataFrame, members: DataFrame) -> DataFrame:
    """Find a low-cost forest in ``network`` that connects all mutually reachable ``members``.

    Members are identified by ``name``. An edge costs ``1 / score``, with scores capped at 1.
    Returns ``protein_a, protein_b, score`` for the selected edges, with the flags ``a_in_panel``
    and ``b_in_panel``. Non-member endpoints are the Steiner nodes needed to connect the members.
    """
    network = materialize(network.select("protein_a", "protein_b", "score"))
    terminals = materialize(members.select("name").distinct())
    cost = rint(_COST_UNITS / greatest("weight", lit(1 / _COST_UNITS)))
    graph = Graph.from_edges(weighted_edges(network).withColumn("weight", cost))
    join_keys = ["protein_a", "protein_b"]
    forest = network.join(
        approximate_steiner_forest(graph, terminals).toDF(*join_keys), join_keys
    )
    for side in "ab":
        panel_flags = terminals.selectExpr(
            f"name AS protein_{side}", f"true AS {side}_in_panel"
        )
        forest = forest.join(panel_flags, f"protein_{side}", "left")
    return forest.fillna(False).select(*network.columns, "a_in_panel", "b_in_panel")
