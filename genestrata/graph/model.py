"""A materialized graph representation for iterative algorithms."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    when,
)

from genestrata.graph.blocks import Blocks
from genestrata.graph.edges import (
    to_bidirectional_arcs,
    compute_degrees,
    orient_by_degree,
)
from genestrata.operators.joins import join_lookup
from genestrata.operators.ordered import with_global_row_number
from genestrata.operators.scratch import materialize, materialize_measured

# Broadcast threshold. At four values per arc, this is about 40 MB.
BROADCAST_ARCS = 1_000_000


@dataclass(frozen=True)
class Graph:
    """An undirected graph with 1-based node ids assigned in name order.

    Integer ids let every iteration use hash aggregation and keep shuffles small.

    Attributes:
        nodes: ``name, degree, strength, id``.
        arcs: ``src, dst, weight, is_self``. Every edge is stored in both directions. Each node
            also has two self-loops, one from ``id`` and one from ``-id``; see ``send``.
    """

    nodes: DataFrame
    arcs: DataFrame
    node_count: int
    edge_count: int

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph from edges ``(a, b, weight)``. Node names may have any orderable type."""
        edges = materialize(edges)
        nodes = with_global_row_number(compute_degrees(edges), ["name"], "id")
        for endpoint in "ab":
            ids = nodes.select(
                col("name").alias(endpoint), col("id").alias(f"id_{endpoint}")
            )
            edges = edges.join(ids, endpoint).drop(endpoint)
        return cls.from_ids(nodes, edges.withColumnsRenamed({"id_a": "a", "id_b": "b"}))

    @classmethod
    def from_ids(cls, nodes: DataFrame, edges: DataFrame) -> "Graph":
        """Build a graph from ``nodes`` with a positive ``id`` and ``edges`` that reference it."""
        is_self = col("is_self")
        self_arcs = nodes.select(
            explode(array("id", -col("id"))).alias("src"),
            col("id").alias("dst"),
            lit(0.0).alias("weight"),
            lit(True).alias("is_self"),
        )
        arcs, metrics = materialize_measured(
            to_bidirectional_arcs(edges)
            .withColumn("is_self", lit(False))
            .unionByName(self_arcs),
            self_arcs=count_if(is_self),
            edge_arcs=count_if(~is_self),
        )
        return cls(nodes, arcs, metrics["self_arcs"] // 2, metrics["edge_arcs"] // 2)

    @property
    def is_small(self) -> bool:
        """Whether the arc table is small enough to broadcast."""
        return 2 * (self.edge_count + self.node_count) <= BROADCAST_ARCS

    def send(self, state: DataFrame, active: str | None = None) -> DataFrame:
        """Send each ``state`` row along its node's arcs, replacing ``id`` with the receiver's id.

        A node always sends to itself (``is_self``), so one aggregation by ``id`` sees both its
        previous state and its messages. Each step therefore reads the state once, and steps can be
        chained without materializing it. Rows that fail the SQL predicate ``active`` are sent only
        to their own node.

        Small arc tables are broadcast. Otherwise, adaptive query execution splits a hub's skewed
        arcs across tasks. That requires a separate shuffle of the state, which is forced by joining
        on an expression instead of the ``id`` column that it is already partitioned by.
        """
        sender_expr = "abs(id)" if active is None else f"if({active}, id, -id)"
        payload_cols = [name for name in state.columns if name != "id"]
        return state.selectExpr(f"{sender_expr} AS src", *payload_cols).join(
            self._deliveries, "src"
        )

    @cached_property
    def _deliveries(self) -> DataFrame:
        arcs = self.arcs.withColumnRenamed("dst", "id")
        return broadcast(arcs) if self.is_small else arcs

    @cached_property
    def blocks(self) -> Blocks:
        """Block partitioning of a ``from_edges`` graph for long loops, materialized on first use."""
        edges = self.arcs.filter(col("src").between(1, col("dst") - 1))
        edge_list = edges.selectExpr("src AS a", "dst AS b", "weight")
        oriented = orient_by_degree(
            edge_list, self.nodes.selectExpr("id AS name", "degree"), "weight"
        )
        return Blocks.of(oriented, self.edge_count)

    def named(self, rows: DataFrame, id_column: str, name_column: str) -> DataFrame:
        """Replace the nullable ``id_column`` with the matching node names in ``name_column``."""
        names = self.nodes.select(
            col("id").alias(id_column), col("name").alias(name_column)
        )
        return rows.join(names, id_column, "left").drop(id_column)


def own(column: str) -> Column:
    """Return the receiver's own ``column`` value, or null, in an aggregation over ``send``."""
    return F.max(when(col("is_self"), col(column)))


def with_group_stats(graph: Graph, labels: DataFrame) -> DataFrame:
    """Join nodes to ``(id, label)``; add each label's minimum name (``group``), size and degree sum."""
    members = materialize(graph.nodes.join(labels.select("id", "label"), "id"))
    group_stats = members.groupBy("label").agg(
        min_by("name", "id").alias("group"),
        count("*").alias("size"),
        F.sum("degree").alias("degree_sum"),
    )
    return join_lookup(members, group_stats, "label").select(
        "name", "group", "size", "degree_sum"
    )
