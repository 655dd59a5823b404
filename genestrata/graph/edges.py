"""Operations on an undirected edge list ``(a, b, weight)`` without duplicates or self-loops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from genestrata.operators.scratch import materialize


def to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge into two directed arcs ``(src, dst, ...)`` in a single scan."""
    directions = (
        struct(col(x).alias("src"), col(y).alias("dst")) for x, y in ("ab", "ba")
    )
    return edges.select(inline(array(*directions)), "*").drop("a", "b")


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each node's ``name``, ``degree`` and ``strength`` (the sum of its edge weights)."""
    return (
        to_bidirectional_arcs(edges)
        .groupBy(col("src").alias("name"))
        .agg(count("*").alias("degree"), F.sum("weight").alias("strength"))
    )


def orient_by_degree(edges: DataFrame, nodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Orient each edge as an arc ``(src, dst)`` from its lower-degree endpoint in ``nodes``.

    This caps every node's out-degree at ``sqrt(2 * edges)``, however many neighbours it has, so a
    join on ``src`` has no hot key. ``extra_cols`` lists additional columns of ``edges`` to retain.
    """
    for endpoint in "ab":
        rank = struct("degree", "name").alias(f"rank_{endpoint}")
        edges = edges.join(nodes.select(col("name").alias(endpoint), rank), endpoint)
    return edges.select(
        least("rank_a", "rank_b")["name"].alias("src"),
        greatest("rank_a", "rank_b")["name"].alias("dst"),
        *extra_cols,
    )


def induced_edges(arcs: DataFrame, members: DataFrame, group_col: str) -> DataFrame:
    """Return, per group, the ``orient_by_degree`` arcs between its ``(group_col, name)`` members."""
    return arcs.join(members.select(group_col, col("name").alias("src")), "src").join(
        members.select(group_col, col("name").alias("dst")),
        [group_col, "dst"],
        "left_semi",
    )


def with_triangles(nodes: DataFrame, arcs: DataFrame, key: str = "name") -> DataFrame:
    """Add each node's exact ``triangles`` count, given ``orient_by_degree`` arcs over ``key``.

    Each triangle is found once, by intersecting the oriented adjacency lists of its two
    lower-ranked nodes. These lists are short, and a hub's neighbour pairs are never enumerated.
    """
    adjacency = materialize(arcs.groupBy("src").agg(collect_list("dst").alias("above")))
    triangles = (
        adjacency.withColumn("dst", explode("above"))
        .join(adjacency.toDF("dst", "above_dst"), "dst")
        .select(
            "src", "dst", explode(array_intersect("above", "above_dst")).alias("top")
        )
    )
    triangle_nodes = triangles.select(explode(array("src", "dst", "top")).alias(key))
    return nodes.join(triangle_nodes.groupBy(key).count(), key, "left").select(
        *nodes.columns, coalesce("count", lit(0)).alias("triangles")
    )


def clustering(edges: DataFrame) -> DataFrame:
    """Return ``compute_degrees`` plus exact ``triangles`` and local ``clustering`` coefficients."""
    edges = materialize(edges)
    nodes = materialize(compute_degrees(edges))
    triangles = col("triangles")
    degree = col("degree")
    coefficient = when(degree > 1, 2.0 * triangles / degree / (degree - 1)).otherwise(
        0.0
    )
    return with_triangles(nodes, orient_by_degree(edges, nodes)).withColumn(
        "clustering", coefficient
    )
