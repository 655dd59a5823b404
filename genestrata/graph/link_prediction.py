"""Link prediction using short random walks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    col,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from genestrata.graph.model import Graph
from genestrata.operators.cleaning import stack
from genestrata.operators.ordered import with_place_in_group
from genestrata.operators.scratch import materialize
from genestrata.operators.selection import top_per_group

# Score for a visit at steps 2 and 3. Integers keep the ranking deterministic on any cluster.
_VISIT_POINTS = {2: 2, 3: 1}

WALKS_PER_PART = 2**16
_WALKS_PER_TASK = 2**20


def _index_outgoing_arcs(graph: Graph) -> DataFrame:
    """Number each node's outgoing arcs from 1 and add the destination node's degree.

    A walk samples an arc index (``exit``) and joins on node and index. This spreads the walks at a
    hub across its arcs, avoiding both a hot join key and replicating each walk along every arc.
    """
    arcs = graph.arcs.filter(~col("is_self")).select("src", "dst")
    dst_degrees = graph.nodes.select(col("id").alias("dst"), "degree")
    return materialize(
        with_place_in_group(arcs, ["src"], ["dst"], "exit").join(dst_degrees, "dst")
    )


def _score_candidates(
    graph: Graph, walkers: DataFrame, start_nodes: DataFrame, walk_count: int
) -> DataFrame:
    """Return the ``score`` of each non-neighbour ``dst`` visited by the walks from ``src``.

    A node's walks and arcs are co-partitioned in one shuffle, which serves visit counting, removal
    of existing neighbours and top-k selection. Candidates of a node with many walks are hashed into
    several buckets.
    """
    visit_cols = [f"visit_{step}" for step in _VISIT_POINTS]

    def hash_bucket(node_col: str) -> Column:
        return pmod(xxhash64(node_col), ceil(col("walks") / WALKS_PER_PART))

    buckets = explode(array_distinct(array(*map(hash_bucket, visit_cols)))).alias(
        "part"
    )
    walks = walkers.select(col("id").alias("src"), "walks", buckets, *visit_cols)
    # Encode each existing arc as a walk whose last visit is null.
    arcs = graph.arcs.join(start_nodes, col("src") == col("id")).select(
        "src",
        "walks",
        hash_bucket("dst").alias("part"),
        col("dst").alias(visit_cols[0]),
    )
    visits = (
        struct(col(name).alias("dst"), lit(points).alias("points"))
        for name, points in zip(visit_cols, _VISIT_POINTS.values())
    )
    score = F.sum("points") / (F.max("walks") * sum(_VISIT_POINTS.values()))
    cores = walkers.sparkSession.sparkContext.defaultParallelism
    return (
        stack([walks, arcs])
        .repartition(max(cores, walk_count // _WALKS_PER_TASK), "src", "part")
        .select("*", inline(array(*visits)))
        .filter(isnotnull("dst") & (hash_bucket("dst") == col("part")))
        .groupBy("src", "part", "dst")
        .agg(score.alias("score"), bool_or(isnull(visit_cols[-1])).alias("is_linked"))
        .filter(~col("is_linked"))
        .select("src", "dst", "score")
    )


def predict_links(
    graph: Graph, count: int = 10, walks_per_node: int = 96, walks_per_arc: int = 4
) -> DataFrame:
    """Return up to ``count`` non-neighbours per node as ``name, rank, candidate, score``.

    The score is the weighted probability that a random walk from the node is at the candidate after
    two steps or, at half weight, after three. The two-step probability ranks like the resource
    allocation index (Zhou et al., 2009). Each of a node's arcs starts the same number of walks,
    enough to satisfy both ``walks_per_node`` and ``walks_per_arc``. The cost is therefore linear in
    the edge count, whereas enumerating common neighbours is quadratic in a hub's degree.
    """
    indexed_arcs = _index_outgoing_arcs(graph)
    per_arc = greatest(ceil(walks_per_node / col("degree")), lit(walks_per_arc))
    start_nodes = graph.nodes.select("id", "degree", per_arc * col("degree"))
    start_nodes = start_nodes.toDF("id", "arcs", "walks")
    walkers = indexed_arcs.join(start_nodes, col("src") == col("id")).select(
        "id",
        "walks",
        "dst",
        "degree",
        explode(sequence("exit", "walks", "arcs")).alias("walk"),
    )
    for step in range(2, max(_VISIT_POINTS) + 1):
        arc_index = pmod(xxhash64("id", "walk", lit(step)), "degree") + 1
        sampled = (
            walkers.withColumn("exit", arc_index)
            .withColumnRenamed("dst", "src")
            .drop("degree")
        )
        advanced = sampled.join(indexed_arcs, ["src", "exit"]).drop("src", "exit")
        walkers = advanced.withColumn(f"visit_{step}", col("dst"))

    max_walks = walks_per_node * graph.node_count + walks_per_arc * 2 * graph.edge_count
    scores = _score_candidates(graph, walkers, start_nodes, max_walks)
    top_candidates = top_per_group(
        scores, ["src"], [desc("score"), "dst"], count, "rank"
    )
    return graph.named(
        graph.named(top_candidates, "src", "name"), "dst", "candidate"
    ).select("name", "rank", "candidate", "score")
