"""Node embeddings by iterated random projection (FastRP; Chen et al., 2019)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from genestrata.graph.model import Graph
from genestrata.operators.cleaning import stack
from genestrata.operators.scratch import materialize


def _sum_and_normalize(vectors: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Sum the vectors per ``id``, weighted by ``weight``, and L2-normalize the result."""
    sums = vectors.groupBy("id").agg(
        *(expr(f"sum({axis} * weight) AS {axis}") for axis in axes)
    )
    squared_norm = " + ".join(f"{axis} * {axis}" for axis in axes)
    return sums.withColumn(
        "scale", expr(f"1 / sqrt({squared_norm} + 1e-300)")
    ).selectExpr("id", *(f"{axis} * scale AS {axis}" for axis in axes))


def embed_nodes(
    graph: Graph, dimensions: int = 64, hop_weights: Sequence[float] = (0.5, 1.0, 1.0)
) -> DataFrame:
    """Return each node's ``name`` and ``embedding``, a unit vector that is similar for nearby nodes.

    Vectors are initialized with random signs, then replaced by the weighted mean of the neighbours'
    vectors once per entry of ``hop_weights``. The embedding combines the per-hop results using
    those weights. No vocabulary or model has to fit on one machine, and initialization depends only
    on the node's name, so vectors stay comparable as the network grows.
    """
    axes = [f"axis_{i}" for i in range(dimensions)]
    vectors = graph.nodes.selectExpr(
        "id", *(f"signum(xxhash64(name, {i})) AS {axis}" for i, axis in enumerate(axes))
    )
    hop_vectors = []
    for weight in hop_weights:
        vectors = materialize(_sum_and_normalize(graph.send(vectors), axes))
        hop_vectors.append(vectors.withColumn("weight", lit(weight)))
    embeddings = _sum_and_normalize(stack(hop_vectors), axes).select(
        "id", array(*axes).cast("array<float>").alias("embedding")
    )
    return graph.nodes.join(embeddings, "id").select("name", "embedding")
