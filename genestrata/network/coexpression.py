"""Baseline expression correlation between interacting proteins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, when

from genestrata.expression.baseline import MIN_STDDEV, TISSUE_KEY
from genestrata.functions.aggregates import correlation
from genestrata.network.links import PAIR_KEY
from genestrata.network.resolution import best_hits
from genestrata.operators.scratch import materialize


def edge_coexpression(
    network: DataFrame, z_scores: DataFrame, hits: DataFrame, min_conditions: int = 10
) -> DataFrame:
    """Correlate the mean z-scores of each edge's two proteins over their shared conditions.

    A condition is an (experiment, tissue) pair. Each edge is joined first to the protein with
    fewer conditions and then to the other protein's matching values, so a hub's conditions are
    never replicated across all of its edges.
    """
    gene_to_protein = best_hits(hits).select(
        col("term").alias("gene_name"), "string_id"
    )
    levels = materialize(
        z_scores.join(materialize(gene_to_protein), "gene_name")
        .groupBy("string_id", *TISSUE_KEY)
        .agg(avg("z_score").alias("level"))
    )
    coverage = materialize(
        levels.groupBy("string_id").count().filter(col("count") >= min_conditions)
    )
    edges = network.select(*PAIR_KEY, "score")
    for side in "ab":
        edges = edges.join(
            coverage.toDF(f"protein_{side}", f"count_{side}"), f"protein_{side}"
        )

    a = col("protein_a")
    b = col("protein_b")
    a_has_fewer = col("count_a") <= col("count_b")
    return (
        edges.withColumn("rarer", when(a_has_fewer, a).otherwise(b))
        .withColumn("commoner", when(a_has_fewer, b).otherwise(a))
        .join(levels.toDF("rarer", *TISSUE_KEY, "x"), "rarer")
        .join(levels.toDF("commoner", *TISSUE_KEY, "y"), ["commoner", *TISSUE_KEY])
        .groupBy(*PAIR_KEY, "score")
        .agg(
            count("*").alias("conditions"),
            correlation("x", "y", MIN_STDDEV).alias("correlation"),
        )
        .filter(col("conditions") >= min_conditions)
    )
