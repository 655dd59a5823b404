"""Approximate harmonic closeness using neighbourhood sketches (Palmer et al., 2002).

Every node sets one bit in a multi-level bitmap, where each level is half as likely as the previous
one. OR-ing the neighbours' bitmaps ``d`` times gives a sketch of all nodes within ``d`` hops, and
the number of set bits estimates their cardinality to within about 4%. Unlike a HyperLogLog
estimate, the result does not depend on merge order.
"""

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    floor,
    least,
    lit,
    log2,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from genestrata.graph.model import Graph, own
from genestrata.operators.scratch import iterate_until_converged

_BITS_PER_LEVEL = 256
_BITS_PER_WORD = 64
_POLYNOMIAL_DEGREE = 10


def _fit_cardinality_curve(levels: int, max_size: int) -> np.ndarray:
    """Fit a polynomial that maps the fraction of set bits to log(cardinality / set bits)."""
    level_probs = 0.5 ** np.minimum(np.arange(1, levels + 1), levels - 1)
    sizes = np.geomspace(1, 1.5 * max(max_size, _BITS_PER_LEVEL), 1024)
    unset_probs = np.exp(np.outer(sizes, np.log1p(-level_probs / _BITS_PER_LEVEL)))
    fill_ratio = (1 - unset_probs).mean(axis=1)
    return np.polyfit(
        fill_ratio,
        np.log(sizes / (fill_ratio * levels * _BITS_PER_LEVEL)),
        _POLYNOMIAL_DEGREE,
    )


def _estimate_cardinality(levels: int, max_size: int) -> Column:
    """Estimate cardinality from ``set_bits``, for sets of up to ``max_size`` elements."""
    fill_ratio = col("set_bits") / (levels * _BITS_PER_LEVEL)
    curve = reduce(
        lambda acc, coef: acc * fill_ratio + coef,
        _fit_cardinality_curve(levels, max_size).tolist(),
    )
    return col("set_bits") * exp(curve)


def _node_sketch_bit(levels: int) -> Column:
    name_hash = xxhash64("name")
    uniform = (shiftrightunsigned(name_hash, 11) + 1) / float(2**53)
    level = least(floor(-log2(uniform)), lit(levels - 1))
    return (level * _BITS_PER_LEVEL + pmod(name_hash, _BITS_PER_LEVEL)).cast("int")


def harmonic_closeness(graph: Graph) -> DataFrame:
    """Return each node's ``name`` and ``closeness``, the estimated sum of ``1 / distance``."""
    levels = max(
        math.ceil(math.log2(max(graph.node_count, 1) / _BITS_PER_LEVEL)) + 1, 4
    )
    word_cols = [f"word_{i}" for i in range(levels * _BITS_PER_LEVEL // _BITS_PER_WORD)]
    initial_state = graph.nodes.withColumn("bit", _node_sketch_bit(levels)).selectExpr(
        "id",
        "0 AS hops",
        "1 AS set_bits",
        "1D AS reached",
        "0D AS closeness",
        "true AS changed",
        *(
            f"if(bit div {_BITS_PER_WORD} = {i}, shiftleft(1L, bit), 0L) AS {word}"
            for i, word in enumerate(word_cols)
        ),
    )

    merge_aggs = (
        *(expr(f"bit_or({word}) AS {word}") for word in word_cols),
        *(
            own(name).alias(f"old_{name}")
            for name in ("set_bits", "reached", "closeness")
        ),
        (own("hops") + 1).alias("hops"),
        (count("*") - 1).alias("neighbors"),
    )
    set_bits = expr(" + ".join(f"bit_count({word})" for word in word_cols)).alias(
        "set_bits"
    )
    reached = _estimate_cardinality(levels, graph.node_count)
    hops = col("hops")
    newly_reached = when(hops == 1, col("neighbors")).otherwise(
        reached - col("old_reached")
    )
    update_cols = (
        expr("* EXCEPT (old_set_bits, old_reached, old_closeness, neighbors)"),
        reached.alias("reached"),
        (col("old_closeness") + newly_reached / hops).alias("closeness"),
        (col("set_bits") > col("old_set_bits")).alias("changed"),
    )

    def step(state: DataFrame) -> DataFrame:
        merged = graph.send(state, "changed").groupBy("id").agg(*merge_aggs)
        return merged.select("*", set_bits).select(*update_cols)

    final_state = iterate_until_converged(initial_state, step, steps_per_save=3)
    return graph.nodes.join(final_state, "id").select("name", "closeness")
