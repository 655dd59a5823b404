"""Quantize embeddings to integer coordinates and compute exact sums over them.

Integer addition is order-independent, so results derived from these sums are deterministic
regardless of partitioning or task retries.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    forall,
    greatest,
    least,
    lit,
    size,
    transform,
)

from genestrata.llm import rows, tasks

_DECIMAL_PRECISION = 38
# Spark's widest exact type for integers.
EXACT_DECIMAL_TYPE = f"decimal({_DECIMAL_PRECISION}, 0)"

# Coordinates are clamped to this magnitude so that the difference of any two fits in 64 bits.
_MAX_COORDINATE = float(2**61)
_LIMB_BASE = 2**62
BLOCK_ROWS = 2048

MeasureFunction = Callable[[np.ndarray], np.ndarray]


def quantize_vectors(
    vectors_df: DataFrame, scale: int, offset: int = 0, dimensions: int | None = None
) -> DataFrame:
    """Return ``vec_id`` and ``point = floor(scale * embedding) + offset`` for each finite vector.

    If ``dimensions`` is set, vectors of any other length are also filtered out.
    """
    limit = lit(_MAX_COORDINATE)

    def quantize(component: Column) -> Column:
        return floor(least(greatest(component * scale, -limit), limit)) + offset

    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = rows.project_with_row(
        vectors_df, vec_id="long", embedding="array<double>"
    ).filter(is_finite)
    if dimensions is not None:
        valid_df = valid_df.filter(size("embedding") == dimensions)
    return valid_df.select("vec_id", transform("embedding", quantize).alias("point"))


def to_matrix(points: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length points to a matrix with one row per point."""
    return points.flatten().to_numpy().reshape(len(points), -1)


def blocks(batches: tasks.Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of at most ``BLOCK_ROWS`` rows, each with its ``point`` column as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            yield block, to_matrix(block["point"])


def max_abs(values: np.ndarray) -> int:
    """Return the maximum absolute value, or 0 for an empty array."""
    return int(np.abs(values).max(initial=0))


def select_integer_dtype(bound: int) -> type:
    """Return ``np.int64`` if ``bound`` fits in it, or ``object`` for arbitrary-precision integers."""
    return np.int64 if bound < 2**63 else object


def to_decimal_array(values: Iterable[int | None]) -> pa.Array:
    """Convert integers to an ``EXACT_DECIMAL_TYPE`` array. Values that are too large become null."""
    safe_values = [
        value if value is not None and value < 10**_DECIMAL_PRECISION else None
        for value in values
    ]
    return pa.array(safe_values, pa.decimal128(_DECIMAL_PRECISION))


def _sum_into_limbs(batches: tasks.Batches, measure: MeasureFunction) -> tasks.Batches:
    """Compute a partition's sum and split it into limbs that Spark can add without overflow."""
    block_results = (measure(points).astype(object) for _, points in blocks(batches))
    remaining = np.ravel(sum(block_results))
    limb_index = 0
    while len(nonzero_cells := np.flatnonzero(remaining)):
        limbs = (remaining + _LIMB_BASE // 2) % _LIMB_BASE - _LIMB_BASE // 2
        columns = [
            nonzero_cells,
            np.full(len(nonzero_cells), limb_index),
            limbs[nonzero_cells].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["cell", "place", "limb"])
        remaining = (remaining - limbs) // _LIMB_BASE
        limb_index = limb_index + 1


def total(
    points_df: DataFrame, measure: MeasureFunction, shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``measure`` to each block and return the exact sum of its integer arrays of ``shape``.

    Partial sums are merged element-wise in a shuffle, so the driver collects only one such array.
    """
    sum_partition = partial(_sum_into_limbs, measure=measure)
    schema = "cell long, place long, limb long"
    grouped_limbs = tasks.map_partitions(
        points_df.select("point"), sum_partition, schema
    ).groupBy("cell", "place")
    limb_sums = grouped_limbs.agg(F.sum(col("limb").cast(EXACT_DECIMAL_TYPE))).toArrow()
    result = np.zeros(math.prod(shape), object)
    for cell, limb_index, limb in zip(
        *(column.to_pylist() for column in limb_sums.columns)
    ):
        result[cell] += int(limb) * _LIMB_BASE**limb_index
    return result.reshape(shape)
