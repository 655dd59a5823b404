"""PCA whitening of embeddings, based on their exact integer scatter matrix.

A single pass over the distinct points sums their outer products. This yields the scatter matrix,
whose size depends only on the dimension. Its characteristic polynomial is then computed with one
work item per prime modulus, and its eigenpairs with one per component (see ``exact_eigen``).
Transforming a DataFrame requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, desc, lit, size, when
from pyspark.sql.pandas.types import from_arrow_schema

from genestrata.llm import exact_eigen, lattice, tasks
from genestrata.operators.partitioning import shuffle_partition_count
from genestrata.operators.scratch import materialize

# The scatter matrix is collected to the driver and broadcast. At this limit it takes about 200 MB.
MAX_DIMENSIONS = 2048

# For coordinates below this bound, a block's sums of products are exact in double precision.
_MAX_EXACT_COORDINATE = int((2**53 // lattice.BLOCK_ROWS) ** 0.5)
_DIGIT_BASE = 2**21


def _append_ones_column(points: np.ndarray) -> np.ndarray:
    """Append a column of ones so the Gram matrix also holds the column sums and the row count."""
    return np.column_stack([points, np.ones(len(points), points.dtype)])


def _gram_upper_triangle(points: np.ndarray) -> np.ndarray:
    """Return the upper triangle of the Gram matrix. Only large points use slow big integers."""
    points = _append_ones_column(points)
    is_large = np.abs(points).max(axis=1) >= _MAX_EXACT_COORDINATE
    small = points[~is_large].astype(float)
    large = points[is_large].astype(object)
    gram = (small.T @ small).astype(np.int64)
    return np.triu(gram + large.T @ large if len(large) else gram)


def _scatter_statistics(
    points: DataFrame, gram_fn: lattice.MeasureFunction, width: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the point count ``n``, the sum of the points, and their covariance times ``n**2``."""
    upper = lattice.total(points, gram_fn, (width + 1, width + 1))
    count = upper[-1, -1]
    sums = upper[:-1, -1]
    gram = upper[:-1, :-1]
    return count, sums, count * (gram + np.triu(gram, 1).T) - np.outer(sums, sums)


def _parallel_map(
    spark: SparkSession, count: int, work: Callable[[int], list], item_type: pa.DataType
) -> list[list]:
    """Apply ``work`` to ``range(count)`` on the executors and collect the results in order."""
    schema = pa.schema({"id": pa.int64(), "found": pa.list_(item_type)})

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            [batch["id"], list(map(work, batch["id"].to_pylist()))], schema
        )

    indices = spark.range(
        count, numPartitions=min(count, shuffle_partition_count(spark))
    )
    results = tasks.map_batches(indices, process_batch, from_arrow_schema(schema))
    return results.toArrow().sort_by("id")["found"].to_pylist()


def _principal_axes(
    spark: SparkSession, scatter: np.ndarray, max_axes: int
) -> np.ndarray:
    """Return a row ``[eigenvalue, *eigenvector]`` for each of the largest positive eigenvalues."""
    if not scatter.trace():
        return np.empty((0, len(scatter) + 1))
    scatter_bc = spark.sparkContext.broadcast(scatter)
    primes = exact_eigen.select_primes(scatter)

    def compute_residues(prime_index: int) -> list[int]:
        return exact_eigen.characteristic_polynomial_mod(
            scatter_bc.value, primes[prime_index]
        )

    def compute_axis(rank: int) -> list[float]:
        eigenvalue, eigenvector = exact_eigen.compute_eigenpair(
            scatter_bc.value, polynomial, rank
        )
        return [eigenvalue, *eigenvector]

    residues = _parallel_map(spark, len(primes), compute_residues, pa.int64())
    polynomial = exact_eigen.chinese_remainder(residues, primes)
    num_positive = exact_eigen.count_roots_above(polynomial, Fraction(0))
    return np.array(
        _parallel_map(spark, min(max_axes, num_positive), compute_axis, pa.float64())
    )


def _most_common_length(points: DataFrame) -> int:
    length_counts = points.groupBy(size("point").alias("length")).count()
    mode = length_counts.orderBy(desc("count"), "length").first()
    if mode and mode.length > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors have {mode.length} components; {MAX_DIMENSIONS} are the most"
        )
    return mode.length if mode else 0


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model that maps vectors to coordinates with zero mean and identity covariance.

    Inputs are DataFrames with ``vec_id, embedding``; other columns are ignored. Rows whose vector
    is null or contains a null or non-finite entry are dropped. Ids may be null or duplicated, and
    points are deduplicated before fitting. Only vectors of the most common length are fitted, with
    ties going to the shortest. Zero-variance directions yield no component, so an empty input or a
    single point has none. Repeated eigenvalues get orthogonal axes.

    Attributes:
        scale, offset: An entry ``c`` is quantized to the integer ``floor(scale * c) + offset``.
        count, sums: The number of fitted points and their exact sum.
        axes, variances: The unit eigenvectors and eigenvalues of the covariance matrix, in
            descending eigenvalue order.
        total_variance: The trace of the population covariance matrix (divisor ``count``).
        identity_error: The largest measured absolute difference between an entry of the whitened
            points' covariance matrix and the identity matrix.
    """

    scale: int
    offset: int
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls, vectors: DataFrame, components: int, scale: int = 256, offset: int = 0
    ) -> "Whitening":
        """Fit up to ``components`` principal axes on all distinct points."""
        if components < 1:
            raise ValueError("components must be at least 1")
        spark = vectors.sparkSession
        with tasks.job_scope(spark):
            points = materialize(
                lattice.quantize_vectors(vectors, scale, offset)[["point"]].distinct()
            )
            width = _most_common_length(points)
            points = points.where(size("point") == width)
            count, sums, scatter = _scatter_statistics(
                points, _gram_upper_triangle, width
            )
            eigenpairs = _principal_axes(spark, scatter, components)
            divisor = max(count, 1) ** 2
            variance_stats = (
                eigenpairs[:, 0] / float(divisor),
                scatter.trace() / divisor,
            )
            model = cls(scale, offset, count, sums, eigenpairs[:, 1:], *variance_stats)
            return replace(model, identity_error=_identity_error(points, model))

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def whiten(self, points: np.ndarray) -> np.ndarray:
        """Return whitened coordinates, subtracting the mean's integer part before any rounding."""
        mean_int = self.sums // self.count
        mean_frac = self.sums % self.count / self.count
        centered = (points - mean_int.astype(np.int64)) - mean_frac.astype(float)
        return np.einsum("ij,kj->ik", centered, self.axes) / np.sqrt(self.variances)

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """Return the exact sum of ``(count * x - sums) ** 2`` for each point ``x``."""
        bound = lattice.max_abs(points) + 1
        dtype = lattice.select_integer_dtype(bound * (bound + np.abs(self.sums)).sum())
        points = points.astype(dtype, copy=False)
        sq_norms = (points * points).sum(axis=1)
        dots = points @ self.sums.astype(dtype)
        point_terms = self.count * (
            self.count * sq_norms.astype(object) - 2 * dots.astype(object)
        )
        return point_terms + (self.sums * self.sums).sum()

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``whitened`` coordinates and ``deviation`` for every finite vector.

        A deviation with more than 38 digits is null. A vector whose length differs from the fitted
        length keeps its row, with a null deviation and null for each coordinate.
        """
        width = len(self.sums)
        is_valid = size("point") == width
        points = lattice.quantize_vectors(vectors, self.scale, self.offset).select(
            "vec_id",
            is_valid.alias("fits"),
            when(is_valid, col("point"))
            .otherwise(array_repeat(lit(0), width))
            .alias("point"),
        )
        return tasks.map_partitions(
            points,
            partial(
                _whiten_batches, model=vectors.sparkSession.sparkContext.broadcast(self)
            ),
            f"vec_id long, whitened array<double>, deviation {lattice.EXACT_DECIMAL_TYPE}",
        )


def _whiten_batches(batches: tasks.Batches, model: Broadcast) -> tasks.Batches:
    for block, points in lattice.blocks(batches):
        is_valid = block["fits"].to_numpy(zero_copy_only=False)
        whitened = model.value.whiten(points)
        values = pa.array(
            whitened.ravel(), mask=np.repeat(~is_valid, whitened.shape[1])
        )
        offsets = pa.array(np.arange(len(points) + 1) * whitened.shape[1], pa.int32())
        deviations = np.where(is_valid, model.value.deviations(points), None)
        columns = [
            pa.ListArray.from_arrays(offsets, values),
            lattice.to_decimal_array(deviations),
        ]
        yield pa.record_batch(
            [block["vec_id"], *columns], ["vec_id", "whitened", "deviation"]
        )


def _whitened_gram(points: np.ndarray, model: Broadcast) -> np.ndarray:
    """Apply ``_gram_upper_triangle`` to the whitened points, encoded as three-digit fixed point."""
    digits, remainder = [], model.value.whiten(points)
    for _ in range(3):
        digits.append(np.rint(remainder))
        remainder = (remainder - digits[-1]) * _DIGIT_BASE
    return _gram_upper_triangle(np.hstack(digits).astype(np.int64))


def _identity_error(points: DataFrame, model: Whitening) -> float:
    """Return the largest absolute difference between the whitened covariance and the identity.

    The covariance is computed from integer sums, so it does not depend on row order.
    """
    if not (num_axes := len(model.axes)):
        return 0.0
    gram_fn = partial(
        _whitened_gram, model=points.sparkSession.sparkContext.broadcast(model)
    )
    count, _, scatter = _scatter_statistics(points, gram_fn, 3 * num_axes)
    digit_weights = np.kron([1, 1 / _DIGIT_BASE, 1 / _DIGIT_BASE**2], np.eye(num_axes))
    covariance = digit_weights @ (scatter / count**2).astype(float) @ digit_weights.T
    return float(np.abs(covariance - np.eye(num_axes)).max())
