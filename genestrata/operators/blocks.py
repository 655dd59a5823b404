"""Apply NumPy functions to groups of vectors in bounded-size blocks."""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from genestrata.operators.partitioning import shuffle_partition_count
from genestrata.operators.scratch import materialize, materialize_measured

BLOCK_ROWS = 4096


def runs_on_executors(function: Callable) -> Callable:
    """Pickle ``function``'s module by value so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def apply_to_blocks(
    df: DataFrame,
    keys: Sequence[str],
    work: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``applyInPandas`` on each block. The caller must bound the block size.

    The partition count is fixed because the work is compute-heavy relative to its input size.
    Adaptive query execution (AQE) coalesces by bytes and would put many blocks in one task.
    """
    partitioned_df = df.repartition(shuffle_partition_count(df.sparkSession), *keys)
    return partitioned_df.groupBy(*keys).applyInPandas(work, schema)


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_col: str,
    work: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``work`` to tiles covering each ``left``/``right`` row pair with equal ``keys`` once.

    For each key, both sides are hashed on ``id_col`` into blocks of about ``block_rows`` rows, and
    a tile pairs one block from each side. Both inputs are read twice, so materialize them first.
    """

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(count("*") / block_rows).alias(output_col))

    grid_sizes = materialize(
        count_blocks(left, "_rows").join(count_blocks(right, "_columns"), list(keys))
    )
    tile_keys = [*keys, "_row", "_column"]
    input_cols = (left.columns, right.columns)

    def group_by_tile(df: DataFrame, salt_axis: str, replica_axis: str):
        salted_df = df.join(grid_sizes, list(keys)).withColumn(
            salt_axis, pmod(xxhash64(id_col), f"{salt_axis}s")
        )
        replicated_df = salted_df.withColumn(
            replica_axis, explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
        )
        # toDF assigns new attribute IDs, avoiding ambiguous columns if both sides share a source.
        partitioned_df = replicated_df.toDF(*replicated_df.columns).repartition(
            shuffle_partition_count(df.sparkSession), *tile_keys
        )
        return partitioned_df.groupBy(*tile_keys)

    def process_tile(left_pdf: pd.DataFrame, right_pdf: pd.DataFrame) -> pd.DataFrame:
        if left_pdf.empty or right_pdf.empty:
            return pd.DataFrame()
        return work(left_pdf[input_cols[0]], right_pdf[input_cols[1]])

    cogrouped = group_by_tile(left, "_row", "_column").cogroup(
        group_by_tile(right, "_column", "_row")
    )
    return cogrouped.applyInPandas(process_tile, schema)


@runs_on_executors
def as_matrix(block: pd.DataFrame) -> np.ndarray:
    """Stack a block's ``point`` column into a matrix with rows sorted by ``point_id``."""
    return np.stack(block.sort_values("point_id")["point"].to_numpy())


def reduce_groups_to_block(
    points: DataFrame,
    group_col: str,
    summarize: Callable[[np.ndarray], np.ndarray],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Reduce each group of ``(group_col, point_id, point)`` rows until it fits in one block.

    Oversized groups are repeatedly hashed into blocks, and each block is replaced by the smaller
    set of points returned by ``summarize``. Groups that already fit are left unchanged.
    """

    def summarize_block(block: pd.DataFrame) -> pd.DataFrame:
        summary = summarize(as_matrix(block))
        if 2 * len(summary) > block_rows:
            raise ValueError(f"summaries of {len(summary)} points need larger blocks")
        ids = [f"{block['block'].iloc[0]}/{index}" for index in range(len(summary))]
        return pd.DataFrame(
            {
                group_col: block[group_col].iloc[0],
                "point_id": ids,
                "point": list(summary),
            }
        )

    schema = f"{group_col} string, point_id string, point array<double>"
    while True:
        oversized_groups, metrics = materialize_measured(
            points.groupBy(group_col).count().where(col("count") > block_rows),
            groups=count("*"),
        )
        if not metrics["groups"]:
            return points
        block_id = pmod(xxhash64("point_id"), ceil(col("count") / block_rows))
        blocked_points = points.join(oversized_groups, group_col).withColumn(
            "block", block_id
        )
        summaries = apply_to_blocks(
            blocked_points, [group_col, "block"], summarize_block, schema
        )
        points = materialize(
            summaries.unionByName(points.join(oversized_groups, group_col, "left_anti"))
        )
