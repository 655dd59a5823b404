"""A skew-resistant many-to-many join on an integer key that still benefits from bucketing.

A bucketed join avoids a shuffle but assigns each bucket to a single task, which adaptive query
execution (AQE) cannot split. AQE also cannot predict join fan-out. This module therefore first
counts the output pairs per key, reading only the key column. Hot keys that far exceed the per-task
average, along with null keys, are joined separately on a salted grid of tiles sized from the counts.
"""

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from genestrata.functions.text import named
from genestrata.operators.cleaning import stack
from genestrata.operators.partitioning import shuffle_partition_count
from genestrata.operators.projection import with_columns_once

KEY = "join_key"

_TILES_PER_TASK = 8
_MIN_TILE_PAIRS = 2**9
# Keys with fewer output pairs than this are not worth splitting across tasks.
_MIN_CROWDED_PAIRS = 2**17


class Keyed(NamedTuple):
    """A table split into rows with a non-null ``KEY`` and rows with a null ``KEY``.

    ``in_buckets`` has the same rows as ``with_key``. If the table is bucketed, only ``in_buckets``
    uses a bucketed scan (one task per bucket).
    """

    with_key: DataFrame
    without_key: DataFrame
    in_buckets: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: Column) -> "Keyed":
        """Add ``key`` as the ``KEY`` column and split ``rows`` on whether it is null."""
        keyed_df = with_columns_once(rows, **{KEY: key})
        with_key = keyed_df.filter(isnotnull(KEY))
        return cls(with_key, keyed_df.filter(isnull(KEY)), with_key)

    def whole(self) -> DataFrame:
        """Return all rows, dropping the ``KEY`` column."""
        return self.with_key.union(self.without_key).drop(KEY)

    def select(self, *columns: Column | str) -> "Keyed":
        """Select ``KEY`` and ``columns`` from each DataFrame."""
        return Keyed(*(df.select(KEY, *columns) for df in self))


class Grid(NamedTuple):
    """Salting grid for one key: ``rows`` salt values on the left and ``columns`` on the right."""

    key: int | None
    rows: int
    columns: int

    @classmethod
    def sized(
        cls, key: int | None, left: int, right: int, pairs_per_tile: float
    ) -> "Grid":
        """Return the grid that minimizes row replication for the target ``pairs_per_tile``."""
        num_tiles = math.ceil(left * right / pairs_per_tile)
        grid_rows = max(
            1, min(round(math.sqrt(num_tiles * left / right)), num_tiles, left)
        )
        return cls(key, grid_rows, min(math.ceil(num_tiles / grid_rows), right))


def plan_salt_grids(left: Keyed, right: Keyed, match_missing: bool) -> list[Grid]:
    """Plan salting grids for the null key and the hot keys, which number fewer than the tasks."""
    num_tasks = shuffle_partition_count(left.with_key.sparkSession)
    observation = Observation()
    is_left = col("is_left")
    keys_df = stack(
        df.select(KEY, lit(is_left_side).alias("is_left"))
        for is_left_side, side in ((True, left), (False, right))
        for df in (
            (side.with_key, side.without_key) if match_missing else (side.with_key,)
        )
    )
    top_keys = (
        keys_df.groupBy(KEY)
        .agg(count_if(is_left).alias("left"), count_if(~is_left).alias("right"))
        .withColumn("pairs", col("left").cast("double") * col("right"))
        .observe(observation, F.sum("pairs").alias("pairs"))
        .orderBy(isnotnull(KEY), desc("pairs"))
        .take(num_tasks + 1)
    )
    pairs_per_task = observation.get["pairs"] / num_tasks if top_keys else 0
    return [
        Grid.sized(
            key,
            left_count,
            right_count,
            max(pairs_per_task / _TILES_PER_TASK, _MIN_TILE_PAIRS),
        )
        for key, left_count, right_count, pair_count in top_keys
        if pair_count
        > (0 if key is None else max(2 * pairs_per_task, _MIN_CROWDED_PAIRS))
    ]


def _is_hot_key(grids: list[Grid]) -> Column:
    key_literals = ", ".join(f"{grid.key}L" for grid in grids if grid.key is not None)
    return expr(f"{KEY} IN ({key_literals})") if key_literals else lit(False)


def _replicate_to_tiles(
    side: Keyed, grids: list[Grid], salt_axis: str, replica_axis: str
) -> DataFrame:
    """Salt the rows of each grid's key on ``salt_axis`` and replicate them on ``replica_axis``."""
    spark = side.with_key.sparkSession
    grid_cols = ["_grid", "_key", "_rows", "_columns"]
    schema = pa.schema(dict.fromkeys(grid_cols, pa.int64()))
    grid_sizes = spark.createDataFrame(
        pa.table([range(len(grids)), *zip(*grids)], schema=schema)
    )
    skewed_df = side.with_key.filter(_is_hot_key(grids)).union(side.without_key)
    tile_id = expr(f"(_row * _columns + _column) * {len(grids)} + _grid AS _tile")
    return (
        skewed_df.join(broadcast(grid_sizes), col(KEY).eqNullSafe(col("_key")))
        .withColumn(
            salt_axis, pmod(xxhash64(*map(named, skewed_df.columns)), f"{salt_axis}s")
        )
        .withColumn(
            replica_axis, explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
        )
        .select(tile_id, *map(named, skewed_df.columns))
        .repartition(shuffle_partition_count(spark), "_tile")
    )


def skew_join(left: Keyed, right: Keyed, match_missing: bool) -> DataFrame:
    """Inner join on ``KEY``, salting hot keys. Null keys match each other if ``match_missing``."""
    grids = plan_salt_grids(left, right, match_missing)
    is_regular_key = ~_is_hot_key(grids)
    regular_pairs = left.in_buckets.filter(is_regular_key).join(
        right.in_buckets.filter(is_regular_key), KEY
    )
    if not grids:
        return regular_pairs
    right_tiles = (
        _replicate_to_tiles(right, grids, "_column", "_row").drop(KEY).hint("merge")
    )
    skewed_pairs = _replicate_to_tiles(left, grids, "_row", "_column").join(
        right_tiles, "_tile"
    )
    return regular_pairs.unionByName(skewed_pairs.drop("_tile"))
