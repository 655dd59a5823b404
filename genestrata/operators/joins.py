"""Skew-resistant joins for data with hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from genestrata.operators.partitioning import shuffle_partition_count

TILE_SIDE = 256
MAX_HOT_KEYS = 4096

_SALTS_PER_TASK = 8


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that was aggregated to one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join have
    their own shuffle. An aggregate on the join keys is already partitioned by them and gets none,
    so a hot key would end up in one task. Repartitioning the lookup by a hash of the keys forces
    that shuffle and, unlike round-robin repartitioning, is deterministic across task retries.

    Spark still broadcasts the lookup if its runtime size allows, but only after it has started
    shuffling ``df``. If ``df`` is much larger, materialize the lookup and use a plain join instead.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(lookup.repartition(xxhash64(*keys)), keys, how)


def join_lookup_salted(
    df: DataFrame, lookup: DataFrame, key: str, salt: Sequence[str]
) -> DataFrame:
    """Left join like ``join_lookup``, but using salting instead of a broadcast or AQE.

    A hash of the ``salt`` columns spreads each key's rows over a few salt values per task. Each
    ``lookup`` row is replicated only for the salt values that actually occur with its key.
    """
    num_salts = _SALTS_PER_TASK * shuffle_partition_count(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(*salt), lit(num_salts)))
    salted_lookup = salted_df.select(key, "_salt").distinct().join(lookup, key)
    return salted_df.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def lookup_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    value_col: str,
    salt: Sequence[str],
    pre_shuffle_exprs: Mapping[str, Column] | None = None,
    commonest: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left join ``value_col`` from ``lookup`` on ``keys``, broadcasting hot keys to avoid skew.

    ``lookup`` must have one narrow row per key, with a non-null ``value_col`` and the key's row
    ``count``. The ``commonest`` most frequent keys are resolved by a broadcast join, and their rows
    are salted on the ``salt`` columns for the shuffle join that resolves the rest. No remaining
    key accounts for more than ``1 / commonest`` of the rows.

    ``pre_shuffle_exprs`` replaces columns between the two joins. Use it to reduce shuffle size by
    clearing data that rows resolved by the broadcast join no longer need.
    """
    hot_lookup = (
        lookup.orderBy(desc("count"), *keys).limit(commonest).select(*keys, value_col)
    )
    salt_expr = when(isnull(value_col), xxhash64(*keys)).otherwise(xxhash64(*salt))
    hot_joined_df = df.join(broadcast(hot_lookup), list(keys), "left")
    fallback_lookup = lookup.select(
        *keys, xxhash64(*keys).alias("_slot"), col(value_col).alias("_other")
    )
    return (
        hot_joined_df.withColumns({"_slot": salt_expr, **(pre_shuffle_exprs or {})})
        .join(fallback_lookup, [*keys, "_slot"], "left")
        .select(*df.columns, coalesce(value_col, "_other").alias(value_col))
    )


def self_join_pairs(
    df: DataFrame, keys: Sequence[str], id_col: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Self-join on ``keys``, returning structs ``a`` and ``b`` with ``a[id_col] < b[id_col]``.

    This is the candidate generation step of a similarity join; callers prune the most frequent
    keys first. Remaining large groups are split into a triangular grid of tiles with about
    ``tile_side`` rows per side, so a task processes only one tile of a group at a time.
    """
    block_counts = (
        df.groupBy(*keys)
        .count()
        .filter(col("count") > 1)
        .select(*keys, ceil(col("count") / tile_side).alias("_strips"))
    )
    salted_df = join_lookup(df, block_counts, keys).withColumn(
        "_strip", pmod(xxhash64(id_col), "_strips")
    )
    payload = struct(*(name for name in df.columns if name not in keys))
    left_df = salted_df.select(
        *keys,
        col("_strip").alias("_row"),
        explode(sequence("_strip", col("_strips") - 1)).alias("_column"),
        payload.alias("_x"),
    )
    right_df = salted_df.select(
        *keys,
        explode(sequence(lit(0), "_strip")).alias("_row"),
        col("_strip").alias("_column"),
        payload.alias("_y"),
    )
    x, y = col("_x"), col("_y")
    is_ordered = x[id_col] < y[id_col]
    return (
        left_df.join(right_df, [*keys, "_row", "_column"])
        .filter((col("_row") != col("_column")) | is_ordered)
        .select(
            *keys,
            when(is_ordered, x).otherwise(y).alias("a"),
            when(is_ordered, y).otherwise(x).alias("b"),
        )
    )
