"""Select the first or top N rows per group, reducing data both before and after the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, min_by, row_number, struct

from genestrata.operators.ordered import Order, with_place_in_group

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, **aggregates: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ascending ``order``.

    Unlike ``dropDuplicates``, the result does not depend on partitioning. ``aggregates`` adds
    columns computed over all rows with the same key.
    """
    non_key_columns = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*non_key_columns), struct(*order)).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(first_row, *(value.alias(name) for name, value in aggregates.items()))
        .select(*(n if n in keys else f"_first.{n}" for n in df.columns), *aggregates)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_column: str
) -> DataFrame:
    """Keep the first ``limit`` rows of each group by ``order`` and add their 1-based rank.

    Up to the window group limit threshold, Spark applies the ``row_number`` limit in each task
    before the shuffle, which shrinks skewed groups early. Above it, groups are sorted across tasks
    instead. Keys must not be null.
    """
    if limit <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        window = Window.partitionBy(*keys).orderBy(*order)
        ranked = df.withColumn(rank_column, row_number().over(window))
    else:
        ranked = with_place_in_group(df, keys, order, rank_column)
    rank = col(rank_column)
    return ranked.filter(rank <= limit).select(*df.columns, rank.cast("int"))
