"""Helpers for normalizing operator inputs that may have extra columns, nulls or duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from genestrata.errors import MissingColumnsError

KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_MAX_SEQUENCE_LENGTH = 2**14


def _positional_names(table: DataFrame) -> list[str]:
    return [f"_{index}" for index in range(len(table.columns))]


def project_with_row(table: DataFrame, **types: str) -> DataFrame:
    """Select the named columns, cast to ``types``, plus the original row as the struct ``row``.

    Columns are resolved by position, so other input column names cannot collide with these or
    with an operator's own. Spark prunes ``row`` unless it is used by ``restore_columns``.
    """
    if missing := [name for name in types if name not in table.columns]:
        raise MissingColumnsError(f"the input lacks the columns {missing}")
    selected_cols = (
        col(f"_{table.columns.index(name)}").cast(data_type).alias(name)
        for name, data_type in types.items()
    )
    return table.toDF(*_positional_names(table)).select(
        *selected_cols, struct(*_positional_names(table)).alias("row")
    )


def restore_columns(projected_df: DataFrame, table: DataFrame) -> DataFrame:
    """Restore the original columns of ``table`` on rows derived from ``project_with_row``."""
    return projected_df.select("row.*").toDF(*table.columns)


def documents(docs: DataFrame, **extra_types: str) -> DataFrame:
    """Project documents to ``doc_id``, ``text``, ``row``, the UTF-8 ``body`` and a join ``key``.

    Null text becomes an empty string. Results are joined back on ``key``, which is never null
    and distinguishes different texts that share a ``doc_id``.
    """
    text = coalesce("text", lit(""))
    key = struct("doc_id", xxhash64(text).alias("text_hash"))
    projected_df = project_with_row(docs, doc_id="long", text="string", **extra_types)
    return projected_df.withColumns(
        {"text": text, "body": text.cast("binary"), "key": key}
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per ``key``. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def explode_range(
    df: DataFrame, count: Column, name: str, spread: bool = True
) -> DataFrame:
    """Repeat each row ``count`` times, with a zero-based index in the column ``name``.

    Indices are generated in chunks of bounded size. If ``spread`` is true, the chunks are
    repartitioned across tasks.
    """
    last_index = count.cast("long") - 1
    chunk_starts = sequence(
        lit(0).cast("long"), last_index, lit(_MAX_SEQUENCE_LENGTH).cast("long")
    )
    chunks = df.filter(last_index >= 0).withColumn("_first", explode(chunk_starts))
    if spread:
        chunks = chunks.repartition(*chunks.columns)
    indices = sequence(
        "_first", least(col("_first") + _MAX_SEQUENCE_LENGTH - 1, last_index)
    )
    return chunks.withColumn(name, explode(indices)).drop("_first")


def coalesce_to_empty_array(array_col: str) -> Column:
    """Replace nulls in ``array_col``, such as those from a left join, with empty arrays."""
    return coalesce(array_col, array())
