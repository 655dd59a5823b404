"""Generic helpers for cleaning DataFrames and conforming them to a schema."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType

from genestrata.errors import MissingColumnsError
from genestrata.functions.text import cleaned, named


def clean_text_columns(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    clean: Callable[[Column], Column] = cleaned,
) -> DataFrame:
    """Trim strings and convert missing-value markers to null, in all string columns by default."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    return df.withColumns({name: clean(named(name)) for name in columns})


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are null in every column."""
    not_null_checks = (named(name).isNotNull() for name in df.columns)
    return df.filter(reduce(lambda left, right: left | right, not_null_checks))


def drop_incomplete_rows(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any required column. Columns not in ``df`` are ignored."""
    not_null_checks = (
        named(name).isNotNull() for name in required if name in df.columns
    )
    return df.filter(
        reduce(lambda left, right: left & right, not_null_checks, lit(True))
    )


def has_rows(df: DataFrame) -> bool:
    """Return whether ``df`` has any rows. Unlike ``isEmpty``, this scans one partition first."""
    return bool(df.select(lit(1)).take(1))


def non_empty_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` that have at least one non-null value.

    Short-circuits as soon as Spark finds a row with all of ``columns`` populated. The full
    non-null counts are computed only if there is no such row.
    """
    selected_df = df.select(*map(named, columns))
    if has_rows(drop_incomplete_rows(selected_df, columns)):
        return list(columns)
    counts = selected_df.agg(*(F.count(named(name)) for name in columns)).first()
    return [name for name, count in zip(columns, counts) if count]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row."""
    return select_existing(df, non_empty_columns(df, df.columns))


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``, in the order given."""
    return df.select(*(named(name) for name in columns if name in df.columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.select(
        *(
            (named(field.name) if field.name in existing_cols else lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` listing any missing ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )
    return df


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
