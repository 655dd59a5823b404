"""Pivot key-value rows into records with a dynamic set of attributes.

A single aggregation collects each record's pairs into a VARIANT *document*, from which columns are
projected. The cost therefore scales with the number of pairs, not the number of distinct keys.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnotnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_variant_object,
    try_element_at,
    variant_get,
    when,
)

DOCUMENT_COLUMN = "attributes"
MAX_COLUMNS = 200


def _deduplicate_names(
    names: Iterable[str], existing_names: Iterable[str]
) -> Iterator[str]:
    """Add a numeric suffix to names already in use, ignoring case as Spark and Parquet do."""
    seen = {name.lower() for name in existing_names}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen.add(unique_name.lower())
        yield unique_name


def to_documents(
    df: DataFrame, id_columns: Sequence[str], key: str, value: str
) -> DataFrame:
    """Group by ``id_columns`` and collect the string values by key into a VARIANT document.

    Keys must be unique within a group. A row with a null key contributes only its ID columns.
    """
    entries = collect_list(when(isnotnull(key), struct(key, value)))
    document = to_variant_object(map_from_entries(sort_array(entries)))
    return df.groupBy(*id_columns).agg(document.alias(DOCUMENT_COLUMN))


def field(key: str, document: str = DOCUMENT_COLUMN) -> Column:
    """Return the document's string value for this exact key, or null if it is missing."""
    if key and not {'"', "?"} & set(key):
        return variant_get(document, f'$["{key}"]', "string")
    # This key cannot be expressed as a variant path, so fall back to a map lookup.
    return try_element_at(col(document).cast("map<string, string>"), lit(key))


def most_frequent_keys(df: DataFrame, key: str, limit: int = MAX_COLUMNS) -> list[str]:
    """Return up to ``limit`` most frequent keys, sorted by key. Ties are broken by key order."""
    counts = df.dropna(subset=key).groupBy(key).count()
    return sorted(row[0] for row in counts.orderBy(desc("count"), key).take(limit))


def extract_document_fields(
    documents: DataFrame, keys: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Add a column per key before ``DOCUMENT_COLUMN``. Duplicate names get ``_2``, ``_3``, etc."""
    column_names = _deduplicate_names((prefix + key for key in keys), documents.columns)
    fields = (field(key).alias(name) for key, name in zip(keys, column_names))
    return documents.select(
        *documents.drop(DOCUMENT_COLUMN).columns, *fields, DOCUMENT_COLUMN
    )


def pivot_to_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    key: str,
    value: str,
    pivot_keys: Sequence[str] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Pivot to one row per ID, with a column for each of ``pivot_keys`` and then the document.

    ``pivot_keys`` defaults to ``most_frequent_keys``. ``DOCUMENT_COLUMN`` always retains every key.
    """
    pivot_keys = most_frequent_keys(df, key) if pivot_keys is None else pivot_keys
    return extract_document_fields(
        to_documents(df, id_columns, key, value), pivot_keys, prefix
    )
