"""Parse the free-form ``key: value`` characteristics that submitters attach to a sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    get,
    max_by,
    min_by,
    posexplode,
    reverse,
    split,
    struct,
    transform,
)

from genestrata.functions.text import normalized_key, split_once
from genestrata.operators.cleaning import stack
from genestrata.operators.projection import with_columns_once
from genestrata.operators.reshaping import DOCUMENT_COLUMN, pivot_to_columns
from genestrata.operators.scratch import materialize
from genestrata.samples.records import RECORD_KEYS, pivot_sample_attributes

CHARACTERISTICS_ATTRIBUTE = "characteristics_ch1"
COLUMN_PREFIX = "char_"


def split_values(column: Column | str) -> Column:
    """Split a ``||``-delimited string into an array, without trimming the elements."""
    return split(column, r"\|\|")


def _parse_key_value(piece: Column) -> Column:
    key, value = split_once(piece, ":")
    return struct(normalized_key(key).alias("char_key"), value.alias("char_value"))


def _has_key_and_value(pair: Column) -> Column:
    return (pair["char_key"] != "") & (pair["char_value"] != "")


def with_characteristics(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``char_<key>`` column per key to wide-format records, without a shuffle."""
    pairs = F.filter(
        transform(split_values(CHARACTERISTICS_ATTRIBUTE), _parse_key_value),
        _has_key_and_value,
    )
    reversed_pairs_df = with_columns_once(records, _pairs=reverse(pairs))

    def get_value(key: str) -> Column:
        index = array_position("_pairs.char_key", key) - 1
        return get("_pairs.char_value", index.cast("int"))

    columns = {COLUMN_PREFIX + key: get_value(key) for key in keys}
    return reversed_pairs_df.withColumns(columns).drop("_pairs")


def characteristics(attributes: DataFrame) -> DataFrame:
    """Return one row per record and normalized key, keeping the key's last non-empty value.

    Values are trimmed but not cleaned, because ``NA`` is a deliberate response from the submitter.
    """
    exploded_df = attributes.filter(
        col("attribute") == CHARACTERISTICS_ATTRIBUTE
    ).select(*RECORD_KEYS, posexplode(split_values("value")).alias("place", "piece"))
    return (
        with_columns_once(exploded_df, pair=_parse_key_value(col("piece")))
        .filter(_has_key_and_value(col("pair")))
        .groupBy(*RECORD_KEYS, "pair.char_key")
        .agg(max_by("pair.char_value", "place").alias("char_value"))
    )


def pivot_characteristics(
    attributes: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Pivot characteristics to one row per record, with ``char_`` columns and a VARIANT of all.

    ``keys`` selects the columns and defaults to the most frequent keys. ``attributes`` is scanned
    twice and must include each record's ``sample_id``.
    """
    records = attributes.filter(col("attribute") == "sample_id").select(*RECORD_KEYS)
    pairs = stack([characteristics(attributes), records])
    if keys is None:
        pairs = materialize(pairs)
    return pivot_to_columns(
        pairs, RECORD_KEYS, "char_key", "char_value", keys, COLUMN_PREFIX
    )


def build_sample_documents(attributes: DataFrame) -> DataFrame:
    """Return each record's ``sample_id``, with ``attributes`` and ``characteristics`` as VARIANT.

    The schema does not depend on which keys occur; use ``reshaping.field`` to extract a field.
    """
    characteristics_df = pivot_characteristics(attributes, []).withColumnRenamed(
        DOCUMENT_COLUMN, "characteristics"
    )
    return pivot_sample_attributes(attributes, ["sample_id"]).join(
        characteristics_df, list(RECORD_KEYS)
    )


def build_key_catalog(pairs: DataFrame) -> DataFrame:
    """Return each key's record, file and distinct value counts, and its most frequent value."""
    counts = materialize(pairs.groupBy("char_key", "char_value", "file_name").count())
    file_counts = counts.groupBy("char_key").agg(
        count_distinct("file_name").alias("file_count")
    )
    value_stats = (
        counts.groupBy("char_key", "char_value")
        .agg(F.sum("count").alias("records"))
        .groupBy("char_key")
        .agg(
            F.sum("records").alias("record_count"),
            count("*").alias("distinct_values"),
            min_by("char_value", struct(-col("records"), "char_value")).alias(
                "top_value"
            ),
            F.max("records").alias("top_count"),
        )
    )
    return value_stats.join(file_counts, "char_key").select(
        "char_key",
        "record_count",
        "file_count",
        "distinct_values",
        "top_value",
        "top_count",
    )
