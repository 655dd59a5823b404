"""Recover missing gene ids in probe-level studies from the rows that have one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    upper,
    when,
)

from genestrata.functions.numbers import whole_id
from genestrata.operators.scratch import materialize

# Columns used to look up a missing id, most reliable first.
LOOKUP_COLUMNS = ("gb_acc", "symbol")
RECOVERY_COLUMNS = ("geneid", *LOOKUP_COLUMNS)


def recover_gene_ids(studies: DataFrame) -> DataFrame:
    """Return every study row with its integer ``geneid`` and that id's ``id_source``.

    A missing id is filled from the first lookup column whose value maps, case-insensitively, to
    exactly one id across all studies. Otherwise ``id_source`` is ``ambiguous`` if a value maps to
    multiple ids, or ``unknown`` if nothing matches.
    """
    output_columns = ["series_id", "line_no", "symbol", "gb_acc"]
    rows = materialize(
        studies.select(*output_columns, whole_id("geneid").alias("geneid"))
    )
    with_id = rows.filter(isnotnull("geneid"))
    missing_id = rows.filter(isnull("geneid"))
    for column in LOOKUP_COLUMNS:
        unique_id = when(F.min("geneid") == F.max("geneid"), F.min("geneid")).alias(
            f"id_{column}"
        )
        lookup = with_id.dropna(subset=column).groupBy(upper(column).alias("clue"))
        lookup = materialize(lookup.agg(unique_id, lit(True).alias(f"has_{column}")))
        # Salt null keys to avoid skew. The salt never matches: no cleaned text starts with a space.
        null_key_salt = concat_ws(" ", lit(""), "line_no")
        missing_id = missing_id.withColumn(
            "clue", coalesce(upper(column), null_key_salt)
        )
        missing_id = missing_id.join(lookup, "clue", "left")
    id_source = coalesce(
        *(when(isnotnull(f"id_{column}"), column) for column in LOOKUP_COLUMNS),
        *(when(col(f"has_{column}"), "ambiguous") for column in LOOKUP_COLUMNS),
        lit("unknown"),
    )
    recovered = missing_id.select(
        *output_columns,
        coalesce(*(f"id_{column}" for column in LOOKUP_COLUMNS)),
        id_source,
    )
    return with_id.withColumn("id_source", lit("geneid")).union(recovered)
