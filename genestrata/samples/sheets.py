"""Clean wide-format sample sheets, which have one column per attribute."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
    zip_with,
)

from genestrata.functions.text import clean_cell, named
from genestrata.operators.cleaning import clean_text_columns
from genestrata.operators.scratch import materialize
from genestrata.operators.selection import top_per_group
from genestrata.samples import silver
from genestrata.samples.characteristics import COLUMN_PREFIX, with_characteristics
from genestrata.studies import bronze

SHEET_SUFFIX = "_family.csv"


def extract_sample_sheets(bronze_df: DataFrame) -> DataFrame:
    """Return the data rows of all sample sheets, with a column per attribute and ``all_cells``."""
    df = bronze.data_rows(bronze_df).filter(
        col("bronze_source_file").endswith(SHEET_SUFFIX)
    )
    cells = zip_with(
        bronze.column_names(),
        "cells",
        lambda name, cell: when(name != "ingested_at", clean_cell(cell)),
    )
    return df.withColumn("cells", cells).select(
        "bronze_source_file",
        "line_no",
        *(bronze.cell_under(name).alias(name) for name in silver.ATTRIBUTES),
        col("cells").alias("all_cells"),
    )


def _with_populated_flags(
    df: DataFrame, sheet_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``_has`` struct flagging which ``columns`` have any non-null value in the sheet."""
    df = materialize(df)
    populated_flags = struct(
        *((count(name) > 0).alias(name) for name in columns)
    ).alias("_has")
    return df.join(materialize(df.groupBy(sheet_col).agg(populated_flags)), sheet_col)


def clean_sheets(
    sheets: DataFrame,
    ingested_at: str,
    sheet_col: str = "bronze_source_file",
    order_col: str = "line_no",
    status_keys: Sequence[str] = silver.STATUS_KEYS,
) -> DataFrame:
    """Return one row per sheet and sample, with the columns of ``silver.clean_samples``.

    ``sheets`` may have any subset of the attribute columns, plus extra columns. Each sheet is
    cleaned independently. Rows are deduplicated by sample ID, or by full row content if the sheet
    has no IDs, keeping the first by ``order_col``. Validation runs after deduplication and drops
    rows missing a provenance attribute that is populated elsewhere in the sheet.
    """
    missing_columns = {
        name: lit(None) for name in silver.ATTRIBUTES if name not in sheets.columns
    }
    string_casts = {name: col(name).cast("string") for name in silver.ATTRIBUTES}
    df = sheets.withColumns(missing_columns).withColumns(string_casts)
    data_fields = [
        (name, dtype) for name, dtype in df.dtypes if name not in (sheet_col, order_col)
    ]
    df = clean_text_columns(
        df, [name for name, dtype in data_fields if dtype == "string"]
    )
    row_hash = sha2(
        to_json(struct(*(named(name) for name, _ in data_fields))), 256
    ).alias("_whole")
    df = df.select(sheet_col, order_col, *silver.ATTRIBUTES, row_hash)

    dedup_key = when(col("_has.sample_id"), col("sample_id")).otherwise(col("_whole"))
    checks = (
        isnotnull(name) | ~col(f"_has.{name}") for name in silver.VALIDATED_ATTRIBUTES
    )
    flagged_df = _with_populated_flags(
        df, sheet_col, silver.VALIDATED_ATTRIBUTES
    ).withColumns(
        {
            "_identity": dedup_key,
            "_is_traced": reduce(lambda left, right: left & right, checks),
        }
    )
    deduped_df = top_per_group(
        flagged_df.dropna(subset="_identity"),
        [sheet_col, "_identity"],
        [order_col],
        1,
        "_n",
    )
    enriched_df = with_characteristics(
        deduped_df.drop("_has"), [*silver.CHARACTERISTICS, *status_keys]
    )
    status = coalesce(*(COLUMN_PREFIX + key for key in status_keys))
    samples = _with_populated_flags(
        enriched_df.withColumn("_status", status), sheet_col, ["_status"]
    ).withColumn(
        "char_clinical_status",
        when(col("_has._status"), col("_status")).otherwise(
            col("char_clinical_status")
        ),
    )
    return silver.to_silver_schema(
        samples.filter("_is_traced"), ingested_at, lineage=[sheet_col, order_col]
    )
