"""Bronze data as plain CSV: one table per raw file, preserving its columns and row order.

Files have different schemas, so Spark's CSV writer would need one job per file. Instead, a single
expression serializes all records, which are written as text. A table consists of its part files
in name order, and the first part file starts with the header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_union,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    find_in_set,
    format_string,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from genestrata.errors import MissingInputError
from genestrata.functions.delimited import COMMA, join_fields, split_fields
from genestrata.functions.text import null_if_marker
from genestrata.operators.multiline import join_records
from genestrata.operators.ordered import PLACE, SPAN, span_offsets, with_place_in_group
from genestrata.operators.projection import with_columns_once
from genestrata.operators.scratch import materialize
from genestrata.studies.bronze import column_names
from genestrata.studies.routing import BRONZE_PREFIX

SOURCE_FILE_COLUMN = "bronze_source_file"
INGESTED_AT_COLUMN = "ingested_at"


def _header_field_struct(name: Column, place: Column) -> Column:
    resolved_name = when(name == "", format_string("Unnamed: %d", place)).otherwise(
        name
    )
    return struct(
        (name == "").alias("was_empty"),
        place.alias("place"),
        resolved_name.alias("name"),
    )


def _deduplicate_names(names: Column) -> Column:
    """Rename duplicate names by appending the first unused suffix: ``.1``, ``.2``, and so on."""

    def append_unique(acc: Column, name: Column) -> Column:
        suffixes = sequence(lit(1), size(names))
        candidates = transform(suffixes, lambda suffix: concat_ws(".", name, suffix))
        unused_name = get(array_except(candidates, concat(names, acc)), 0)
        return array_append(
            acc, when(array_contains(acc, name), unused_name).otherwise(name)
        )

    return aggregate(names, array().cast("array<string>"), append_unique)


def _build_header(names: Column) -> Column:
    """Build unique column names. Explicit names take priority over those generated for blanks."""

    def resolve_names(sorted_fields: Column) -> Column:
        renamed = arrays_zip(
            sorted_fields["place"],
            _deduplicate_names(sorted_fields["name"]).alias("name"),
        )
        return sort_array(renamed)["name"]

    return get(
        transform(
            array(sort_array(transform(names, _header_field_struct))), resolve_names
        ),
        0,
    )


def to_csv_records(bronze: DataFrame) -> DataFrame:
    """Serialize each file's header and data rows as CSV, range-partitioned and sorted for writing.

    The ingestion timestamp replaces a source ``ingested_at`` column, or else is appended last.
    """
    header = array_union(_build_header(column_names()), lit([INGESTED_AT_COLUMN]))
    width = size(split("layout", COMMA))
    timestamp_pos = coalesce(
        nullif(find_in_set(lit(INGESTED_AT_COLUMN), "layout"), lit(0)), width + 1
    )
    rows = with_columns_once(
        bronze.filter(col("status").isin("header", "data")), stamp_no=timestamp_pos
    )

    def get_value(position: Column) -> Column:
        cell_value = null_if_marker(get("cells", position - 1))
        return when(position == col("stamp_no"), col(INGESTED_AT_COLUMN)).otherwise(
            cell_value
        )

    values = transform(sequence(lit(1), greatest(width, "stamp_no")), get_value)
    record = join_fields(when(col("status") == "header", header).otherwise(values))
    return (
        rows.select(SOURCE_FILE_COLUMN, "line_no", record.alias("value"))
        .repartitionByRange(SOURCE_FILE_COLUMN, "line_no")
        .sortWithinPartitions(SOURCE_FILE_COLUMN, "line_no")
        .drop("line_no")
    )


def read_rows(
    spark: SparkSession,
    folder: str,
    multiline: bool = False,
    file_name: str | None = None,
) -> DataFrame:
    """The tables in ``folder``, or that of one raw file: ``bronze_source_file, row_no, cells``.

    Row 0 has the column names. Tables whose cells may hold line feeds need ``multiline``.
    """
    raw_lines = spark.read.schema(f"value string, {SOURCE_FILE_COLUMN} string").text(
        folder, lineSep="\n"
    )
    if file_name is not None:
        raw_lines = raw_lines.filter(
            col(SOURCE_FILE_COLUMN) == BRONZE_PREFIX + file_name
        )
    part_file = col("_metadata.file_name")
    split_key = struct(length(part_file), part_file, "_metadata.file_block_start")
    indexed = materialize(
        raw_lines.withColumns({SPAN: split_key, PLACE: monotonically_increasing_id()})
    )
    lines = indexed.join(
        materialize(span_offsets(indexed, [SOURCE_FILE_COLUMN])),
        [SOURCE_FILE_COLUMN, SPAN],
    ).select(
        col(SOURCE_FILE_COLUMN).alias("file_name"),
        (col(PLACE) + col("shift")).alias("line_no"),
        col("value").alias("line"),
    )
    if multiline:
        records = join_records(lines).withColumnRenamed("line_no", "first_line")
        lines = with_place_in_group(records, ["file_name"], ["first_line"], "line_no")
    cells = transform(
        split_fields("line", COMMA), lambda field: when(field != "", field)
    )
    return lines.select("file_name", col("line_no") - 1, cells).toDF(
        SOURCE_FILE_COLUMN, "row_no", "cells"
    )


def read_table(
    spark: SparkSession, folder: str, file_name: str, multiline: bool = False
) -> DataFrame:
    """Read one raw file's table from ``folder``, with its own column names and row order."""
    rows = read_rows(spark, folder, multiline, file_name)
    header = rows.filter("row_no = 0").first()
    if header is None:
        raise MissingInputError(f"{folder} has no table of {file_name}")
    columns = (
        get("cells", index).alias(name) for index, name in enumerate(header.cells)
    )
    return rows.filter("row_no > 0").orderBy("row_no").select(*columns)
