"""Parse the data tables embedded in sample records into long-format probe measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    min_by,
    split,
    transform,
    when,
)

from genestrata.functions.delimited import TAB
from genestrata.functions.numbers import number
from genestrata.functions.text import cleaned, trimmed
from genestrata.operators.ordered import assign_spans_by_position, with_running_max
from genestrata.operators.projection import with_columns_once
from genestrata.operators.scratch import materialize
from genestrata.samples.records import (
    RECORD_KEYS,
    SAMPLE_PREFIX,
    SECTION_PREFIX,
    parse_sample_attributes,
)

# SOFT markers that delimit a sample's data table, and the source header for each output column.
TABLE_BEGIN_MARKER = "!sample_table_begin"
TABLE_END_MARKER = "!sample_table_end"
HEADERS = {"probe_id": "ID_REF", "value": "VALUE"}


def _extract_table_lines(lines: DataFrame) -> DataFrame:
    """Return each sample table's header and data lines, tagged with its starting ``table_line``."""
    line, line_no = col("line"), col("line_no")
    is_boundary = line.startswith(SECTION_PREFIX) | line.isin(
        TABLE_BEGIN_MARKER, TABLE_END_MARKER
    )
    is_content = line.rlike(r"\A[^#!]")
    filtered_lines = with_columns_once(lines, line=trimmed("line")).filter(
        is_boundary | is_content
    )
    tagged_lines = with_running_max(
        assign_spans_by_position(filtered_lines, "line_no"),
        ["file_name"],
        "line_no",
        section_line=when(line.startswith(SECTION_PREFIX), line_no),
        record_line=when(line.startswith(SAMPLE_PREFIX), line_no),
        boundary_line=when(is_boundary, line_no),
        table_line=when(line == TABLE_BEGIN_MARKER, line_no),
    )
    is_in_table = "section_line = record_line AND boundary_line = table_line AND line_no > table_line"
    return tagged_lines.filter(is_in_table).select(
        *RECORD_KEYS, "table_line", "line_no", "line"
    )


def sample_measurements(lines: DataFrame) -> DataFrame:
    """Return one row per sample table data line, with its probe ID, text value and numeric value.

    Each table has its own header. Quotes are treated as literal text, and probes are not
    deduplicated.
    """
    table_keys = [*RECORD_KEYS, "table_line"]
    table_lines = materialize(_extract_table_lines(lines))
    header_names = transform(
        split(min_by("line", "line_no"), TAB), lambda name: trimmed(name)
    )
    column_indexes = (
        (array_position(header_names, header) - 1).cast("int").alias(column)
        for column, header in HEADERS.items()
    )
    sample_ids = parse_sample_attributes(lines, ["sample_id"]).select(
        *RECORD_KEYS, col("value").alias("sample_id")
    )
    headers = table_lines.groupBy(*table_keys).agg(
        F.min("line_no").alias("header_line"), *column_indexes
    )
    joined_df = table_lines.join(
        materialize(headers.join(sample_ids, list(RECORD_KEYS))), table_keys
    )
    fields = {column: get(split("line", TAB), column) for column in HEADERS}
    parsed_df = with_columns_once(joined_df.filter("line_no > header_line"), **fields)
    return with_columns_once(
        parsed_df, **{column: cleaned(column) for column in HEADERS}
    ).select(
        "file_name",
        "line_no",
        "record_line",
        "sample_id",
        *HEADERS,
        number("value").alias("value_numeric"),
    )
