"""Parse sample records from numbered SOFT metadata lines.

A record starts at ``^SAMPLE = <id>``, contains ``!Sample_<attribute> = <value>`` lines, and ends
at the next line starting with ``^``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    nullif,
    substr,
    when,
)

from genestrata.functions.text import split_once, trimmed
from genestrata.operators.ordered import assign_spans_by_position, with_running_max
from genestrata.operators.projection import with_columns_once
from genestrata.operators.reshaping import pivot_to_columns

RECORD_KEYS = ("file_name", "record_line")

# SOFT line prefixes, and the separator used to concatenate the values of a repeated attribute.
SECTION_PREFIX = "^"
SAMPLE_PREFIX = "^SAMPLE ="
ATTRIBUTE_PREFIX = "!Sample_"
VALUE_SEPARATOR = " || "


def extract_record_lines(
    lines: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Return each record's trimmed header and attribute lines, tagged with its ``record_line``.

    A line belongs to a record if the most recent section header is a sample header. Data tables,
    which make up most of a real file, are filtered out before the shuffle. If ``names`` is given,
    so are attributes that do not start with one of those names.
    """
    line, line_no = col("line"), col("line_no")
    is_selected_attribute = line.startswith(ATTRIBUTE_PREFIX)
    if names is not None:
        is_selected_attribute &= line.rlike(
            rf"\A{ATTRIBUTE_PREFIX}(?:{'|'.join(map(re.escape, names))})"
        )
    filtered_lines = with_columns_once(lines, line=trimmed("line")).filter(
        line.startswith(SECTION_PREFIX) | is_selected_attribute
    )
    tagged_lines = with_running_max(
        assign_spans_by_position(filtered_lines, "line_no"),
        ["file_name"],
        "line_no",
        section_line=when(line.startswith(SECTION_PREFIX), line_no),
        record_line=when(line.startswith(SAMPLE_PREFIX), line_no),
    )
    return tagged_lines.filter(col("section_line") == col("record_line")).select(
        *RECORD_KEYS, "line_no", "line"
    )


def parse_sample_attributes(
    lines: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per record and attribute, concatenating repeated values in line order.

    Every record has a ``sample_id`` row, with an empty string if the ID is missing. If ``names``
    is given, only those attributes are returned.
    """
    name, value = split_once("line", "=")
    is_header = col("line_no") == col("record_line")
    attribute = when(is_header, "sample_id").otherwise(
        substr(name, lit(len(ATTRIBUTE_PREFIX) + 1))
    )
    concatenated_values = expr(
        f"listagg(value, '{VALUE_SEPARATOR}') WITHIN GROUP (ORDER BY line_no)"
    )
    record_lines = extract_record_lines(lines, names)
    attributes = (
        with_columns_once(
            record_lines, attribute=attribute, value=nullif(value, lit(""))
        )
        .filter(is_header | isnotnull("value"))
        .groupBy(*RECORD_KEYS, "attribute")
        .agg(coalesce(concatenated_values, lit("")).alias("value"))
    )
    return (
        attributes
        if names is None
        else attributes.filter(col("attribute").isin(*names))
    )


def pivot_sample_attributes(
    attributes: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Pivot ``names`` (default: most frequent attributes) to columns, plus a VARIANT of all."""
    return pivot_to_columns(attributes, RECORD_KEYS, "attribute", "value", names)
