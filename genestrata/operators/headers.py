"""Detect each file's header in a DataFrame of numbered lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, when

from genestrata.functions.delimited import split_fields
from genestrata.operators.projection import with_columns_once


def find_headers(
    lines: DataFrame, source_col: str, separator: str, is_parseable: Column
) -> DataFrame:
    """Return the ``header_line_no`` and ``columns`` of each source's first parseable line.

    ``last_line`` is the last parseable line, or null if that is the header. All three are null
    if no line is parseable. Partial aggregation keeps only each task's candidate lines per file,
    so shuffle size does not depend on file length.
    """
    has_body = F.min("candidate") < F.max("candidate")
    return (
        with_columns_once(lines, candidate=when(is_parseable, col("line_no")))
        .groupBy(source_col)
        .agg(
            F.min("candidate").alias("header_line_no"),
            min_by("line", "candidate").alias("header"),
            when(has_body, max_by("line", "candidate")).alias("last_line"),
        )
        .withColumn("columns", split_fields("header", separator))
        .drop("header")
    )
