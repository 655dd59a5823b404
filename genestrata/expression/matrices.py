"""Unpivot tab-separated matrices, each with its own header, into one long table of cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    get,
    least,
    lit,
    posexplode,
    size,
)

from genestrata.functions.delimited import TAB, is_well_quoted, split_fields
from genestrata.operators.headers import find_headers
from genestrata.operators.multiline import join_records
from genestrata.operators.ordered import assign_spans_by_position, with_running_sums
from genestrata.operators.projection import with_columns_once
from genestrata.operators.scratch import materialize

ACCESSION = "experiment_accession"

# The first two fields are always the gene ID and gene name, regardless of their header labels.
_NUM_GENE_FIELDS = 2
FIRST_VALUE_POSITION = _NUM_GENE_FIELDS + 1

BRONZE_COLUMNS = (
    "hit_rank",
    "line_no",
    "position",
    "experiment_accession",
    "experiment_type",
    "species",
    "gene_id",
    "gene_name",
    "comparison_label",
    "expression_value",
    "source_url",
    "ingested_at",
)


def _has_content() -> Column:
    return (col("line") != "") & ~col("line").startswith("#")


def is_parseable() -> Column:
    """Return whether a raw line is non-empty, correctly quoted and not a ``#`` comment."""
    return _has_content() & is_well_quoted("line", TAB)


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines split by line breaks in quoted fields into records, and materialize the result.

    Empty lines and comments are dropped first, even inside quotes. Each record keeps the line
    number of its first line.
    """
    return materialize(join_records(lines.filter(_has_content()), "accession", TAB))


def get_matrix_headers(lines: DataFrame, hits: DataFrame | None = None) -> DataFrame:
    """Return the ``find_headers`` result for each matrix, inner-joined to ``hits`` if given."""
    lines = lines.select(col("accession").alias(ACCESSION), "line_no", "line")
    headers = find_headers(lines, ACCESSION, TAB, is_parseable())
    return headers if hits is None else headers.join(hits, ACCESSION)


def gene_lines(
    lines: DataFrame,
    headers: DataFrame | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per parseable line that has values, with its ``fields`` and header columns.

    ``cells`` is the value count of the header or the line, whichever is shorter. ``headers`` is
    the materialized output of ``get_matrix_headers`` and is derived from ``lines`` by default.
    A matrix's lines are emitted once per matching header row. ``extra_columns`` lists additional
    columns of ``lines`` to pass through.
    """
    if headers is None:
        headers = materialize(get_matrix_headers(lines).drop("last_line"))
    data_lines = (
        lines.select(
            col("accession").alias(ACCESSION), "line_no", "line", *extra_columns
        )
        .join(headers, ACCESSION)
        .filter(is_parseable() & (col("line_no") > col("header_line_no")))
    )
    return (
        with_columns_once(data_lines, fields=split_fields("line", TAB))
        .withColumns(
            {
                "gene_id": get("fields", 0),
                "gene_name": get("fields", 1),
                "cells": least(size("fields"), size("columns")) - _NUM_GENE_FIELDS,
            }
        )
        .filter(col("cells") > 0)
        .drop("line", "header_line_no")
    )


def limit_cells(lines: DataFrame, matrix_key: str, max_cells: int | None) -> DataFrame:
    """Truncate gene lines to the first ``max_cells`` cells per ``matrix_key``, in row-major order.

    The cutoff may fall within a line. Only the cell counts are shuffled to compute it.
    """
    if max_cells is None:
        return lines
    if max_cells < 1:
        raise ValueError(
            f"max_cells must be at least 1, or None for no limit; got {max_cells}"
        )
    cell_counts = materialize(
        assign_spans_by_position(
            lines.select(matrix_key, "line_no", "cells"), "line_no"
        )
    )
    remaining = max_cells - (col("cells_so_far") - col("cells"))
    cutoffs = (
        with_running_sums(cell_counts, [matrix_key], "line_no", ["cells"])
        .filter(remaining.between(1, col("cells")))
        .select(
            matrix_key,
            col("line_no").alias("cut_line"),
            remaining.cast("int").alias("room"),
        )
    )
    limited_lines = lines.join(materialize(cutoffs), matrix_key, "left").filter(
        "(line_no > cut_line) IS NOT TRUE"
    )
    capped_count = expr("if(line_no = cut_line, room, cells)")
    return limited_lines.withColumn("cells", capped_count).select(*lines.columns)


def unpivot(lines: DataFrame) -> DataFrame:
    """Explode gene lines into one row per cell. ``position`` is the field number, starting at 3."""
    labels, values = (
        F.slice(name, _NUM_GENE_FIELDS + 1, "cells") for name in ("columns", "fields")
    )
    cells = arrays_zip(
        labels.alias("comparison_label"), values.alias("expression_value")
    )
    return (
        lines.select("*", posexplode(cells).alias("place", "cell"))
        .select("*", (col("place") + FIRST_VALUE_POSITION).alias("position"), "cell.*")
        .drop("fields", "columns", "cells", "place", "cell")
    )


def build_bronze_cells(
    lines: DataFrame, hits: DataFrame, ingested_at: str, max_cells: int | None = None
) -> DataFrame:
    """Build the bronze expression table, with one row of raw text per cell of each hit's matrix."""
    headers = materialize(get_matrix_headers(lines, hits).drop("last_line"))
    limited_lines = limit_cells(gene_lines(lines, headers), "hit_rank", max_cells)
    return (
        unpivot(limited_lines)
        .withColumn("ingested_at", lit(ingested_at))
        .select(*BRONZE_COLUMNS)
    )
