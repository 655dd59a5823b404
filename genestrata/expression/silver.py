"""Bronze to silver: clean and deduplicate to one value per experiment, gene and comparison."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from genestrata.expression.matrices import (
    ACCESSION,
    FIRST_VALUE_POSITION,
    gene_lines,
    get_matrix_headers,
    unpivot,
)
from genestrata.functions.delimited import TAB, first_field, split_fields
from genestrata.functions.numbers import is_finite, number
from genestrata.functions.text import clean_cell, trimmed
from genestrata.operators.bloom import BloomFilter
from genestrata.operators.cleaning import (
    clean_text_columns,
    drop_incomplete_rows,
    non_empty_columns,
)
from genestrata.operators.projection import with_columns_once
from genestrata.operators.scratch import materialize_measured
from genestrata.operators.selection import top_per_group
from genestrata.session import run_concurrently

CELL_KEY = ("experiment_accession", "gene_id", "comparison_label")
INPUT_ORDER = ("hit_rank", "line_no", "position")

# Each of these is required in addition to the key, unless it is empty across the whole table.
CELL_VALUE_COLUMNS = ("gene_name", "expression_value")

_METADATA_COLUMNS = ("experiment_type", "species", "source_url", "ingested_at")

SILVER_COLUMNS = (
    "experiment_accession",
    "experiment_type",
    "species",
    "gene_id",
    "gene_name",
    "comparison_label",
    "expression_value",
    "expression_value_numeric",
    "source_url",
    "ingested_at",
)


class CleanCells(NamedTuple):
    """Cleaned but unfiltered cells, and the columns required for a cell to be valid."""

    rows: DataFrame
    required: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "CleanCells":
        """Create an instance, scanning ``df`` to infer the required columns."""
        return cls(df, (*CELL_KEY, *non_empty_columns(df, CELL_VALUE_COLUMNS)))

    def valid(self) -> DataFrame:
        """Return the cells that have a value in every required column."""
        return drop_incomplete_rows(self.rows, self.required)


def _build_duplicate_filter(keys: DataFrame) -> BloomFilter:
    """Build a Bloom filter of the duplicate values in a single-column DataFrame."""
    return BloomFilter.of(
        keys.toDF("key").groupBy("key").count().filter("count > 1"), "key"
    )


def _flag_possible_duplicates(bronze: DataFrame) -> DataFrame:
    """Add ``may_repeat``, which flags cells whose gene or label is duplicated in their matrix.

    Only one hash per matrix line and column is shuffled. False positives are possible but
    harmless, because a unique cell always survives deduplication.
    """
    hash_sources = {"_gene": "gene_id", "_label": "comparison_label"}
    hashed = bronze.withColumns(
        {
            key: xxhash64(lit(key), trimmed(ACCESSION), trimmed(hash_sources[key]))
            for key in hash_sources
        }
    )
    gene_hashes = hashed.filter(col("position") == FIRST_VALUE_POSITION).select("_gene")
    label_hashes = hashed.select("_label", "position").distinct().drop("position")
    duplicate_filter = _build_duplicate_filter(gene_hashes.union(label_hashes))
    for key in hash_sources:
        hashed = duplicate_filter.flag(hashed, key, f"{key}_repeats")
    return hashed.select(
        *bronze.columns, expr("_gene_repeats OR _label_repeats AS may_repeat")
    )


def _clean_columns(cells: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return with_columns_once(cells, **{name: clean_cell(name) for name in columns})


def clean_bronze(bronze: DataFrame) -> CleanCells:
    """Clean all text columns of the stored bronze cells and flag possible duplicates."""

    def flag_and_clean() -> DataFrame:
        # Clean in separate steps, or the generated method would be too large for the JVM to compile.
        cells = _clean_columns(
            _clean_columns(_flag_possible_duplicates(bronze), CELL_KEY),
            CELL_VALUE_COLUMNS,
        )
        return clean_text_columns(cells, _METADATA_COLUMNS, clean_cell)

    def infer_required_columns() -> tuple[str, ...]:
        return CleanCells.of(_clean_columns(bronze, CELL_VALUE_COLUMNS)).required

    return CleanCells(
        *run_concurrently(bronze.sparkSession, flag_and_clean, infer_required_columns)
    )


def _clean_headers(
    lines: DataFrame, hits: DataFrame, ingested_at: str
) -> tuple[DataFrame, bool]:
    """Return the materialized headers of the hits' matrices, with labels and metadata cleaned.

    Also return whether the first cell on any matrix's last line has both a gene name and a value.
    """
    raw_headers = get_matrix_headers(lines, hits).withColumn(
        "ingested_at", lit(ingested_at)
    )
    last_fields = split_fields("last_line", TAB)
    last_name_and_value = transform(
        array(get(last_fields, 1), get(last_fields, 2)), clean_cell
    )
    has_name_and_value = (size("columns") > 2) & forall(last_name_and_value, isnotnull)
    headers, metrics = materialize_measured(
        clean_text_columns(raw_headers, _METADATA_COLUMNS, clean_cell)
        .withColumns(
            {
                "columns": transform("columns", clean_cell),
                "is_shown": has_name_and_value,
            }
        )
        .withColumn(
            "has_repeated_label", size(array_distinct("columns")) < size("columns")
        )
        .drop("last_line"),
        shown=count_if("is_shown"),
    )
    return headers, metrics["shown"] > 0


def _flag_duplicate_genes(lines: DataFrame) -> DataFrame:
    """Add ``is_repeated_gene`` to raw lines. Matching is hash-based and may give false positives."""
    gene_hash = xxhash64(trimmed("accession"), trimmed(first_field("line", TAB)))
    hashed = lines.withColumn("_gene", gene_hash)
    return (
        _build_duplicate_filter(hashed[["_gene"]])
        .flag(hashed, "_gene", "is_repeated_gene")
        .drop("_gene")
    )


def clean_matrices(lines: DataFrame, hits: DataFrame, ingested_at: str) -> CleanCells:
    """Clean raw matrix lines directly, as ``clean_bronze`` does for bronze cells.

    ``hits`` must be unique by accession. Values shared by multiple cells are cleaned only once.
    ``may_repeat`` is false for nearly all cells whose gene and label are both unique in their
    matrix, so those cells skip the deduplication shuffle.
    """
    (headers, has_name_and_value), flagged_lines = run_concurrently(
        lines.sparkSession,
        partial(_clean_headers, lines, hits, ingested_at),
        partial(_flag_duplicate_genes, lines.select("accession", "line_no", "line")),
    )
    line_columns = {
        name: clean_cell(name) for name in (ACCESSION, "gene_id", "gene_name")
    }
    clean_lines = with_columns_once(
        gene_lines(flagged_lines, headers, ["is_repeated_gene"]), **line_columns
    )
    may_repeat = col("is_repeated_gene") | col("has_repeated_label")
    cells = unpivot(clean_lines.withColumn("may_repeat", may_repeat))
    cells = with_columns_once(cells, expression_value=clean_cell("expression_value"))
    return (
        CleanCells(cells, CELL_KEY + CELL_VALUE_COLUMNS)
        if has_name_and_value
        else CleanCells.of(cells)
    )


def deduplicate_cells(cells: DataFrame) -> DataFrame:
    """Keep the first cell per key in input order. Cells with ``may_repeat`` false pass through."""
    if "may_repeat" not in cells.columns:
        return top_per_group(cells, CELL_KEY, INPUT_ORDER, 1, "_rank").drop("_rank")
    unique_cells, possible_duplicates = (
        cells.filter(col("may_repeat") == flag) for flag in (False, True)
    )
    return unique_cells.drop("may_repeat").unionByName(
        deduplicate_cells(possible_duplicates.drop("may_repeat"))
    )


def deduplicate_valid_cells(cells: CleanCells) -> DataFrame:
    """Drop incomplete cells, then deduplicate by key, retaining the ``INPUT_ORDER`` columns."""
    return (
        deduplicate_cells(cells.valid())
        .withColumn("expression_value_numeric", number("expression_value"))
        .select(*INPUT_ORDER, *SILVER_COLUMNS)
    )


def build_silver_cells(cells: CleanCells) -> DataFrame:
    """Build the silver expression table. Text such as ``1,2,3`` gets a null numeric value."""
    return deduplicate_valid_cells(cells).drop(*INPUT_ORDER)


def find_conflicting_cells(cells: CleanCells) -> DataFrame:
    """Find keys whose valid cells have conflicting values, where deduplication loses information.

    Returns ``CELL_KEY``, the ``kept_value``, the number of ``distinct_values``, and the ``spread``
    (max minus min) of the finite numeric values.
    """
    value = number("expression_value")
    finite_value = when(is_finite(value), value)
    return (
        cells.valid()
        .filter("may_repeat")
        .groupBy(*CELL_KEY, "expression_value")
        .agg(F.min(struct(*INPUT_ORDER)).alias("first"))
        .groupBy(*CELL_KEY)
        .agg(
            min_by("expression_value", "first").alias("kept_value"),
            count("*").alias("distinct_values"),
            (F.max(finite_value) - F.min(finite_value)).alias("spread"),
        )
        .filter("distinct_values > 1")
    )


def preview(cells: CleanCells, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows of the silver table in input order, numbered from 1."""
    first_rows = deduplicate_valid_cells(cells).orderBy(*INPUT_ORDER).limit(num_rows)
    sorted_rows = sort_array(collect_list(struct(*first_rows.columns)))
    return first_rows.select(posexplode(sorted_rows).alias("place", "row")).select(
        (col("place") + 1).alias("row_no"), *(f"row.{name}" for name in SILVER_COLUMNS)
    )
