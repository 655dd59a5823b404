"""Clean bronze rows into the silver tables of study results and panel genes."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    replace,
    struct,
    transform,
    when,
)

from genestrata.functions.numbers import number, parse_plain_number, whole_id
from genestrata.functions.text import clean_cell, contains_any, trimmed
from genestrata.operators.joins import join_lookup
from genestrata.operators.projection import with_columns_once
from genestrata.studies import routing
from genestrata.studies.bronze import cell_under, column_names, data_rows, layout

Aliases = Mapping[str, Sequence[str]]

# Header aliases for each study column, in priority order: the canonical name, then DESeq2's, then
# limma's. limma's `B` is a log-odds, not a mean count; pass custom aliases to keep the two apart.
STUDY_ALIASES: Aliases = {
    "symbol": ("symbol", "Symbol", "ID"),
    "geneid": ("geneid", "GeneID"),
    "gb_acc": ("gb_acc", "GB_ACC"),
    "description": ("description", "Description"),
    "pvalue": ("pvalue", "P.Value"),
    "padj": ("padj", "adj.P.Val"),
    "log2foldchange": ("log2foldchange", "log2FoldChange", "logFC"),
    "stat": ("stat", "t"),
    "basemean": ("basemean", "baseMean", "B"),
}
STUDY_STATISTICS = ("pvalue", "padj", "log2foldchange", "stat", "basemean")
GENE_COLUMNS = ("geneid", "symbol")

PANEL_COLUMNS = (
    "symbol",
    "description",
    "geneid",
    "log2foldchange",
    "neg_log10_pvalue",
)

# Formulas that panel files use as headers, in lower case and without spaces.
PANEL_FORMULAS: Aliases = {
    "log2foldchange": ("log2(foldchange)", "log2(fold_change)"),
    "neg_log10_pvalue": ("-log10(pvalue)", "-log10(p)"),
}

# A panel entry whose description contains one of these is not a protein-coding gene of interest.
PANEL_EXCLUDED_WORDS = ("uncharacterized", "trna")


def _coalesce_aliases(found: str, headers: Sequence[str], is_numeric: bool) -> Column:
    """Return the first non-null cleaned cell among ``headers``, as a number if ``is_numeric``.

    The fast path handles nearly all rows in generated code using ``found``, the first raw cell.
    The fallback cleans all cells as an array, which Spark evaluates in interpreted mode. That array
    also stops codegen from fusing all columns into one method too large for the JVM to compile.
    """
    values = array_compact(transform(array(*map(cell_under, headers)), clean_cell))
    fast_path = parse_plain_number(found) if is_numeric else clean_cell(found)
    fallback = get(transform(values, number) if is_numeric else values, 0)
    return coalesce(fast_path, when(isnotnull(found), fallback))


def _with_aliased_columns(
    rows: DataFrame, aliases: Aliases, numbers: Sequence[str] = ()
) -> DataFrame:
    """Add a ``_coalesce_aliases`` column per name in ``aliases``. Those in ``numbers`` are doubles.

    The columns are computed once per row and never pruned, so pass only the aliases you need.
    """
    temp_names = {name: f"_found{i}" for i, name in enumerate(aliases)}
    raw_cells = {
        temp_names[name]: coalesce(*map(cell_under, aliases[name])) for name in aliases
    }
    values = (
        _coalesce_aliases(temp_names[n], aliases[n], n in numbers).alias(n)
        for n in aliases
    )
    clean_rows = with_columns_once(
        rows.withColumns(raw_cells), _values=struct(*values)
    ).drop(*raw_cells)
    return clean_rows.withColumns({name: col("_values")[name] for name in aliases})


def select_aliases(columns: Iterable[str]) -> Aliases:
    """Return the subset of ``STUDY_ALIASES`` for the given study columns."""
    return {name: STUDY_ALIASES[name] for name in columns}


def _resolve_alias(header: Column, aliases: Aliases) -> Column:
    return coalesce(*(when(header.isin(*aliases[name]), name) for name in aliases))


def resolve_study_column(header: Column, aliases: Aliases = STUDY_ALIASES) -> Column:
    """Map a header to its study column by exact match, or to null if unrecognized."""
    return _resolve_alias(header, aliases)


def panel_column(header: Column) -> Column:
    """Map a header to its panel column, ignoring case and padding, or to null if unrecognized."""
    normalized = lower(trimmed(header))
    return when(normalized.isin(*PANEL_COLUMNS), normalized).otherwise(
        _resolve_alias(replace(normalized, lit(" ")), PANEL_FORMULAS)
    )


def study_files(bronze: DataFrame) -> DataFrame:
    """Filter bronze rows to study files. On the stored table, other partitions are pruned."""
    return bronze.filter(routing.is_study("bronze_source_file", routing.BRONZE_PREFIX))


def panel_files(bronze: DataFrame) -> DataFrame:
    """Filter bronze rows to panel files. On the stored table, other partitions are pruned."""
    return bronze.filter(routing.is_panel("bronze_source_file", routing.BRONZE_PREFIX))


def clean_studies(bronze: DataFrame, aliases: Aliases = STUDY_ALIASES) -> DataFrame:
    """Normalize the data rows of all studies to a common schema, without a shuffle.

    Each column takes the first of its aliases that has a value in the row. ``geneid`` remains a
    string, because a probe can map to several genes or none. Rows are not deduplicated.
    """
    return _with_aliased_columns(
        data_rows(study_files(bronze)), aliases, STUDY_STATISTICS
    ).select(
        routing.extract_source_id().alias("series_id"),
        "line_no",
        *aliases,
        "ingested_at",
        "bronze_source_file",
    )


def validate_panel_rows(
    bronze: DataFrame, excluded_words: Sequence[str] = PANEL_EXCLUDED_WORDS
) -> DataFrame:
    """Return the data rows of all panels with named columns and a rejection ``reason``.

    The reason is null for valid rows. A file with no descriptions at all cannot be
    validated, so all its rows are kept.
    """
    mapped_columns = transform(column_names(), panel_column)
    rows = with_columns_once(
        data_rows(panel_files(bronze)), layout=layout(mapped_columns)
    )
    rows = _with_aliased_columns(rows, {name: [name] for name in PANEL_COLUMNS})
    description_counts = rows.groupBy("bronze_source_file").agg(
        count("description").alias("described")
    )
    reason = coalesce(
        when(isnull("description") & (col("described") > 0), "no_description"),
        *(when(contains_any("description", [word]), word) for word in excluded_words),
    )
    return join_lookup(rows, description_counts, "bronze_source_file").withColumn(
        "reason", reason
    )


def clean_panels(
    bronze: DataFrame, excluded_words: Sequence[str] = PANEL_EXCLUDED_WORDS
) -> DataFrame:
    """Return the valid rows of all panels with integer gene ids. Rows are not deduplicated."""
    return (
        validate_panel_rows(bronze, excluded_words)
        .filter(isnull("reason"))
        .select(
            routing.extract_source_id().alias("dataset_id"),
            "line_no",
            "symbol",
            "description",
            whole_id("geneid").alias("geneid"),
            number("log2foldchange").alias("log2foldchange"),
            number("neg_log10_pvalue").alias("neg_log10_pvalue"),
            "ingested_at",
            "bronze_source_file",
        )
    )


def get_panel_members(panels: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``dataset_id`` and ``geneid``."""
    return panels.select("dataset_id", "geneid").dropna().distinct()
