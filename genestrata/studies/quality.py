"""Data quality reports on the raw CSV files and the effects of cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    sort_array,
    transform,
    upper,
    when,
)

from genestrata.errors import EmptyResultError
from genestrata.functions.numbers import number, whole_id
from genestrata.functions.text import cleaned
from genestrata.operators.cleaning import stack
from genestrata.operators.joins import join_lookup
from genestrata.operators.projection import with_columns_once
from genestrata.operators.scratch import materialize
from genestrata.studies import routing, silver
from genestrata.studies.bronze import (
    UNREADABLE_STATUSES,
    column_names,
    data_rows,
    to_cells,
)

_MAX_NAMES_IN_MESSAGE = 50


def files_without_rows(lines: DataFrame, keep_condition: Column) -> DataFrame:
    """Return the ``file_name`` of each bronze file with no line matching ``keep_condition``."""
    return (
        lines.groupBy("bronze_source_file")
        .agg(count_if(keep_condition).alias("kept"))
        .filter(col("kept") == 0)
        .select(routing.to_raw_name().alias("file_name"))
    )


def describe_empty_files(files: DataFrame) -> tuple[int, str]:
    """Return the number of ``files`` and a message with a truncated list of their names."""
    names = [
        row.file_name for row in files.orderBy("file_name").take(_MAX_NAMES_IN_MESSAGE)
    ]
    count = len(names) if len(names) < _MAX_NAMES_IN_MESSAGE else files.count()
    suffix = f" and {count - len(names)} more" if count > len(names) else ""
    return count, f"No rows are left after cleaning in {', '.join(names)}{suffix}"


def require_non_empty_files(validation: DataFrame) -> None:
    """Raise ``EmptyResultError`` if the ``validate_files`` result has any ``no_rows`` file."""
    count, message = describe_empty_files(
        validation.filter(col("verdict") == "no_rows")
    )
    if count:
        raise EmptyResultError(message)


def validate_files(lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return one row per raw file with its route, row count in each layer and verdict.

    A study or panel is ``no_rows`` if it is empty after cleaning, which fails a strict run,
    and ``no_gene_ids`` if none of its rows has a gene id to join on.
    """
    file_name = routing.to_raw_name().alias("file_name")
    row_count = F.count("*")
    silver_counts = row_count.alias("silver_rows"), F.count("geneid").alias(
        "rows_with_id"
    )
    studies = silver.clean_studies(bronze).withColumn("geneid", whole_id("geneid"))
    # Cleaning drops no study data rows, so one scan gives both the bronze and silver counts.
    non_studies = bronze.filter(
        ~routing.is_study("bronze_source_file", routing.BRONZE_PREFIX)
    )
    counts = stack(
        [
            lines.groupBy("file_name").agg(row_count.alias("line_count")),
            studies.groupBy(file_name).agg(
                row_count.alias("bronze_rows"), *silver_counts
            ),
            data_rows(non_studies)
            .groupBy(file_name)
            .agg(row_count.alias("bronze_rows")),
            silver.clean_panels(bronze).groupBy(file_name).agg(*silver_counts),
        ]
    )
    verdict = (
        when(~col("route").isin("study", "panel"), "ok")
        .when(col("silver_rows") == 0, "no_rows")
        .when(col("rows_with_id") == 0, "no_gene_ids")
        .otherwise("ok")
    )
    return (
        counts.groupBy("file_name", routing.route("file_name").alias("route"))
        .agg(
            *(coalesce(F.max(name), lit(0)).alias(name) for name in counts.columns[1:])
        )
        .withColumn("verdict", verdict)
    )


def profile_raw_columns(bronze: DataFrame) -> DataFrame:
    """Profile each file's columns: silver mapping and non-null, numeric and distinct counts."""
    group_keys = ["bronze_source_file", "position", "column_name"]
    value_counts = (
        to_cells(bronze).groupBy(*group_keys, cleaned("value").alias("value")).count()
    )

    def count_non_null(value: Column | str) -> Column:
        return F.sum(when(isnotnull(value), col("count")).otherwise(0))

    source = col("bronze_source_file")
    header = col("column_name")
    silver_column = when(
        routing.is_study(source, routing.BRONZE_PREFIX),
        silver.resolve_study_column(header),
    ).when(routing.is_panel(source, routing.BRONZE_PREFIX), silver.panel_column(header))
    metrics = {
        "row_count": F.sum("count"),
        "filled_cells": count_non_null("value"),
        "numeric_cells": count_non_null(number("value")),
        "distinct_values": F.count("value"),
        "is_empty": F.count("value") == 0,
    }
    return (
        value_counts.groupBy(*group_keys)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(*group_keys, silver_column.alias("silver_column"), *metrics)
    )


def build_layout_catalog(bronze: DataFrame) -> DataFrame:
    """Return one row per study header layout with its file and row counts and unmapped columns.

    ``ignored_headers`` lists the fields that map to no study column and ``absent_columns`` the
    study columns with no source field. A common layout with both suggests a missing alias.
    """
    mapped_columns = transform(
        "columns", lambda header: silver.resolve_study_column(header)
    )
    ignored = F.filter(
        "columns", lambda header: silver.resolve_study_column(header).isNull()
    )
    absent = array_except(lit(list(silver.STUDY_ALIASES)), mapped_columns)
    return (
        data_rows(silver.study_files(bronze))
        .groupBy("layout")
        .agg(
            count_distinct("bronze_source_file").alias("files"),
            F.count("*").alias("data_rows"),
        )
        .withColumn("columns", column_names())
        .select(
            array_join("columns", ",").alias("header"),
            "files",
            "data_rows",
            array_join(ignored, ",").alias("ignored_headers"),
            array_join(sort_array(absent), ",").alias("absent_columns"),
        )
    )


def find_rejected_lines(bronze: DataFrame) -> DataFrame:
    """Return the raw lines rejected by ingestion or panel cleaning, each with its ``reason``."""
    unreadable = bronze.filter(col("status").isin(*UNREADABLE_STATUSES))
    invalid_panel_rows = silver.validate_panel_rows(bronze).filter(isnotnull("reason"))
    return stack(
        rows.select(
            routing.to_raw_name().alias("file_name"), "line_no", "reason", "line"
        )
        for rows in (
            unreadable.withColumnRenamed("status", "reason"),
            invalid_panel_rows,
        )
    )


def find_symbol_conflicts(studies: DataFrame) -> DataFrame:
    """Return the pairs of gene id and upper-cased symbol that do not map one-to-one.

    Mapping such a gene to a protein by its symbol may pick the wrong one.
    """
    normalized = with_columns_once(
        studies, geneid=whole_id("geneid"), symbol=upper("symbol")
    )
    pairs = materialize(
        normalized.dropna(subset=["geneid", "symbol"])
        .groupBy("geneid", "symbol")
        .agg(
            F.count("*").alias("study_rows"),
            count_distinct("series_id").alias("studies"),
        )
    )
    per_gene = pairs.groupBy("geneid").agg(F.count("*").alias("symbols_of_gene"))
    per_symbol = pairs.groupBy("symbol").agg(F.count("*").alias("genes_of_symbol"))
    return (
        join_lookup(join_lookup(pairs, per_gene, "geneid"), per_symbol, "symbol")
        .filter(greatest("symbols_of_gene", "genes_of_symbol") > 1)
        .select(
            "geneid",
            "symbol",
            "symbols_of_gene",
            "genes_of_symbol",
            "study_rows",
            "studies",
        )
    )


def get_context_line_numbers(rejected: DataFrame, reach: int = 1) -> DataFrame:
    """Explode each ``rejected_line`` into one row per ``line_no`` within ``reach`` lines of it."""
    line_no = col("line_no")
    context_line_no = explode(sequence(line_no - reach, line_no + reach)).alias(
        "line_no"
    )
    return rejected.select(
        "file_name", line_no.alias("rejected_line"), "reason", context_line_no
    )
