"""Counts and summary statistics for expression ingestion and the silver expression table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    create_map,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from genestrata.expression import silver
from genestrata.expression.catalog import STATUSES, processed
from genestrata.expression.matrices import ACCESSION, gene_lines
from genestrata.functions.numbers import is_finite, number
from genestrata.operators.cleaning import stack
from genestrata.operators.joins import join_lookup
from genestrata.operators.profiling import describe_numeric
from genestrata.operators.projection import with_columns_once
from genestrata.operators.scratch import materialize

# Sentinel accession for report rows that aggregate the whole table.
OVERALL_KEY = ""

# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_LG_CONFIG_K = 15


def hit_count_aggregates() -> dict[str, Column]:
    """Return aggregates that count an experiment selection's hits, in total and by status."""
    status_counts = {status: count_if(col("status") == status) for status in STATUSES}
    return {"hits_found": F.count("*"), **status_counts}


def compute_ingest_counts(selection: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row with counts of hits found, processed and skipped, and of their bronze cells.

    Cells are counted once per matrix, without unpivoting, even if the matrix has multiple hits.
    """
    cell_counts = (
        gene_lines(lines).groupBy(ACCESSION).agg(F.sum("cells").alias("cells"))
    )
    is_processed = col("status") == "processed"
    processed_cells = when(is_processed, col("cells"))
    hits_found, *status_counts = (
        count.alias(name) for name, count in hit_count_aggregates().items()
    )
    return join_lookup(selection, cell_counts, ACCESSION, "left").agg(
        hits_found,
        count_distinct(ACCESSION).alias("distinct_accessions"),
        *status_counts,
        count_if(is_processed & processed_cells.isNull()).alias("processed_empty"),
        coalesce(F.sum(processed_cells), lit(0)).alias("total_rows"),
        coalesce(F.max(processed_cells), lit(0)).alias("max_rows"),
    )


def find_landing_mismatches(selection: DataFrame, landed: DataFrame) -> DataFrame:
    """Reconcile the selected hits against the ``accession`` values of the ``landed`` matrices.

    ``gap`` is ``not_landed`` for an accession that is selected for ingestion but has no matrix,
    and ``not_wanted`` for one that has a matrix but is not selected.
    """
    expected = processed(selection).select(ACCESSION).distinct()
    landed = landed.select(col("accession").alias(ACCESSION))
    return stack(
        left.join(right, ACCESSION, "left_anti").withColumn("gap", lit(gap))
        for gap, left, right in (
            ("not_landed", expected, landed),
            ("not_wanted", landed, expected),
        )
    )


def audit_cleaning(lines: DataFrame, unique_hits: DataFrame) -> DataFrame:
    """Count the incomplete, duplicate and retained bronze cells of each experiment.

    Later hits for an accession only duplicate the cells of its first hit, so they are accounted
    for by multiplying the counts by ``times_found``.
    """
    hits = unique_hits.withColumn("as_landed", col(ACCESSION))
    cells, required_columns = silver.clean_matrices(lines, hits, ingested_at="")
    is_valid = isnotnull(concat(*required_columns))
    hit_count = F.max("times_found")
    bronze_counts = cells.groupBy("as_landed").agg(
        (F.count("*") * hit_count).alias("bronze_rows"),
        (count_if(is_valid) * hit_count).alias("valid_rows"),
    )
    silver_counts = (
        silver.deduplicate_cells(cells.filter(is_valid))
        .groupBy("as_landed")
        .agg(
            F.count("*").alias("kept_rows"),
            F.count(number("expression_value")).alias("numeric"),
        )
    )
    return (
        bronze_counts.join(silver_counts, "as_landed", "left")
        .fillna(0)
        .select(
            col("as_landed").alias(ACCESSION),
            "bronze_rows",
            (col("bronze_rows") - col("valid_rows")).alias("missing_rows"),
            (col("valid_rows") - col("kept_rows")).alias("duplicate_rows"),
            "kept_rows",
            (col("kept_rows") - col("numeric")).alias("non_numeric_rows"),
        )
    )


def _select_finite_values(expression: DataFrame) -> DataFrame:
    """Select each cell's accession and ``value``, replacing non-finite values with null."""
    value = col("expression_value_numeric")
    finite_values = with_columns_once(expression, value=when(is_finite(value), value))
    return finite_values.select(ACCESSION, "value")


def _add_overall_group(values: DataFrame) -> DataFrame:
    return values.withColumn(ACCESSION, explode(array(ACCESSION, lit(OVERALL_KEY))))


def summarize_values(expression: DataFrame) -> DataFrame:
    """Summarize finite values per experiment, plus an overall row even if the table is empty."""
    values = _add_overall_group(materialize(_select_finite_values(expression)))
    overall_placeholder = expression.sparkSession.range(1, numPartitions=1).select(
        lit(OVERALL_KEY).alias(ACCESSION)
    )
    return describe_numeric(stack([values, overall_placeholder]), [ACCESSION], "value")


def estimate_quantiles(
    expression: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of finite values with mergeable sketches, per experiment and overall."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        _add_overall_group(_select_finite_values(expression).dropna())
        .groupBy(ACCESSION)
        .agg(
            F.count("*").alias("value_count"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .select(
            ACCESSION,
            get(lit(list(percentiles)), "place").alias("percentile"),
            "value_count",
            "estimate",
        )
    )


def estimate_gene_coverage(expression: DataFrame) -> DataFrame:
    """Estimate distinct genes per experiment, per type and overall.

    One HyperLogLog sketch is built per experiment and merged for the higher levels.
    """
    sketches = expression.groupBy(ACCESSION, "experiment_type").agg(
        F.count("*").alias("cells"),
        hll_sketch_agg("gene_id", _SKETCH_LG_CONFIG_K).alias("genes"),
    )
    group_by_level = create_map(
        *(lit("experiment"), ACCESSION),
        *(lit("type"), coalesce("experiment_type", lit("unknown"))),
        *(lit("all"), lit(OVERALL_KEY)),
    )
    return (
        sketches.select(
            "cells", "genes", explode(group_by_level).alias("level", "group_name")
        )
        .groupBy("level", "group_name")
        .agg(
            F.sum("cells").alias("cell_count"),
            hll_sketch_estimate(hll_union_agg("genes")).alias("gene_estimate"),
        )
    )
