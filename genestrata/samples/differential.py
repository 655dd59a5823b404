"""Per-series differential expression between long COVID (PASC) cases and controls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    lower,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from genestrata.functions.numbers import is_finite
from genestrata.functions.probability import student_t_two_sided_p_value
from genestrata.operators.false_discovery import adjust_distinct_pvalues
from genestrata.operators.projection import with_columns_once
from genestrata.operators.scratch import materialize
from genestrata.samples.cohorts import parse_series_ids
from genestrata.samples.records import RECORD_KEYS

# Lowercase clinical status values that identify cases and controls.
CASE_STATUSES = ("pasc", "yes", "long covid")
CONTROL_STATUSES = ("recovered", "no", "control")

# A pooled standard deviation at or below this threshold is treated as rounding error.
MIN_STDDEV = 1e-6


def _assign_cohorts(
    samples: DataFrame, case_statuses: Sequence[str], control_statuses: Sequence[str]
) -> DataFrame:
    """Label samples as cases or controls, returning one row per sample and series."""
    status = lower("char_clinical_status")
    return samples.filter(status.isin(*case_statuses, *control_statuses)).select(
        *RECORD_KEYS,
        status.isin(*case_statuses).alias("is_case"),
        explode(parse_series_ids()).alias("series_id")
    )


def _compute_group_moments(measurements: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute group sizes, mean difference and within-group sum of squares per series and probe."""
    expression_levels = (
        measurements.filter(isnotnull("probe_id") & is_finite("value_numeric"))
        .join(cohorts, list(RECORD_KEYS))
        .groupBy(*RECORD_KEYS, "series_id", "is_case", "probe_id")
        .agg(avg("value_numeric").alias("level"))
    )
    case, control = (
        when(col("is_case") == is_case, col("level")) for is_case in (True, False)
    )
    return expression_levels.groupBy("series_id", "probe_id").agg(
        count(case).alias("cases"),
        count(control).alias("controls"),
        (avg(case) - avg(control)).alias("log2foldchange"),
        (var_pop(case) * count(case) + var_pop(control) * count(control)).alias(
            "squares"
        ),
    )


def compute_differential_expression(
    measurements: DataFrame,
    samples: DataFrame,
    case_statuses: Sequence[str] = CASE_STATUSES,
    control_statuses: Sequence[str] = CONTROL_STATUSES,
) -> DataFrame:
    """Run a pooled-variance t-test of cases against controls for each series and probe.

    ``samples`` must be silver samples that include the ``RECORD_KEYS`` columns. A sample's
    expression level for a probe is the mean of its finite ``measurements``, which are already
    log-transformed. Returns ``series_id, probe_id, cases, controls, log2foldchange, stat, pvalue``
    and ``padj``, which is adjusted within each series. A test requires both groups, at least three
    samples in total and a pooled standard deviation above ``MIN_STDDEV``.
    """
    cohorts = materialize(_assign_cohorts(samples, case_statuses, control_statuses))
    n_cases = col("cases")
    n_controls = col("controls")
    degrees_of_freedom = n_cases + n_controls - 2
    pooled_stddev = sqrt(try_divide("squares", degrees_of_freedom))
    standard_error = pooled_stddev * sqrt(
        try_divide(n_cases + n_controls, n_cases * n_controls)
    )
    is_testable = (pooled_stddev > MIN_STDDEV) & is_finite(pooled_stddev)
    t_stat = col("log2foldchange") / when(is_testable, standard_error)
    moments = with_columns_once(
        _compute_group_moments(measurements, cohorts), stat=t_stat
    ).drop("squares")
    results = materialize(
        moments.withColumn(
            "pvalue", student_t_two_sided_p_value(col("stat"), degrees_of_freedom)
        )
    )
    adjusted_df = results.join(
        adjust_distinct_pvalues(results, ["series_id"]), ["series_id", "pvalue"], "left"
    )
    return adjusted_df.select(*results.columns, col("bh_padj").alias("padj"))
