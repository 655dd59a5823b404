"""Distributed Benjamini-Hochberg adjustment for test families too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from genestrata.operators.ordered import (
    assign_spans_by_sorting,
    with_running_min,
    with_running_sums,
)


def adjust_distinct_pvalues(df: DataFrame, family_cols: Sequence[str]) -> DataFrame:
    """Compute ``tests``, ``p_rank`` and ``bh_padj`` for each distinct ``pvalue`` in each family.

    Ties, such as thousands of p-values of 1, collapse to one row until the caller joins the result
    back. Rows with a missing p-value are not counted as tests.
    """
    counts = df.dropna(subset="pvalue").groupBy(*family_cols, "pvalue").count()
    counts_with_spans = assign_spans_by_sorting(counts, family_cols, ["pvalue"])
    ranked_df = with_running_sums(
        counts_with_spans, family_cols, "pvalue", ["count"]
    ).withColumnsRenamed({"count_total": "tests", "count_so_far": "p_rank"})
    scaled_pvalue = col("pvalue") * (col("tests") / col("p_rank"))
    adjusted_df = with_running_min(
        ranked_df, family_cols, "pvalue", descending=True, bh_padj=scaled_pvalue
    )
    return adjusted_df.select(*family_cols, "pvalue", "tests", "p_rank", "bh_padj")
