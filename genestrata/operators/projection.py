"""Projection helpers for columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each one exactly once per row.

    Predicate pushdown inlines a projected expression into the filter, so text parsed in one step
    and tested three times in the next is parsed four times. Wrapping the columns in a generator
    prevents this: filters on its output are not pushed down, while filters on other columns still
    reach the scan.
    """
    quoted_names = ", ".join(f"`{name}`" for name in columns)
    generator_expr = f"inline(array(struct({quoted_names})))"
    return rows.withColumns(columns).selectExpr(
        f"* EXCEPT ({quoted_names})", generator_expr
    )
