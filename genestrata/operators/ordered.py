"""Row numbers, running totals and quantiles for groups too large for one task.

A window partitioned by key sends each group to a single task. These operators first split each
group into *spans*: bounded ranges of consecutive rows, numbered in order in the ``SPAN`` column.
One window runs within each span, and a second window over one summary row per span supplies the
aggregate of the preceding spans.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    desc,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from genestrata.operators.scratch import materialize

SPAN = "_span"
PLACE = "_place"
SPAN_BITS = 16

Order = Sequence[Column | str]


def assign_spans_by_position(rows: DataFrame, position: str) -> DataFrame:
    """Split groups into spans by an integer unique within its group, such as a line number."""
    return rows.withColumn(SPAN, shiftright(position, SPAN_BITS))


def assign_spans_by_sorting(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Split groups into spans by any sort order, with one span per group and range partition.

    Partition bounds are sampled, so the result is materialized to give all readers the same spans.
    """
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    position_columns = {
        SPAN: spark_partition_id(),
        PLACE: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_columns))


def _preceding_spans_window(keys: Sequence[str], descending: bool = False):
    order = desc(SPAN) if descending else asc(SPAN)
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_span_window(keys: Sequence[str], order: str, descending: bool = False):
    return (
        Window.partitionBy(*keys, SPAN)
        .orderBy(desc(order) if descending else asc(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def span_offsets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each span's ``group_size`` and the ``shift`` from ``PLACE`` to the group row number.

    ``PLACE`` must be consecutive within each span.
    """
    spans = rows.groupBy(*keys, SPAN).agg(
        F.min(PLACE).alias("first"), F.count("*").alias("rows")
    )
    rows_before = coalesce(F.sum("rows").over(_preceding_spans_window(keys)), lit(0))
    return spans.select(
        *keys,
        SPAN,
        (rows_before - col("first") + 1).alias("shift"),
        F.sum("rows").over(Window.partitionBy(*keys)).alias("group_size"),
    )


def with_place_in_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    size_name: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group and, optionally, the group size.

    Keys must not be null. ``order`` should have no ties, since equal rows share a partition.
    """
    with_spans = assign_spans_by_sorting(rows, keys, order)
    offsets = span_offsets(with_spans, keys)
    new_columns = [(with_spans[PLACE] + offsets["shift"]).alias(name)]
    if size_name:
        new_columns.append(offsets["group_size"].alias(size_name))
    return with_spans.join(offsets, [*keys, SPAN], "left").select(
        *rows.columns, *new_columns
    )


def with_global_row_number(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a 1-based global row number. Collects one count per partition to the driver."""
    with_spans = assign_spans_by_sorting(rows, [], order)
    spans = sorted(with_spans.groupBy(SPAN).agg(F.min(PLACE), F.count("*")).collect())
    offsets = [0] * (spans[-1][0] + 1 if spans else 1)
    starts = accumulate((count for _, _, count in spans), initial=1)
    for (span, first_position, _), start in zip(spans, starts):
        offsets[span] = start - first_position
    offset = get(lit(offsets).cast("array<bigint>"), SPAN)
    return with_spans.withColumn(name, col(PLACE) + offset).drop(SPAN, PLACE)


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]
) -> DataFrame:
    """Add running sums to rows that already have spans assigned.

    For each name in ``values``, ``<name>_so_far`` is the group's sum up to and including the row,
    ``<name>_total`` is the group total and ``<name>_carried`` is the sum of the preceding spans.
    Filtering on ``<name>_carried`` can prune whole spans.
    """
    span_sums = rows.groupBy(*keys, SPAN).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    preceding_window = _preceding_spans_window(keys)
    group_window = Window.partitionBy(*keys)
    offsets = span_sums.select(
        *keys,
        SPAN,
        *(
            coalesce(F.sum(v).over(preceding_window), lit(0)).alias(f"{v}_carried")
            for v in values
        ),
        *(F.sum(v).over(group_window).alias(f"{v}_total") for v in values),
    )
    running_window = _running_span_window(keys, order)
    return rows.join(offsets, [*keys, SPAN], "left").withColumns(
        {
            f"{v}_so_far": col(f"{v}_carried") + F.sum(v).over(running_window)
            for v in values
        }
    )


def _with_running_extremes(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Mapping[str, Column],
    descending: bool,
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[str, Column], Column],
) -> DataFrame:
    span_extremes = rows.groupBy(*keys, SPAN).agg(
        *(agg_fn(v).alias(name) for name, v in values.items())
    )
    preceding_window = _preceding_spans_window(keys, descending)
    running_window = _running_span_window(keys, order, descending)
    preceding_extremes = span_extremes.select(
        *keys, SPAN, *(agg_fn(n).over(preceding_window).alias(n) for n in values)
    )
    return rows.join(preceding_extremes, [*keys, SPAN], "left").withColumns(
        {
            name: combine_fn(name, agg_fn(value).over(running_window))
            for name, value in values.items()
        }
    )


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    descending: bool = False,
    **values: Column,
) -> DataFrame:
    """Add each group's running maximum, ignoring nulls. Spans must already be assigned."""
    return _with_running_extremes(
        rows, keys, order, values, descending, F.max, greatest
    )


def with_running_min(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    descending: bool = False,
    **values: Column,
) -> DataFrame:
    """Add each group's running minimum, ignoring nulls. Spans must already be assigned."""
    return _with_running_extremes(rows, keys, order, values, descending, F.min, least)


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, one column per probability.

    ``F.percentile`` holds all distinct values of a group in one task's memory. This counts equal
    values first and uses cumulative counts to find the two values that bracket each quantile.
    """
    counts = rows.filter(col(value).isNotNull()).groupBy(*keys, value).count()
    cumulative_counts = with_running_sums(
        assign_spans_by_sorting(counts, keys, [value]), keys, value, ["count"]
    )

    def quantile(probability: float) -> Column:
        position = (col("count_total") - 1) * probability
        lower, upper = (
            F.min(when(col("count_so_far") > bound, col(value)))
            for bound in (floor(position), ceil(position))
        )
        weight = first(position - floor(position))
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return cumulative_counts.groupBy(*keys).agg(
        *(quantile(q).alias(name) for name, q in probabilities.items())
    )
