"""Reassemble delimited records whose quoted fields contain line breaks.

Whether a line ends inside quotes depends on whether it starts inside them, which would normally
require a sequential scan. However, a line can only preserve, toggle or reset the quote state, so
the state after any line is the most recent reset value, toggled once per toggling line since then.
The same holds for whole spans of lines. Records that cross span boundaries are therefore found
first, without shuffling any text. The text is then shuffled once, to the span where its record
starts.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from genestrata.functions.delimited import COMMA, ends_inside_quotes
from genestrata.operators.ordered import SPAN, assign_spans_by_position
from genestrata.operators.partitioning import repartition_by_source
from genestrata.operators.scratch import materialize


def _with_quote_transitions(lines: DataFrame, separator: str) -> DataFrame:
    """Add ``from_outside`` and ``from_inside``, the line's end state for each start state.

    The state is 1 inside quotes and 0 outside.
    """
    has_quote = col("line").contains('"')
    from_outside, from_inside = (
        when(has_quote, ends_inside_quotes(text, separator).cast("int"))
        for text in (col("line"), concat(lit('"'), "line"))
    )
    transitions = {
        "from_outside": from_outside.otherwise(0),
        "from_inside": from_inside.otherwise(1),
    }
    return lines.withColumns(transitions)


def _chained(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each state transition with the composition of all transitions up to its row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flips = col("flips")
    with_flips = transitions.withColumn(
        "flips", count_if(from_outside > from_inside).over(running_window)
    )
    last_reset = last(
        when(from_outside == from_inside, from_outside + flips), ignorenulls=True
    ).over(running_window)
    states = {
        name: (coalesce("forced", lit(initial_state)) + flips) % 2
        for initial_state, name in enumerate(("from_outside", "from_inside"))
    }
    return (
        with_flips.withColumn("forced", last_reset)
        .withColumns(states)
        .drop("flips", "forced")
    )


def _find_open_records(
    lines: DataFrame, source_column: str, separator: str
) -> DataFrame:
    """For each span that starts mid-record, return the record's ``first_span`` and ``last_line``."""
    transitions = _with_quote_transitions(lines, separator).drop("line")
    spans = (
        _chained(
            transitions, Window.partitionBy(source_column, SPAN).orderBy("line_no")
        )
        .groupBy(source_column, SPAN)
        .agg(
            *(
                max_by(name, "line_no").alias(name)
                for name in ("from_outside", "from_inside")
            ),
            F.min(when(col("from_inside") == 0, col("line_no"))).alias("closing"),
        )
    )
    asc_window, desc_window = (
        Window.partitionBy(source_column).orderBy(direction(SPAN))
        for direction in (asc, desc)
    )
    is_open = lag("from_outside", 1, 0).over(asc_window)
    span_states = _chained(spans, asc_window).withColumn("is_open", is_open)
    starts_record = (col("is_open") == 0) | isnotnull("closing")
    record_bounds = {
        "first_span": F.max(when(starts_record, col(SPAN))).over(
            asc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "last_line": F.min("closing").over(desc_window),
    }
    return (
        span_states.withColumns(record_bounds)
        .filter("is_open = 1")
        .select(source_column, SPAN, *record_bounds)
    )


def join_records(
    lines: DataFrame, source_column: str = "file_name", separator: str = COMMA
) -> DataFrame:
    """Return one row per record, numbered by its first line, with its lines joined by newlines.

    ``source_column`` identifies each line's file. The lines of a record that is unterminated at
    the end of its file remain separate rows. ``lines`` is read twice. The result is partitioned
    by ``repartition_by_source``.
    """
    columns = [source_column, "line_no", "line"]
    line_no = col("line_no")
    lines = assign_spans_by_position(lines.select(*columns), "line_no")
    open_records = materialize(_find_open_records(lines, source_column, separator))
    target_span = when(line_no <= col("last_line"), col("first_span")).otherwise(
        col(SPAN)
    )
    is_unterminated = isnotnull("first_span") & isnull("last_line")
    reassigned = lines.join(open_records, [source_column, SPAN], "left").select(
        *columns, target_span.alias(SPAN), is_unterminated.alias("stays_open")
    )
    repartitioned = repartition_by_source(reassigned, source_column, SPAN)

    span_window = Window.partitionBy(source_column, SPAN).orderBy("line_no")
    record_end = F.max(when(~col("stays_open") & (col("from_outside") == 0), line_no))
    previous_end = record_end.over(
        span_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    last_end = record_end.over(
        span_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    return (
        _chained(_with_quote_transitions(repartitioned, separator), span_window)
        .withColumn(
            "record", when(line_no <= last_end, previous_end).otherwise(line_no)
        )
        .groupBy(source_column, SPAN, "record")
        .agg(
            F.min(line_no).alias("line_no"),
            array_join(sorted_lines, "\n").alias("line"),
        )
        .select(*columns)
    )
