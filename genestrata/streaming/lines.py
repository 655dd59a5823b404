"""Incrementally update the study, expression and sample tables from streams of raw lines.

Lines arrive out of order, headers can be months late, and files are too large for a state store,
so these jobs use no watermark or per-file state. Each micro-batch is appended to a
``LineArchive``, and the rows it can affect are recomputed from their source lines.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from genestrata.expression.matrices import ACCESSION, is_parseable
from genestrata.functions.delimited import TAB, first_field
from genestrata.functions.text import trimmed
from genestrata.operators.cleaning import stack
from genestrata.plans import incremental
from genestrata.samples import records
from genestrata.sources.versioned import VersionedTable
from genestrata.streaming.archive import LineArchive, in_buckets
from genestrata.streaming.feeds import start_update_stream
from genestrata.studies import bronze, routing
from genestrata.studies.silver import clean_studies

# Key columns of the target tables.
STUDY_KEYS = ("bronze_source_file", "batch_id")
EXPRESSION_KEYS = incremental.EXPRESSION_KEYS
SAMPLE_KEYS = records.RECORD_KEYS


def _first_matching_line(condition: Column) -> Column:
    """Aggregate to the ``line_no, line`` struct of the first matching line, or null if none."""
    return min_by(struct("line_no", "line"), when(condition, col("line_no")))


def update_studies(
    table: VersionedTable, batch: DataFrame, batch_id: int, ingested_at: str
) -> None:
    """Apply a micro-batch of CSV lines to a study table, tagging written rows with ``batch_id``.

    The batch is parsed using the headers seen so far. A file's earlier lines are reprocessed only
    if the batch contains a line that supersedes their header.
    """
    archive = LineArchive.add(
        table,
        batch.filter(routing.is_study("file_name")),
        batch_id,
        "file_name",
        candidate=_first_matching_line(bronze.is_readable()),
    )
    file_window = Window.partitionBy("file_name")
    parts = archive.parts.withColumns(
        {
            "header": F.min("candidate").over(file_window),
            "header_is_new": min_by("batch_id", "candidate").over(file_window)
            == batch_id,
        }
    )
    is_stale = (col("batch_id") == batch_id) | col("header_is_new")
    stale_parts, lines = archive.read(parts.filter(is_stale))
    known_headers = stale_parts.filter(~col("header_is_new")).select(
        "file_name", "header.*"
    )
    lines = stack([known_headers, lines.select(*known_headers.columns)])
    studies = clean_studies(bronze.parse_lines(lines, ingested_at))
    table.replace(
        stale_parts.withColumn(
            "bronze_source_file", routing.to_bronze_name("file_name")
        ),
        studies.withColumn("batch_id", lit(batch_id).cast("bigint")),
    )


def _collect_affected_lines(archive: LineArchive) -> DataFrame:
    """Return the batch's lines (flagged ``is_new``), their headers and affected earlier lines."""
    experiment_window = Window.partitionBy(ACCESSION)
    matrix_window = Window.partitionBy(*archive.source)
    is_new = col("batch_id") == archive.batch_id
    parts = archive.parts.withColumns(
        {
            "first_new": F.min(when(is_new, col("first_gene"))).over(experiment_window),
            "last_new": F.max(when(is_new, col("last_gene"))).over(experiment_window),
            "header_batch": min_by("batch_id", "candidate").over(matrix_window),
        }
    )
    header_is_new = coalesce(col("header_batch") == archive.batch_id, lit(True))
    parts = parts.withColumn("is_reread", F.max(header_is_new).over(experiment_window))
    has_header = col("header_batch") == col("batch_id")
    overlaps = expr("first_gene <= last_new AND last_gene >= first_new")
    is_relevant = col("is_reread") | has_header | overlaps
    parts, archived_lines = archive.read(
        parts.filter(~is_new & is_relevant), whole=col("is_reread")
    )

    new_lines = archive.read_new()
    columns = ["accession", "line_no", "line"]
    batch_genes = (
        new_lines.select(ACCESSION, "gene").distinct().withColumn("is_rival", lit(True))
    )
    affected = archived_lines.join(batch_genes, [ACCESSION, "gene"], "left").filter(
        "is_reread OR is_rival"
    )
    headers = parts.filter(has_header & ~col("is_reread")).select(
        "accession", "candidate.*"
    )
    existing_lines = stack([headers, archive.fetch(affected).select(*columns)])
    return stack(
        df.select(*columns, lit(df is new_lines).alias("is_new"))
        for df in (existing_lines, new_lines)
    )


def update_expression(
    table: VersionedTable,
    batch: DataFrame,
    batch_id: int,
    hits: DataFrame,
    ingested_at: str,
) -> None:
    """Apply a micro-batch of matrix lines to an expression table.

    A new cell may duplicate or supersede another cell of the same gene, so each gene in the batch
    is recomputed from all of its lines. A whole matrix is recomputed only if the batch supersedes
    its header.

    The archive index stores the headers and each part's gene range. Earlier parts whose range
    overlaps the batch's are searched by gene ID, within the batch's buckets only, and just the
    matching lines are read.
    """
    key_columns = {
        ACCESSION: trimmed("accession"),
        "gene": trimmed(first_field("line", TAB)),
    }
    archive = LineArchive.add(
        table,
        in_buckets(batch.withColumns(key_columns), "gene"),
        batch_id,
        ACCESSION,
        "accession",
        candidate=_first_matching_line(is_parseable()),
        first_gene=F.min(when(is_parseable(), col("gene"))),
        last_gene=F.max(when(is_parseable(), col("gene"))),
    )
    if table.exists():
        lines = _collect_affected_lines(archive)
        if incremental.replace_genes(table, lines, hits, ingested_at):
            return
    incremental.rebuild_expression(table, archive.read_all(), hits, ingested_at)


def update_samples(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Apply a micro-batch of metadata lines to a sample attribute table.

    Records never span a section boundary, so each file is reparsed only between the nearest
    indexed section starts before and after the new lines.
    """
    line_no = col("line_no")
    section_start = when(trimmed("line").startswith(records.SECTION_PREFIX), line_no)
    archive = LineArchive.add(
        table,
        batch,
        batch_id,
        "file_name",
        first_line=F.min(line_no),
        last_line=F.max(line_no),
        section_starts=array(F.min(section_start), F.max(section_start)),
    )
    file_window = Window.partitionBy("file_name")
    is_new = col("batch_id") == batch_id
    starts_before = F.filter("section_starts", lambda start: start < col("first_new"))
    starts_after = F.filter("section_starts", lambda start: start > col("last_new"))
    parts = archive.parts.withColumns(
        {
            "first_new": F.min(when(is_new, col("first_line"))).over(file_window),
            "last_new": F.max(when(is_new, col("last_line"))).over(file_window),
        }
    ).withColumns(
        {
            "begin": coalesce(
                F.max(array_max(starts_before)).over(file_window),
                F.min("first_line").over(file_window),
            ),
            "end": coalesce(
                F.min(array_min(starts_after)).over(file_window) - 1,
                F.max("last_line").over(file_window),
            ),
        }
    )
    begin, end = col("begin"), col("end")
    overlaps = (col("first_line") <= end) & (col("last_line") >= begin)
    _, lines = archive.read(parts.filter(overlaps))
    lines = lines.filter(line_no.between(begin, end))
    table.replace(
        lines.select("file_name", section_start.alias("record_line")).dropna(),
        records.parse_sample_attributes(lines),
    )


def maintain_studies(
    lines: DataFrame, table: VersionedTable, ingested_at: str, every: str | None = None
) -> StreamingQuery:
    """Stream CSV lines into a silver study table keyed by ``STUDY_KEYS``."""
    process_batch = partial(update_studies, table, ingested_at=ingested_at)
    return start_update_stream(lines, table, process_batch, every)


def maintain_expression(
    lines: DataFrame,
    table: VersionedTable,
    hits: DataFrame,
    ingested_at: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream matrix lines into a silver expression table keyed by ``EXPRESSION_KEYS``.

    ``hits`` lists the experiments to ingest. Every micro-batch reads it, so materialize it first.
    """
    process_batch = partial(
        update_expression, table, hits=hits, ingested_at=ingested_at
    )
    return start_update_stream(lines, table, process_batch, every)


def maintain_samples(
    lines: DataFrame, table: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Stream metadata lines into a sample attribute table keyed by ``SAMPLE_KEYS``."""
    return start_update_stream(lines, table, partial(update_samples, table), every)
