"""Bringing stored tables up to date with newly landed input.

Each function makes one commit to a ``VersionedTable``, so readers see the table before or after
and never in between, and calling it again with the same input leaves the same rows.

A late line can turn out to be a file's header, which changes how the lines that came earlier read.
Studies are therefore refreshed by source file: files with a new line are computed again from all
their lines, and the others are neither parsed nor written. Expression is refreshed by gene, and by
whole matrix only where the header is new.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from genestrata.expression import matrices
from genestrata.expression import silver as expression
from genestrata.functions.delimited import TAB, first_field
from genestrata.functions.text import clean_cell, trimmed
from genestrata.network import links as network
from genestrata.operators.cleaning import clean_text_columns, stack
from genestrata.operators.projection import with_columns_once
from genestrata.operators.scratch import materialize
from genestrata.sources.versioned import VersionedTable
from genestrata.studies import routing
from genestrata.studies.bronze import parse_lines
from genestrata.studies.silver import clean_studies

# The keys by which each kind of table is refreshed.
STUDY_KEYS = ("bronze_source_file",)
EXPRESSION_KEYS = ("experiment_accession", "gene_id")
LINK_KEYS = network.PAIR_KEY


def refresh_studies(
    table: VersionedTable, all_lines: DataFrame, new_lines: DataFrame, ingested_at: str
) -> None:
    """Replace the stored study rows of each file that has one of ``new_lines``."""
    files = materialize(
        new_lines.filter(routing.is_study("file_name")).select("file_name").distinct()
    )
    lines = all_lines.join(files, "file_name", "left_semi")
    table.replace(
        files.select(routing.to_bronze_name("file_name").alias("bronze_source_file")),
        clean_studies(parse_lines(lines, ingested_at)),
    )


def _find_affected_genes(
    lines: DataFrame, stored: DataFrame, void: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """The keys of the genes that lines with ``is_new`` affect, and the lines that decide them.

    A matrix whose header is new may have replaced a longer one, so all its ``stored`` genes are
    affected, as are those of the ``void`` experiments.
    """
    candidate = when(matrices.is_parseable(), col("line_no"))
    is_reread = coalesce(min_by("is_new", candidate), lit(True)).alias("is_reread")
    headers = lines.groupBy("accession").agg(
        F.min(candidate).alias("header_line_no"), is_reread
    )
    headers = materialize(headers)
    reread = headers.filter("is_reread").select(
        clean_cell("accession").alias(matrices.ACCESSION)
    )
    experiments = reread if void is None else reread.union(void)
    outdated = stored.join(experiments, matrices.ACCESSION, "left_semi")

    key = dict(zip(EXPRESSION_KEYS, (col("accession"), first_field("line", TAB))))
    placed = lines.join(headers, "accession")
    keyed = clean_text_columns(with_columns_once(placed, **key), key, clean_cell)
    genes = (
        keyed.filter("is_new OR is_reread").select(*key).union(outdated.select(*key))
    )
    genes = materialize(genes.dropna().distinct().withColumn("is_affected", lit(True)))
    deciding = keyed.join(genes, list(key), "left").filter(
        "is_affected OR line_no = header_line_no"
    )
    return genes, materialize(deciding.select(*lines.columns))


def replace_genes(
    table: VersionedTable,
    lines: DataFrame,
    hits: DataFrame,
    ingested_at: str,
    void: DataFrame | None = None,
) -> bool:
    """Replace the stored cells that new lines can change.

    ``lines`` hold the new lines, marked ``is_new``, with their headers and all other lines of
    their genes or, where a header is new, of their experiment. ``void`` names experiments none of
    whose stored cells can be trusted.

    Whether a cell needs a gene name and a value depends on the whole table. Nearly always some
    cell proves that it needs both. Failing such a proof, the change may alter the rule for other
    genes too; then nothing is written and the result is false.
    """
    stored = table.read()
    lines = lines.select("accession", "line_no", "line", "is_new")
    changed, lines = _find_affected_genes(lines, stored, void)
    cells = expression.clean_matrices(lines, hits, ingested_at)
    everything = expression.CELL_KEY + expression.CELL_VALUE_COLUMNS
    untouched = stored.join(changed, [*table.keys], "left_anti").first()
    if untouched:
        is_proven = all(untouched[name] is not None for name in everything)
    else:
        is_proven = cells.required == everything
    if is_proven:
        table.replace(
            changed, expression.build_silver_cells(cells._replace(required=everything))
        )
    return is_proven


def rebuild_expression(
    table: VersionedTable, all_lines: DataFrame, hits: DataFrame, ingested_at: str
) -> None:
    """Compute the whole stored expression table again."""
    cells = expression.clean_matrices(all_lines, hits, ingested_at)
    table.overwrite(expression.build_silver_cells(cells))


def _find_changed_experiments(
    stored: DataFrame, all_lines: DataFrame, hits: DataFrame
) -> DataFrame:
    """The experiments that were added, withdrawn or described anew since they were ``stored``."""
    columns = [matrices.ACCESSION, "experiment_type", "species", "source_url"]
    landed = all_lines.select(col("accession").alias(matrices.ACCESSION)).distinct()
    wanted = clean_text_columns(
        hits.join(landed, matrices.ACCESSION), columns, clean_cell
    )
    both = stack(side.select(*columns).distinct() for side in (stored, wanted))
    return (
        both.groupBy(*columns).count().filter("count = 1").select(columns[0]).distinct()
    )


def refresh_expression(
    table: VersionedTable,
    all_lines: DataFrame,
    new_lines: DataFrame,
    hits: DataFrame,
    ingested_at: str,
) -> None:
    """Make the table what ``all_lines`` and ``hits`` give, of which ``new_lines`` just landed."""
    if table.exists():
        void = materialize(_find_changed_experiments(table.read(), all_lines, hits))
        whole = void.toDF("touched").withColumn("is_void", lit(True))
        partly = new_lines.select(trimmed("accession").alias("touched"))
        touched = (
            stack([whole, partly])
            .groupBy("touched")
            .agg(F.max("is_void").alias("is_void"))
        )
        marks = new_lines.select("accession", "line_no", lit(True).alias("is_new"))
        lines = (
            all_lines.join(materialize(touched), trimmed("accession") == col("touched"))
            .join(marks, ["accession", "line_no"], "left")
            .withColumn("is_new", coalesce("is_new", "is_void", lit(False)))
        )
        if replace_genes(table, lines, hits, ingested_at, void):
            return
    rebuild_expression(table, all_lines, hits, ingested_at)


def upsert_best_links(
    table: VersionedTable, arrived: DataFrame, score: str = "score"
) -> None:
    """Store each arrived row whose key is new, or that beats the stored row of its key.

    The higher ``score`` wins, then the lower ``link_seq``. ``arrived`` has one row per key. Only
    the stored winners are consulted, never the records that they once beat.
    """
    if not table.exists():
        table.overwrite(arrived)
        return
    standing = struct((-col(score)).alias("doubt"), "link_seq")
    # Stored, the arrived rows have a known size: while they are few, the table is not shuffled.
    arrived = materialize(arrived)
    keys = list(table.keys)
    unbeaten = (
        table.read()
        .join(arrived.select(*keys, standing.alias("challenger")), keys)
        .filter(standing <= col("challenger"))
    )
    table.upsert(arrived.join(unbeaten, keys, "left_anti").select(*arrived.columns))


def expression_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The cells that were inserted, updated or deleted between two states of the silver table."""
    key = list(expression.CELL_KEY)
    content = struct(*expression.CELL_VALUE_COLUMNS)
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        before.select(*key, content.alias("old"))
        .join(after.select(*key, content.alias("new")), key, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *key,
            action.alias("action"),
            old["expression_value"].alias("old_value"),
            new["expression_value"].alias("new_value"),
        )
    )


def link_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The later state of a link table, each pair marked inserted, updated or unchanged."""
    earlier = col("earlier_seq")
    action = (
        when(earlier.isNull(), "inserted")
        .when(earlier != col("link_seq"), "updated")
        .otherwise("unchanged")
    )
    earlier_links = before.select(
        *network.PAIR_KEY, col("link_seq").alias("earlier_seq")
    )
    return after.join(earlier_links, list(network.PAIR_KEY), "left").select(
        *after.columns, action.alias("action")
    )
