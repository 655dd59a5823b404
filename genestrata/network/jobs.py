"""Jobs that write the gold edge table and export the gold layer."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from genestrata.functions.text import is_filled
from genestrata.network import edges, links, resolution
from genestrata.operators.cleaning import stack
from genestrata.operators.scratch import materialize_measured
from genestrata.plans.context import Report, Run
from genestrata.session import run_concurrently
from genestrata.sources.csv_export import write_csv
from genestrata.sources.files import RawFiles
from genestrata.sources.json_answers import HIT_FIELDS, LINK_FIELDS, Answers
from genestrata.sources.lake import Lake
from genestrata.sources.schemas import PROTEIN_ID_HITS, PROTEIN_LINKS
from genestrata.studies.jobs import NODES_TABLE, STUDIES_TABLE

logger = logging.getLogger(__name__)

EDGES = "gold_interaction_edges"
NODE_EXPORT = "export_gene_nodes"
EDGE_EXPORT = "export_interaction_edges"
QUARANTINE_TABLE = "quarantine_protein_answers"

# Maps each kind of protein service response to the raw input it lands in and its fields.
RESPONSE_KINDS = {
    "lookup": (PROTEIN_ID_HITS, HIT_FIELDS),
    "links": (PROTEIN_LINKS, LINK_FIELDS),
}


def _resolve_genes(run: Run, studies: DataFrame) -> tuple[DataFrame, Report]:
    genes = resolution.unique_genes(studies)
    hits = run.raw.read(PROTEIN_ID_HITS)
    gene_lookups, counts = materialize_measured(
        resolution.look_up_genes(genes, hits), **resolution.gene_count_aggregates()
    )
    if counts["unmapped"]:
        examples = ", ".join(
            row.label for row in resolution.unmapped_preview(gene_lookups)
        )
        logger.warning(
            "%d genes have no protein, such as %s", counts["unmapped"], examples
        )
    return resolution.filter_resolved(gene_lookups), counts


def build_edges(run: Run) -> Report:
    """Overwrite the gold edge table from the silver study table and protein service responses."""
    settings = run.settings
    studies = run.lake.read(STUDIES_TABLE, ["geneid", "symbol"])
    (genes, gene_counts), (raw_links, raw_count) = run_concurrently(
        run.lake.spark,
        partial(_resolve_genes, run, studies),
        run.raw.read_counted_links,
    )
    confident = links.confident_links(
        raw_links, settings.taxon, settings.required_score
    )
    gold_edges = edges.gene_edges(
        links.best_link_per_pair(confident), genes, settings.include_neighbors
    )
    report = {
        "rows": run.lake.overwrite(EDGES, gold_edges),
        "raw_edges": raw_count,
        **gene_counts,
    }
    logger.info(
        "Mapped %(mapped)d of %(input_genes)d genes (%(by_geneid)d by id, %(by_symbol)d by "
        "symbol); %(raw_edges)d interaction records gave %(rows)d edges",
        report,
    )
    return report


def validate_responses(run: Run) -> DataFrame:
    """Quarantine corrupt raw responses with their text and reason, and summarize all responses.

    Returns ``kind, file_name, status, records, usable_records`` for each response.
    """
    usable_filters = {
        "lookup": is_filled("query_item") & is_filled("string_id"),
        "links": links.is_valid(run.settings.taxon),
    }
    files = RawFiles(run.lake.spark, run.raw.folder)
    summaries = []
    corrupt = []
    for kind, (input_name, fields) in RESPONSE_KINDS.items():
        responses = Answers.read(files.spark, files.folder_of(input_name), fields)
        corrupt.append(responses.corrupt_texts().select(lit(kind).alias("kind"), "*"))
        summaries.append(
            responses.accounts(usable_filters[kind]).select(
                lit(kind).alias("kind"), "*"
            )
        )
    run.lake.overwrite(
        QUARANTINE_TABLE, stack(corrupt).withColumnRenamed("status", "reason")
    )
    return stack(summaries)


def quarantine_answers(run: Run) -> Report:
    """Overwrite the quarantine table with the raw responses that the edge job skips."""
    validate_responses(run)
    return {"rows": run.lake.read(QUARANTINE_TABLE).count()}


def write_exports(lake: Lake, gene_nodes: DataFrame, gene_edges: DataFrame) -> None:
    """Overwrite the node and edge CSV exports. Edges are sorted lexicographically by key."""
    write_edges = partial(write_csv, gene_edges, sort_by=edges.EDGE_KEY)
    run_concurrently(
        lake.spark,
        partial(lake.publish, NODE_EXPORT, partial(write_csv, gene_nodes)),
        partial(lake.publish, EDGE_EXPORT, write_edges),
    )


def export_gold(run: Run) -> Report:
    """Export the stored gold node and edge tables as CSV."""
    gene_nodes = run.lake.read(NODES_TABLE)
    gene_edges = run.lake.read(EDGES, edges.EDGE_KEY)
    write_exports(run.lake, gene_nodes, gene_edges)
    return {"rows": gene_nodes.count() + gene_edges.count()}
