"""Extract experiment search hits and select the experiments to ingest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from genestrata.functions.urls import resolve_url
from genestrata.operators.ordered import with_global_row_number
from genestrata.settings import Settings

SEARCH_ORDER = ("page_start", "entry_no")
STATUSES = ("processed", "skipped_species", "no_download")


def _explode_entries(pages_df: DataFrame) -> DataFrame:
    return (
        pages_df.select(
            "page_start", posexplode("entries.id").alias("place", "accession")
        )
        .filter(col("accession") != "")
        .select(
            "page_start",
            (col("place") + 1).alias("entry_no"),
            col("accession").alias("experiment_accession"),
        )
    )


def extract_search_hits(pages_df: DataFrame) -> DataFrame:
    """Return one row per search entry with an id, ranked in search order. Duplicates are kept."""
    entries_df = _explode_entries(pages_df)
    return with_global_row_number(entries_df, SEARCH_ORDER, "hit_rank").select(
        "hit_rank", *entries_df.columns
    )


def deduplicate_hits(pages_df: DataFrame) -> DataFrame:
    """Keep the first hit per accession, since later hits have no effect after cell deduplication.

    Here ``hit_rank`` is a struct that sorts like the rank, which avoids global row numbering.
    ``times_found`` counts all hits for the accession.
    """
    first_hit = F.min(struct(*SEARCH_ORDER))
    hit_count = count("*")
    by_accession = _explode_entries(pages_df).groupBy("experiment_accession")
    return by_accession.agg(first_hit.alias("hit_rank"), hit_count.alias("times_found"))


def select_experiments(
    hits: DataFrame, experiments_df: DataFrame, settings: Settings
) -> DataFrame:
    """Join each hit to its experiment metadata and assign a ``status``.

    In order of precedence, the status is ``skipped_species``, ``no_download`` or ``processed``.
    Only ``processed`` hits have a ``source_url``.
    """
    enriched_df = hits.join(
        experiments_df.withColumnRenamed("accession", "experiment_accession"),
        "experiment_accession",
        "left",
    )
    species = coalesce("experiment.species", lit("unknown"))
    download_url = coalesce("experiment.urls.download", lit(""))
    is_target_species = lower(species) == lower(lit(settings.target_species.strip()))
    status = (
        when(~is_target_species, "skipped_species")
        .when(download_url == "", "no_download")
        .otherwise("processed")
    )
    selection_df = enriched_df.select(
        *(name for name in hits.columns if name not in SEARCH_ORDER),
        coalesce("experiment.type", lit("unknown")).alias("experiment_type"),
        species.alias("species"),
        status.alias("status"),
        when(status == "processed", download_url).alias("source_url"),
    )
    return selection_df.withColumn(
        "source_url", resolve_url("source_url", settings.atlas_base_url)
    )


def limit_hits(hits: DataFrame, max_experiments: int | None) -> DataFrame:
    """Keep the first ``max_experiments`` hits, counting duplicates and hits skipped downstream."""
    return (
        hits
        if max_experiments is None
        else hits.filter(col("hit_rank") <= max_experiments)
    )


def processed(selection_df: DataFrame) -> DataFrame:
    """Filter to the hits whose matrices are ingested."""
    return selection_df.filter(col("status") == "processed").drop("status")
