"""Update the gold edge table and daily feed metrics from a stream of interaction records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    count_if,
    date_from_unix_date,
    floor,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from genestrata.functions.numbers import number
from genestrata.network import edges, links
from genestrata.plans.incremental import upsert_best_links
from genestrata.settings import Settings
from genestrata.sources.versioned import VersionedTable
from genestrata.streaming.feeds import start_update_stream

DAILY_KEYS = ("fetch_date",)

_SECONDS_PER_DAY = 86_400


def maintain_edges(
    records: DataFrame,
    table: VersionedTable,
    genes: DataFrame,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Stream interaction records into a gold edge table keyed by ``EDGE_KEY``.

    ``genes`` is a materialized table of resolved genes. Each edge stores its record's
    ``link_seq``, so ties go to the record received first, regardless of processing order.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        confident_links = links.confident_links(
            batch, settings.taxon, settings.required_score
        )
        new_edges = edges.gene_edges(
            links.best_link_per_pair(confident_links),
            genes,
            settings.include_neighbors,
            keep=["link_seq"],
        )
        upsert_best_links(table, new_edges, "combined_score")

    return start_update_stream(records, table, process_batch, every)


def aggregate_daily_counts(records: DataFrame, settings: Settings) -> DataFrame:
    """Count received, valid, confident and unscored records per UTC fetch date.

    Unscored records are valid but have no parseable score. Supports streaming and batch input.
    """
    epoch_day = floor(unix_seconds("fetched_at") / _SECONDS_PER_DAY).cast("int")
    is_valid = links.is_valid(settings.taxon)
    score = number("score")
    return records.groupBy(date_from_unix_date(epoch_day).alias("fetch_date")).agg(
        count("*").alias("received_links"),
        count_if(is_valid).alias("valid_links"),
        count_if(is_valid & links.is_confident(score, settings.required_score)).alias(
            "confident_links"
        ),
        count_if(is_valid & score.isNull()).alias("unscored_links"),
    )


def maintain_daily_counts(
    records: DataFrame,
    table: VersionedTable,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Stream the output of ``aggregate_daily_counts`` into a table keyed by ``DAILY_KEYS``.

    The state is only four counters per day, so no watermark is needed and late records always
    count toward their fetch date.
    """

    def process_batch(updated_counts: DataFrame, _batch_id: int) -> None:
        table.upsert(updated_counts)

    return start_update_stream(
        aggregate_daily_counts(records, settings), table, process_batch, every
    )
