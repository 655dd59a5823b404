"""Registry of streaming jobs: the source, table keys and startup logic of each job."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from genestrata.expression.queries import load_first_hits
from genestrata.network.edges import EDGE_KEY
from genestrata.network.queries import resolved_genes
from genestrata.operators.scratch import materialize
from genestrata.settings import Settings
from genestrata.sources import schemas
from genestrata.sources.versioned import VersionedTable
from genestrata.streaming import lines, links

# Starts a streaming query from a source stream, a target table and an optional `every` interval.
StreamStarter = Callable[..., StreamingQuery]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that incrementally updates a table from one raw input.

    Attributes:
        feed: Name of the raw input to stream from.
        keys: Key columns used to replace rows in the target table.
        prepare: Loads the job's static inputs from a data directory and returns its starter.
        bookkeeping: Internal columns that are stored in the table but dropped by ``read``.
    """

    feed: str
    keys: Sequence[str]
    prepare: Callable[[SparkSession, str, Settings], StreamStarter]
    bookkeeping: Sequence[str] = ()

    def table(self, spark: SparkSession, folder: str) -> VersionedTable:
        """Return the target table in ``folder``, which also holds the stream's checkpoint."""
        return VersionedTable(spark, str(folder), self.keys)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the current rows in ``folder``, with the same columns as the batch job's output."""
        return self.table(spark, folder).read().drop(*self.bookkeeping)


def _prepare_studies_stream(
    _spark: SparkSession, _data_dir: str, settings: Settings
) -> StreamStarter:
    return partial(lines.maintain_studies, ingested_at=settings.ingested_at)


def _prepare_expression_stream(
    spark: SparkSession, data_dir: str, settings: Settings
) -> StreamStarter:
    hits = materialize(load_first_hits(spark, data_dir, settings))
    return partial(
        lines.maintain_expression, hits=hits, ingested_at=settings.ingested_at
    )


def _prepare_samples_stream(
    _spark: SparkSession, _data_dir: str, _settings: Settings
) -> StreamStarter:
    return lines.maintain_samples


def _edges(spark: SparkSession, data_dir: str, settings: Settings) -> StreamStarter:
    genes = materialize(resolved_genes(spark, data_dir))
    return partial(links.maintain_edges, genes=genes, settings=settings)


def _prepare_daily_counts_stream(
    _spark: SparkSession, _data_dir: str, settings: Settings
) -> StreamStarter:
    return partial(links.maintain_daily_counts, settings=settings)


STREAM_JOBS = {
    "studies": StreamJob(
        schemas.GEO_CSV_LINES, lines.STUDY_KEYS, _prepare_studies_stream, ["batch_id"]
    ),
    "expression": StreamJob(
        schemas.ATLAS_MATRIX_LINES, lines.EXPRESSION_KEYS, _prepare_expression_stream
    ),
    "samples": StreamJob(
        schemas.SOFT_LINES, lines.SAMPLE_KEYS, _prepare_samples_stream
    ),
    "edges": StreamJob(schemas.PROTEIN_LINKS, EDGE_KEY, _edges, ["link_seq"]),
    "daily_link_counts": StreamJob(
        schemas.PROTEIN_LINKS, links.DAILY_KEYS, _prepare_daily_counts_stream
    ),
}
