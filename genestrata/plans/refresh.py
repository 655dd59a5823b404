"""Scheduled incremental refreshes that update a table with the data landed in a time window."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from genestrata.expression.queries import load_first_hits
from genestrata.network.links import protein_network
from genestrata.operators.scratch import scratch_scope
from genestrata.plans import incremental
from genestrata.settings import Settings
from genestrata.sources.files import RawInputs
from genestrata.sources.schemas import ATLAS_MATRIX_LINES, GEO_CSV_LINES, PROTEIN_LINKS
from genestrata.sources.versioned import VersionedTable


@dataclass(frozen=True)
class RefreshWindow:
    """The half-open interval ``[since, until)`` covered by a refresh. ``None`` means unbounded.

    Windows may overlap because merges are idempotent.
    """

    since: datetime | None = None
    until: datetime | None = None

    def known(self, df: DataFrame, timestamp_col: str = "landed_at") -> DataFrame:
        """Return all rows that arrived before the end of the window."""
        return df if self.until is None else df.filter(col(timestamp_col) < self.until)

    def new(self, df: DataFrame, timestamp_col: str = "landed_at") -> DataFrame:
        """Return the rows that arrived within the window."""
        snapshot_df = self.known(df, timestamp_col)
        return (
            snapshot_df
            if self.since is None
            else snapshot_df.filter(col(timestamp_col) >= self.since)
        )


def studies(
    raw: RawInputs, folder: str, period: RefreshWindow, settings: Settings
) -> DataFrame:
    """Replace the study rows of files that have new lines, and return the table in ``folder``."""
    table = VersionedTable(raw.spark, folder, incremental.STUDY_KEYS)
    with scratch_scope(raw.spark):
        lines = period.known(raw.read(GEO_CSV_LINES))
        incremental.refresh_studies(
            table, lines, period.new(lines), settings.ingested_at
        )
    return table.read()


def expression(
    raw: RawInputs, folder: str, period: RefreshWindow, settings: Settings
) -> DataFrame:
    """Merge new matrix lines into the expression table in ``folder``, and return it."""
    table = VersionedTable(raw.spark, folder, incremental.EXPRESSION_KEYS)
    with scratch_scope(raw.spark):
        lines = period.known(raw.read(ATLAS_MATRIX_LINES))
        hits = load_first_hits(raw.spark, raw.folder, settings)
        incremental.refresh_expression(
            table, lines, period.new(lines), hits, settings.ingested_at
        )
    return table.read()


def network(
    raw: RawInputs, folder: str, period: RefreshWindow, settings: Settings
) -> DataFrame:
    """Upsert new interaction records into the protein network in ``folder``, and return it."""
    table = VersionedTable(raw.spark, folder, incremental.LINK_KEYS)
    with scratch_scope(raw.spark):
        new_records = period.new(raw.read(PROTEIN_LINKS), "fetched_at")
        new_edges = protein_network(
            new_records, settings.taxon, settings.required_score
        )
        incremental.upsert_best_links(table, new_edges)
    return table.read()


REFRESH_JOBS = {"studies": studies, "expression": expression, "network": network}
