"""Versioned lake tables, each stored in its own folder under its layer's folder.

Writes are atomic: a failed or interrupted write leaves the last committed version readable, and
readers that started before a write are not affected by it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from genestrata import filesystem
from genestrata.errors import MissingInputError
from genestrata.operators.cleaning import (
    conform_to_schema,
    has_rows,
    require_columns,
    stack,
)
from genestrata.operators.keyed import KEY, Keyed
from genestrata.operators.scratch import scratch_folder
from genestrata.sources.buckets import HAS_KEY_COLUMN, BucketSpec, read_bucketed_table
from genestrata.sources.versions import FULL, PARTIAL, VersionLog, number_of

LAYERS = ("bronze", "silver", "gold", "quarantine", "export")

# Compact a table after this many partial writes, to limit how many versions readers must merge.
MAX_PARTIAL_VERSIONS = 24

# Path of the source list within a full version. Data scans skip names that start with `_`.
_SOURCE_LIST = "_listing/sources"


def get_table_layer(table: str) -> str:
    """Return the layer given by the table name's prefix."""
    layer = table.partition("_")[0]
    if layer not in LAYERS:
        raise ValueError(f"a table's name starts with one of {LAYERS}; got {table!r}")
    return layer


def _observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


@dataclass(frozen=True)
class Lake:
    """A data lake with one folder per layer. Jobs exchange data only through its tables."""

    spark: SparkSession
    folder: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared storage for the lifetime of the application."""
        return cls(spark, scratch_folder(spark, "lake"))

    def log(self, table: str) -> VersionLog:
        """Return the version log of ``table``."""
        return VersionLog(
            self.spark, filesystem.join(self.folder, get_table_layer(table), table)
        )

    def has(self, table: str) -> bool:
        """Return whether ``table`` has a committed version."""
        return self.log(table).exists()

    def tables(self) -> list[str]:
        """List the names of all committed tables, ordered by layer."""
        folders = (filesystem.join(self.folder, layer) for layer in LAYERS)
        names = (
            name
            for folder in folders
            for name in filesystem.list_names(self.spark, folder)
        )
        return [
            name
            for name in names
            if name.partition("_")[0] in LAYERS and self.has(name)
        ]

    def path(self, table: str) -> str:
        """Return the data folder of the latest committed full version of ``table``."""
        return self.log(table).data_folder(self._current_versions(table)[0])

    def read(self, table: str, required: Sequence[str] = ()) -> DataFrame:
        """Read the current snapshot of ``table``. Raise if it or a ``required`` column is missing."""
        log, (full_version, *partial_versions) = self.log(
            table
        ), self._current_versions(table)
        df = self.spark.read.parquet(log.data_folder(full_version)).drop(
            KEY, HAS_KEY_COLUMN
        )
        if partial_versions:
            df = self._updated(df, log, partial_versions, "rows")
        return require_columns(df, required, table)

    def read_sources(self, table: str, schema: StructType) -> DataFrame:
        """Read the latest metadata that ``overwrite_sources`` stored per source, using ``schema``.

        The table's data is scanned only if it was written without a source list. In that case,
        every column except the source name is null.
        """
        log, (full_version, *partial_versions) = self.log(
            table
        ), self._current_versions(table)
        listing_path = filesystem.join(log.data_folder(full_version), _SOURCE_LIST)
        if not filesystem.exists(self.spark, listing_path):
            return conform_to_schema(
                self.read(table).select(schema.names[0]).distinct(), schema
            )
        sources_df = self.spark.read.schema(schema).parquet(listing_path)
        return (
            self._updated(sources_df, log, partial_versions, "sources")
            if partial_versions
            else sources_df
        )

    def read_keyed(
        self, table: str, key: Column, required: Sequence[str] = ()
    ) -> Keyed:
        """Read ``table`` for a join on ``key``. A bucketed table must be bucketed by that key."""
        if not (keyed := read_bucketed_table(self.spark, self.path(table))):
            return Keyed.of(self.read(table, required), key)
        require_columns(keyed.with_key, required, table)
        return keyed

    def publish(
        self, table: str, write_fn: Callable[[str], None], kind: str = FULL
    ) -> None:
        """Call ``write_fn`` on a new folder, then commit that folder as a version of ``table``."""
        log = self.log(table)
        version = log.draft(kind)
        write_fn(log.data_folder(version))
        log.commit(version)

    def overwrite(
        self, table: str, rows: DataFrame, buckets: BucketSpec | None = None
    ) -> int:
        """Overwrite ``table`` and return its row count. An empty table keeps its schema."""
        observed_df, observation = _observe_metrics(
            buckets.arrange(rows) if buckets else rows, rows=count("*")
        )
        self.publish(
            table,
            (
                partial(buckets.write, observed_df)
                if buckets
                else observed_df.write.parquet
            ),
        )
        return observation.get["rows"]

    def overwrite_sources(
        self, table: str, rows: DataFrame, sources_df: DataFrame, /, **metrics: Column
    ) -> dict[str, Any]:
        """Overwrite the partitions of the sources in ``sources_df`` with ``rows``, keeping the rest.

        The first column of ``sources_df`` identifies a row's source. It is stored, along with any
        other columns, for ``read_sources``. Each task writes one file per source it holds, so
        ``rows`` should be partitioned by source. Returns the written row count as ``lines``, plus
        the aggregates named in ``metrics``.
        """
        source_col = sources_df.columns[0]
        read_stored_sources = partial(self.read_sources, table, sources_df.schema)
        observed_df, observation = _observe_metrics(rows, lines=count("*"), **metrics)

        def write_partial_version(folder: str) -> None:
            observed_df.write.partitionBy(source_col).parquet(
                filesystem.join(folder, "rows")
            )
            sources_df.write.parquet(filesystem.join(folder, "sources"))

        def write_full_version(
            full_df: DataFrame, listing_df: DataFrame, folder: str
        ) -> None:
            full_df.write.partitionBy(source_col).parquet(folder)
            listing_df.write.parquet(filesystem.join(folder, _SOURCE_LIST))

        if self.has(table) and has_rows(
            read_stored_sources().join(sources_df, source_col, "left_anti")
        ):
            self.publish(table, write_partial_version, PARTIAL)
            if len(self._current_versions(table)) > MAX_PARTIAL_VERSIONS:
                compacted_df = self.read(table).hint("rebalance", source_col)
                self.publish(
                    table,
                    partial(write_full_version, compacted_df, read_stored_sources()),
                )
        else:
            self.publish(table, partial(write_full_version, observed_df, sources_df))
        return observation.get

    def export_sources(self, table: str, lines: DataFrame, source: str) -> int:
        """Write the ``value`` column as text, partitioned by ``source``, and return the line count.

        External tools read the exports, so all partitions stay under a single ``path``. Spark
        stages new partitions separately and swaps them in only after every line has been written.
        """
        observed_df, observation = _observe_metrics(lines, lines=count("*"))
        writer = observed_df.write.partitionBy(source)
        if self.has(table):
            dynamic_writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            self.publish(
                table, lambda _unused: dynamic_writer.text(self.path(table)), PARTIAL
            )
        else:
            self.publish(table, writer.text)
        return observation.get["lines"]

    def _current_versions(self, table: str) -> list[str]:
        if not (versions := self.log(table).current_versions()):
            raise MissingInputError(
                f"the table {table} has not been written to {self.folder}"
            )
        return versions

    def _updated(
        self,
        rows: DataFrame,
        log: VersionLog,
        partial_versions: Sequence[str],
        added: str,
    ) -> DataFrame:
        """Union ``rows`` with each partial version's ``added`` subfolder, dropping superseded rows.

        A row is superseded if a later version rewrote its source.
        """

        def read_updates(subfolder: str) -> DataFrame:
            folders = {
                number_of(version): log.data_folder(version)
                for version in partial_versions
            }
            return stack(
                self.spark.read.parquet(filesystem.join(folder, subfolder)).withColumn(
                    "_no", lit(version_no)
                )
                for version_no, folder in folders.items()
            )

        combined_df = stack([rows.withColumn("_no", lit(0)), read_updates(added)])
        sources_df = read_updates("sources")
        source_col = sources_df.columns[0]
        is_superseded = (combined_df[source_col] == sources_df[source_col]) & (
            combined_df["_no"] < sources_df["_no"]
        )
        return combined_df.join(sources_df, is_superseded, "left_anti").drop("_no")
