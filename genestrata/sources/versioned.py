"""A merge-on-read Parquet table with atomic partial updates.

Each update is a version (see ``versions``) that holds the new rows and the keys they replace. Reads
filter out older rows with those keys. Empty updates are not committed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from genestrata.errors import MissingInputError
from genestrata.operators.cleaning import stack
from genestrata.operators.scratch import scratch_folder
from genestrata.sources.versions import FULL, PARTIAL, VersionLog, number_of


def _with_merge_flags(
    rows: DataFrame, is_row: bool = False, is_key: bool = False
) -> DataFrame:
    """Flag records as table rows (``_is_row``) and/or keys that replace older rows (``_is_key``)."""
    return rows.withColumns({"_is_row": lit(is_row), "_is_key": lit(is_key)})


@dataclass(frozen=True)
class VersionedTable(VersionLog):
    """A versioned table that supports one writer at a time.

    Attributes:
        keys: The non-null merge key columns. Multiple rows may share a key.
        max_partial_versions: After this many updates, the next one triggers compaction into a full
            version, which limits how many versions a reader must merge.
    """

    keys: Sequence[str]
    max_partial_versions: int = 24

    @classmethod
    def temporary(cls, spark: SparkSession, keys: Sequence[str]) -> "VersionedTable":
        """Create an empty table in shared storage for the lifetime of the application."""
        return cls(spark, scratch_folder(spark, "versioned"), keys)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later updates do not affect the returned DataFrame."""
        versions = self.current_versions()
        if not versions:
            raise MissingInputError(f"nothing has been stored in {self.folder}")
        stored_df = self.spark.read.parquet(*map(self.data_folder, versions))
        df = stored_df.filter("_is_row")
        if len(versions) > 1:
            # Scan updates separately so Spark can broadcast small ones and avoid a full shuffle.
            updates_df = self.spark.read.schema(stored_df.schema).parquet(
                *map(self.data_folder, versions[1:])
            )
            df = df.alias("old")
            replaced_keys_df = updates_df.filter("_is_key").alias("new")
            key_conditions = [
                col(f"old.{key}") == col(f"new.{key}") for key in self.keys
            ]
            is_newer = col("old._version") < col("new._version")
            df = df.join(replaced_keys_df, [*key_conditions, is_newer], "left_anti")
        return df.drop("_is_row", "_is_key", "_version")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._store(_with_merge_flags(rows, is_row=True), FULL)

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the stored rows that match ``keys`` and insert ``rows``."""
        replaced_keys_df = _with_merge_flags(keys.select(*self.keys), is_key=True)
        self._update(
            rows, stack([_with_merge_flags(rows, is_row=True), replaced_keys_df])
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing stored rows with the same keys. ``rows`` is evaluated once."""
        self._update(rows, _with_merge_flags(rows, is_row=True, is_key=True))

    def _update(self, new_rows_df: DataFrame, changes_df: DataFrame) -> None:
        num_versions = len(self.current_versions())
        if not num_versions:
            self.overwrite(new_rows_df)
            return
        self._store(changes_df, PARTIAL)
        if num_versions > self.max_partial_versions:
            self.overwrite(self.read())

    def _store(self, rows: DataFrame, kind: str) -> None:
        version = self.draft(kind)
        observation = Observation()
        versioned_df = rows.withColumn("_version", lit(number_of(version)))
        versioned_df.observe(observation, count("*")).write.parquet(
            self.data_folder(version)
        )
        if kind == FULL or any(observation.get.values()):
            self.commit(version)
