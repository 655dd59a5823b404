"""An archive of the lines a stream has delivered, used as context for late-arriving lines."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod
from pyspark.sql.types import StructType

from genestrata import filesystem
from genestrata.operators.partitioning import spread
from genestrata.operators.scratch import materialize_measured
from genestrata.sources.versioned import VersionedTable

_BUCKET_COLUMN = "bucket"
_NUM_BUCKETS = 256


def _folder(table: VersionedTable, subfolder: str, batch_id: int | str) -> str:
    return filesystem.join(table.folder, subfolder, f"batch-{batch_id}")


def _open(
    table: VersionedTable,
    subfolder: str,
    batch_ids: Iterable[int | str],
    schema: StructType,
) -> DataFrame:
    return table.spark.read.schema(schema).parquet(
        *(_folder(table, subfolder, n) for n in batch_ids)
    )


def get_covering_index_batches(batch_count: int) -> set[int]:
    """Return the batch IDs whose indexes cover the first ``batch_count`` batches without overlap.

    Indexes are merged as in a Fenwick tree: the index of batch 7 covers batches 0 to 7, and that of
    batch 9 covers 8 and 9. A million batches are therefore covered by at most 20 folders.
    """
    batch_ids = set()
    while batch_count:
        batch_ids.add(batch_count - 1)
        batch_count &= batch_count - 1
    return batch_ids


def in_buckets(batch_df: DataFrame, key: str) -> DataFrame:
    """Sort each partition by a hash bucket of ``key``, so ``LineArchive.fetch`` can skip most data."""
    bucketed_df = batch_df.withColumn(
        _BUCKET_COLUMN, pmod(F.hash(key), lit(_NUM_BUCKETS))
    )
    return bucketed_df.sortWithinPartitions(_BUCKET_COLUMN)


@dataclass(frozen=True)
class LineArchive:
    """The line archive stored alongside a table, as of the batch that was just added.

    A *part* is the set of lines from one source file in one batch. A small index holds one row per
    part, so a job can determine which earlier lines it needs and read only the batches with them.

    Attributes:
        source: The columns that identify a file. Files with the same value in the first column
            form a group.
        parts: The index rows, from this batch and earlier ones, for every file group that appears
            in this batch.
        buckets: The buckets present in this batch, if it was bucketed with ``in_buckets``.
    """

    table: VersionedTable
    source: Sequence[str]
    batch_id: int
    line_schema: StructType
    parts: DataFrame
    buckets: Sequence[int]

    @classmethod
    def add(
        cls,
        table: VersionedTable,
        batch_df: DataFrame,
        batch_id: int,
        *source_cols: str,
        **extra_aggs: Column,
    ) -> "LineArchive":
        """Archive a batch under its ID, so a retry overwrites it. IDs are sequential from 0.

        ``extra_aggs`` are additional per-part aggregates to store in the index.
        """
        lines_df = batch_df.drop("landed_at").withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        observation = Observation()
        bucket_col = _BUCKET_COLUMN if _BUCKET_COLUMN in lines_df.columns else lit(0)
        observed_df = lines_df.observe(
            observation, collect_set(bucket_col).alias("buckets")
        )
        observed_df.write.parquet(_folder(table, "lines", batch_id), mode="overwrite")
        by_part = _open(table, "lines", [batch_id], lines_df.schema).groupBy(
            *source_cols, "batch_id"
        )

        aggs = {"lines": count("*"), **extra_aggs}
        index_df = by_part.agg(*(agg.alias(name) for name, agg in aggs.items()))
        covering_ids = get_covering_index_batches(batch_id + 1)
        if ids_to_merge := get_covering_index_batches(batch_id) - covering_ids:
            index_df = index_df.union(
                _open(table, "parts", ids_to_merge, index_df.schema)
            ).hint("rebalance")
        index_df.write.parquet(_folder(table, "parts", batch_id), mode="overwrite")
        index_df = _open(table, "parts", covering_ids, index_df.schema)
        affected_groups_df = index_df.filter(col("batch_id") == batch_id).select(
            source_cols[0]
        )
        parts_df = index_df.join(affected_groups_df, source_cols[0], "left_semi")
        return cls(
            table,
            source_cols,
            batch_id,
            lines_df.schema,
            parts_df,
            observation.get["buckets"],
        )

    def read(
        self, parts_df: DataFrame, whole: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the materialized ``parts_df``, and its lines joined with their part's columns.

        ``whole`` is an optional condition for parts that must be read in full. If it is given and
        no part meets it, the scan is limited to this batch's buckets.
        """
        needs_full_scan = F.max(lit(True) if whole is None else whole)
        parts_df, metrics = materialize_measured(
            parts_df, ids=collect_set("batch_id"), all=needs_full_scan
        )
        lines_df = self._read_batches(metrics["ids"])
        if metrics["all"] is False:
            lines_df = lines_df.filter(col(_BUCKET_COLUMN).isin(self.buckets))
        return parts_df, lines_df.join(parts_df, [*self.source, "batch_id"])

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up the full rows for ``keys_df``. The lines must have been stored with ``in_buckets``.

        Selecting keys does not read the line text. It is read here, from only the batches and
        buckets that contain it.
        """
        join_keys = [*self.source, "batch_id", "line_no"]
        locations_df, metrics = materialize_measured(
            keys_df.select(*join_keys, _BUCKET_COLUMN),
            batch_ids=collect_set("batch_id"),
            buckets=collect_set(_BUCKET_COLUMN),
        )
        lines_df = self._read_batches(metrics["batch_ids"]).filter(
            col(_BUCKET_COLUMN).isin(metrics["buckets"])
        )
        return lines_df.join(locations_df, join_keys, "left_semi")

    def read_new(self) -> DataFrame:
        """Read the lines of this batch."""
        return self._read_batches([self.batch_id])

    def read_all(self) -> DataFrame:
        """Read all archived lines."""
        return _open(self.table, "lines", ["*"], self.line_schema)

    def _read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return self.read_new().limit(0)
        folders = (_folder(self.table, "lines", batch_id) for batch_id in batch_ids)
        total_bytes = sum(
            filesystem.usage(self.table.spark, folder)[0] for folder in folders
        )
        lines_df = _open(self.table, "lines", batch_ids, self.line_schema)
        return spread(lines_df, total_bytes, *self.source, "line_no")
