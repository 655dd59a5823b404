"""Readers for raw inputs already stored as Parquet, one ``<name>.parquet`` table per input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from genestrata import filesystem
from genestrata.errors import MissingInputError
from genestrata.functions.text import matches_glob
from genestrata.operators.partitioning import spread
from genestrata.sources import schemas

# Row key columns of the tables that are expensive to parse.
_ROW_KEY_COLUMNS = {
    schemas.GEO_CSV_LINES: ("file_name", "line_no"),
    schemas.ATLAS_MATRIX_LINES: ("accession", "line_no"),
    schemas.SOFT_LINES: ("file_name", "line_no"),
    schemas.PROTEIN_LINKS: ("link_seq",),
}


def read_table(
    spark: SparkSession, folder: str, name: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Read a raw table with its declared schema, semi-joined to ``keys_df`` if given."""
    path = filesystem.join(folder, f"{name}.parquet")
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"there is no raw table at {path}")
    df = spark.read.schema(schemas.SCHEMAS[name]).parquet(path)
    if keys_df is not None:
        df = df.join(keys_df, keys_df.columns, "left_semi")
    if name not in _ROW_KEY_COLUMNS:
        return df
    return spread(df, filesystem.usage(spark, path)[0], *_ROW_KEY_COLUMNS[name])


@dataclass(frozen=True)
class RawTables:
    """A folder of raw Parquet tables."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the raw input ``name``, which must be a key of ``schemas.SCHEMAS``."""
        return read_table(self.spark, self.folder, name)

    def read_csv_files(self, glob: str) -> DataFrame:
        """Read the lines of CSV files matching ``glob``. Simple globs are pushed down to the scan."""
        return self.read(schemas.GEO_CSV_LINES).filter(matches_glob("file_name", glob))

    def fetch_csv_lines(self, requested_df: DataFrame) -> DataFrame:
        """Look up CSV lines by the ``file_name, line_no`` keys in ``requested_df``."""
        keys_df = requested_df.select("file_name", "line_no")
        return read_table(self.spark, self.folder, schemas.GEO_CSV_LINES, keys_df)

    def read_matrices(self, requested_df: DataFrame) -> DataFrame:
        """Read the matrix lines for each ``accession`` in ``requested_df``.

        The join is applied directly to the scan, so a table partitioned by accession is pruned.
        """
        # Dynamic partition pruning requires a filter on this side of the join, so add a no-op one.
        keys_df = requested_df.select("accession").filter("accession >= ''")
        return read_table(self.spark, self.folder, schemas.ATLAS_MATRIX_LINES, keys_df)

    def matrix_accessions(self) -> DataFrame:
        """Return the distinct ``accession`` values of all matrices."""
        return self.read(schemas.ATLAS_MATRIX_LINES).select("accession").distinct()

    def read_counted_links(self) -> tuple[DataFrame, int]:
        """Return the protein interaction records and their row count."""
        links_df = self.read(schemas.PROTEIN_LINKS)
        return links_df, links_df.count()
