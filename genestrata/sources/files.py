"""Read raw inputs from a landing folder of CSV, TSV, JSON and gzipped text files."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, left, length, lit
from pyspark.sql.types import StructType

from genestrata import filesystem
from genestrata.errors import MissingInputError
from genestrata.operators.cleaning import conform_to_schema, stack
from genestrata.session import run_concurrently
from genestrata.settings import ALL_CSV_FILES
from genestrata.sources import json_answers, schemas
from genestrata.sources.lake import Lake
from genestrata.sources.manifest import Manifest, require_folder
from genestrata.sources.tables import RawTables
from genestrata.sources.text_files import LineIndex, read_lines

_MATRIX_SUFFIX = ".tsv"


def _accession_from_file_name() -> Column:
    return left("file_name", length("file_name") - len(_MATRIX_SUFFIX)).alias(
        "accession"
    )


def read_csv_lines(
    spark: SparkSession, folder: str, glob: str = ALL_CSV_FILES
) -> DataFrame:
    """Read the lines of the files matching ``glob`` (all ``*.csv`` files by default)."""
    return read_lines(spark, folder, glob)


def read_matrix_lines(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read the lines of ``<accession>.tsv`` matrices, optionally only for those in ``wanted``."""
    file_name = concat("accession", lit(_MATRIX_SUFFIX)).alias("file_name")
    file_filter_df = None if wanted is None else wanted.select(file_name)
    lines_df = read_lines(spark, folder, f"*{_MATRIX_SUFFIX}", only=file_filter_df)
    return lines_df.select(_accession_from_file_name(), "line_no", "line", "landed_at")


def read_soft_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all SOFT sample metadata files, whether gzipped or uncompressed."""
    return read_lines(spark, folder, "*.gz", "*.soft")


def read_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Read clinical visits from CSV files with identical headers. Malformed values become null."""
    visits_df = spark.read.csv(
        require_folder(spark, folder),
        header=True,
        escape='"',
        enforceSchema=False,
        pathGlobFilter="*.csv",
    )
    return conform_to_schema(
        visits_df, StructType.fromDDL(schemas.SCHEMAS[schemas.PARTICIPANT_VISITS])
    )


# Maps each raw input to its landing subfolder and reader function.
LANDING_LAYOUT: dict[str, tuple[str, Callable[[SparkSession, str], DataFrame]]] = {
    schemas.GEO_CSV_LINES: ("geo", read_csv_lines),
    schemas.SOFT_LINES: ("soft", read_soft_lines),
    schemas.ATLAS_SEARCH_PAGES: ("atlas/search", json_answers.read_search_pages),
    schemas.ATLAS_EXPERIMENTS: ("atlas/meta", json_answers.read_experiments),
    schemas.ATLAS_MATRIX_LINES: ("atlas/matrix", read_matrix_lines),
    schemas.PROTEIN_ID_HITS: ("proteins/hits", json_answers.read_id_hits),
    schemas.PROTEIN_LINKS: ("proteins/links", json_answers.read_links),
    schemas.PARTICIPANT_VISITS: ("clinical", read_visits),
}


@dataclass(frozen=True)
class RawFiles:
    """Reader for a landing folder organized according to ``LANDING_LAYOUT``."""

    spark: SparkSession
    folder: str

    def folder_of(self, name: str) -> str:
        """Return the landing path of the raw input ``name``, a key of ``LANDING_LAYOUT``."""
        return filesystem.join(self.folder, LANDING_LAYOUT[name][0])

    def read(self, name: str) -> DataFrame:
        """Read the raw input ``name``."""
        return LANDING_LAYOUT[name][1](self.spark, self.folder_of(name))

    def read_csv_files(self, glob: str) -> DataFrame:
        """Read the lines of the CSV files matching ``glob`` without opening other files."""
        return read_csv_lines(self.spark, self.folder_of(schemas.GEO_CSV_LINES), glob)

    def fetch_csv_lines(self, wanted: DataFrame) -> DataFrame:
        """Look up CSV lines by ``file_name, line_no`` without opening other files."""
        folder = self.folder_of(schemas.GEO_CSV_LINES)
        return LineIndex.of(Manifest.of(self.spark, folder, only=wanted)).fetch(wanted)

    def read_matrices(self, wanted: DataFrame) -> DataFrame:
        """Read the matrix lines for each ``accession`` in ``wanted`` without opening other files."""
        return read_matrix_lines(
            self.spark, self.folder_of(schemas.ATLAS_MATRIX_LINES), wanted
        )

    def matrix_accessions(self) -> DataFrame:
        """List the ``accession`` of every matrix without opening any files."""
        folder = self.folder_of(schemas.ATLAS_MATRIX_LINES)
        manifest = Manifest.of(self.spark, folder, f"*{_MATRIX_SUFFIX}")
        return manifest.whole_files().select(_accession_from_file_name())

    def read_counted_links(self) -> tuple[DataFrame, int]:
        """Return the interaction records and their count."""
        return json_answers.read_counted_links(
            self.spark, self.folder_of(schemas.PROTEIN_LINKS)
        )

    def inventory(self) -> DataFrame:
        """List ``folder, file_name, size, landed_at`` for all files in the existing subfolders."""
        available_inputs = [
            name
            for name in LANDING_LAYOUT
            if filesystem.exists(self.spark, self.folder_of(name))
        ]
        if not available_inputs:
            raise MissingInputError(f"no files have landed in {self.folder}")

        def list_files(name: str) -> DataFrame:
            files_df = Manifest.of(self.spark, self.folder_of(name)).whole_files()
            return files_df.select(lit(LANDING_LAYOUT[name][0]).alias("folder"), "*")

        return stack(
            run_concurrently(
                self.spark, *(partial(list_files, name) for name in available_inputs)
            )
        )


@dataclass(frozen=True)
class WithLake:
    """Alternative to a data folder: read silver tables from ``lake`` and the rest from ``raw``."""

    raw: str
    lake: str


RawInputs = RawFiles | RawTables
DataDir = str | WithLake


def get_configured_lake(spark: SparkSession, data_dir: DataDir) -> Lake | None:
    """Return the lake to read silver tables from, or ``None`` if ``data_dir`` specifies none."""
    return Lake(spark, data_dir.lake) if isinstance(data_dir, WithLake) else None


def open_raw(spark: SparkSession, folder: DataDir) -> RawInputs:
    """Return a reader for the Parquet tables in ``folder``, falling back to its landed files."""
    folder = require_folder(
        spark, folder.raw if isinstance(folder, WithLake) else folder
    )
    table_paths = (
        filesystem.join(folder, f"{table}.parquet") for table in schemas.SCHEMAS
    )
    has_tables = any(filesystem.exists(spark, path) for path in table_paths)
    return (RawTables if has_tables else RawFiles)(spark, folder)


def read_raw(spark: SparkSession, folder: DataDir, name: str) -> DataFrame:
    """Read the raw input ``name`` from a folder of Parquet tables or landed files."""
    return open_raw(spark, folder).read(name)
