"""Classify raw CSV files by their case-sensitive file names."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, substr, when

from genestrata.functions.text import as_column

BRONZE_PREFIX = "bronze_"

# Only raw files matching these globs can feed the study and panel tables.
STUDY_FILE_GLOB = "GSE*.csv"
PANEL_FILE_GLOB = "NOS*.csv"


def is_csv(file_name: Column | str) -> Column:
    """Check whether the file is a CSV file. Other files are not ingested."""
    return as_column(file_name).endswith(".csv")


def is_study(file_name: Column | str, prefix: str = "") -> Column:
    """Check whether the file holds study results. ``_family`` files list samples instead."""
    name = as_column(file_name)
    return (
        name.startswith(f"{prefix}GSE") & is_csv(name) & ~name.endswith("_family.csv")
    )


def is_panel(file_name: Column | str, prefix: str = "") -> Column:
    """Check whether the file is a panel, which lists genes of interest."""
    name = as_column(file_name)
    return name.startswith(f"{prefix}NOS") & is_csv(name)


def route(file_name: Column | str) -> Column:
    """Classify a file as ``study``, ``panel``, ``bronze_only`` (other CSV files) or ``ignored``."""
    return (
        when(is_study(file_name), "study")
        .when(is_panel(file_name), "panel")
        .when(is_csv(file_name), "bronze_only")
        .otherwise("ignored")
    )


def to_bronze_name(file_name: Column | str) -> Column:
    """Convert a raw file name to its bronze output name."""
    return concat(lit(BRONZE_PREFIX), file_name)


def to_raw_name(bronze_source_file: Column | str = "bronze_source_file") -> Column:
    """Convert a bronze output name back to its raw file name."""
    return substr(bronze_source_file, lit(len(BRONZE_PREFIX) + 1))


def extract_source_id(
    bronze_source_file: Column | str = "bronze_source_file",
) -> Column:
    """Return the study or panel id: the raw file name without its ``.csv`` extension."""
    name = to_raw_name(bronze_source_file)
    return left(name, length(name) - len(".csv"))
