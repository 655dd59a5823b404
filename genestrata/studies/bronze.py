"""Parse raw CSV lines into bronze rows using each file's header, leaving values as strings.

Files have different columns, so a bronze row stores its header as a ``layout`` string and its
values as a ``cells`` array. One schema and one query plan then handle any number of layouts, and
Parquet dictionary encoding keeps the cost of the repeated header negligible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_count,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from genestrata.errors import MissingInputError
from genestrata.functions.delimited import COMMA, is_well_quoted, split_fields
from genestrata.functions.text import is_filled, null_if_marker
from genestrata.operators.headers import find_headers
from genestrata.operators.projection import with_columns_once
from genestrata.operators.scratch import materialize
from genestrata.studies import routing

UNREADABLE_STATUSES = ("broken", "too_wide")

# Output schema of ``build_file_list``.
FILE_LIST_SCHEMA = (
    StructType().add("bronze_source_file", "string").add("ends_in_data", "boolean")
)

# Escape sequences for column names in a layout, in the order they are applied.
_ESCAPES = (("%", "%25"), (COMMA, "%2C"))


def _escape_name(name: Column) -> Column:
    for char, escaped in _ESCAPES:
        name = replace(name, lit(char), lit(escaped))
    return name


def _unescape_name(name: Column) -> Column:
    for char, escaped in reversed(_ESCAPES):
        name = replace(name, lit(escaped), lit(char))
    return name


def layout(columns: Column | str) -> Column:
    """Encode column names as a comma-separated string for lookups by ``cell_under``.

    A string is several times cheaper to copy and search than an array, and each study row needs
    twenty lookups.
    """
    return array_join(transform(columns, _escape_name), COMMA, null_replacement="")


def column_names() -> Column:
    """Decode a row's ``layout`` into an array of column names."""
    return transform(split("layout", COMMA), _unescape_name)


def cell_under(header: str) -> Column:
    """Return a data row's value in the first column named ``header``, or null if there is none."""
    for char, escaped in _ESCAPES:
        header = header.replace(char, escaped)
    return expr(f"get(cells, find_in_set({header!r}, layout) - 1)")


def is_readable() -> Column:
    """Return whether a raw line is non-blank and correctly quoted."""
    return is_filled("line") & is_well_quoted("line", COMMA)


def extract_file_headers(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ``header_line_no``, ``layout`` and ``width`` of each CSV file's header.

    ``extra_columns`` names additional ``find_headers`` columns to include.
    """
    csv_lines = lines.filter(routing.is_csv("file_name"))
    return find_headers(csv_lines, "file_name", COMMA, is_readable()).select(
        "file_name",
        "header_line_no",
        layout("columns").alias("layout"),
        size("columns").alias("width"),
        *extra_columns,
    )


def build_file_list(headers: DataFrame) -> DataFrame:
    """List the bronze files from ``extract_file_headers`` output that includes ``last_line``.

    ``ends_in_data`` guarantees that a file has a data row. Otherwise, its lines must be scanned
    to find out.
    """
    fits_header = size(split_fields("last_line", COMMA)) <= col("width")
    return headers.select(
        routing.to_bronze_name("file_name").alias("bronze_source_file"),
        (isnotnull("last_line") & fits_header).alias("ends_in_data"),
    )


def parse_lines(
    lines: DataFrame, ingested_at: str, headers: DataFrame | None = None
) -> DataFrame:
    """Parse each line of every CSV file into a bronze row.

    ``status`` is ``blank``, ``broken`` (malformed quoting), ``header`` (the first line that is
    neither), ``too_wide`` (more fields than the header) or ``data``. Only data rows have
    ``cells``. No lines are dropped, so files without data still appear in the output.

    ``headers`` is the materialized output of ``extract_file_headers``, computed from ``lines`` by
    default. Spark knows the size of a materialized table, so the lines are not shuffled as long
    as the headers are small enough to broadcast.
    """
    if headers is None:
        headers = materialize(extract_file_headers(lines))
    split_lines = with_columns_once(
        lines.filter(routing.is_csv("file_name")).join(headers, "file_name"),
        cells=when(is_well_quoted("line", COMMA), split_fields("line", COMMA)),
    )
    status = (
        when(~is_filled("line"), "blank")
        .when(isnull("cells"), "broken")
        .when(col("line_no") == col("header_line_no"), "header")
        .when(size("cells") > col("width"), "too_wide")
        .otherwise("data")
    )
    return with_columns_once(split_lines, status=status).select(
        routing.to_bronze_name("file_name").alias("bronze_source_file"),
        "line_no",
        "status",
        "layout",
        when(col("status") == "data", col("cells")).alias("cells"),
        "line",
        lit(ingested_at).alias("ingested_at"),
    )


def drop_redundant_raw_text(bronze: DataFrame) -> DataFrame:
    """Keep the raw text of malformed lines only, since parsed data is already in ``cells``."""
    return bronze.withColumn(
        "line", when(col("status").isin(*UNREADABLE_STATUSES), col("line"))
    )


def data_rows(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows with status ``data``."""
    return bronze.filter(col("status") == "data")


def to_table(bronze: DataFrame, file_name: str) -> DataFrame:
    """Return one raw file's data rows with its own columns, converting null markers to null."""
    file_rows = bronze.filter(
        col("bronze_source_file") == routing.BRONZE_PREFIX + file_name
    )
    header = file_rows.filter(isnotnull("layout")).select(column_names()).first()
    if header is None:
        raise MissingInputError(f"bronze has no header of {file_name}")
    columns = (
        null_if_marker(get("cells", index)).alias(name)
        for index, name in enumerate(header[0])
        if name != "ingested_at"
    )
    return data_rows(file_rows).select(*columns, "ingested_at")


def to_records(bronze: DataFrame) -> DataFrame:
    """Return each data row with its ``line_count`` and its ``to_cells`` values as an array."""
    cells = arrays_zip(split("layout", COMMA).alias("name"), col("cells").alias("text"))
    data_cells = F.filter(cells, lambda cell: cell["name"] != "ingested_at")
    return data_rows(bronze).select(
        "bronze_source_file",
        "line_no",
        (regexp_count(array_join("cells", ""), lit("\n")) + 1).alias("line_count"),
        transform(data_cells, lambda cell: null_if_marker(cell["text"])).alias("cells"),
        "ingested_at",
    )


def to_cells(bronze: DataFrame) -> DataFrame:
    """Unpivot data rows to one row per cell. Null markers and missing trailing cells become null.

    A source ``ingested_at`` column is dropped, since the run's ingestion timestamp replaces it.
    """
    cells = arrays_zip(split("layout", COMMA).alias("name"), col("cells").alias("text"))
    return (
        data_rows(bronze)
        .select("*", posexplode(cells).alias("place", "cell"))
        .filter(col("cell.name") != "ingested_at")
        .select(
            "bronze_source_file",
            "line_no",
            (col("place") + 1).alias("position"),
            _unescape_name(col("cell.name")).alias("column_name"),
            null_if_marker("cell.text").alias("value"),
            "ingested_at",
        )
    )
