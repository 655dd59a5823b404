"""CSV exports that round-trip losslessly and open in spreadsheets and network viewers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, regexp_extract
from pyspark.sql.types import StructType

from genestrata.operators.ordered import with_global_row_number

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame, folder: str, sort_by: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write ``rows`` as CSV with a header in every file, even if there are no rows.

    Nulls are written as empty fields and embedded quotes are doubled. With ``sort_by``, rows are
    globally sorted across part files in file name order. The default ``mode`` fails if the folder
    already exists.
    """
    output_df = rows.orderBy(*sort_by) if sort_by else rows
    output_df.write.options(**_CSV_OPTIONS).csv(str(folder), mode=mode)


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    row_number: str | None = None,
) -> DataFrame:
    """Read a CSV export, optionally prepending a 1-based index column named ``row_number``."""
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(str(folder))
    )
    if row_number is None:
        return df
    # Multiline CSV files are not splittable, so IDs increase monotonically within each file.
    sort_keys = {
        "_part": regexp_extract("_metadata.file_name", r"[0-9]+", 0).try_cast("bigint"),
        "_file": col("_metadata.file_name"),
        "_id": monotonically_increasing_id(),
    }
    numbered_df = with_global_row_number(
        df.withColumns(sort_keys), list(sort_keys), row_number
    )
    return numbered_df.select(row_number, *df.columns)
