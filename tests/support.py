"""Helpers for building small test inputs and comparing results with their reference SQL."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from genestrata.sources.schemas import SCHEMAS

EARLY = datetime(2025, 2, 1, tzinfo=timezone.utc)
LATE = datetime(2025, 6, 1, tzinfo=timezone.utc)


def data_folder(scale: str) -> str:
    """Return the directory of the shared test tables at ``scale``, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to keep Python workers out of its plan."""
    return spark.createDataFrame(_arrow_table(rows, schema))


def to_line_rows(
    files: Mapping[str, Sequence[str]], late: Iterable[tuple[str, int]] = ()
) -> list:
    """Convert ``files`` to line-table rows. Lines listed in ``late`` get a later arrival time."""
    late = set(late)
    return [
        (name, line_no, line, LATE if (name, line_no) in late else EARLY)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the raw tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the raw tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given ``columns``, as sorted tuples with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def same_value(actual, expected) -> bool:
    """Return whether two values are equal, within floating-point tolerance."""
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(same_value, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` matches the result of running ``sql`` over the tables in ``folder``."""
    assert_same_table(df.toArrow(), run_sql(sql, folder))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write ``files``, keyed by path relative to ``folder``, and return the folder path."""
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(folder)


def create_raw_df(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from literal rows with the schema of the raw table ``name``."""
    return create_df(spark, rows, SCHEMAS[name])
