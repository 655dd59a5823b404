"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally, and names that differ only by case.
CONFLICTING_COLUMNS = (
    "key",
    "body",
    "row",
    "group",
    "size",
    "score",
    "words",
    "count",
    "_0",
    "TEXT",
    "a.b",
)


def tokenizer_path(name: str) -> str:
    """Return the path of the named public tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_text(seed: int, word_count: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``word_count`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(word_count))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition ``df`` into three partitions and add columns that must not affect any operator."""
    return df.repartition(3).select(
        "*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS)
    )


def create_corpus_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from literal rows and apply ``with_conflicting_columns``."""
    return with_conflicting_columns(create_df(spark, rows, schema))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``collect_rows``, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a shared Parquet table as tuples."""
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def write_table(
    folder: os.PathLike, name: str, rows: Iterable[Sequence], *columns: str
) -> str:
    """Write ``rows`` as a Parquet table in ``folder`` and return the folder path."""
    pq.write_table(pa.table(dict(zip(columns, zip(*rows)))), f"{folder}/{name}.parquet")
    return str(folder)


def run_corpus_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
