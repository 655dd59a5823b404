"""Tests that study cleaning is JIT-compilable, uses small partitions and matches generic rules."""

import re
from itertools import product

from pyspark.sql.functions import coalesce, col, lit

from genestrata.functions import numbers
from genestrata.functions.text import clean_cell
from genestrata.operators.scratch import materialize
from genestrata.plans import medallion
from genestrata.plans.context import Run
from genestrata.studies import silver
from genestrata.studies.jobs import BRONZE
from tests.support import create_df, collect_rows

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Synthetic test values: well-formed, padded, missing and malformed cells.
RAW_CELL_VALUES = [
    "0.5",
    "-1E-3",
    " 2 ",
    "3\n",
    "Inf",
    "1d",
    "0x1p3",
    "NA",
    "",
    " none",
    "1.#IND",
    "é",
    None,
]


def bronze_rows(spark):
    pairs_df = create_df(
        spark,
        enumerate(product(RAW_CELL_VALUES, repeat=2)),
        "line_no long, cells array<string>",
    )
    constants = {
        "bronze_source_file": "bronze_GSE1.csv",
        "status": "data",
        "layout": "a,b",
    }
    ingested_df = pairs_df.withColumn("ingested_at", lit("today"))
    return materialize(
        ingested_df.withColumns({name: lit(constants[name]) for name in constants})
    )


def test_generated_methods_stay_below_jit_size_limit(spark, capsys):
    silver.clean_studies(bronze_rows(spark)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) < 8000


def test_cell_pairs_coalesce_to_first_non_null_cleaned_value(spark):
    bronze_df = bronze_rows(spark)
    first_value = coalesce(*(clean_cell(col("cells")[index]) for index in (1, 0)))
    cleaned_df = silver.clean_studies(
        bronze_df, dict.fromkeys(("symbol", "pvalue"), ("c", "b", "a"))
    )
    expected_df = bronze_df.select("line_no", first_value, numbers.number(first_value))
    assert collect_rows(cleaned_df, "line_no", "symbol", "pvalue") == collect_rows(
        expected_df
    )


def test_id_parsing_is_consistent_at_fast_path_boundary(spark):
    expected = {
        "9" * 15: 10**15 - 1,
        "0" * 15 + "7": 7,
        "9" * 16: None,
        "7\n": 7,
        "٣": None,
        "": None,
    }
    df = create_df(spark, zip(expected), "text string")
    assert dict(df.select("text", numbers.whole_id("text")).collect()) == expected


def test_runs_use_small_partitions_unless_overridden(
    spark, example_dir, set_conf, monkeypatch
):
    def get_partition_sizes(_run=None):
        return {key: spark.conf.get(key, None) for key in (SPLIT_BYTES, SHUFFLE_BYTES)}

    set_conf({SPLIT_BYTES: "5m"})
    monkeypatch.setitem(medallion.TASKS, BRONZE, medallion.Task(get_partition_sizes))
    outcomes = medallion.run_tasks(Run.temporary(spark, example_dir), [BRONZE])
    assert outcomes[BRONZE].report == {SPLIT_BYTES: "5m", SHUFFLE_BYTES: "16m"}
    assert get_partition_sizes() == {SPLIT_BYTES: "5m", SHUFFLE_BYTES: None}
