"""Tests for the generic operators, using groups that span many partitions."""

import random
import tempfile
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    md5,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from genestrata import MissingColumnsError
from genestrata.operators import cleaning, ordered, profiling, reshaping, scratch
from genestrata.operators.blocks import reduce_groups_to_block
from genestrata.operators.bloom import BloomFilter
from genestrata.operators.joins import (
    join_lookup,
    join_lookup_salted,
    lookup_skewed,
    self_join_pairs,
)
from genestrata.operators.projection import with_columns_once
from genestrata.operators.reshaping import pivot_to_columns
from genestrata.operators.selection import first_per_key, top_per_group
from genestrata.session import run_concurrently
from tests.support import get_final_plan, create_df, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return a skewed dataset with one hot group and many tied values."""
    rng = random.Random(7)
    groups = ["hot"] * 700 + [f"g{rng.randrange(20)}" for _ in range(299)] + ["single"]
    rng.shuffle(groups)
    values = [rng.choice([0.0, rng.gauss(0, 3)]) for _ in groups]
    return pd.DataFrame({"g": groups, "id": range(len(groups)), "x": values})


def test_per_group_and_global_row_numbers(spark, many_partitions, skewed):
    df = spark.createDataFrame(skewed)
    numbered_df = ordered.with_place_in_group(
        df, ["g"], ["x", "id"], "i", size_name="n"
    )
    result = (
        ordered.with_global_row_number(numbered_df, [desc("id")], "overall")
        .toPandas()
        .sort_values("id")
    )
    by_group = skewed.groupby("g")["x"]
    assert result["i"].tolist() == by_group.rank(method="first").tolist()
    assert result["n"].tolist() == by_group.transform("size").tolist()
    assert result["overall"].tolist() == list(range(len(skewed), 0, -1))


def test_hot_group_is_split_into_spans(spark, many_partitions, skewed):
    spans_df = ordered.assign_spans_by_sorting(
        spark.createDataFrame(skewed), ["g"], ["x", "id"]
    )
    assert (
        spans_df.groupBy("g", ordered.SPAN).count().agg(F.max("count")).first()[0] < 250
    )


def test_running_aggregates_carry_across_spans(
    spark, many_partitions, skewed, monkeypatch
):
    monkeypatch.setattr(ordered, "SPAN_BITS", 4)
    df = ordered.assign_spans_by_position(spark.createDataFrame(skewed), "id")
    df = ordered.with_running_sums(df, ["g"], "id", ["x"])
    df = ordered.with_running_max(df, ["g"], "id", peak=col("x"))
    df = ordered.with_running_min(df, ["g"], "id", descending=True, later_low=col("x"))
    result = df.toPandas().sort_values("id")
    by_group = skewed.groupby("g")["x"]
    assert np.allclose(result["x_so_far"], by_group.cumsum())
    assert np.allclose(result["x_total"], by_group.transform("sum"))
    assert result["peak"].tolist() == by_group.cummax().tolist()
    assert (
        result["later_low"].tolist()
        == skewed[::-1].groupby("g")["x"].cummin().tolist()[::-1]
    )


def test_describe_numeric_matches_pandas(spark, many_partitions, skewed):
    result = profiling.describe_numeric(
        spark.createDataFrame(skewed), ["g"], "x"
    ).toPandas()
    expected = skewed.groupby("g")["x"].describe()
    assert np.allclose(result.set_index("g").sort_index(), expected, equal_nan=True)


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_per_group_below_and_above_window_group_limit(
    spark, set_conf, skewed, threshold
):
    set_conf({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    top_df = top_per_group(
        spark.createDataFrame(skewed), ["g"], [desc("x"), "id"], 3, "rank"
    )
    expected = (
        skewed.sort_values(["x", "id"], ascending=[False, True]).groupby("g").head(3)
    )
    assert collect_rows(top_df, "id") == sorted((row_id,) for row_id in expected["id"])


def test_top_per_group_applies_limit_before_shuffle(spark, skewed):
    plan = get_final_plan(
        top_per_group(spark.createDataFrame(skewed), ["g"], ["id"], 3, "rank")
    )
    assert "row_number(), 3, Partial" in plan


def test_first_per_key_preserves_nulls(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 5, "y")]
    df = create_df(spark, rows, "k string, n int, v string")
    first_df = first_per_key(df, ["k"], ["n"], rivals=count("*"))
    assert collect_rows(first_df) == [("a", 1, None, 2), (None, 5, "y", 1)]


def test_join_lookup_splits_hot_key_when_joining_an_aggregate(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS k"
    )
    counts_df = df.groupBy("k").count()
    aggregated_df = (
        join_lookup(df, counts_df, "k")
        .groupBy("k")
        .agg(F.sum(col("id") * col("count")))
    )
    assert "skew=true" in get_final_plan(aggregated_df)


def test_tiled_self_join_emits_each_pair_once(spark, many_partitions):
    members = [("big", n) for n in range(23)] + [("two", 1), ("two", 5), ("one", 9)]
    pairs_df = self_join_pairs(
        create_df(spark, members, "g string, m int"), ["g"], "m", tile_side=4
    )
    expected = [("big", *pair) for pair in combinations(range(23), 2)] + [("two", 1, 5)]
    assert collect_rows(pairs_df, "g", "a.m", "b.m") == expected


def test_computed_columns_are_not_inlined_into_filters(spark):
    df = with_columns_once(spark.range(5), digest=md5(col("id").cast("string")))
    filtered_df = df.where((col("digest") > "5") & (col("digest") < "f"))
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("md5(") == 1
    )


def test_cleaning_handles_dotted_column_names(spark):
    schema = "`P.Value` string, empty string, n int"
    df = create_df(
        spark, [(" 0.1", "NA", None), ("none", " ", None), (None, None, 3)], schema
    )
    clean_df = cleaning.drop_empty_columns(
        cleaning.drop_empty_rows(cleaning.clean_text_columns(df))
    )
    assert (clean_df.columns, collect_rows(clean_df)) == (
        ["P.Value", "n"],
        [("0.1", None), (None, 3)],
    )
    assert collect_rows(
        cleaning.drop_incomplete_rows(clean_df, ["P.Value", "absent"])
    ) == [("0.1", None)]
    assert cleaning.select_existing(clean_df, ["n", "absent", "P.Value"]).columns == [
        "n",
        "P.Value",
    ]


def test_tables_are_unioned_conformed_to_schema_and_validated(spark):
    strings_df = create_df(spark, [("1",), ("x",)], "a string")
    ints_df = create_df(spark, [(2,)], "b int")
    union_df = cleaning.stack([strings_df, ints_df])
    conformed_df = cleaning.conform_to_schema(
        union_df, StructType.fromDDL("a int, c date")
    )
    assert collect_rows(conformed_df) == [(1, None), (None, None), (None, None)]
    with pytest.raises(MissingColumnsError, match="stack lacks the columns c, d"):
        cleaning.require_columns(union_df, ["a", "c", "d"], "the stack")


def test_profile_counts_distinct_values_and_lists_columns_of_empty_table(spark):
    df = create_df(spark, [(0.0, "a"), (-0.0, "A"), (None, "a")], "x double, s string")
    assert collect_rows(profiling.profile_columns(df)) == [
        ("s", 3, 2, 3, 2),
        ("x", 3, 2, 2, 1),
    ]
    empty_profile_df = profiling.profile_columns(df.limit(0))
    assert collect_rows(empty_profile_df) == [("s", 0, 2, 0, 0), ("x", 0, 2, 0, 0)]


@pytest.mark.parametrize("keys", [10, 20_000])
def test_pivot_promotes_most_frequent_keys_and_keeps_all_in_variant(spark, keys):
    rare_df = spark.range(keys - 1).selectExpr(
        "id % 50 AS id", "'k' || id AS k", "string(id) AS v"
    )
    long_df = rare_df.union(spark.range(3).selectExpr("id", "'usual'", "'u'"))
    wide_df = pivot_to_columns(long_df, ["id"], "k", "v")
    column_names = sorted(f"k{n}" for n in range(keys - 1))[: reshaping.MAX_COLUMNS - 1]
    assert wide_df.dtypes == [
        ("id", "bigint"),
        *((name, "string") for name in (*column_names, "usual")),
        ("attributes", "variant"),
    ]
    entries = explode(col("attributes").cast("map<string, string>"))
    assert collect_rows(wide_df.select("id", entries)) == collect_rows(long_df)
    assert collect_rows(wide_df, "id", "k1", "usual")[:2] == [
        (0, None, "u"),
        (1, "1", "u"),
    ]
    assert get_physical_plan(wide_df).count("partial_") == 1


def test_document_field_lookup_handles_special_characters(spark):
    keys = [
        "",
        "a.b",
        "A.B",
        "[0]",
        "it's",
        'say "x"',
        "why?",
        "back\\slash",
        "é ü",
        "$",
    ]
    df = create_df(
        spark, [(1, k, f"of {k}") for k in (*keys, None)], "id int, k string, v string"
    )
    documents_df = reshaping.to_documents(df, ["id"], "k", "v")
    values = documents_df.select(*map(reshaping.field, [*keys, "absent"])).first()
    assert list(values) == [*(f"of {key}" for key in keys), None]


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_merges(spark):
    keys_df = spark.range(0, 64_000, 2)
    block_bits = 10
    full_filter = BloomFilter.of(keys_df, "id", block_bits)
    flagged_df = full_filter.flag(spark.range(64_000), "id", "found").where("found")
    counts = dict(collect_rows(flagged_df.groupBy(col("id") % 2).count()))
    assert counts[0] == 32_000 and 0 < counts[1] < 100
    assert full_filter.blocks.count() == 2**block_bits

    low_filter, high_filter = (
        BloomFilter.of(keys_df.where(f"id {op} 999"), "id", block_bits) for op in "<>"
    )
    assert collect_rows(low_filter.union(high_filter).blocks) == collect_rows(
        full_filter.blocks
    )
    assert (
        BloomFilter.of(keys_df.limit(0), "id")
        .flag(keys_df, "id", "found")
        .where("found")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="as many blocks"):
        full_filter.union(BloomFilter(full_filter.blocks, block_bits + 1))


def test_large_groups_are_reduced_in_bounded_blocks(spark):
    def sum_columns(points):
        assert len(points) <= 25
        return points.sum(axis=0, keepdims=True)

    rows = [("big", f"p{n}", [1.0, float(n)]) for n in range(500)] + [
        ("small", "p", [1.0, 7.0])
    ]
    points_df = create_df(spark, rows, "g string, point_id string, point array<double>")
    grouped = reduce_groups_to_block(
        points_df, "g", sum_columns, block_rows=10
    ).groupBy("g")
    result_df = grouped.agg(
        count("*") <= 10, expr("sum(point[0])"), expr("sum(point[1])")
    )
    assert collect_rows(result_df) == [
        ("big", True, 500, sum(range(500))),
        ("small", True, 1, 7),
    ]


def test_checkpointer_writes_to_checkpoint_dir_and_deletes_previous_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df, metrics = checkpointer.save(spark.range(4), total=F.sum("id"))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert metrics == {"total": 6}
    assert first_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    second_df, _ = checkpointer.save(first_df.where("id > 1"))
    assert not first_file.exists()
    assert collect_rows(second_df) == [(2,), (3,)]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: scratch.materialize(outer_df))
        scoped_file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 2


def _stub_session(master: str, checkpoint_dir: str | None = None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}
    )


@pytest.mark.parametrize("master", ["local[4]", "yarn"])
def test_scratch_uses_configured_checkpoint_dir(master):
    assert scratch.get_checkpoint_root(_stub_session(master, "hdfs:/cp")) == "hdfs:/cp"


@pytest.mark.parametrize("master", ["local-cluster[2,1,1024]", "yarn"])
def test_checkpoint_dir_is_required_outside_local_mode(master):
    assert (
        scratch.get_checkpoint_root(_stub_session("local[4]")) == tempfile.gettempdir()
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(_stub_session(master))


def test_rejects_folder_not_shared_with_executors(spark, tmp_path, monkeypatch):
    scratch.require_shared_folder(spark, str(tmp_path / "shared"))
    monkeypatch.setattr(scratch.filesystem, "write_bytes", lambda *_args: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.require_shared_folder(spark, str(tmp_path / "own"))


@pytest.mark.usefixtures("many_partitions")
def test_lookup_skewed_spreads_hot_key_without_aqe(spark, set_conf):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(8000).selectExpr(
        "id", "if(id < 6000, -1, nullif(id % 100, 0)) AS key"
    )
    lookup_df = (
        df.where("key < 90").groupBy("key").count().withColumn("twice", col("key") * 2)
    )
    payload_overrides = {"load": when(isnull("twice"), col("load"))}
    payload_df = df.withColumn("load", lit("heavy"))
    joined_df = lookup_skewed(
        payload_df, lookup_df, ["key"], "twice", ["id"], payload_overrides, commonest=1
    )

    keys = [(n, n % 100 or None) for n in range(6000, 8000)]
    assert collect_rows(joined_df) == [
        *((n, -1, None, -2) for n in range(6000)),
        *((n, key, "heavy", 2 * key if key and key < 90 else None) for n, key in keys),
    ]
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count("twice").alias("rows")
    )
    assert max(row.rows for row in partition_counts_df.collect()) < 1500


@pytest.mark.usefixtures("many_partitions")
def test_join_lookup_salted_spreads_hot_and_null_keys(spark, set_conf):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "id + 1 AS next")
    joined_df = join_lookup_salted(df, lookup_df, "key", salt=["id"])

    keys = [(0, n, None)[n % 3] for n in range(9000)]
    assert collect_rows(joined_df, "id", "key", "next") == [
        (n, key, None if key is None or key >= 5000 else key + 1)
        for n, key in enumerate(keys)
    ]
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("next")
    )
    assert max(row.rows for row in partition_counts_df.collect()) < 2000
