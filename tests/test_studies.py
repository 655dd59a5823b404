"""Tests for the study and panel pipeline against hand-computed or brute-force expected results."""

import random
from itertools import combinations

import numpy as np
import pytest

from genestrata import EmptyResultError, MissingColumnsError
from genestrata.operators.scratch import materialize
from genestrata.sources.schemas import GEO_CSV_LINES
from genestrata.studies import bronze, comparison, effects, queries, silver, sql
from genestrata.studies import quality as reports
from genestrata.studies.nodes import gene_nodes
from tests.examples import CSV_FILES, INGESTED_AT
from tests.support import (
    assert_matches_sql,
    create_df,
    to_line_rows,
    create_raw_df,
    collect_rows,
)

EFFECT_SCHEMA = (
    "series_id string, geneid bigint, log2foldchange double, regulation string"
)


def parse_study_files(spark, files):
    return materialize(
        bronze.parse_lines(
            create_raw_df(spark, GEO_CSV_LINES, to_line_rows(files)), INGESTED_AT
        )
    )


@pytest.fixture(scope="module")
def parsed(spark):
    return parse_study_files(spark, CSV_FILES)


@pytest.fixture(scope="module")
def studies(parsed):
    return materialize(silver.clean_studies(parsed))


@pytest.fixture(scope="module")
def panels(parsed):
    return materialize(silver.clean_panels(parsed))


def test_header_is_first_parseable_line(parsed):
    statuses = collect_rows(
        parsed.filter("bronze_source_file = 'bronze_GSE2.csv'"), "line_no", "status"
    )
    assert statuses == [(1, "blank"), (2, "broken"), (3, "header"), (4, "data")]


def test_bronze_preserves_text_pads_short_rows_and_overwrites_ingested_at(spark):
    parsed = parse_study_files(
        spark, {"x.csv": ['a.b,ingested_at,"c,d"', " NA,old,NA", "1"]}
    )
    bronze_df = bronze.to_table(parsed, "x.csv")
    assert bronze_df.columns == ["a.b", "c,d", "ingested_at"]
    assert collect_rows(bronze_df) == [
        (" NA", None, INGESTED_AT),
        ("1", None, INGESTED_AT),
    ]
    cells = collect_rows(bronze.to_cells(parsed), "line_no", "position", "value")
    assert cells == [(2, 1, " NA"), (2, 3, None), (3, 1, "1"), (3, 3, None)]


def test_headers_resembling_percent_encoding_are_preserved(spark):
    column_names = ["a%2Cb", "a,b", "%25", "", "%"]
    parsed = parse_study_files(spark, {"GSE1.csv": ['a%2Cb,"a,b",%25,,%', "1,2,3,4,5"]})
    assert collect_rows(bronze.to_cells(parsed), "position", "column_name") == list(
        enumerate(column_names, 1)
    )
    aliases = {"symbol": ["a,b"], "geneid": ["a%2Cb"], "gb_acc": ["%"]}
    assert collect_rows(silver.clean_studies(parsed, aliases), *aliases) == [
        ("2", "1", "5")
    ]


def test_clean_studies_normalizes_different_layouts_to_common_schema(studies):
    rows_by_key = {row[:2]: row[2:11] for row in collect_rows(studies)}
    assert sorted({series_id for series_id, _ in rows_by_key}) == [
        "GSE1",
        "GSE2",
        "GSE3",
    ]
    assert rows_by_key["GSE1", 2] == (
        "AAA",
        "11",
        None,
        'kinase, type "A"',
        1e-5,
        0.01,
        2.0,
        4.1,
        150.5,
    )
    assert rows_by_key["GSE1", 3] == (
        "BBB",
        "12.0",
        None,
        None,
        None,
        None,
        -0.5,
        -1.0,
        20.0,
    )
    assert rows_by_key["GSE2", 4] == (
        "probe_1",
        None,
        "XX_0001",
        None,
        0.002,
        0.04,
        1.5,
        3.3,
        -1.2,
    )
    assert rows_by_key["GSE3", 5] == (None,) * 9


def test_aliases_coalesce_per_row_and_ignore_duplicate_columns(studies):
    symbols = collect_rows(
        studies.filter("series_id = 'GSE3' AND line_no < 4"), "line_no", "symbol"
    )
    assert symbols == [(2, "aaa"), (3, "probe_3")]


def test_clean_studies_accepts_custom_aliases(spark):
    parsed = parse_study_files(
        spark, {"GSE1.csv": ['"it\'s, p\\",PValue,FDR', "0.1,0.2,0.3"]}
    )
    aliases = {"pvalue": ["it's, p\\", "PValue"], "padj": ["FDR"]}
    assert collect_rows(silver.clean_studies(parsed, aliases), "pvalue", "padj") == [
        (0.1, 0.3)
    ]


def test_clean_panels_drops_unannotated_genes_unless_file_has_no_descriptions(panels):
    assert collect_rows(
        panels, "dataset_id", "symbol", "geneid", "neg_log10_pvalue"
    ) == [
        ("NOS1", "AAA", 11, 2.0),
        ("NOS1", "BBB", 12, 1.5),
        ("NOS1", "GGG", None, 1.3),
        ("NOS2", None, 13, 3.0),
    ]


def test_rejected_lines_report_first_matching_reason(parsed):
    assert collect_rows(
        reports.find_rejected_lines(parsed), "file_name", "line_no", "reason"
    ) == [
        ("GSE1.csv", 6, "broken"),
        ("GSE1.csv", 7, "too_wide"),
        ("GSE2.csv", 2, "broken"),
        ("NOS1.csv", 4, "trna"),
        ("NOS1.csv", 5, "uncharacterized"),
        ("NOS1.csv", 6, "no_description"),
    ]


def test_strict_validation_error_lists_files_without_rows(spark, example_dir):
    with pytest.raises(EmptyResultError, match=r"in GSE4\.csv$"):
        queries.geo_file_validation(spark, example_dir, strict=True)


def test_gene_nodes_prefers_study_values_and_uses_null_safe_join(
    studies, panels, many_partitions
):
    columns = (
        "series_id",
        "line_no",
        "geneid",
        "description",
        "log2foldchange",
        "panel_line_no",
    )
    non_null_id_rows = [
        ("GSE1", 2, 11, 'kinase, type "A"', 2.0, 2),
        ("GSE1", 3, 12, None, -0.5, 3),
        ("GSE1", 5, 13, "ligase", 0.7, 2),
        ("GSE1", 9, 11, None, None, 2),
        ("GSE3", 2, 11, None, -3.0, 2),
    ]
    null_id_rows = [
        ("GSE1", 4, None, "orphan", 0.1, 7),
        ("GSE2", 4, None, None, 1.5, 7),
        ("GSE3", 3, None, None, float("inf"), 7),
        ("GSE3", 5, None, None, None, 7),
    ]
    assert (
        collect_rows(gene_nodes(studies, panels, match_null_ids=False), *columns)
        == non_null_id_rows
    )
    assert collect_rows(gene_nodes(studies, panels), *columns) == sorted(
        non_null_id_rows + null_id_rows
    )


def test_gene_nodes_uses_panel_columns_missing_from_all_studies(spark):
    files = {
        "GSE1.csv": ["GeneID,Symbol,logFC", "0,NA,1", ",NA,2"],
        "NOS1.csv": ["geneid,symbol,description,log2foldchange", "0,ZERO,a gene,5"],
    }
    parsed = parse_study_files(spark, files)
    nodes_df = gene_nodes(silver.clean_studies(parsed), silver.clean_panels(parsed))
    assert collect_rows(nodes_df, "symbol", "description", "log2foldchange") == [
        ("ZERO", "a gene", 1.0)
    ]


def test_gene_nodes_spreads_null_key_fanout_across_partitions(spark):
    studies_df = spark.range(0, 6000, 1, 1).selectExpr(
        "id line_no", "nullif(id % 3, 0) geneid"
    )
    panels_df = spark.range(10).selectExpr("id line_no", "if(id = 0, 7, NULL) geneid")
    by_partition = (
        gene_nodes(studies_df, panels_df)
        .selectExpr("spark_partition_id() task")
        .groupBy("task")
    )
    counts = [count for _, count in by_partition.count().collect()]
    assert sum(counts) == 2000 * 9 and max(counts) < sum(counts) / 3


def test_gene_nodes_requires_geneid_column(studies, panels):
    with pytest.raises(
        MissingColumnsError, match="panel table lacks the columns geneid"
    ):
        gene_nodes(studies, panels.drop("geneid"))


def test_adjusted_pvalues_match_benjamini_hochberg(spark, many_partitions):
    rng = random.Random(3)
    pvalues = [rng.choice([0.0, 1.0, 0.03, rng.random() ** 3]) for _ in range(600)]
    rows = [("S", n, p, None) for n, p in enumerate([*pvalues, 1.5, -0.1, None])]
    df = create_df(
        spark, rows, "series_id string, line_no bigint, pvalue double, padj double"
    )
    scaled = {
        p: p * len(pvalues) / sum(other <= p for other in pvalues) for p in pvalues
    }
    expected = [
        min(value for other, value in scaled.items() if other >= p) for p in pvalues
    ]
    adjusted = [
        value
        for _, value in collect_rows(effects.adjust_pvalues(df), "line_no", "bh_padj")
    ]
    assert adjusted == pytest.approx(expected)


def test_pair_correlations_count_frequent_genes_toward_minimum_overlap(spark):
    rng = random.Random(5)
    fold_changes = {
        f"S{n:02}": {
            gene: rng.gauss(0, 1) for gene in (0, 1, 2, *rng.sample(range(3, 30), 4))
        }
        for n in range(15)
    }
    rows = [
        (study, *effect, "none")
        for study in fold_changes
        for effect in fold_changes[study].items()
    ]
    expected = []
    for a, b in combinations(fold_changes, 2):
        shared = [
            (fold_changes[a][gene], fold_changes[b][gene])
            for gene in fold_changes[a]
            if gene in fold_changes[b]
        ]
        if len(shared) >= 4:
            expected.append(
                (a, b, len(shared), pytest.approx(np.corrcoef(*zip(*shared))[0, 1]))
            )
    result_df = comparison.compute_pair_correlations(
        create_df(spark, rows, EFFECT_SCHEMA), least_shared=4
    )
    assert 0 < len(expected) < 15 * 14 / 2
    assert [row[:4] for row in collect_rows(result_df)] == expected


def test_similar_studies_include_duplicates_and_pairs_at_threshold_but_not_opposite_regulation(
    spark,
):
    signatures = {
        "A": range(6),
        "copy": range(6),
        "half": range(2, 8),
        "third": range(3, 9),
    }
    signatures |= {"tiny": range(20, 24), "tiny copy": range(20, 24)}
    rows = [
        (study, gene, 2.0, "up")
        for study, genes in signatures.items()
        for gene in genes
    ]
    rows += [("reversed", gene, -2.0, "down") for gene in range(6)] + [
        ("A", 8, 0.1, "none")
    ]
    assert collect_rows(
        comparison.find_similar_studies(create_df(spark, rows, EFFECT_SCHEMA))
    ) == [
        ("A", "copy", 6, 1.0),
        ("A", "half", 4, 0.5),
        ("copy", "half", 4, 0.5),
        ("half", "third", 5, 5 / 7),
    ]


def test_approx_similar_studies_matches_exact_sql_on_shared_dataset(spark, data_dir):
    result_df = queries.approx_similar_studies(spark, data_dir)
    assert_matches_sql(result_df, sql.ALL_SIMILAR_STUDIES, data_dir)
