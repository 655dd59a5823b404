"""Tests for expression ingestion and cleaning, with hand-computed expected results."""

from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from genestrata import Settings
from genestrata.expression import matrices, queries, silver
from genestrata.operators import ordered
from genestrata.operators.bloom import BloomFilter
from genestrata.settings import QUERY_SETTINGS
from genestrata.sources.schemas import ATLAS_MATRIX_LINES
from tests.examples import EXPERIMENTS, SEARCH_PAGES
from tests.support import (
    to_line_rows,
    get_physical_plan,
    create_raw_df,
    collect_rows,
    write_tables,
)

CELL_COLUMNS = ("gene_id", "comparison_label", "expression_value")


def test_hits_are_ranked_by_page_offset_without_gaps(
    spark, example_dir, many_partitions
):
    assert collect_rows(queries.atlas_search_hits(spark, example_dir)) == [
        (1, 0, 1, "E-1"),
        (2, 25, 4, "E-MOUSE"),
        (3, 25, 5, "E-2"),
        (4, 100, 1, "E-1"),
        (5, 100, 2, "E-UNKNOWN"),
        (6, 100, 3, "E-NOFILE"),
    ]


def test_only_downloadable_experiments_of_target_species_are_processed(
    spark, example_dir
):
    selection_df = queries.atlas_experiment_selection(spark, example_dir)
    assert collect_rows(
        selection_df, "hit_rank", "experiment_type", "status", "source_url"
    )[1:] == [
        (2, "RNASEQ_BASELINE", "skipped_species", None),
        (3, "unknown", "processed", "https://mirror.example/2.tsv"),
        (4, "RNASEQ_BASELINE", "processed", "https://atlas.example/gxa/b?x=1"),
        (5, "unknown", "skipped_species", None),
        (6, "n/a", "no_download", None),
    ]


def test_species_and_base_url_are_configurable(spark, example_dir):
    settings = Settings(
        target_species=" MUS musculus", atlas_base_url="ftp://mice.example/a/b"
    )
    selection_df = queries.atlas_experiment_selection(
        spark, example_dir, settings
    ).dropna()
    assert collect_rows(selection_df, "hit_rank", "source_url") == [
        (2, "ftp://mice.example/a/m")
    ]


def test_ragged_lines_are_truncated_to_shorter_of_header_and_line(spark, example_dir):
    cells_df = queries.matrix_cells(spark, example_dir).filter(
        "accession IN ('E-1', 'E-NARROW')"
    )
    assert [
        row[2:] for row in collect_rows(cells_df, "line_no", "position", *CELL_COLUMNS)
    ] == [
        ("g1", "c1", ""),
        ("g1", "c2", "2.5"),
        ("g2", "c1", "1,2,3"),
        ("g1", "c1", "7"),
        ("g1", "c2", "8"),
        ("g4", "c1", "1"),
        ("g4", "c2", "2"),
    ]


def test_unpivots_matrix_with_thousands_of_columns(spark):
    values = "\t".join(map(str, range(20_000)))
    lines = to_line_rows({"E": [f"id\tname\t{values}", f'"g1"\tA\t{values}']})
    cells_df = matrices.unpivot(
        matrices.gene_lines(create_raw_df(spark, ATLAS_MATRIX_LINES, lines))
    )
    assert cells_df.filter("comparison_label = expression_value").count() == 20_000


def test_limits_count_skipped_hits_and_empty_cells(spark, example_dir):
    cells_df = queries.bronze_expression(
        spark, example_dir, QUERY_SETTINGS.capped(2, 4)
    )
    positions = collect_rows(cells_df, "hit_rank", "line_no", "position")
    assert positions == [(1, 3, 3), (1, 3, 4), (1, 4, 3), (1, 6, 3)]


def test_cell_limit_applies_across_spans_of_long_matrix(spark, monkeypatch):
    monkeypatch.setattr(ordered, "SPAN_BITS", 2)
    lines = to_line_rows(
        {"E": ["id\tname\ta\tb\tc", *(f"g{n}\tG\t1\t2\t3" for n in range(40))]}
    )
    gene_lines_df = matrices.gene_lines(create_raw_df(spark, ATLAS_MATRIX_LINES, lines))
    cells_df = matrices.unpivot(
        matrices.limit_cells(gene_lines_df, matrices.ACCESSION, 50)
    )
    all_positions = [
        (line_no, position) for line_no in range(2, 42) for position in (3, 4, 5)
    ]
    assert collect_rows(cells_df, "line_no", "position") == all_positions[:50]


@pytest.mark.parametrize("limits", [(0, 1), (1, 0), (-5, 10)])
def test_non_positive_limits_are_rejected(limits):
    with pytest.raises(ValueError, match="at least 1"):
        Settings().capped(*limits)


def test_deduplication_keeps_first_valid_cell_with_and_without_persisted_layers(
    spark, example_dir
):
    persisted_df = queries.silver_expression(spark, example_dir)
    assert collect_rows(persisted_df) == collect_rows(
        queries.load_expression(spark, example_dir)
    )
    experiment_df = persisted_df.filter("experiment_accession = 'E-1'")
    assert collect_rows(experiment_df, *CELL_COLUMNS, "expression_value_numeric") == [
        ("g1", "c1", "7", 7.0),
        ("g1", "c2", "2.5", 2.5),
        ("g2", "c1", "1,2,3", None),
    ]


@pytest.mark.parametrize(
    ("gene_lines", "expected"),
    [
        (["g1\tNA\t1", "g2\t\t"], [("g1", None, "1")]),
        (["g1\tA\tnan", "g2\t\t"], [("g1", "A", None)]),
        (["g1\tA\t", "g2\t\t2"], []),
    ],
)
def test_all_null_column_is_not_required(spark, tmp_path, gene_lines, expected):
    folder = write_tables(
        tmp_path,
        atlas_search_pages=SEARCH_PAGES,
        atlas_experiments=EXPERIMENTS,
        atlas_matrix_lines=to_line_rows({"E-1": ["id\tname\tc1", *gene_lines]}),
    )
    cells_df = queries.load_expression(spark, folder)
    assert collect_rows(cells_df, "gene_id", *silver.CELL_VALUE_COLUMNS) == expected


@pytest.mark.parametrize(
    "matrix",
    [
        ["id\tname\tc", "g\tA\t1", " g\xa0\tA\t2", '"\tg"\tA\t3', "h\tB\t4"],
        ["id\tname\tc\t c", "g\tA\t1\t2", "h\tB\tNA\t4"],
    ],
)
def test_deduplication_ignores_padding_and_quotes_in_genes_and_labels(
    spark, tmp_path, matrix
):
    folder = write_tables(
        tmp_path,
        atlas_search_pages=SEARCH_PAGES,
        atlas_experiments=EXPERIMENTS,
        atlas_matrix_lines=to_line_rows({"E-1": matrix}),
    )
    cells_df = queries.load_expression(spark, folder)
    assert collect_rows(cells_df, *CELL_COLUMNS) == [("g", "c", "1"), ("h", "c", "4")]


def test_only_duplicate_candidates_are_compared(spark, example_dir):
    lines = to_line_rows({"E-1": ["id\tname\tc", "g\tA\t1", "h\tB\t2", "g\tA\t3"]})
    hits_df = queries.load_first_hits(spark, example_dir)
    cells_df = silver.clean_matrices(
        create_raw_df(spark, ATLAS_MATRIX_LINES, lines), hits_df, "now"
    ).rows
    assert collect_rows(cells_df, "line_no", "may_repeat") == [
        (2, True),
        (3, False),
        (4, True),
    ]


def test_only_bronze_cells_with_duplicate_keys_are_shuffled(spark, example_dir):
    files = {
        "E-1": ["id\tname\tc", "g\tA\t1", "h\tB\t2", " g\tA\t3"],
        "E-2": ["id\tname\tc\td\tc ", "g\tA\t1\t2\t3"],
    }
    lines_df = create_raw_df(spark, ATLAS_MATRIX_LINES, to_line_rows(files))
    bronze_df = matrices.build_bronze_cells(
        lines_df, queries.load_first_hits(spark, example_dir), "now"
    )
    unique_df = silver.clean_bronze(bronze_df).rows.filter("NOT may_repeat")
    assert collect_rows(unique_df, *CELL_COLUMNS) == [("g", "d", "2"), ("h", "c", "2")]


def _bronze_with_duplicates(spark, num_lines: int, num_duplicates: int):
    """Build bronze cells for a single matrix column.

    The last ``num_duplicates`` lines repeat the gene IDs of the first lines.
    """
    defaults = {name: lit("x") for name in matrices.BRONZE_COLUMNS}
    line_no = col("id")
    position = lit(matrices.FIRST_VALUE_POSITION)
    values = {
        "gene_id": line_no % (num_lines - num_duplicates),
        "expression_value": line_no,
    }
    overrides = {name: value.cast("string") for name, value in values.items()}
    return spark.range(num_lines).withColumns(
        defaults | overrides | dict(line_no=line_no, position=position)
    )


@pytest.mark.parametrize(("lines", "rivals"), [(100_000, 10), (5_000_000, 2_100_000)])
def test_candidate_count_is_proportional_to_duplicate_count_at_any_scale(
    spark, lines, rivals
):
    cells_df = silver.clean_bronze(_bronze_with_duplicates(spark, lines, rivals)).rows
    assert "Exchange hashpartitioning" not in get_physical_plan(cells_df)
    assert 2 * rivals <= cells_df.filter("may_repeat").count() <= 2.001 * rivals


def test_bloom_filter_false_positives_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(BloomFilter, "of", partial(BloomFilter.of, block_bits=0))
    cells = silver.clean_bronze(_bronze_with_duplicates(spark, 1000, 150))
    assert cells.rows.filter("may_repeat AND line_no BETWEEN 150 AND 849").count() > 100
    deduplicated = collect_rows(
        silver.build_silver_cells(cells), "expression_value_numeric"
    )
    assert deduplicated == [(line_no,) for line_no in range(850)]


def test_contrasts_use_finite_values_from_smallest_label(spark, example_dir):
    assert collect_rows(queries.expression_contrasts(spark, example_dir)) == [
        ("E-2", "g1", "x vs y", "aaa", -2.0, 0.01),
        ("E-2", "g2", "x vs y", "BBB", None, 0.5),
    ]
