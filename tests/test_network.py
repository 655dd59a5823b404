"""Tests for gene resolution and interaction edges against hand-computed results."""

import pytest

from genestrata import MissingColumnsError
from genestrata.network import edges, links, reports, resolution
from genestrata.operators.scratch import materialize
from genestrata.sources.schemas import PROTEIN_ID_HITS, PROTEIN_LINKS
from genestrata.studies.queries import load_studies
from tests.examples import ID_HITS, LINKS
from tests.support import create_df, create_raw_df, collect_rows

EDGE_COLUMNS = (
    *edges.EDGE_KEY,
    "node2",
    "experimentally_determined_interaction",
    "combined_score",
)
GOLD_EDGES = [
    ("10", "P2", "P1", "NA1", 0.0, 0.9),
    ("11", "P1", "P1", "far", 0.2, 0.4),
    ("11", "P1", "P2", "P2", 0.0, 0.9),
    ("12", "P2", "P1", "NA1", 0.0, 0.9),
]


@pytest.fixture(scope="module")
def looked_up(spark, example_dir):
    genes_df = resolution.unique_genes(load_studies(spark, example_dir))
    return materialize(
        resolution.look_up_genes(
            genes_df, create_raw_df(spark, PROTEIN_ID_HITS, ID_HITS)
        )
    )


@pytest.fixture(scope="module")
def genes(looked_up):
    return resolution.filter_resolved(looked_up)


@pytest.fixture(scope="module")
def records(spark):
    return create_raw_df(spark, PROTEIN_LINKS, LINKS)


def test_unique_genes_keeps_first_non_null_symbol(spark):
    rows = [
        ("9.0", None, "a", 1),
        ("09", "B", "b", 1),
        ("9", "FIRST", "a", 9),
        (None, "X", "a", 2),
    ]
    schema = "geneid string, symbol string, bronze_source_file string, line_no int"
    studies_df = create_df(spark, rows, schema)
    assert collect_rows(resolution.unique_genes(studies_df)) == [("9", "FIRST", 3)]
    with pytest.raises(MissingColumnsError, match="symbol"):
        resolution.unique_genes(studies_df.drop("symbol"))


def test_genes_resolve_by_id_with_symbol_fallback(looked_up, genes):
    assert collect_rows(genes) == [
        ("10", "BBB", "P2", "NB2", "symbol"),
        ("11", "AAA", "P1", "", "geneid"),
        ("12", "BBB", "P2", "NB2", "symbol"),
    ]
    assert collect_rows(resolution.unmapped(looked_up), "label") == [
        ("12.5:probe_3",),
        ("13:DDD",),
    ]
    assert collect_rows(resolution.resolution_counts(looked_up)) == [
        (5, 3, 1, 2, 2, 2, 1)
    ]


def test_edge_takes_all_columns_from_best_link_per_pair(
    records, genes, many_partitions
):
    best_links_df = links.best_link_per_pair(links.confident_links(records))
    assert (
        collect_rows(edges.gene_edges(best_links_df, genes), *EDGE_COLUMNS)
        == GOLD_EDGES
    )
    with_neighbors_df = edges.gene_edges(best_links_df, genes, include_neighbors=True)
    neighbor_edge = ("11", "P1", "P7", "NC7", 0.5, 0.8)
    assert collect_rows(with_neighbors_df, *EDGE_COLUMNS) == sorted(
        [*GOLD_EDGES, neighbor_edge]
    )


def test_edge_counts_reports_each_stage(records, genes):
    assert collect_rows(reports.edge_counts(records, genes)) == [(11, 8, 6, 4, 2, 4)]


def test_network_is_invariant_to_endpoint_order(records):
    swapped_df = records.withColumns(
        {"string_id_a": records["string_id_b"], "string_id_b": records["string_id_a"]}
    )
    expected = [("P1", "P2", 2), ("P1", "P7", 7), ("P8", "P9", 10)]
    for df in (records, swapped_df):
        assert (
            collect_rows(links.protein_network(df), *links.PAIR_KEY, "link_seq")
            == expected
        )


def test_taxon_and_required_score_are_configurable(records):
    assert collect_rows(links.protein_network(records, taxon=10090), "link_seq") == [
        (6,)
    ]
    assert collect_rows(
        links.protein_network(records, required_score=900), "link_seq"
    ) == [(2,), (10,)]
