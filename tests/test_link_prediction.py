"""Tests for link prediction when a node's candidates are counted across several tasks."""

from genestrata.graph import link_prediction
from genestrata.graph.model import Graph
from tests import graphs
from tests.support import create_df, get_physical_plan, collect_rows


def test_predictions_need_no_anti_join_and_are_independent_of_partitioning(
    spark, monkeypatch
):
    edges_df = create_df(
        spark, graphs.make_irregular_graph(), "a string, b string, weight double"
    )
    graph = Graph.from_edges(edges_df)
    baseline_df = link_prediction.predict_links(graph)
    assert "LeftAnti" not in get_physical_plan(baseline_df)
    monkeypatch.setattr(link_prediction, "WALKS_PER_PART", 16)
    assert (
        collect_rows(link_prediction.predict_links(graph))
        == collect_rows(baseline_df)
        != []
    )
