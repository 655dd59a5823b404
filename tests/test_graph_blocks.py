"""Test message passing on a graph partitioned into multiple blocks."""

from itertools import combinations

import pytest

from genestrata.graph import blocks
from genestrata.graph.diffusion import pagerank
from genestrata.graph.model import Graph
from tests import graphs
from tests.support import create_df


def test_pagerank_iteration_sends_messages_per_block_not_per_arc(spark, monkeypatch):
    message_counts = []
    original_kept = blocks.Blocks.kept

    def record_message_count(self, messages, topic):
        message_counts.append(messages.count())
        return original_kept(self, messages, topic)

    monkeypatch.setattr(blocks.Blocks, "kept", record_message_count)
    monkeypatch.setattr(blocks, "BLOCK_EDGES", 400)
    edges = [(f"c{a}", f"c{b}", 1 / (a + b)) for a, b in combinations(range(30), 2)]
    edges += [("c0", f"leaf{n}", 0.5) for n in range(600)]
    graph = Graph.from_edges(
        create_df(spark, edges, "a string, b string, weight double")
    )
    expected = graphs.pagerank(graphs.build_adjacency(edges))
    assert dict(pagerank(graph).collect()) == pytest.approx(expected, rel=1e-3)
    assert message_counts[-1] <= 5 * 3**2
    assert graph.blocks.count == 3
    weight_messages = graph.blocks.fixed.filter("topic = 'weight'").collect()
    assert max(len(message.content) // 8 for message in weight_messages) <= 400
