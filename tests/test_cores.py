"""Tests for k-core decomposition of a graph partitioned into multiple blocks."""

from itertools import combinations, pairwise

from genestrata.graph import blocks
from genestrata.graph.cores import core_numbers
from genestrata.graph.model import Graph
from tests import graphs
from tests.support import create_df, collect_rows


def test_messages_are_batched_per_block_and_core_numbers_are_exact(spark, monkeypatch):
    message_counts = []
    original_kept = blocks.Blocks.kept

    def record_message_count(self, messages, topic):
        message_counts.append(messages.count())
        return original_kept(self, messages, topic)

    monkeypatch.setattr(blocks.Blocks, "kept", record_message_count)
    monkeypatch.setattr(blocks, "BLOCK_EDGES", 200)
    pairs = [*combinations(range(20), 2), *pairwise(range(19, 32))]
    edges = [
        (str(a), str(b), 1.0)
        for a, b in pairs + [(0, leaf) for leaf in range(100, 400)]
    ]
    graph = Graph.from_edges(
        create_df(spark, edges, "a string, b string, weight double")
    )
    cores = dict(collect_rows(core_numbers(graph), "name", "core_number"))
    assert cores == graphs.compute_core_numbers(graphs.build_adjacency(edges))
    assert message_counts[-1] <= 5 * 3**2
