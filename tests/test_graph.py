"""Test graph algorithms against reference versions on an irregular graph and the protein network."""

import math
import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from genestrata.graph import model
from genestrata.graph.betweenness import betweenness
from genestrata.graph.closeness import harmonic_closeness
from genestrata.graph.communities import detect_communities
from genestrata.graph.components import connected_components
from genestrata.graph.cores import core_numbers
from genestrata.graph.diffusion import pagerank, random_walk_with_restart
from genestrata.graph.distances import find_nearest_seeds
from genestrata.graph.edges import clustering
from genestrata.graph.embedding import embed_nodes
from genestrata.graph.link_prediction import predict_links
from genestrata.network import queries, sql
from tests import graphs
from tests.support import EARLY, create_df, collect_rows, run_sql, write_tables

EDGE_SCHEMA = "a string, b string, weight double"
EDGES = graphs.make_irregular_graph()
NEIGHBORS = graphs.build_adjacency(EDGES)
SEEDS = ["b7", "é7", "s1"]


@pytest.fixture(scope="class")
def graph(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(model, "BROADCAST_ARCS", 0)
        yield model.Graph.from_edges(create_df(spark, EDGES, EDGE_SCHEMA))


@pytest.fixture
def seeds(spark):
    return create_df(
        spark, [(name,) for name in (*SEEDS, "b7", "not a node")], "name string"
    )


class TestAwkwardGraph:
    """Run with arc broadcasting disabled to cover the shuffle path used for large graphs."""

    def test_triangles(self, spark, many_partitions):
        nodes = clustering(create_df(spark, EDGES, EDGE_SCHEMA)).collect()
        assert len(nodes) == len(NEIGHBORS)
        for name, degree, strength, triangles, _ in nodes:
            adjacent = NEIGHBORS[name]
            assert (degree, strength) == (
                len(adjacent),
                pytest.approx(sum(adjacent.values())),
            )
            assert triangles == sum(
                b in NEIGHBORS[a] for a, b in combinations(adjacent, 2)
            )

    def test_connected_components(self, graph):
        reachable = {name: graphs.search(NEIGHBORS, name)[0] for name in NEIGHBORS}
        expected = sorted(
            (name, min(members), len(members)) for name, members in reachable.items()
        )
        assert (
            collect_rows(connected_components(graph), "name", "group", "size")
            == expected
        )

    def test_core_numbers(self, graph):
        cores = dict(collect_rows(core_numbers(graph), "name", "core_number"))
        assert cores == graphs.compute_core_numbers(NEIGHBORS)

    def test_nearest_seeds(self, graph, seeds):
        for name, *nearest in find_nearest_seeds(graph, seeds).collect():
            hops = graphs.search(NEIGHBORS, name)[0]
            reachable = ([hops[seed], seed] for seed in SEEDS if seed in hops)
            assert nearest == min(reachable, default=[None, None])

    def test_pagerank(self, graph):
        expected = graphs.pagerank(NEIGHBORS)
        assert dict(pagerank(graph).collect()) == pytest.approx(expected, rel=1e-3)

    def test_random_walk_with_restart(self, graph, seeds):
        heat = dict(
            collect_rows(random_walk_with_restart(graph, seeds), "name", "heat")
        )
        expected = graphs.solve_diffusion(NEIGHBORS, dict.fromkeys(SEEDS, 0.5), 0.5)
        assert heat == pytest.approx(expected, abs=1e-6)
        assert heat["Z"] == 0

    def test_betweenness_is_exact_when_every_pair_is_searched(self, graph):
        expected = graphs.betweenness(NEIGHBORS)
        assert dict(betweenness(graph).collect()) == pytest.approx(
            expected, rel=1e-6, abs=0
        )

    def test_closeness(self, graph):
        expected = graphs.closeness(NEIGHBORS)
        assert dict(harmonic_closeness(graph).collect()) == pytest.approx(
            expected, rel=0.15
        )

    def test_hub_node_does_not_merge_communities(self, graph):
        community = dict(collect_rows(detect_communities(graph), "name", "group"))
        assert len({community[name] for name in ("a8", "b8", "é8", "s1", "z")}) == 5
        assert graphs.compute_modularity(EDGES, community) > 0.5

    def test_predicted_links_are_new_and_within_three_hops(self, graph):
        predictions = collect_rows(predict_links(graph, count=3))
        assert [row[1:3] for row in predictions if row[0] in ("s1", "z")] == [(1, "s3")]
        for name, _, candidate, _ in predictions:
            assert graphs.search(NEIGHBORS, name)[0][candidate] in (2, 3)
        for previous, current in pairwise(predictions):
            assert current[1] == 1 or (
                current[1] == previous[1] + 1 and current[3] <= previous[3]
            )

    def test_embeddings_are_most_similar_within_a_community(self, graph):
        vectors = {
            name: np.array(vector)
            for name, vector in embed_nodes(graph, dimensions=32).collect()
        }
        assert vectors.keys() == NEIGHBORS.keys()
        assert np.allclose([np.linalg.norm(vector) for vector in vectors.values()], 1)
        assert vectors["b8"] @ vectors["b9"] > 0.9 > vectors["b8"] @ vectors["a8"]


def test_long_sorted_chain_is_one_component(spark):
    chain = [(a, b, 1.0) for a, b in pairwise(f"n{n:04}" for n in range(2000))]
    components = connected_components(
        model.Graph.from_edges(create_df(spark, chain, EDGE_SCHEMA))
    )
    assert collect_rows(components.groupBy("group", "size").count()) == [
        ("n0000", 2000, 2000)
    ]


def test_betweenness_is_split_across_tied_shortest_paths_in_a_grid(spark):
    cells = list(product(range(4), range(5)))
    grid = [
        (str(a), str(b), 1.0) for a, b in combinations(cells, 2) if math.dist(a, b) == 1
    ]
    estimates = betweenness(model.Graph.from_edges(create_df(spark, grid, EDGE_SCHEMA)))
    expected = graphs.betweenness(graphs.build_adjacency(grid))
    assert dict(estimates.collect()) == pytest.approx(expected, rel=1e-6)


def test_each_score_threshold_is_analyzed_as_a_separate_network(spark, tmp_path):
    scored_edges = [
        ("a", "b", 0.7),
        ("b", "c", 0.8),
        ("a", "c", 0.4),
        ("c", "d", 0.699),
        ("x", "y", 0.3),
    ]
    links = [
        (n, "9606", a, b, *[None] * 5, str(s), EARLY)
        for n, (a, b, s) in enumerate(scored_edges)
    ]
    folder = write_tables(tmp_path, protein_links=links)
    actual = collect_rows(queries.network_analysis_run(spark, folder))
    assert [row[:-1] for row in actual] == [
        (400, "a", 2, 1, "a", 4, 2),
        (400, "b", 2, 1, "a", 4, 2),
        (400, "c", 3, 1, "a", 4, 2),
        (400, "d", 1, 0, "a", 4, 1),
        (700, "a", 1, 0, "a", 3, 1),
        (700, "b", 2, 0, "a", 3, 1),
        (700, "c", 1, 0, "a", 3, 1),
    ]
    for threshold, name, *_, rank in actual:
        adjacency = graphs.build_adjacency(
            [edge for edge in scored_edges if edge[2] >= threshold / 1000]
        )
        assert rank == pytest.approx(graphs.pagerank(adjacency)[name], rel=1e-3)


@pytest.fixture(scope="module")
def network(data_dir):
    return run_sql(sql.PROTEIN_NETWORK_EDGES, data_dir).to_pylist()


@pytest.fixture(scope="module")
def edges(network):
    return [
        (edge["protein_a"], edge["protein_b"], min(edge["score"], 1))
        for edge in network
    ]


@pytest.fixture(scope="module")
def neighbors(edges):
    return graphs.build_adjacency(edges)


class TestProteinNetwork:
    """Test the network queries that have no reference SQL."""

    def test_pagerank(self, spark, data_dir, neighbors):
        expected = graphs.pagerank(neighbors)
        ranks = dict(queries.network_pagerank(spark, data_dir).collect())
        assert ranks == pytest.approx(expected, rel=1e-3)

    def test_propagation(self, spark, data_dir, neighbors):
        panel = (
            run_sql(sql.PANEL_PROTEINS, data_dir)["string_id"].to_pylist()
            & neighbors.keys()
        )
        result = queries.panel_network_propagation(spark, data_dir).collect()
        expected = graphs.solve_diffusion(neighbors, dict.fromkeys(panel, 0.5), 0.5)
        assert {row.string_id for row in result if row.in_panel} == panel
        assert {row.string_id: row.heat for row in result} == pytest.approx(
            expected, abs=1e-6
        )

    def test_core_numbers(self, spark, data_dir, neighbors):
        cores = collect_rows(
            queries.network_core_numbers(spark, data_dir), "string_id", "core_number"
        )
        assert dict(cores) == graphs.compute_core_numbers(neighbors)

    def test_communities(self, spark, data_dir, edges):
        actual = queries.network_communities(spark, data_dir).toPandas()
        members = actual.groupby("community_id")["string_id"]
        assert actual["community_id"].equals(members.transform("min"))
        assert actual["community_size"].equals(members.transform("size"))
        assert (
            graphs.compute_modularity(
                edges, dict(zip(actual["string_id"], actual["community_id"]))
            )
            >= 0.6
        )

    def test_closeness(self, spark, data_dir, neighbors):
        estimates = dict(queries.approx_harmonic_closeness(spark, data_dir).collect())
        errors = [
            estimates[name] / exact - 1
            for name, exact in graphs.closeness(neighbors).items()
        ]
        assert np.mean(np.abs(errors) <= 0.15) >= 0.9

    def test_betweenness(self, spark, data_dir, neighbors):
        estimates = dict(queries.approx_betweenness(spark, data_dir).collect())
        expected = graphs.betweenness(neighbors)
        assert estimates == pytest.approx(expected, abs=0.05)
        assert sum(estimates.values()) == pytest.approx(
            sum(expected.values()), rel=0.15
        )
        assert all(
            estimates[name] == 0 for name, exact in expected.items() if exact == 0
        )

    def test_held_out_links_are_recovered(self, spark, data_dir, network):
        result = queries.interaction_link_prediction(spark, data_dir)
        predicted = {
            frozenset(pair)
            for pair in collect_rows(result, "string_id", "candidate_id")
        }
        pairs = {
            frozenset((e["protein_a"], e["protein_b"])): e["link_seq"] for e in network
        }
        held_out = {pair for pair, link_seq in pairs.items() if link_seq % 10 == 0}
        assert predicted & pairs.keys() <= held_out
        assert len(predicted & held_out) >= 0.25 * len(held_out)

    def test_embeddings_rank_held_out_partners_above_random_nodes(
        self, spark, edges, tmp_path
    ):
        training_links = [
            (link_seq, "9606", a, b, None, None, None, None, None, str(score), EARLY)
            for link_seq, (a, b, score) in enumerate(sorted(edges))
            if link_seq % 10
        ]
        result = queries.protein_embeddings(
            spark, write_tables(tmp_path, protein_links=training_links)
        )
        vectors = {name: np.array(vector) for name, vector in result.collect()}
        held_out = [
            (a, b) for a, b, _ in sorted(edges)[::10] if a in vectors and b in vectors
        ]
        negative_samples = random.Random(0).choices(sorted(vectors), k=len(held_out))
        partner_is_closer = [
            vectors[a] @ vectors[b] > vectors[a] @ vectors[negative]
            for (a, b), negative in zip(held_out, negative_samples)
        ]
        assert np.mean(partner_is_closer) >= 0.9
