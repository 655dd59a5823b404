"""Test differential expression, the identifier crosswalk and Steiner forests against plain Python."""

import heapq
import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from genestrata.catalog import QUERIES
from genestrata.expression.crosswalk import build_identifier_crosswalk
from genestrata.functions.probability import student_t_two_sided_p_value
from genestrata.graph.spanning import minimum_spanning_forest
from genestrata.network import sql as network_sql
from genestrata.network.connectors import connecting_subnetwork
from genestrata.samples import differential
from genestrata.samples import sql as samples_sql
from tests import graphs
from tests.support import (
    data_folder,
    create_df,
    to_line_rows,
    collect_rows,
    run_sql,
    same_value,
    write_tables,
)

NETWORK_SCHEMA = "protein_a string, protein_b string, score double"


def sql_rows(sql: str, folder: str, *columns: str) -> list[tuple]:
    return [
        tuple(row[name] for name in columns) for row in run_sql(sql, folder).to_pylist()
    ]


def assert_same_rows(actual_rows: list, expected_rows: list) -> None:
    for actual, expected in zip(actual_rows, expected_rows, strict=True):
        assert len(actual) == len(expected) and all(
            map(same_value, actual, expected)
        ), f"{actual} != {expected}"


def two_sided_p_value(statistic: float, dof: int) -> float:
    """Compute the p-value by numerically integrating the t density with t = sqrt(dof) * tan(angle)."""
    tail_start = math.atan(abs(statistic) / math.sqrt(dof))
    width = 12 / math.sqrt(dof)

    def integrate_from(start: float) -> float:
        angles = np.linspace(start, min(start + width, math.pi / 2), 20_001)
        density = np.cos(angles) ** (dof - 1)
        return (angles[1] - start) * (
            density[:-2:2] + 4 * density[1::2] + density[2::2]
        ).sum()

    return integrate_from(tail_start) / integrate_from(0.0)


def test_student_t_p_values_match_numerical_integration(spark):
    t_values = 0.0, 1e-9, -0.3, 1.0, 1.7, 1.8, 4.0, -25.0
    cases = [(t, n) for t in t_values for n in (1, 2, 3, 41, 42, 43, 500, 10**6)]
    df = create_df(spark, [*cases, (math.inf, 3), (None, 0)], "t double, n long")
    actual = [
        row[0]
        for row in df.select(student_t_two_sided_p_value(col("t"), col("n"))).collect()
    ]
    assert actual[:-2] == pytest.approx(
        [two_sided_p_value(*case) for case in cases], rel=1e-7, abs=0
    )
    assert actual[-2:] == [0.0, None]


def _reference_t_test(cases: list[float], controls: list[float]) -> list:
    sizes = [len(cases), len(controls)]
    dof = len(cases) + len(controls) - 2
    if not all(sizes):
        return [*sizes, None, None, None]
    mean_diff = statistics.fmean(cases) - statistics.fmean(controls)
    sum_squares = sum(
        statistics.pvariance(group) * len(group) for group in (cases, controls)
    )
    if not dof or math.sqrt(sum_squares / dof) <= 1e-6:
        return [*sizes, mean_diff, None, None]
    t_stat = mean_diff / math.sqrt(sum_squares / dof * (1 / sizes[0] + 1 / sizes[1]))
    return [*sizes, mean_diff, t_stat, two_sided_p_value(t_stat, dof)]


def test_differential_expression_matches_reference_t_tests(spark):
    data_dir = data_folder("sf0.1")
    silver_columns = "sample_id", "series_id", "char_clinical_status"
    samples = {
        row[0]: row[1:]
        for row in sql_rows(samples_sql.SILVER_SAMPLES, data_dir, *silver_columns)
    }
    rejected = sql_rows(
        samples_sql.SAMPLE_REJECTED_RECORDS, data_dir, "file_name", "record_line"
    )
    measurements = defaultdict(list)
    levels = defaultdict(lambda: ([], []))
    for row in QUERIES["soft_sample_measurements"](spark, data_dir).dropna().collect():
        if (row.file_name, row.record_line) not in rejected and math.isfinite(
            row.value_numeric
        ):
            measurements[row.sample_id, row.probe_id].append(row.value_numeric)
    for (sample, probe), values in measurements.items():
        series_ids, status = samples[sample]
        for group, statuses in enumerate(
            (differential.CASE_STATUSES, differential.CONTROL_STATUSES)
        ):
            for series in {name.strip() for name in series_ids.split("||")} - {""}:
                if (status or "").lower() in statuses:
                    levels[series, probe][group].append(statistics.fmean(values))
    expected = [[*key, *_reference_t_test(*levels[key])] for key in sorted(levels)]
    for row in expected:
        p_values = sorted(
            other[6]
            for other in expected
            if other[0] == row[0] and other[6] is not None
        )
        scaled = [(p, p * len(p_values) / rank) for rank, p in enumerate(p_values, 1)]
        row.append(None if row[6] is None else min(q for p, q in scaled if p >= row[6]))
    assert any(row[-1] for row in expected)
    actual = collect_rows(QUERIES["sample_differential_expression"](spark, data_dir))
    assert_same_rows(actual, expected)


def test_t_test_is_skipped_for_probes_with_an_empty_group_or_zero_variance(
    spark, tmp_path
):
    def make_soft_record(
        sample: str, status: str, series: str, *measurements: str
    ) -> list[str]:
        metadata = [f"!Sample_series_id = {name}" for name in series]
        metadata.append(f"!Sample_characteristics_ch1 = clinical status: {status}")
        return [
            f"^SAMPLE = {sample}",
            *metadata,
            "!sample_table_begin",
            "ID_REF\tVALUE",
            *measurements,
        ]

    lines = [
        *make_soft_record(
            "1", "PASC", "ABA", "p\t2", "p\t4", "p\tInf", "flat\t1", "NA\t1"
        ),
        *make_soft_record("2", "Long Covid", "A", "p\t5", "flat\t1", "P\t7"),
        *make_soft_record("3", "no", "AB", "p\t1", "flat\t0"),
        *make_soft_record("4", "unsure", "A", "p\t100"),
        *make_soft_record("3", "no", "A", "p\t100"),
    ]
    folder = write_tables(tmp_path, soft_lines=to_line_rows({"a.gz": lines}))
    expected = [
        ("A", "P", 1, 0, None, None, None, None),
        ("A", "flat", 2, 1, 1.0, None, None, None),
        ("A", "p", 2, 1, 3.0, math.sqrt(3), 1 / 3, 1 / 3),
        ("B", "flat", 1, 1, 1.0, None, None, None),
        ("B", "p", 1, 1, 2.0, None, None, None),
    ]
    assert_same_rows(
        collect_rows(QUERIES["sample_differential_expression"](spark, folder)), expected
    )


def test_identifiers_are_grouped_transitively_across_sources(spark):
    studies = [
        ("012.0", "abc", None),
        ("1///2", "ABC", "x:1"),
        ("3", "two", None),
        (None,) * 3,
    ]
    crosswalk_df = build_identifier_crosswalk(
        create_df(spark, studies, "geneid string, symbol string, gb_acc string"),
        create_df(spark, [(4, "Two"), (5, None)], "geneid long, symbol string"),
        create_df(
            spark, [("e1", "Abc"), ("E1", None)], "gene_id string, gene_name string"
        ),
    )
    resolved_group = ("atlas_id:e1", 4, 1, 12)
    ambiguous_group = ("geneid:3", 3, 2, None)
    assert collect_rows(crosswalk_df) == [
        ("atlas_id", "E1", "atlas_id:E1", 1, 0, None),
        ("atlas_id", "e1", *resolved_group),
        ("gb_acc", "X:1", *resolved_group),
        ("geneid", "12", *resolved_group),
        ("geneid", "3", *ambiguous_group),
        ("geneid", "4", *ambiguous_group),
        ("geneid", "5", "geneid:5", 1, 1, 5),
        ("symbol", "ABC", *resolved_group),
        ("symbol", "TWO", *ambiguous_group),
    ]


def kruskal(edges: list[tuple]) -> list[tuple]:
    """Return the minimum spanning forest of ``(cost, a, b)`` edges."""
    components, forest = defaultdict(set), []
    for cost, a, b in sorted(edges):
        if a != b and b not in components[a]:
            merged = components[a] | components[b] | {a, b}
            components.update(dict.fromkeys(merged, merged))
            forest.append((cost, a, b))
    return forest


def shortest_distances(neighbors: graphs.Neighbors, source: str) -> dict[str, float]:
    distances, heap = {}, [(0.0, source)]
    while heap:
        distance, node = heapq.heappop(heap)
        if node not in distances:
            distances[node] = distance
            for neighbor, score in neighbors[node].items():
                heapq.heappush(heap, (distance + 1 / min(score, 1), neighbor))
    return distances


def assert_low_cost_steiner_forest(
    actual: list[tuple], edges: graphs.Edges, panel: set[str]
) -> None:
    neighbors = graphs.build_adjacency(edges)
    forest_edges = [row[:3] for row in actual]
    assert set(forest_edges) <= set(edges)
    assert [row[3:] for row in actual] == [
        (a in panel, b in panel) for a, b, _ in forest_edges
    ]
    assert (
        len(kruskal([(0, a, b) for a, b, _ in forest_edges])) == len(forest_edges) > 0
    )
    degrees = Counter(node for edge in forest_edges for node in edge[:2])
    assert {node for node, degree in degrees.items() if degree == 1} <= panel

    distances = {
        node: shortest_distances(neighbors, node) for node in panel & neighbors.keys()
    }
    terminal_mst = kruskal(
        [
            (distances[a][b], a, b)
            for a, b in combinations(distances, 2)
            if b in distances[a]
        ]
    )
    forest = graphs.build_adjacency(forest_edges)
    for _, a, b in terminal_mst:
        assert b in graphs.search(forest, a)[0]
        cost = sum(
            1 / min(score, 1) for node, _, score in forest_edges if node in distances[a]
        )
        assert cost <= 1.0001 * sum(
            length for length, node, _ in terminal_mst if node in distances[a]
        )


def test_minimum_spanning_forest_matches_kruskal(spark):
    rng = random.Random(0)
    edges = [
        (rng.randrange(5), rng.randint(1, 80), rng.randint(1, 80)) for _ in range(110)
    ]
    edges_df = create_df(spark, edges, "cost long, x long, y long").selectExpr(
        "*", "(cost, x, y) AS edge"
    )
    assert collect_rows(minimum_spanning_forest(edges_df), "edge.*") == kruskal(edges)


def test_connecting_subnetwork_handles_ties_chains_and_multiple_components(spark):
    chain = [
        (*pair, 2.0)
        for pair in pairwise(["b3", *(f"c{n:02}" for n in range(15)), "é3"])
    ]
    edges = [
        (*sorted(pair), round(score, 1))
        for *pair, score in graphs.make_irregular_graph() + chain
    ]
    panel = {"a7", "a9", "b11", "é8", "tail4", "c07", "s1", "s3", "Z", "absent"}
    panel_df = create_df(spark, [(name,) for name in [*panel, "a7"]], "name string")
    actual = collect_rows(
        connecting_subnetwork(create_df(spark, edges, NETWORK_SCHEMA), panel_df)
    )
    assert_low_cost_steiner_forest(actual, edges, panel)
    shuffled_df = create_df(spark, edges[::-1], NETWORK_SCHEMA).repartition(5)
    assert collect_rows(connecting_subnetwork(shuffled_df, panel_df)) == actual
    assert connecting_subnetwork(shuffled_df, panel_df.limit(0)).isEmpty()


def test_connecting_subnetwork_satisfies_cost_bound(spark):
    folder = data_folder("sf0.001")
    edges = sql_rows(
        network_sql.PROTEIN_NETWORK_EDGES, folder, "protein_a", "protein_b", "score"
    )
    panel = {
        row[0] for row in sql_rows(network_sql.PANEL_PROTEINS, folder, "string_id")
    }
    actual = collect_rows(QUERIES["panel_connecting_subnetwork"](spark, folder))
    assert_low_cost_steiner_forest(actual, edges, panel)


def test_crosswalk_graph_includes_only_linked_symbols(spark, written):
    studies = [(str(n), f"s{n}", f"acc{n}") for n in range(10, 30)]
    crosswalk_df = build_identifier_crosswalk(
        create_df(spark, studies, "geneid string, symbol string, gb_acc string"),
        create_df(spark, [(10, "s11")], "geneid long, symbol string"),
        create_df(
            spark, [("e", "s11"), ("e", "s12")], "gene_id string, gene_name string"
        ),
    )
    groups = collect_rows(
        crosswalk_df.select("group_id", "group_size", "gene_ids").distinct()
    )
    assert groups == [
        ("atlas_id:e", 10, 3),
        *((f"gb_acc:ACC{n}", 3, 1) for n in range(13, 30)),
    ]
    assert (
        next(
            table for table in written if table.columns == ["a", "b", "weight"]
        ).count()
        == 2
    )
