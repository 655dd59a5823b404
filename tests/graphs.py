"""Small test graphs and reference implementations for validating the distributed algorithms."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np

Edges = list[tuple[str, str, float]]
Neighbors = dict[str, dict[str, float]]


def make_irregular_graph() -> Edges:
    """Build three dense clusters with a hub and a tail, plus a separate 4-cycle and single edge."""
    rng = random.Random(2)
    clusters = [[f"{letter}{n}" for n in range(12)] for letter in "abé"]
    pairs = [
        pair
        for cluster in clusters
        for pair in combinations(cluster, 2)
        if rng.random() < 0.6
    ]
    pairs += [("hub", node) for cluster in clusters for node in cluster[:6]]
    pairs += pairwise(["a11", *(f"tail{n}" for n in range(6))])
    pairs += [*pairwise(["s1", "s2", "s3", "s4", "s1"]), ("Z", "z")]
    return [(a, b, rng.uniform(0.4, 1)) for a, b in pairs]


def build_adjacency(edges: Edges) -> Neighbors:
    """Map each node to its neighbors and the corresponding edge weights."""
    adjacency = defaultdict(dict)
    for a, b, weight in edges:
        adjacency[a][b] = adjacency[b][a] = weight
    return dict(adjacency)


def search(adjacency: Neighbors, source: str) -> tuple[dict[str, int], Counter]:
    """Run BFS and return each reachable node's distance (nearest first) and shortest-path count."""
    distances = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
            if distances[neighbor] == distances[node] + 1:
                path_counts[neighbor] += path_counts[node]
    return distances, path_counts


def betweenness(adjacency: Neighbors) -> dict[str, float]:
    """Compute exact betweenness centrality with Brandes' algorithm, using every node as a source."""
    totals = Counter()
    for source in adjacency:
        distances, path_counts = search(adjacency, source)
        dependencies = Counter()
        for node in reversed(distances):
            for neighbor in adjacency[node]:
                if distances[neighbor] == distances[node] - 1 > 0:
                    dependencies[neighbor] += (
                        path_counts[neighbor]
                        / path_counts[node]
                        * (1 + dependencies[node])
                    )
        totals.update(dependencies)
    return {
        node: totals[node] / (len(adjacency) - 1) / (len(adjacency) - 2)
        for node in adjacency
    }


def closeness(adjacency: Neighbors) -> dict[str, float]:
    """Compute exact harmonic closeness centrality."""
    return {
        node: sum(
            1 / distance for distance in search(adjacency, node)[0].values() if distance
        )
        for node in adjacency
    }


def compute_core_numbers(adjacency: Neighbors) -> dict[str, int]:
    """Compute k-core numbers by repeatedly removing a node of minimum degree."""
    degrees = {node: len(neighbors) for node, neighbors in adjacency.items()}
    core_numbers = {}
    k = 0
    while degrees:
        node = min(degrees, key=degrees.get)
        core_numbers[node] = k = max(k, degrees.pop(node))
        for neighbor in adjacency[node].keys() & degrees.keys():
            degrees[neighbor] -= 1
    return core_numbers


def solve_diffusion(
    adjacency: Neighbors, sources: dict[str, float], damping: float
) -> dict[str, float]:
    """Solve the diffusion equations with a dense linear solver."""
    weights = np.array(
        [[adjacency[a].get(b, 0.0) for b in adjacency] for a in adjacency]
    )
    coefficients = np.eye(len(adjacency)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            adjacency,
            np.linalg.solve(coefficients, [sources.get(n, 0.0) for n in adjacency]),
        )
    )


def compute_modularity(edges: Edges, community_by_node: dict[str, str]) -> float:
    """Compute the unweighted modularity of a community assignment."""
    degree_sums = Counter(
        community_by_node[node] for a, b, _ in edges for node in (a, b)
    )
    num_internal_edges = sum(
        community_by_node[a] == community_by_node[b] for a, b, _ in edges
    )
    return num_internal_edges / len(edges) - sum(
        (degree_sum / (2 * len(edges))) ** 2 for degree_sum in degree_sums.values()
    )


def pagerank(adjacency: Neighbors) -> dict[str, float]:
    """Compute exact weighted PageRank."""
    return solve_diffusion(
        adjacency, dict.fromkeys(adjacency, 0.15 / len(adjacency)), 0.85
    )
