"""Brute-force reference implementations of the graph and model-fitting algorithms."""

from collections import Counter, defaultdict
from statistics import fmean


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def connected_components(edges):
    neighbours = group_by_key(pair for a, b in edges for pair in ((a, b), (b, a)))
    components, unvisited = set(), set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(neighbours[node])
            unvisited -= discovered
            component += discovered
        components.add(frozenset(component))
    return components


def page_rank(edges, iterations):
    out_degree = Counter(src for src, _ in edges)
    predecessors = group_by_key((dst, src) for src, dst in edges)
    nodes = {*out_degree, *predecessors}
    ranks = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(ranks[node] for node in nodes if not out_degree[node])
        base_rank = (0.15 + 0.85 * dangling_mass) / len(nodes)
        ranks = {
            n: base_rank
            + 0.85 * sum(ranks[src] / out_degree[src] for src in predecessors[n])
            for n in nodes
        }
    return [
        (node, len(predecessors[node]), out_degree[node], ranks[node]) for node in nodes
    ]


def shortest_ways(edges, target):
    paths, hops = {target: (0, None)}, 0
    while frontier := group_by_key(
        (src, dst) for src, dst in edges if dst in paths and src not in paths
    ):
        hops += 1
        paths |= {node: (hops, min(next_hops)) for node, next_hops in frontier.items()}
    return [(node, *path) for node, path in paths.items()]


def probe_penalties(latencies, iterations):
    def mean_by_key(pairs):
        return {key: fmean(values) for key, values in group_by_key(pairs).items()}

    probe_effects = defaultdict(float)
    for _ in range(iterations):
        target_effects = mean_by_key(
            (target, ms - probe_effects[probe]) for probe, target, ms in latencies
        )
        probe_effects = mean_by_key(
            (probe, ms - target_effects[target]) for probe, target, ms in latencies
        )
    mean_ms = mean_by_key((probe, ms) for probe, _, ms in latencies)
    expected_ms = mean_by_key(
        (probe, target_effects[target]) for probe, target, _ in latencies
    )
    n_paths = Counter(probe for probe, _, _ in latencies)
    return [
        (
            probe,
            n_paths[probe],
            mean_ms[probe],
            expected_ms[probe],
            probe_effects[probe],
        )
        for probe in n_paths
    ]
