from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from tenderline.operators import graph
from tenderline.sources import scratch
from tests.support import make_dataframe, collect_records


@pytest.fixture
def passes(monkeypatch):
    """Record the label of each scratch table written by the algorithm under test."""
    labels, scratch_path = [], scratch.scratch_path

    def scratch_path_spy(spark, label: str) -> str:
        labels.append(label)
        return scratch_path(spark, label)

    monkeypatch.setattr(scratch, "scratch_path", scratch_path_spy)
    return labels


def reference_bfs(start_nodes, neighbours) -> dict:
    depths, frontier = {}, set(start_nodes)
    while frontier:
        depths |= dict.fromkeys(frontier, max(depths.values(), default=0) + 1)
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - depths.keys()
    return depths


def test_connected_components_handles_chains_hubs_and_cycles(spark, passes):
    rng = Random(3)
    edges = [
        *pairwise(rng.sample(range(1000), 1000)),
        *((5000, leaf) for leaf in range(4000, 4300)),
        *pairwise([7000, 7001, 7002, 7000, 7000, 7001]),
        *((rng.randrange(8000, 8400), rng.randrange(8000, 8400)) for _ in range(200)),
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for node in sorted(neighbours):
        if node not in roots:
            roots |= dict.fromkeys(reference_bfs([node], neighbours), node)

    sources, targets = zip(*edges, (None, 1), (1, None))
    actual = collect_records(
        graph.connected_components(make_dataframe(spark, a=sources, b=targets))
    )
    assert sorted((row["node"], row["root"]) for row in actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
    assert len(passes) <= 12


def test_shortest_depths_in_deep_graph_with_cycles_and_shortcuts(spark, passes):
    rng = Random(4)
    edges = [
        *pairwise(range(300)),
        (299, 0),
        (10, 10),
        (20, 25),
        *((rng.randrange(500, 560), rng.randrange(500, 560)) for _ in range(150)),
    ]
    seeds = [(-1, 0), (-1, 0), (-2, 280), (-3, 500), (-3, 501), (-4, 999)]
    neighbours = defaultdict(set)
    for node, target in edges:
        neighbours[node].add(target)
    expected = [
        (origin, *node_depth)
        for origin in {origin for origin, _ in seeds}
        for node_depth in reference_bfs(
            [node for start, node in seeds if start == origin], neighbours
        ).items()
    ]

    (origins, seed_nodes), (sources, targets) = zip(*seeds), zip(*edges)
    edges_df = make_dataframe(spark, node=sources, target=targets)
    depths_df = graph.compute_shortest_depths(
        make_dataframe(spark, origin=origins, node=seed_nodes), edges_df
    )
    assert sorted(
        (row["origin"], row["node"], row["depth"]) for row in collect_records(depths_df)
    ) == sorted(expected)
    assert passes.count("reached") <= 20
