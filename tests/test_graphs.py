"""Compare graph traversals with Python reference implementations on long chains, cycles and a hub node."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerfold.operators import graphs
from ledgerfold.operators.measures import Measure
from tests.support import create_df, normalize_rows, collect_sorted_rows

EDGE_SCHEMA = "node STRING, parent STRING"


@pytest.fixture(scope="module")
def parents() -> dict[str, str | None]:
    """Map each node to its parent: a 150-node chain, a 37-node cycle with a 40-node tail, a hub and random edges."""
    rng = random.Random(3)
    nodes = [f"n{node_id:03d}" for node_id in rng.sample(range(500), 500)]
    chain = nodes[:150]
    cycle_with_tail = nodes[150:227]
    star = nodes[227:400]
    remaining = nodes[400:]
    return {
        **dict(zip(chain, [*chain[1:], None])),
        **dict(zip(cycle_with_tail, [*cycle_with_tail[1:], cycle_with_tail[40]])),
        **dict.fromkeys(star, star[0]),
        **{node: rng.choice(remaining) for node in remaining},
    }


@pytest.fixture(scope="module")
def links(parents) -> list[tuple]:
    """Return the edges from ``parents``, plus extra parents for some nodes and duplicate edges."""
    rng = random.Random(4)
    candidates = list(parents)[200:]
    return [
        *parents.items(),
        *[(rng.choice(candidates), rng.choice(candidates)) for _ in range(15)] * 2,
    ]


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record each intermediate DataFrame that a traversal materializes."""
    materialized_dfs = []
    materialize = graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    return materialized_dfs


def path_from(node, parents) -> list[str]:
    path = [node]
    while parents[path[-1]] not in (None, *path):
        path.append(parents[path[-1]])
    return path


def hop_distances(start, edges) -> dict[str, int]:
    hops, frontier = {start: 0}, {start}
    while frontier:
        distance = max(hops.values()) + 1
        frontier = {
            parent
            for node, parent in edges
            if node in frontier and parent and parent not in hops
        }
        hops.update(dict.fromkeys(frontier, distance))
    return hops


def test_find_roots(spark, parents, passes):
    def find_root(node):
        path = path_from(node, parents)
        cycle_start = parents[path[-1]]
        return min(path[path.index(cycle_start) :]) if cycle_start else path[-1]

    expected = [
        (node, find_root(node))
        for node, parent in parents.items()
        if parent not in (None, node)
    ]
    assert collect_sorted_rows(
        graphs.find_roots(create_df(spark, parents.items(), EDGE_SCHEMA))
    ) == normalize_rows(expected)
    assert len(passes) <= 11


def test_aggregate_subtrees(spark, parents):
    amounts = {node: int(node[1:]) - 250 for node in parents}
    paths = {node: path_from(node, parents) for node in parents}
    subtree_amounts = {
        node: [amounts[other] for other in parents if node in paths[other]]
        for node in parents
    }
    amounts_df = create_df(
        spark, amounts.items(), "node STRING, total BIGINT"
    ).withColumn("most", col("total"))
    measures = [Measure("total", F.sum, "total"), Measure("most", F.max, "most")]
    result = graphs.aggregate_subtrees(
        amounts_df, create_df(spark, parents.items(), EDGE_SCHEMA), measures
    )
    assert collect_sorted_rows(result) == normalize_rows(
        (node, sum(values), max(values)) for node, values in subtree_amounts.items()
    )


def test_find_connected_components(spark, parents, links, passes):
    undirected_edges = [*links, *((parent, node) for node, parent in links)]
    component_by_node = {}
    for node in sorted(parents):
        if node not in component_by_node:
            component_by_node.update(
                dict.fromkeys(hop_distances(node, undirected_edges), node)
            )
    expected = [
        (node, min_node)
        for node, min_node in component_by_node.items()
        if node != min_node
    ]
    assert collect_sorted_rows(
        graphs.find_connected_components(create_df(spark, links, EDGE_SCHEMA))
    ) == normalize_rows(expected)
    assert len(passes) <= 21


def test_find_nearest_labels(spark, parents, links, passes):
    nodes = list(parents)
    labels = {
        nodes[149]: 9,
        **{name: index % 2 for index, name in enumerate(nodes[400:412])},
    }
    expected = []
    for node in set(parents) - set(labels):
        candidates = [
            (hops, labels[other], other)
            for other, hops in hop_distances(node, links).items()
            if other in labels
        ]
        if candidates:
            expected.append((node, *min(candidates)))
    labels_df = create_df(spark, labels.items(), "node STRING, label INT")
    result = graphs.find_nearest_labels(create_df(spark, links, EDGE_SCHEMA), labels_df)
    assert collect_sorted_rows(result) == normalize_rows(expected)
    assert len(passes) <= 11
