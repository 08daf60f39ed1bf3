"""Test the graph operators against pure-Python reference implementations."""

import random

from dugout.operators.graphs import (
    connected_components,
    resolve_parent_chains,
    prune_orphan_nodes,
)
from tests.support import collect_sorted_rows

LINKS_SCHEMA = "node bigint, parent bigint"


def chain(nodes, end):
    return list(zip(nodes, [*nodes[1:], end]))


def walk_parent_chain(parents, node):
    visited = set()
    while node in parents and parents[node] is not None:
        if node in visited:
            return "ring", None, None
        visited.add(node)
        node = parents[node]
    return "root" if node in parents else "dangling", node, len(visited)


def test_parent_chains_resolve_to_root_dangling_parent_or_cycle(spark):
    rng = random.Random(0)
    edges = (
        chain(range(300), None)
        + chain(range(300, 333), 9999)
        + chain(range(400, 470), 430)
    )
    edges += [(500, 500)] + [(node, rng.randrange(700)) for node in range(600, 690)]
    expected = sorted(
        (node, *walk_parent_chain(dict(edges), node)) for node, _ in edges
    )
    assert (
        collect_sorted_rows(
            resolve_parent_chains(spark.createDataFrame(edges, LINKS_SCHEMA))
        )
        == expected
    )


def test_parent_chains_resolve_within_each_group(spark):
    edges_df = spark.createDataFrame(
        [(1, 1, 2), (1, 2, None), (2, 1, 2)], f"year int, {LINKS_SCHEMA}"
    )
    assert collect_sorted_rows(resolve_parent_chains(edges_df, within=["year"])) == [
        (1, 1, "root", 2, 1),
        (1, 2, "root", 2, 0),
        (2, 1, "dangling", 2, 1),
    ]


def test_pruning_retains_nodes_with_any_retained_parent(spark):
    rng = random.Random(1)
    edges = (
        chain(range(100), 9999)
        + chain(range(100, 120), None)
        + chain(range(120, 130), 120)
    )
    edges += [(40, 125), (70, 90)]
    edges += [(rng.randrange(200, 260), rng.randrange(290)) for _ in range(80)]
    retained, previous = {node for node, _ in edges}, None
    while retained != previous:
        previous, retained = retained, {
            node for node, parent in edges if parent is None or parent in retained
        }
    retained_df = prune_orphan_nodes(spark.createDataFrame(edges, LINKS_SCHEMA))
    assert collect_sorted_rows(retained_df) == [(node,) for node in sorted(retained)]


def test_later_pruning_iterations_stage_only_unresolved_edges(spark, staged):
    # A layered graph with two parents per node loses one layer per iteration; the tree is valid.
    layered_edges = [
        (node, node // 2 * 2 + offset) for node in range(8) for offset in (2, 3)
    ]
    tree_edges = [(100, None)] + [(node, 100) for node in range(101, 600)]
    retained_df = prune_orphan_nodes(
        spark.createDataFrame(layered_edges + tree_edges, LINKS_SCHEMA)
    )
    assert collect_sorted_rows(retained_df) == [(node,) for node in range(100, 600)]
    assert [df.count() for df in staged["support"][2:]] == [12, 8, 4, 0]


def test_connected_components_are_labelled_by_min_node_id(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = (
        list(zip(path, path[1:]))
        + [(999, leaf) for leaf in range(900, 950)]
        + [(800, 800)]
    )
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == expected
