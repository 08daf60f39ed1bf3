"""Iterative graph algorithms for resolving transitive references.

Along a chain, each algorithm doubles the distance covered per iteration (pointer jumping). Each
iteration is staged as a table in shared storage, which truncates lineage and bounds the cost of
recovering from a lost executor. Neighbours are only aggregated or joined, never collected into a
list. ``within`` names columns, such as a season, that partition the table into separate graphs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lit

from dugout.operators.joins import flag_match, lookup_join, semi_join, anti_join
from dugout.sources.storage import stage


def resolve_parent_chains(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Follow ``parent`` references from each ``node`` to the end of its chain.

    Expects one row per node, with a null parent for roots. Returns ``outcome``, ``end`` and
    ``depth``. The outcome is ``root``, ``dangling`` if the chain ends at an unknown ID, or ``ring``
    if it enters a cycle, in which case ``end`` and ``depth`` are null.
    """
    paths = edges.selectExpr(
        *within,
        "node",
        "IF(parent IS NULL, 'root', NULL) AS outcome",
        "coalesce(parent, node) AS end",
        "IF(parent IS NULL, 0L, 1L) AS depth",
    )
    resolved, pending = _split_resolved_paths(stage(paths, "chains"))
    # Most nodes are leaves. Exclude them from the iterations and resolve them in one final join.
    join_key = dict(zip(["node", *within], ["end", *within]))
    parents = _extend_paths_to_fixpoint(
        semi_join(resolved.unionByName(pending), pending, join_key), within
    )
    return resolved.unionByName(_extend_paths(pending, parents, within)).selectExpr(
        *within,
        "node",
        "coalesce(outcome, 'ring') AS outcome",
        "IF(outcome IS NULL, NULL, end) AS end",
        "IF(outcome IS NULL, NULL, depth) AS depth",
    )


def _extend_paths_to_fixpoint(paths: DataFrame, within: Sequence[str]) -> DataFrame:
    """Extend paths by repeated self-joins until only those leading into a cycle are unresolved."""
    resolved, pending = _split_resolved_paths(stage(paths, "chains"))
    while True:
        paths = stage(
            _extend_paths(pending, resolved.unionByName(pending), within), "chains"
        )
        n_paths, n_resolved = paths.selectExpr("count(*)", "count(outcome)").first()
        # An acyclic chain resolves a node every iteration, so no progress means only cycles remain.
        if n_resolved in (0, n_paths):
            return resolved.unionByName(paths)
        newly_resolved, pending = _split_resolved_paths(paths)
        resolved = resolved.unionByName(newly_resolved)


def _extend_paths(
    pending: DataFrame, paths: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Extend each pending path with the path that starts at its end node."""
    next_paths = paths.selectExpr(
        *within, "node AS end", "struct(outcome, end, depth) AS rest"
    )
    return lookup_join(pending, next_paths, ["end", *within]).selectExpr(
        *within,
        "node",
        "IF(rest IS NULL, 'dangling', rest.outcome) AS outcome",
        "coalesce(rest.end, end) AS end",
        "depth + coalesce(rest.depth, 0) AS depth",
    )


def _split_resolved_paths(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    return paths.filter("outcome IS NOT NULL"), paths.filter("outcome IS NULL")


def prune_orphan_nodes(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Iteratively remove edges to missing nodes and return the nodes that remain.

    A ``node`` may have several rows, and is kept if any has a null or remaining ``parent``. Nodes
    that only reference each other in a cycle are kept. Cascading removals skip over single-parent
    nodes, but take one iteration per multi-parent node on the path. Once a node reaches a root it
    is resolved, and its edges are excluded from later iterations.
    """
    key, resolved_dfs = ["node", *within], []
    parent_join_key = dict(zip(["parent", *within], key))
    # Path compression: an edge to a root becomes null; one to a single-parent node skips that node.
    representative = expr(
        "CASE WHEN count(parent) < count(*) THEN NULL"
        " WHEN min(parent) = max(parent) THEN min(parent) ELSE node END AS stands_for"
    )
    edges = stage(edges.select(*key, "parent").distinct(), "support")
    while True:
        roots = edges.filter("parent IS NULL")
        resolved_dfs.append(roots)
        edges = flag_match(
            anti_join(edges, roots, key), roots, parent_join_key, "is_safe"
        )
        edges = edges.selectExpr(*key, "IF(is_safe, NULL, parent) AS parent")
        nodes = edges.groupBy(*key).agg(representative).withColumn("is_node", lit(True))
        compressed_edges = lookup_join(edges, nodes, parent_join_key).selectExpr(
            *key,
            "parent IS NOT NULL AND is_node IS NULL AS is_broken",
            "stands_for AS parent",
        )
        compressed_edges = stage(compressed_edges, "support")
        edges = compressed_edges.filter("NOT is_broken").drop("is_broken")
        if not compressed_edges.filter("is_broken").count():
            return (
                reduce(DataFrame.unionByName, resolved_dfs, edges)
                .select(*key)
                .distinct()
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge endpoints ``a`` and ``b``.

    Returns ``node`` and ``component``, the minimum node ID in its component. The minimum node
    itself is omitted. This is the alternating large-star, small-star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    ordered = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = stage(ordered.distinct(), "components")
    while True:
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
        # Large star: connect each node's larger neighbours to its minimum neighbour.
        large_star = lookup_join(edges, min_neighbours, {"low": "high"}).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        # Small star: connect each node and its smaller neighbours to its minimum neighbour.
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        small_star = lookup_join(large_star, min_neighbours, "high").selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        deduplicated = small_star.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        edges = stage(deduplicated, "components")
        if not edges.filter("moved").count():
            return edges.selectExpr("high AS node", "low AS component")
