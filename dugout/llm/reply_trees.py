"""Flatten reply trees into conversations by ranking branches and listing the best ones' turns.

A *messages* table has ``conv_id`` (the tree), ``message_id``, ``parent_id``, ``role``, ``text``
and ``score``. Paths are traversed on ids only, using pointer-doubling self-joins, so a thread of a
thousand replies takes ten iterations. Texts are joined to the selected paths as the last step.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, row_number, struct

from dugout.llm.documents import text_or_empty
from dugout.operators.joins import lookup_join
from dugout.operators.ranks import with_rank
from dugout.sources.storage import stage

SMALL_TREE_MAX_ROWS = 1024

_MESSAGE_KEY = ["conv_id", "message_id"]
_PATH_COLUMNS = ["conv_id", "branch", "score", "n_turns"]


class ReplyForest(NamedTuple):
    """Messages split into parent-child edges (``links``) and content.

    ``small`` and ``large`` have ``tree``, ``message_id`` and a (role, text) struct ``said``. Each
    small tree is in one partition, which avoids a second shuffle of its texts; large trees span
    many. ``tree`` wraps ``conv_id`` in a struct so that the join key is never null.
    """

    links: DataFrame
    small: DataFrame
    large: DataFrame

    def with_texts(self, turns: DataFrame) -> list[DataFrame]:
        """Add ``tree``, ``role`` and ``text`` to turns; return small and large trees separately."""
        turns = turns.withColumn("tree", struct("conv_id"))
        content_by_id = expr(
            "map_from_entries(collect_list(struct(message_id, said))) AS by_id"
        )
        small_turns = turns.join(self.small.groupBy("tree").agg(content_by_id), "tree")
        small_turns = small_turns.withColumn("said", expr("by_id[message_id]"))
        large_turns = turns.join(self.large, ["tree", "message_id"])
        return [
            joined.select(*turns.columns, "said.*")
            for joined in (small_turns, large_turns)
        ]


def build_reply_forest(
    messages: DataFrame, small_rows: int = SMALL_TREE_MAX_ROWS
) -> ReplyForest:
    """Split messages into edges and content, keeping the smallest (role, text) for duplicate ids."""
    links = messages.select(*_MESSAGE_KEY, "parent_id", "score")
    small_trees, large_trees = (
        df.groupBy("tree", "message_id").agg(F.min("said").alias("said"))
        for df in _split_by_tree_size(
            messages.filter("message_id IS NOT NULL"), "message_id", small_rows
        )
    )
    return ReplyForest(links, small_trees, large_trees)


def build_forest_from_turns(
    conversations: DataFrame, small_rows: int = SMALL_TREE_MAX_ROWS
) -> ReplyForest:
    """Build linear reply chains from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    All rows are preserved. Turn numbers may have gaps; null turns sort last, and ties are broken
    by role and then by text.
    """
    sort_keys = [asc_nulls_last("turn"), asc_nulls_last("said.role"), "said.text"]
    tree_window = Window.partitionBy("tree")

    def assign_message_ids(df: DataFrame, order_by: list) -> DataFrame:
        return df.withColumn(
            "message_id", row_number().over(tree_window.orderBy(*order_by)).cast("long")
        )

    small_trees, large_trees = _split_by_tree_size(conversations, "turn", small_rows)
    large_trees = with_rank(large_trees, ["tree", *sort_keys], "message_id")
    # The order of tied rows does not affect the edges, so they can be built without the texts.
    links = assign_message_ids(small_trees.drop("said"), sort_keys[:1]).unionByName(
        large_trees.drop("said")
    )
    links = links.selectExpr(
        "tree.*", "message_id", "message_id - 1 AS parent_id", "0D AS score"
    )
    return ReplyForest(links, assign_message_ids(small_trees, sort_keys), large_trees)


def _split_by_tree_size(
    df: DataFrame, key_column: str, small_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into small trees (up to ``small_rows`` rows, partitioned by tree) and large trees."""
    df = df.select(
        struct("conv_id").alias("tree"),
        key_column,
        struct("role", text_or_empty()).alias("said"),
    )
    tree_sizes = df.groupBy("tree").count()
    large_tree_keys = stage(
        tree_sizes.filter(col("count") > small_rows).select("tree"), "replies"
    )
    small_trees = lookup_join(df, large_tree_keys, "tree", "left_anti")
    return small_trees.repartition("tree"), lookup_join(
        df, large_tree_keys, "tree", "left_semi"
    )


def select_best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the turns of the top ``per_tree`` root-to-leaf paths in each tree.

    Returns ``conv_id``, ``branch`` (1-based path rank), ``score`` (mean message score), the path's
    ``n_turns``, a 0-based ``position`` and ``message_id``. Ties prefer the longer path, then the
    smaller leaf id. Null and NaN scores are treated as 0. The text column is not read.

    A message whose parent is null or missing from its tree is a root, and a null ``conv_id`` forms
    its own tree. Messages with a null id, in a cycle or descending from one are excluded. Rows with
    the same id are deduplicated, keeping the smallest parent id and the highest score.
    """
    valid_messages = messages.filter("message_id IS NOT NULL")
    initial_paths = valid_messages.groupBy(*_MESSAGE_KEY).agg(
        expr("min(parent_id) AS above"),
        expr("1L AS length"),
        expr("max(coalesce(nanvl(double(score), 0), 0)) AS total"),
    )
    rooted_paths, ancestor_tables = _extend_paths_to_roots(
        stage(initial_paths, "replies")
    )
    parents = ancestor_tables[0].selectExpr("conv_id", "above AS message_id").distinct()
    leaves = lookup_join(
        rooted_paths, parents, _MESSAGE_KEY, "left_anti", nulls_match=True
    )
    tree_window = Window.partitionBy("conv_id")
    rank_window = tree_window.orderBy(desc("score"), desc("length"), "message_id")
    best_leaves = (
        leaves.withColumn("score", expr("total / length"))
        .withColumn("branch", row_number().over(rank_window))
        .filter(col("branch") <= per_tree)
        .withColumnRenamed("length", "n_turns")
        .selectExpr(*_PATH_COLUMNS, "n_turns - 1 AS position", "message_id")
    )
    return _expand_path_turns(stage(best_leaves, "replies"), ancestor_tables)


def _extend_paths_to_roots(paths: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Extend each message's path by pointer doubling until its next ancestor (``above``) is null.

    Returns the paths that reach a root and, for each k, a table of ancestors ``2 ** k`` levels up.
    """
    rooted_paths, ancestor_tables = [], []
    while True:
        rooted_paths.append(paths.filter("above IS NULL"))
        ancestor_tables.append(paths.filter("above IS NOT NULL"))
        ancestor_paths = reduce(
            DataFrame.unionByName, rooted_paths, ancestor_tables[-1]
        ).selectExpr(
            "conv_id", "message_id AS above", "struct(above, length, total) AS rest"
        )
        paths = lookup_join(
            ancestor_tables[-1], ancestor_paths, ["conv_id", "above"], nulls_match=True
        ).selectExpr(
            *_MESSAGE_KEY,
            "rest.above",
            "length + coalesce(rest.length, 0) AS length",
            "total + coalesce(rest.total, 0) AS total",
        )
        paths = stage(paths, "replies")
        n_paths, n_pending = paths.selectExpr("count(*)", "count(above)").first()
        # An acyclic chain completes at least one path per iteration; if none did, only cycles remain.
        if n_pending in (0, n_paths):
            return (
                reduce(
                    DataFrame.unionByName, rooted_paths, paths.filter("above IS NULL")
                ),
                ancestor_tables,
            )


def _expand_path_turns(turns: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each path's leaf into all of its turns by binary lifting, longest jumps first.

    Every distance from a leaf is a unique sum of distinct powers of two, so each turn appears once.
    """
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        eligible_turns = turns.filter(f"position >= {1 << level}")
        ancestor_turns = lookup_join(
            eligible_turns, ancestors, _MESSAGE_KEY, "inner", nulls_match=True
        ).selectExpr(
            *_PATH_COLUMNS,
            f"position - {1 << level} AS position",
            "above AS message_id",
        )
        turns = turns.unionByName(stage(ancestor_turns, "replies"))
    return turns
