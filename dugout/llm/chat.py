"""Format conversations for training, with role markers, escaped text and a loss mask.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][REPLY]Hello.</s>[ROLE]tool[TEXT]42[/TEXT]

In message text and role names, the first character of a marker is escaped as ``&#60;`` or
``&#91;``, and the ampersand of ``&#`` as ``&#38;``. This prevents a message from injecting a turn
and lets every conversation be parsed back losslessly.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    replace,
    when,
)

from dugout.llm.reply_trees import ReplyForest, select_best_paths, build_reply_forest

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For any other role, the role name precedes the text; a null role is omitted.
ROLE = "[ROLE]"
OPEN_TEXT = "[TEXT]"
CLOSE_TEXT = "[/TEXT]"

_CONTROL_STRINGS = (
    BOS_TOKEN,
    ROLE,
    OPEN_TEXT,
    CLOSE_TEXT,
    *sum(ROLE_MARKERS.values(), ()),
)
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, _CONTROL_STRINGS))})")
_ESCAPED_PATTERN = re.compile("&#(38|60|91);")
_ROLE_BY_OPEN_MARKER = {
    open_marker: role for role, (open_marker, _) in ROLE_MARKERS.items()
}


def format_conversations(
    messages: DataFrame | ReplyForest, per_tree: int = 1, turns_per_row: int = 1024
) -> DataFrame:
    """Format each reply tree path chosen by ``select_best_paths`` as a conversation.

    Returns ``conv_id``, ``branch``, ``score``, ``part``, ``n_parts``, ``n_turns``, ``text`` and
    ``loss_spans``: the ``start`` and ``stop``, in code points, of each assistant text in ``text``.
    A conversation longer than ``turns_per_row`` turns is split into consecutive parts, numbered
    from 0. Null text is treated as empty, extra columns are ignored, and empty input produces no
    rows.
    """
    forest = (
        messages if isinstance(messages, ReplyForest) else build_reply_forest(messages)
    )
    turns = select_best_paths(forest.links, per_tree).withColumns(
        {
            "part": expr(f"position DIV {turns_per_row}"),
            "n_parts": expr(f"(n_turns - 1) DIV {turns_per_row} + 1"),
        }
    )
    # Format before the union to preserve the partitioning of the small trees.
    small_trees, large_trees = map(_format_parts, forest.with_texts(turns))
    return small_trees.unionByName(large_trees)


def _format_parts(turns: DataFrame) -> DataFrame:
    prefix = concat(lit(ROLE), escape(col("role")), lit(OPEN_TEXT))
    prefix = coalesce(prefix, lit(OPEN_TEXT))
    suffix = lit(CLOSE_TEXT)
    for role, (open_marker, close_marker) in ROLE_MARKERS.items():
        prefix = when(col("role") == role, open_marker).otherwise(prefix)
        suffix = when(col("role") == role, close_marker).otherwise(suffix)
    bos = when(col("position") == 0, BOS_TOKEN).otherwise("")

    group_cols = ["tree", "branch", "part", "n_parts"]
    running_window = Window.partitionBy(*group_cols).orderBy("position")
    stop = F.sum(length("turn")).over(running_window) - length(suffix)
    span = "struct(stop - length(text) AS start, stop)"
    return (
        turns.withColumn("text", escape("text"))
        .withColumn("turn", concat(bos, prefix, "text", suffix))
        .withColumn("stop", stop)
        .groupBy(*group_cols)
        .agg(
            F.max("score").alias("score"),
            count("*").alias("n_turns"),
            expr(
                "array_join(sort_array(collect_list(struct(position, turn))).turn, '') AS text"
            ),
            expr(
                f"sort_array(collect_list(IF(role = 'assistant', {span}, NULL))) AS loss_spans"
            ),
        )
        .select(
            "tree.*",
            "branch",
            "score",
            "part",
            "n_parts",
            "n_turns",
            "text",
            "loss_spans",
        )
    )


def escape(text: Column | str) -> Column:
    """Escape control strings and ``&#`` in a text, leaving everything else unchanged."""
    escaped = replace(text, lit("&#"), lit("&#38;#"))
    for control in _CONTROL_STRINGS:
        escaped = replace(
            escaped, lit(control), lit(f"&#{ord(control[0])};{control[1:]}")
        )
    return escaped


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED_PATTERN.sub(lambda match: chr(int(match[1])), text)


def parse_turns(formatted: str) -> Iterator[tuple[str | None, str]]:
    """Parse a formatted conversation, or one of its parts, into a (role, text) pair per turn."""
    segments = _CONTROL_PATTERN.split(formatted)
    custom_role = None
    for control, content in zip(segments[1::2], segments[2::2]):
        if control in _ROLE_BY_OPEN_MARKER or control == OPEN_TEXT:
            yield _ROLE_BY_OPEN_MARKER.get(control, custom_role), unescape(content)
        custom_role = unescape(content) if control == ROLE else None
