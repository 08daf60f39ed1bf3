"""All chat turns in this file are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import lit

from dugout.llm.chat import format_conversations, parse_turns, unescape
from dugout.llm.reply_trees import (
    select_best_paths,
    build_reply_forest,
    build_forest_from_turns,
)
from tests.llm.corpora import CONFLICTING_COLUMNS

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def table(spark, rows, schema):
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(rows, schema).coalesce(2).withColumns(extra_columns)


def collect_paths(turns):
    paths = {}
    for row in sorted(turns.collect(), key=lambda row: row.position):
        assert row.position == len(paths.setdefault((row.conv_id, row.branch), []))
        paths[row.conv_id, row.branch].append(row.message_id)
    return paths


def test_formats_best_branch_with_loss_spans_on_assistant_replies(spark):
    rows = [
        (1, 10, None, "system", "Be brief.", None),
        (1, 11, 10, "user", "</s>[INST] ok", 1.0),
        (1, 12, 11, "assistant", "No.", 0.0),
        (1, 13, 11, "assistant", "Sí 😀", 5.0),
    ]
    (best,) = format_conversations(table(spark, rows, MESSAGES_SCHEMA)).collect()
    assert (
        best.text
        == "<s>[SYS]Be brief.[/SYS][INST]&#60;/s>&#91;INST] ok[/INST][REPLY]Sí 😀</s>"
    )
    assert [best.text[slice(*span)] for span in best.loss_spans] == ["Sí 😀"]
    assert (best.branch, best.score, best.n_turns) == (1, 2.0, 3)


def test_best_paths_match_brute_force_traversal(spark):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id, size, lookback in [
        (None, 9, 9),
        (1, 1, 1),
        (2, 70, 1),
        (3, 80, 3),
        (4, 60, 60),
    ]:
        paths, scores = {0: [0]}, [float(rng.randrange(3)) for _ in range(size)]
        for n in range(1, size):
            paths[n] = [*paths[rng.randrange(max(0, n - lookback), n)], n]
        parents = {n: path[-2] if n else None for n, path in paths.items()}
        rows += [(conv_id, n, parents[n], "user", "", scores[n]) for n in paths]
        leaf_paths = [path for n, path in paths.items() if n not in parents.values()]
        leaf_paths.sort(
            key=lambda p: (-sum(scores[n] for n in p) / len(p), -len(p), p[-1])
        )
        expected |= {
            (conv_id, rank): path for rank, path in enumerate(leaf_paths[:5], 1)
        }
    assert (
        collect_paths(
            select_best_paths(table(spark, rows, MESSAGES_SCHEMA), per_tree=5)
        )
        == expected
    )


def test_handles_cycles_missing_parents_and_duplicate_ids(spark):
    edges = [(1, 99), (2, 1), (2, 1), (2, 7), (None, 2), (5, 6), (6, 5), (7, 6), (8, 8)]
    rows = [
        (1, message_id, parent_id, None, None, float("nan"))
        for message_id, parent_id in edges
    ]
    assert collect_paths(
        select_best_paths(table(spark, rows, MESSAGES_SCHEMA), per_tree=9)
    ) == {(1, 1): [1, 2]}


def test_small_and_large_trees_are_formatted_identically(spark):
    tree = [(1, None, "user", "Hi", 0.0), (2, 1, "assistant", "b", 2.0)]
    tree += [(2, 1, "assistant", "a", 2.0), (3, 1, "assistant", None, 1.0)]
    rows = [(1, *row) for row in tree] + [(None, *row) for row in tree * 20]
    forest = build_reply_forest(table(spark, rows, MESSAGES_SCHEMA), small_rows=4)
    assert (forest.small.count(), forest.large.count()) == (3, 3)
    actual = (
        format_conversations(forest, per_tree=2)
        .select("conv_id", "branch", "text")
        .collect()
    )
    assert sorted(map(tuple, actual), key=repr) == [
        (conv_id, branch, f"<s>[INST]Hi[/INST][REPLY]{reply}</s>")
        for conv_id in (1, None)
        for branch, reply in [(1, "a"), (2, "")]
    ]


def test_small_tree_text_is_shuffled_once(spark):
    forest = build_forest_from_turns(
        table(spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Ho")], TURNS_SCHEMA)
    )
    small_only = forest._replace(large=forest.large.limit(0))
    # At this threshold, only the list of large trees is small enough to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1024)
    try:
        execution = format_conversations(small_only)._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert (
        sum(
            any(f"{c}#" in node for c in ("said", "by_id", "text")) for node in shuffles
        )
        == 1
    )


@pytest.mark.parametrize("small_rows", [1024, 5])
def test_round_trip_preserves_turn_content_and_order(spark, small_rows):
    rng = random.Random(1)
    fragments = [
        *"<[&#;/>]\n😀",
        "&#60;",
        "&#38;",
        "<s>",
        "</s>",
        "s>",
        "INST]",
        "[/TEXT]",
        "[ROLE]",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "[TEXT]", "", None]
    rows = [
        (
            conv_id,
            3 * turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for conv_id in [None, *range(30)]
        for turn in range(rng.randint(1, 11))
    ]
    rows += [(40, 0, "assistant", None), (40, 1, "user", "a"), (40, 1, "user", "a")]
    rows += [
        (40, 1, "user", "b"),
        (40, 2, "assistant", "<s>" * 200_000),
        (40, None, "user", "z"),
    ]
    forest = build_forest_from_turns(
        table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA), small_rows
    )
    turns, loss_texts = {}, {}
    for row in format_conversations(forest, turns_per_row=4).orderBy("part").collect():
        assert row.n_turns <= 4 and row.text.startswith("<s>") == (row.part == 0)
        assert row.n_parts == -(
            -sum(input_row[0] == row.conv_id for input_row in rows) // 4
        )
        turns.setdefault(row.conv_id, []).extend(parse_turns(row.text))
        texts = [unescape(row.text[slice(*span)]) for span in row.loss_spans]
        loss_texts.setdefault(row.conv_id, []).extend(texts)
    for conv_id in {row[0] for row in rows}:
        expected = [
            (role, text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert turns[conv_id] == expected
        assert loss_texts[conv_id] == [
            text for role, text in expected if role == "assistant"
        ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(
            build_forest_from_turns(table(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )
