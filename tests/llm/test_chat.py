"""Paths against a walk of each tree, and exact round trips. All turns are made up for the tests."""

from itertools import batched, product
from random import Random

import pytest
from pyspark.sql import functions as F

from filmstar.llm.chat import ChatTemplate, format_reply_trees
from filmstar.llm.reply_trees import ReplyTrees, select_best_paths
from tests.llm.conftest import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

MESSAGES_SCHEMA = (
    "conv_id int, message_id int, parent_id int, role string, text string, score double"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def compute_expected_paths(messages, max_branches: int, part_size: int) -> list[tuple]:
    rows = []
    for conv_id in {message[0] for message in messages}:
        tree = {message[1]: message for message in messages if message[0] == conv_id}
        candidates = []
        for leaf in tree.keys() - {message[2] for message in tree.values()}:
            path = [tree[leaf]]
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
            candidates.append(
                (-sum(node[5] for node in path) / len(path), -len(path), leaf, path)
            )
        for branch, (negated_score, *_, path) in enumerate(
            sorted(candidates)[:max_branches], 1
        ):
            parts = list(batched(path, part_size))
            rows += [
                (
                    conv_id,
                    branch,
                    part,
                    len(parts),
                    -negated_score,
                    position,
                    *node[3:5],
                )
                for part, nodes in enumerate(parts)
                for position, node in enumerate(nodes)
            ]
    return rows


@pytest.mark.parametrize("session, part_messages", [("spark", 1_024), ("cluster", 16)])
def test_best_paths_match_reference_for_wide_and_deep_trees(
    request, session, part_messages
):
    rng, messages = Random(0), []
    for conv_id, (size, max_lookback) in enumerate(
        [(1, 1), (33, 1), (60, 3), (60, 60), (16, 1)]
    ):
        ids = rng.sample(range(1_000), size)
        for i, message_id in enumerate(ids):
            parent_id = rng.choice(ids[max(0, i - max_lookback) : i]) if i else None
            score = float(rng.randint(1, 3))
            messages.append(
                (conv_id, message_id, parent_id, "user", f"text {message_id}", score)
            )
    trees = ReplyTrees.of_messages(
        create_df(request.getfixturevalue(session), messages, MESSAGES_SCHEMA)
    )
    result_df = select_best_paths(trees, branches=3, part_messages=part_messages)
    assert_same_rows(
        collect_rows(result_df), compute_expected_paths(messages, 3, part_messages)
    )


def test_split_parts_concatenate_to_full_conversation(spark):
    messages = [("assistant" if i % 2 else "user", f"é {i}") for i in range(7)]
    turns = [(1, i, *turn) for i, turn in enumerate(messages)] + [
        (2, 0, "user", "short")
    ]
    trees = ReplyTrees.of_turns(create_df(spark, turns, TURNS_SCHEMA))
    *parts, short_conversation = sorted(
        collect_rows(format_reply_trees(trees, part_messages=3))
    )
    assert short_conversation == (2, 1, 0, 1, 0.0, "### user: short</turn>", [])
    assert [part[:4] for part in parts] == [(1, 1, 0, 3), (1, 1, 1, 3), (1, 1, 2, 3)]
    expected_text = "\n".join(f"### {role}: {text}</turn>" for role, text in messages)
    assert "\n".join(text for *_, text, _ in parts) == expected_text
    masked = [
        text[span["start"] : span["stop"]]
        for *_, text, spans in parts
        for span in spans
    ]
    assert masked == ["é 1", "é 3", "é 5"]


def test_handles_orphans_duplicates_cycles_and_nulls(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "good", 4.0),
        (1, 2, 1, "assistant", "good", 4.0),
        (1, 3, 1, "assistant", "unrated", float("nan")),
        (1, 4, 5, "user", "in a cycle", 9.0),
        (1, 5, 4, "user", "in a cycle", 9.0),
        (1, 6, 5, "user", "below a cycle", 9.0),
        (2, 1, 1, "user", "its own parent", 1.0),
        (3, 1, None, None, None, None),
        (3, None, 1, "user", "no id", 1.0),
        (None, 1, None, "user", "no conversation", 1.0),
    ]
    messages_df = with_conflicting_columns(create_df(spark, messages, MESSAGES_SCHEMA))
    result_df = format_reply_trees(ReplyTrees.of_messages(messages_df))
    best_path_text = "### user: orphan</turn>\n### assistant: good</turn>"
    assert sorted(collect_rows(result_df)) == [
        (1, 1, 0, 1, 2.0, best_path_text, [{"start": 39, "stop": 43}]),
        (3, 1, 0, 1, 0.0, "### : </turn>", []),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|by|>", "\n", "<|end|>", "")]
)
def test_arbitrary_text_and_roles_round_trip(spark, template):
    delimiters = [template.opening, template.closing, template.separator]
    fragments = [
        *delimiters,
        template.opening[:2],
        template.closing[:-1],
        "\\",
        "0",
        "1",
        "😀",
        "\n",
        "",
    ]
    texts = ["".join(combination) for combination in product(fragments, repeat=3)] + [
        "long " * 100_000
    ]
    turns = [(conv_id, 0, text, text) for conv_id, text in enumerate(texts)]
    turns += [(conv_id, 1, "assistant", text) for conv_id, text in enumerate(texts)]
    formatted_df = format_reply_trees(
        ReplyTrees.of_turns(create_df(spark, turns, TURNS_SCHEMA)), template
    )
    text_col = F.col("text")
    parsed_cols = template.read_turns(text_col), template.read_masked(
        text_col, F.col("loss_spans")
    )
    rows = collect_rows(formatted_df.select("conv_id", text_col, *parsed_cols))
    assert len(rows) == len(texts)
    for conv_id, formatted_text, parsed_turns, masked in rows:
        expected = [(texts[conv_id], texts[conv_id]), ("assistant", texts[conv_id])]
        assert [tuple(turn.values()) for turn in parsed_turns] == expected
        assert (
            masked == [texts[conv_id]] and formatted_text.count(template.closing) == 2
        )


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_linear_conversation_keeps_every_row_as_a_turn(request, session):
    ordered_turns = [
        (0, "user", "b"),
        (0, "user", "b"),
        (0, None, "a"),
        (7, "user", None),
    ]
    ordered_turns += [(None, "assistant", "z")]
    rows = [(1, *turn) for turn in reversed(ordered_turns)] + [
        (None, 0, "user", "lost")
    ]
    turns_df = with_conflicting_columns(
        create_df(request.getfixturevalue(session), rows, TURNS_SCHEMA)
    )
    assert sorted(collect_rows(select_best_paths(ReplyTrees.of_turns(turns_df)))) == [
        (1, 1, 0, 1, 0.0, position, role, text)
        for position, (_, role, text) in enumerate(ordered_turns)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            format_reply_trees(ReplyTrees.of_turns(create_df(spark, [], TURNS_SCHEMA)))
        )
        == []
    )


def test_rejects_ambiguous_delimiters():
    for closing in ("", "\\end", "0x", "##"):
        with pytest.raises(ValueError):
            ChatTemplate(closing=closing)
