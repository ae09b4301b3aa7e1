"""Tests for chat formatting and reply tree branch selection. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from bagframe.llm import jobs
from bagframe.llm.chat_format import ChatTemplate, format_conversations
from bagframe.llm.reply_trees import select_best_branches, turns_to_messages
from bagframe.sources.tables import create_local_dataframe
from tests.helpers import get_physical_plan

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def brute_force_paths(messages, per_tree):
    by_id = {message[:2]: message for message in messages}
    parents = {(conv_id, parent_id) for conv_id, _, parent_id, *_ in messages}
    paths = {}
    for leaf in set(by_id) - parents:
        path = [by_id[leaf]]
        while (parent := by_id.get((leaf[0], path[0][2]))) is not None:
            path.insert(0, parent)
        sort_key = (
            -sum(message[5] or 0 for message in path) / len(path),
            -len(path),
            leaf[1],
        )
        paths.setdefault(leaf[0], []).append(
            (sort_key, [message[4] for message in path])
        )
    return {
        (conv_id, branch): texts
        for conv_id, candidates in paths.items()
        for branch, (_, texts) in enumerate(sorted(candidates)[:per_tree], start=1)
    }


def parse_formatted_conversations(formatted_df):
    text = col("text")
    parsed_columns = (
        TEMPLATE.read_turns(text),
        TEMPLATE.read_trained_texts(text, col("loss_spans")),
    )
    return {
        conv_id: (turns, loss_texts)
        for conv_id, turns, loss_texts in formatted_df.select(
            "conv_id", *parsed_columns
        ).collect()
    }


def test_best_branches_match_brute_force(spark, either_size):
    rng = random.Random(6)
    edges = [
        (tree, node, rng.randrange(-1, node))
        for tree in (None, 1, 2, 3)
        for node in range(25)
    ]
    edges += [(4, node, node - 1 if node else None) for node in range(13)]
    edges += [(5, node, 0 if node else None) for node in range(80)]
    messages = [
        (*edge, "user", str(edge), rng.choice([None, 0.0, 1.0, 2.0])) for edge in edges
    ]
    invalid_edges = [(6, 1, 2), (6, 2, 1), (6, 3, 2), (1, 99, 99), (1, None, 3)]
    rows = [
        *messages,
        *messages[:5],
        *((*edge, "user", "lost", 9.0) for edge in invalid_edges),
    ]
    df = create_local_dataframe(spark, rows, MESSAGES_SCHEMA).withColumns(
        {name: lit("x") for name in ("tree", "up", "depth")}
    )
    actual = {}
    for row in select_best_branches(df, per_tree=3).orderBy("turn").collect():
        actual.setdefault((row.conv_id, row.branch), []).append(row.text)
    assert actual == brute_force_paths(messages, per_tree=3)


def test_arbitrary_turns_round_trip_without_marker_injection(spark):
    rng = random.Random(7)
    fragments = [
        "</s>",
        "<s>",
        "[ROLE]",
        "[/ROLE]",
        "[INST]",
        "&",
        "#",
        "&#60;",
        "&#38;#",
        "/s>",
        "<",
        "\n",
        "é😀",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "</s>", "a\nb", None]
    turns = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(7))) or None,
        )
        for conv_id in [None, *range(300)]
        for turn in range(rng.randint(1, 4))
    ]
    turns.append((300, 0, "assistant", "long </s> " * 100_000))
    formatted_df = format_conversations(
        turns_to_messages(create_local_dataframe(spark, turns, TURNS_SCHEMA))
    )
    expected = {}
    for conv_id, _, role, text in turns:
        expected_turns, loss_texts = expected.setdefault(conv_id, ([], []))
        expected_turns.append((role or "", text or ""))
        loss_texts.extend([text or ""] * (role == "assistant"))
    assert parse_formatted_conversations(formatted_df) == expected
    for row in formatted_df.collect():
        assert (
            row.text.count("<s>")
            == row.text.count("</s>")
            == len(expected[row.conv_id][0])
        )
        assert "[INST]" not in row.text
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(formatted_df))


def test_keeps_all_turns_with_gaps_ties_and_duplicates(spark, either_size):
    turns = [
        (1, None, "user", "d"),
        (1, 7, "user", "c"),
        (1, 7, "assistant", "b"),
        *[(1, 2, "user", "a")] * 2,
    ]
    row = format_conversations(
        turns_to_messages(create_local_dataframe(spark, turns, TURNS_SCHEMA)),
        ChatTemplate("<", ":", ">"),
    ).first()
    assert row.text == "<user:a><user:a><assistant:b><user:c><user:d>"
    assert row.loss_spans == [(27, 28)]


def test_splits_long_conversations_into_parts(spark, as_if_huge):
    lengths = {None: 150, 1: 3, 2: 130, 3: 1}
    turns = [
        (
            conv_id,
            turn,
            ("user", "assistant")[turn % 2],
            "ok" if turn % 3 else str(turn),
        )
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    messages = turns_to_messages(
        create_local_dataframe(
            spark, random.Random(8).sample(turns, len(turns)), TURNS_SCHEMA
        )
    )
    parts = (
        format_conversations(messages, ChatTemplate("<", ":", ">"), turns_per_row=40)
        .orderBy("part")
        .collect()
    )
    assert max(row.text.count("<") for row in parts) == 40
    for conv_id in lengths:
        conv_parts = [row for row in parts if row.conv_id == conv_id]
        expected_turns = [turn[2:] for turn in turns if turn[0] == conv_id]
        assert "".join(row.text for row in conv_parts) == "".join(
            f"<{role}:{text}>" for role, text in expected_turns
        )
        loss_texts = [
            row.text[start:end] for row in conv_parts for start, end in row.loss_spans
        ]
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_distinguishes_role_from_text_with_null_and_empty_values(spark):
    role_text_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("", ""),
    ]
    messages = turns_to_messages(
        create_local_dataframe(
            spark,
            [(1, turn, *pair) for turn, pair in enumerate(role_text_pairs)],
            TURNS_SCHEMA,
        )
    )
    assert (
        select_best_branches(messages).orderBy("turn").select("role", "text").collect()
        == role_text_pairs
    )


def test_joins_texts_to_selected_branches_with_one_shuffle(spark):
    formatted_df = format_conversations(
        turns_to_messages(
            create_local_dataframe(
                spark, [(1, 0, "user", "a"), (1, 1, "user", "b")], TURNS_SCHEMA
            )
        )
    )
    assert get_physical_plan(formatted_df).count("hashpartitioning") == 1


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        (TURNS_SCHEMA, [(1, 1, "bot", "good"), (1, 0, "user", "hi")]),
        (
            MESSAGES_SCHEMA,
            [
                (1, 5, None, "user", "hi", 0.0),
                (1, 6, 5, "bot", "bad", 1.0),
                (1, 7, 5, "bot", "good", 2.0),
            ],
        ),
    ],
)
def test_job_accepts_turn_logs_and_reply_trees(spark, tmp_path, schema, rows):
    create_local_dataframe(spark, rows, schema).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    assert parse_formatted_conversations(
        jobs.chat_formatting(spark, str(tmp_path))
    ) == {1: ([("user", "hi"), ("bot", "good")], [])}


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(create_local_dataframe(spark, [], MESSAGES_SCHEMA)).count()
        == 0
    )


def test_rejects_template_with_ambiguous_markers():
    with pytest.raises(ValueError, match="markers must differ"):
        ChatTemplate(turn_start="</s>")
