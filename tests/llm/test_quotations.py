"""Tests for quote-based reply threading. All messages in this module are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelftrace.llm.graphs import compute_preorder
from shelftrace.llm.queries import read_table
from shelftrace.llm.quotations import link_replies, build_transcripts
from shelftrace.runtime import materialize, create_small_df
from tests.llm.samples import to_multiset, generate_text, uses_python_udf

SCHEMA = "conv_id long, turn long, role string, text string"
QUESTION = "Where does the night train stop? I need to plan my breakfast."
LONG_TEXT = generate_text(0, 20_000)
MESSAGES = [
    (1, 0, "ann", QUESTION),
    (1, 1, "bo", "Unrelated: who has my umbrella?"),
    (
        1,
        2,
        "cy",
        f"On Monday, Ann wrote:\n\n> {QUESTION}\n\nIt stops at the harbour at six.",
    ),
    (1, 3, "di", "Bring your own.\r\n> i need to   PLAN\r\n> my breakfast"),
    (
        1,
        4,
        "ann",
        f"> Ann wrote:\n> > {QUESTION}\n> It stops at the harbour at six.\nThanks!",
    ),
    (1, 5, "ed", "> A line from a book that nobody here has written.\nSo true."),
    (2, 0, "ann", "The printer on the third floor is jammed."),
    (2, 1, "bo", "Open the lower tray and pull gently."),
    (
        2,
        2,
        "cy",
        ">> The printer on the third floor is jammed.\n> Open the lower tray and pull gently.\nThat worked.",
    ),
    (
        3,
        0,
        "ann",
        f"> {QUESTION}\nQuoted from another conversation, and from a later turn.",
    ),
    (3, 1, "bo", QUESTION),
    (4, None, None, None),
    (4, 1, "ann", LONG_TEXT),
    (4, 1, "ann", LONG_TEXT),
    (4, 2, "bo", "> " + LONG_TEXT.replace("\n", "\n> ")),
    (4, 3, "cy", ">" * 5000),
    (5, 0, "ann", "aaaa bbbb cccc dddd eeee"),
    (5, 1, "bo", "ffff gggg hhhh iiii jjjj"),
    (5, 2, "cy", "> aaaa bbbb cccc dddd eeee\n> ffff gggg hhhh iiii jjjj\nA tie."),
    (6, 0, "ann", "The meeting room is booked for Friday. Bring the slides."),
    (6, 1, "bo", "The meeting room is booked for Friday. Again?"),
    (6, 2, "cy", "> The meeting room is booked\n> for Friday. Again?\nYes."),
    (7, 0, "ann", "The meeting room is booked for Friday. Bring the slides."),
    (7, 1, "bo", "The meeting room is booked for Friday. Again? Fine."),
    (7, 2, "cy", "> The meeting room is booked for Friday. Again?\nYes."),
    (7, 3, "di", "> The meeting room is booked for Friday. [snip]. Fine.\nGood."),
    (8, 0, "ann", "The van leaves at seven sharp."),
    (8, 1, "bo", "Nobody has packed the maps yet."),
    (8, 2, "cy", "Nobody has packed the maps yet. Why? The van leaves at seven sharp."),
    (
        8,
        3,
        "di",
        "Listen. The van leaves at seven sharp. Nobody has packed the maps yet.",
    ),
    (
        8,
        4,
        "ed",
        "The van leaves at seven sharp. Nobody has packed the maps yet. As was said.",
    ),
    (
        8,
        5,
        "ann",
        "> The van leaves at seven sharp. Nobody has packed the maps yet.\nI will.",
    ),
    (None, 7, "ann", "  one of two  "),
    (None, 7, "bo", "two of two: 2 > 1"),
]


@pytest.fixture(scope="module")
def linked(spread):
    conflicting_cols = {
        name: F.lit("extra")
        for name in ("node", "lines", "level", "position", "depth", "parent")
    }
    replies_df = link_replies(
        create_small_df(spread, MESSAGES, SCHEMA).withColumns(conflicting_cols)
    )
    assert not uses_python_udf(build_transcripts(replies_df))
    return materialize(replies_df)


@pytest.fixture(scope="module")
def conversations(linked):
    messages_by_conv = defaultdict(list)
    for row in linked.orderBy("position").collect():
        assert row["position"] == len(messages_by_conv[row["conv_id"]])
        messages_by_conv[row["conv_id"]].append(
            (row["turn"], row["parent_turn"], row["depth"], row["text"])
        )
    return messages_by_conv


def test_threads_replies_with_full_partial_and_rewrapped_quotes(conversations):
    assert conversations[1] == [
        (0, None, 0, QUESTION),
        (2, 0, 1, "It stops at the harbour at six."),
        (4, 2, 2, "Thanks!"),
        (3, 0, 1, "Bring your own."),
        (1, None, 0, "Unrelated: who has my umbrella?"),
        (5, None, 0, "So true."),
    ]


def test_full_quote_links_to_source_despite_overlap_with_earlier_message(conversations):
    assert conversations[6][2] == (2, 1, 1, "Yes.")


def test_partial_quote_links_to_source_despite_overlap_with_earlier_messages(
    conversations,
):
    assert [message[:2] for message in conversations[7]] == [
        (0, None),
        (1, None),
        (2, 1),
        (3, 1),
    ]
    assert (5, 3, 1, "I will.") in conversations[8]


def test_links_are_unchanged_with_broadcast_disabled(spread, linked, monkeypatch):
    monkeypatch.setattr("shelftrace.llm.corpus.BROADCAST_BYTES", 0)
    actual = link_replies(create_small_df(spread, MESSAGES, SCHEMA)).collect()
    assert to_multiset(actual, *linked.columns) == to_multiset(
        linked.collect(), *linked.columns
    )


def test_nested_quotes_identify_parent_of_reply_without_quotes(conversations):
    assert [message[:3] for message in conversations[2]] == [
        (0, None, 0),
        (1, 0, 1),
        (2, 1, 2),
    ]


def test_quotes_match_only_earlier_messages_in_same_conversation(conversations):
    assert [message[:2] for message in conversations[3]] == [(0, None), (1, None)]


def test_handles_nulls_duplicates_ties_and_long_texts(conversations):
    assert conversations[4] == [
        (None, None, 0, ""),
        (1, None, 0, LONG_TEXT),
        (2, 1, 1, ""),
        (3, None, 0, ""),
    ]
    assert conversations[5][2] == (2, 1, 1, "A tie.")
    assert {message[3] for message in conversations[None]} == {
        "  one of two  ",
        "two of two: 2 > 1",
    }


def test_splits_long_conversations_into_parts(linked):
    parts = (
        build_transcripts(linked.filter("conv_id = 1"), "%s: %s\n", messages_per_part=4)
        .orderBy("part")
        .collect()
    )
    assert [(row["turns"], row["n_replies"]) for row in parts] == [
        ([0, 2, 4, 3], 3),
        ([1, 5], 0),
    ]
    assert parts[1]["text"] == "bo: Unrelated: who has my umbrella?\ned: So true.\n"


def test_conversations_without_quotes_are_unchanged(spark, datasets):
    turns_df = read_table(spark, datasets["sample"], "conversations")
    actual = link_replies(turns_df).collect()
    assert to_multiset(actual, "conv_id", "position", "role", "text") == to_multiset(
        turns_df.collect(), "conv_id", "turn", "role", "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        build_transcripts(link_replies(create_small_df(spark, [], SCHEMA))).collect()
        == []
    )


def test_preorder_matches_recursive_traversal(spark):
    rng = random.Random(0)
    parents = {
        node: rng.choice([node - 1, node - 1, rng.randrange(-2, node)])
        for node in range(150)
    }

    def traverse(parent, depth):
        for node in (node for node in parents if parents[node] == parent):
            yield node, depth
            yield from traverse(node, depth + 1)

    expected = {
        (node, position, depth)
        for root in (-1, -2)
        for position, (node, depth) in enumerate(traverse(root, 0))
    }
    nodes_df = create_small_df(
        spark, parents.items(), "node long, parent long"
    ).withColumn("is_top", F.col("parent") < 0)
    assert set(map(tuple, compute_preorder(nodes_df).collect())) == expected
