"""Tests for quote parsing and reply threading. All conversations and names here are synthetic."""

import random
import textwrap
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from riverledger.llm import quoted_replies
from riverledger.llm.quoted_replies import (
    format_conversations,
    link_replies,
    parse_quotes,
)
from tests.llm.corpora import collect_sorted_rows, add_conflicting_columns

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture
def link(table):
    return lambda rows: link_replies(
        add_conflicting_columns(table(MESSAGES_SCHEMA, rows))
    )


def test_parses_quote_levels_and_drops_attributions(table):
    text = "Today, Kim wrote:\r\n\r\n> Lee wrote:\n> > first\n>>  line\n> second\nmine, as 2 > 1\nThey wrote:\nnothing"
    (passages,) = (
        table("text string", [(text,)]).select(parse_quotes(F.col("text"))).first()
    )
    assert passages == [
        (0, ""),
        (2, "first\nline"),
        (1, "second"),
        (0, "mine, as 2 > 1\nThey wrote:\nnothing"),
    ]


def test_links_and_formats_example_thread(link):
    linked_df = link(
        [
            (1, 10, "ann", "Which river is longest? I need to know\nby Friday."),
            (1, 20, "bo", "> WHICH river is longest\nThe Nile."),
            (
                1,
                30,
                "cy",
                "ann wrote:\n> I need to\n> know by Friday.\n\nWhy the hurry?",
            ),
            (1, 40, "ann", "Are you sure?\n> > Which river is longest?\n> The Nile."),
            (1, 50, "bo", "> Something that nobody said.\nQuite."),
            (2, 10, "di", "> The Nile.\nAnother conversation."),
        ]
    )
    assert collect_sorted_rows(
        linked_df,
        "conv_id",
        "position",
        "turn",
        "depth",
        "parent",
        "linked",
        "quote_depth",
        "text",
    ) == [
        (
            1,
            0,
            10,
            0,
            None,
            False,
            0,
            "Which river is longest? I need to know\nby Friday.",
        ),
        (1, 1, 20, 1, 0, True, 1, "The Nile."),
        (1, 2, 40, 2, 1, True, 2, "Are you sure?"),
        (1, 3, 50, 3, 3, False, 1, "> Something that nobody said.\nQuite."),
        (1, 4, 30, 1, 0, True, 1, "Why the hurry?"),
        (2, 0, 10, 0, None, False, 1, "> The Nile.\nAnother conversation."),
    ]
    formatted_df = format_conversations(linked_df, 3, "%s: %s|").filter("conv_id = 1")
    parts = collect_sorted_rows(
        formatted_df, "branch", "part", "turns", "n_messages", "n_linked", "text"
    )
    assert [part[:5] for part in parts] == [
        (0, 0, [10, 20, 40], 3, 2),
        (0, 1, [40, 50], 1, 0),
        (3, 0, [10, 30], 1, 1),
    ]
    assert (
        parts[2][5]
        == "ann: Which river is longest? I need to know\nby Friday.|cy: Why the hurry?|"
    )


def test_preserves_code_blocks_and_links_quote_to_latest_match(link):
    code = "```python\n>>> 1 + 2\n> Try it.\n```"
    texts = ["Try it.", "Try it.", "No.", f"> Try it.\n{code}\n> Try it.", code]
    linked_df = link([(1, turn, "user", text) for turn, text in enumerate(texts)])
    assert collect_sorted_rows(linked_df, "turn", "parent", "linked", "text")[3:] == [
        (3, 1, True, code),
        (4, 3, False, code),
    ]


def test_rebuilds_large_reply_tree_from_rewrapped_quotes(
    link, monkeypatch, either_join
):
    monkeypatch.setattr(quoted_replies, "TURN_BUCKET", 16)
    rng = random.Random(1)
    replies = defaultdict(list)
    rows = []
    bodies = [
        f"This is what message number {n} has to say about it. Thanks."
        for n in range(300)
    ]
    for n, text in enumerate(bodies):
        if n:
            replies[parent := rng.choice([0, n - 1, rng.randrange(n)])].append(n)
            text = "\n".join(
                [
                    textwrap.indent(
                        textwrap.fill(bodies[parent], rng.randint(10, 80)), "> "
                    ),
                    text,
                ]
            )
        rows.append((7, n, "user", text))

    def traverse_preorder(n, depth):
        return [
            (n, depth, bodies[n]),
            *(
                entry
                for reply in replies[n]
                for entry in traverse_preorder(reply, depth + 1)
            ),
        ]

    linked_df = link(rng.sample(rows, len(rows)))
    actual = collect_sorted_rows(linked_df, "position", "turn", "depth", "text")
    assert actual == [
        (position, *entry) for position, entry in enumerate(traverse_preorder(0, 0))
    ]
    actual_edges = [
        pair
        for (turns,) in collect_sorted_rows(format_conversations(linked_df, 4), "turns")
        for pair in pairwise(turns)
    ]
    assert sorted(actual_edges) == sorted(
        (parent, reply) for parent in replies for reply in replies[parent]
    )


def test_handles_edge_case_rows(link):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [(1, 0, "user", "hi")] * 2 + [
        (1, 0, "assistant", "tie"),
        (1, None, None, "last"),
        (1, 1, "user", None),
    ]
    rows += [
        (None, 0, "user", long_text),
        (None, 1, "user", "other"),
        (None, 2, "user", textwrap.indent(long_text, ">")),
    ]
    assert collect_sorted_rows(
        format_conversations(link(rows), template="%s:%s|"),
        "conv_id",
        "turns",
        "n_linked",
        "text",
    ) == [
        (None, [0, 1], 0, f"user:{long_text}|user:other|"),
        (None, [0, 2], 1, f"user:{long_text}|"),
        (1, [0, 0, 1, None], 0, "assistant:tie|user:hi|unknown:last|"),
    ]


def test_empty_input_returns_no_rows(link):
    assert format_conversations(link([])).isEmpty()
