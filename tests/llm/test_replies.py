"""Conversations rebuilt from quotes. All messages are made up for the test."""

import time

from blotter.llm.replies import build_conversations, link_quotes

MESSAGES = [
    (1, 1, "Shall we meet?\n\nBring the  map."),
    (1, 2, "Yes, at noon.\n\nAnn wrote:\n> Shall we meet?\n>\n> Bring the  map."),
    (1, 3, "> Bring the map.\n\nWhich map?"),
    (1, 4, "> Yes, at noon.\n>\n> Ann wrote:\n> > Shall we meet?\n> >\n> > Bring the map.\n\nToo late for me."),
    (1, 5, "> > > unknown words\nA new subject"),
    (1, 6, ">too late for ME.\nPity."),
    (2, 2, "> Shall we meet?\nNot in this circle"),
    (None, 9, None),
]


def test_quotes_order_the_conversation(spark):
    docs = spark.createDataFrame(MESSAGES, "scope int, id int, text string").selectExpr("*", "'x' as parent", "0 as depth")
    found = {(r.scope, r.id): (r.conversation, r.depth, r.parent, r.quote_levels, r.text) for r in build_conversations(docs).collect()}
    assert found == {
        (1, 1): (1, 0, None, 0, "Shall we meet?\n\nBring the  map."),
        (1, 2): (1, 1, 1, 1, "Yes, at noon."),
        (1, 3): (1, 1, 1, 1, "Which map?"),
        (1, 4): (1, 2, 2, 2, "Too late for me."),
        (1, 5): (5, 0, None, 3, "A new subject"),
        (1, 6): (1, 3, 4, 1, "Pity."),
        (2, 2): (2, 0, None, 1, "Not in this circle"),
        (None, 9): (9, 0, None, 0, ""),
    }
    assert build_conversations(docs.where("false")).count() == 0


def test_long_chain_and_long_quotes(spark):
    rows = [(0, 0, "word 0")]
    for i in range(1, 20):
        rows.append((0, i, f"word {i}\n" + "\n".join("> " + line for line in rows[-1][2].split("\n"))))
    long = "\n".join(f"line {i}" for i in range(30_000))
    rows += [(1, 0, long), (1, 1, "answer\n" + "\n".join("> " + line for line in long.split("\n"))), (1, 1, "answer")]
    out = build_conversations(spark.createDataFrame(rows, "scope int, id int, text string")).collect()
    assert sorted((r.id, r.depth, r.conversation) for r in out if r.scope == 0) == [(i, i, 0) for i in range(20)]
    assert sorted((r.id, r.depth, r.text) for r in out if r.scope == 1 and r.id) == [(1, 1, "answer")] * 2


def test_deeper_quotes_and_parts_of_messages_link_too(spark):
    rows = [
        (1, 1, "First words."), (1, 2, " "), (1, 3, "Third words.\n> \n> > First words."),  # the message answered is blank
        (1, 4, "Fourth.\n> Lost words.\n> > Third words.\n> > > First words."),  # or missing
        (2, 1, "One.\n\nTwo is longer.\n\nThree."), (2, 2, "Three."), (2, 3, "> Two is longer.\n>\n> Three.\n\nYes."),
        (3, 1, "Thanks.\n> Fine."), (3, 2, "Fine.\n> Thanks."), (3, 3, "Good.\n> Fine."),  # in a circle
    ]
    found = build_conversations(spark.createDataFrame(rows, "scope int, id int, text string")).collect()
    assert {(r.scope, r.id): (r.conversation, r.depth, r.parent) for r in found} == {
        (1, 1): (1, 0, None), (1, 2): (2, 0, None), (1, 3): (1, 1, 1), (1, 4): (1, 2, 3),
        (2, 1): (1, 0, None), (2, 2): (2, 0, None), (2, 3): (1, 1, 1),
        (3, 1): (1, 0, None), (3, 2): (1, 1, 1), (3, 3): (1, 2, 2),
    }


def test_a_line_of_many_marks_is_read_like_any_other(spark):
    deep = ">" * 30_000
    rows = [(1, 1, "First words."), (1, 2, f"Second.\n{deep} First words."), (1, 3, f"Third.\n>Second.\n>{deep} First words."), (1, 4, deep)]
    docs = spark.createDataFrame(rows, "scope int, id int, text string")
    link_quotes(docs).collect()
    start = time.monotonic()
    found = {r.id: r.parent for r in link_quotes(docs).collect()}
    assert time.monotonic() - start < 5
    assert found == {2: 1, 3: 2}
