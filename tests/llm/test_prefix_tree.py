"""The tree of shared beginnings against one built from whole conversations in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tarmac.llm.prefix_tree import end_lists, prefix_tree
from tarmac.llm.turns import numbered_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth int, weight int"

#: Made up for the test: shared beginnings, equal conversations, one that is another's beginning,
#: nulls, repeated and tied turns, a turn split elsewhere, a row without a conversation.
CHATS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi"), (1, 2, "user", "bye"),
    (2, 0, "user", "hello"), (2, 1, "assistant", "hi"),
    (3, 5, "user", "hello"), (3, 7, "assistant", "hi"), (3, 9, "user", "bye"),
    (4, 0, "user", "hello"), (4, 1, "assistant", "hello"),
    (5, None, "system", None), (5, 0, "user", "hello"), (5, 0, "user", "hello"),
    (6, 0, None, ""), (6, None, "system", ""),
    (7, 0, "use", "rhello"), (7, 1, "tool", "日本語" * 50), (7, 1, "tool", "more"),
    (None, 0, "user", "hello"),
]


def chats(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA)


def plain_tree(rows, ids):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: [said[2:] for said in sorted(talks[conv])] for conv in ids}
    members = defaultdict(list)
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        rows.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(len(n) == len(node) + 1 for n in below),
                sum(not any(m[: len(n)] == n and m != n for m in below) for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def test_tree_equals_the_plain_one(spark):
    got = prefix_tree(chats(spark, CHATS))
    assert sorted(map(tuple, got.collect()), key=str) == plain_tree(CHATS, range(1, 8))


def test_conversations_without_turns_end_at_the_root(spark):
    ids = spark.createDataFrame([(n,) for n in (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, None)], "conv_id bigint")
    got = prefix_tree(chats(spark, CHATS), ids)
    assert sorted(map(tuple, got.collect()), key=str) == plain_tree(CHATS, range(9))


def test_no_conversations_give_no_nodes(spark):
    assert prefix_tree(chats(spark, [])).count() == 0


def test_only_empty_conversations_give_a_root_that_is_a_leaf(spark):
    ids = spark.range(3).withColumnRenamed("id", "conv_id")
    (root,) = prefix_tree(chats(spark, []), ids).collect()
    assert tuple(root)[:7] == (0, 0, None, 3, 0, 1, 0)


def test_long_conversations_cost_their_turns(spark):
    """A made-up conversation of 3,000 turns and copies that stop at different places."""
    rows = spark.range(5).withColumnRenamed("id", "conv_id")
    rows = rows.withColumn("turn", F.explode(F.sequence(F.lit(1), 3000 - 10 * F.col("conv_id"))))
    got = prefix_tree(rows.withColumns({"role": F.lit("user"), "text": F.col("turn").cast("string")}))
    top = got.filter("depth = 0").first()
    assert got.count() == 3001 and top.n_leaves == 1 and top.n_convs == 5
    assert top.saved_tokens == sum(len(str(t)) for conv in range(1, 5) for t in range(1, 3001 - 10 * conv))


def test_end_lists_come_in_bounded_ascending_pieces(spark):
    members = spark.range(-5000, 15000).select(F.col("id").alias("conv_id"), F.lit(b"n").alias("node"))
    pieces = end_lists(members).orderBy("piece").collect()
    ids = [[int(i) for i in piece.ids.split(",")] for piece in pieces]
    assert max(map(len, ids)) <= 4096
    assert [i for piece in ids for i in piece] == list(range(-5000, 15000))


def test_turns_are_numbered_null_first_and_ties_by_role_and_text(spark):
    got = numbered_turns(chats(spark, CHATS)).filter("conv_id in (5, 6, 7)").orderBy("conv_id", "turn")
    assert [(r.conv_id, r.turn, r.role, r.text[:4]) for r in got.collect()] == [
        (5, 1, "system", ""), (5, 2, "user", "hell"), (5, 3, "user", "hell"),
        (6, 1, "system", ""), (6, 2, "", ""),
        (7, 1, "use", "rhel"), (7, 2, "tool", "more"), (7, 3, "tool", "日本語日"),
    ]
