"""Reply trees: which paths are chosen, how they are written, and that writing loses nothing."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm import reply_trees
from tarmac.llm.formatted_chats import chat_facts
from tests.llm.test_prefix_tree import CHATS, chats

MESSAGES = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double, branch string"


def messages(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], MESSAGES)


def plain_paths(rows):
    """Paths from each leaf up to its root, best mean score first."""
    nodes = {(tree, node): (parent, score or 0.0) for tree, node, parent, _, _, score in rows}
    answered = {(tree, parent) for (tree, _), (parent, _) in nodes.items()}
    chosen = {}
    for tree, leaf in nodes:
        path, node = [], leaf
        while (tree, node) in nodes and node not in path:
            path.append(node)
            node = nodes[tree, node][0]
        if (tree, leaf) not in answered:
            score = sum(nodes[tree, n][1] for n in path) / len(path)
            chosen.setdefault(tree, []).append((-score, leaf, path[::-1]))
    return {tree: [path for _, _, path in sorted(paths)] for tree, paths in chosen.items()}


def grown(trees: int, size: int):
    """Made-up trees whose messages answer a random earlier one."""
    draw = random.Random(5)
    return [
        (tree, n, draw.randrange(max(0, n - 4), n) if n else None, "assistant" if n % 2 else "user", f"{tree}.{n}", float(draw.randrange(4)))
        for tree in range(trees)
        for n in range(size)
    ]


def test_paths_equal_the_plain_ones(spark):
    rows = grown(6, 40)
    want = plain_paths(rows)
    for branches in (None, 2):
        got = reply_trees.format_trees(messages(spark, rows), branches).collect()
        said = {(r.tree_id, r.branch): [text for _, text in reply_trees.read_turns(r.formatted)] for r in got}
        assert said == {
            (tree, rank): [f"{tree}.{n}" for n in path]
            for tree, paths in want.items()
            for rank, path in enumerate(paths[:branches], 1)
        }


def test_odd_messages_have_a_place_or_none(spark):
    """Made up: an orphan, circles of replies, missing ids, nulls, and one id on two rows."""
    rows = [
        (1, 1, None, "user", "q", None), (1, 2, 1, "assistant", "b", 1.0), (1, 2, 1, "assistant", "a", 1.0),
        (1, 5, 99, "user", "orphan", 0.0), (1, 6, 7, "user", "x", 0.0), (1, 7, 6, "user", "y", 0.0), (1, 8, 6, "user", "z", 0.0),
        (2, 1, 1, "user", "own answer", 0.0), (3, None, None, "user", "x", 0.0), (None, 1, None, "user", "x", 0.0),
        (4, 1, None, None, None, None),
    ]
    got = reply_trees.format_trees(messages(spark, rows)).collect()
    assert {(r.tree_id, r.branch): reply_trees.read_turns(r.formatted) for r in got} == {
        (1, 1): [("user", "q"), ("assistant", "a")],
        (1, 2): [("user", "orphan")],
        (4, 1): [("", "")],
    }
    assert reply_trees.format_trees(messages(spark, [])).count() == 0


PIECES = [*reply_trees.CONTROL_STRINGS, "<", "[", "\\", "|end|>", "/s>", "a", "\n", "é", "INST]", "<\\|end|>"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_broken_control_strings_are_mended(text):
    import re

    safe = re.sub(reply_trees.BREAK, r"\\", text)
    assert not any(control in safe for control in reply_trees.CONTROL_STRINGS)
    assert reply_trees.unescaped(safe) == text


def test_formatted_chats_hold_every_turn(spark):
    """Texts made of control strings, long ones and the odd conversations, read back."""
    draw = random.Random(3)
    odd = ["".join(draw.choices(PIECES, k=9)) for _ in range(40)]
    rows = CHATS + [(100, n, ("user", "assistant", "<|end|>")[n % 3], text) for n, text in enumerate(odd)]
    rows += [(101, 0, "assistant", "word <s> " * 50_000), (102, 0, "assistant", ""), (102, 1, "assistant", "[/INST]")]
    talks = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    want = []
    for conv, said in talks.items():
        turns = [turn[2:] for turn in sorted(said)]
        learned = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        want.append((conv, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
    got = chat_facts(chats(spark, rows))
    assert sorted(tuple(r)[:5] for r in got.collect()) == sorted(want)
    assert chat_facts(chats(spark, [])).count() == 0


def test_texts_are_shuffled_once(spark):
    plan = reply_trees.format_trees(reply_trees.as_replies(chats(spark, CHATS)))._jdf.queryExecution().executedPlan().toString()
    with_text = [line for line in plan.split("Exchange ")[1:] if "text#" in line.split("\n")[1]]
    assert len(with_text) <= 2  # the texts' own shuffle, and the empty text column of the places
