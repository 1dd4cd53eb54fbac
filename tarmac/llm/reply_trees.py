"""Chat samples from reply trees: one formatted conversation per chosen path from root to leaf.

Messages answer one another and so form trees. Self-joins that double their reach give every
message's path to its root in as many rounds as the depth has binary digits. Only ids and scores
take part in them. Branches are ranked by score, and texts are shuffled once, to the tree they
belong to, where each chosen path becomes one conversation with a mask of what to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.turns import numbered_turns
from tarmac.session import materialize

#: A turn is written START role TEXT text END.
START, TEXT, END = "<|start|>", "<|message|>", "<|end|>"
#: Strings that must never reach a tokenizer from within a text: those above and other templates'.
CONTROL_STRINGS = (START, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"

#: What tells a message's place on a path.
PLACE = ["leaf_id", "branch", "path_score", "back"]

_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def _marks(control: Sequence[str]) -> tuple[str, str]:
    """Patterns of the place where a control string is to be broken, and of the backslash that broke one.

    They hold both for Java's and for Python's regular expressions.
    """
    heads = "".join(sorted({re.escape(s[0]) for s in control}))
    tails = "|".join(sorted({re.escape(s[1:]) for s in control}))
    return f"(?<=[{heads}])(?=\\\\*(?:{tails}))", f"(?<=[{heads}])\\\\(?=\\\\*(?:{tails}))"


BREAK, BROKEN = _marks(CONTROL_STRINGS)
_BROKEN = re.compile(BROKEN)


def escaped(text: Column) -> Column:
    """The text with a backslash after the first character of each control string, broken ones included."""
    return F.regexp_replace(text, BREAK, "\\\\")


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return _BROKEN.sub("", text)


def as_replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as trees in which each turn answers the one before."""
    return numbered_turns(conversations).select(
        F.col("conv_id").alias("tree_id"),
        F.col("turn").cast("bigint").alias("message_id"),
        F.when(F.col("turn") > 1, F.col("turn") - 1).cast("bigint").alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def best_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``tree_id, leaf_id, branch, path_score, message_id, back`` for each message of the chosen paths.

    A path leads from a root to a leaf. A tree's paths are ranked by their messages' mean score, then by
    the smallest leaf id, and the first ``branches`` are chosen, or all. ``back`` counts the
    messages after this one. See :func:`format_trees` for odd messages.
    """
    key = ["tree_id", "message_id"]
    links = messages.filter("tree_id is not null and message_id is not null").groupBy(*key).agg(
        F.min("parent_id").alias("parent_id"), F.max(F.coalesce("score", F.lit(0.0))).alias("score")
    )
    links = materialize(links)
    parents = links.select("tree_id", F.col("message_id").alias("parent_id"))
    answers = links.filter("parent_id is not null").join(parents, ["tree_id", "parent_id"], "left_semi")
    answers = materialize(answers.select(*key, F.col("parent_id").alias("up")))
    answered = answers.select("tree_id", F.col("up").alias("message_id")).distinct()
    climbing = links.join(answers, key, "left").select(
        *key, "up", F.col("score").alias("total"), F.lit(1).cast("bigint").alias("steps")
    )
    climbing = materialize(climbing)
    reaches: list[DataFrame] = []
    # After k rounds ``up`` lies 2**k messages above; only circles of replies lead further than their number.
    limit = links.count()
    while 2 ** len(reaches) <= limit:
        below = climbing.filter("up is not null")
        if below.isEmpty():
            break
        reaches.append(below.select(*key, "up"))
        above = climbing.select(
            "tree_id",
            F.col("message_id").alias("up"),
            F.col("up").alias("_up"),
            F.col("total").alias("_total"),
            F.col("steps").alias("_steps"),
        )
        moved = below.join(above, ["tree_id", "up"]).select(
            *key, F.col("_up").alias("up"), (F.col("total") + F.col("_total")).alias("total"), (F.col("steps") + F.col("_steps")).alias("steps")
        )
        climbing = materialize(moved.unionByName(climbing.filter("up is null")))
    leaves = climbing.filter("up is null").join(answered, key, "left_anti")
    leaves = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "steps", (F.col("total") / F.col("steps")).alias("path_score"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("path_score"), "leaf_id")
    ranked = leaves.withColumn("branch", F.row_number().over(order))
    chosen = materialize(ranked if branches is None else ranked.filter(F.col("branch") <= branches))
    ends = chosen.withColumns({"message_id": F.col("leaf_id"), "back": F.lit(0).cast("bigint")})
    # From the widest reach down, each level halves the steps between the messages known of a path. A
    # path begins at the widest reach within its length, so all levels together handle few more rows
    # than the paths have messages.
    place = ["tree_id", "leaf_id", "branch", "path_score", "message_id", "back"]
    paths = None
    for level in reversed(range(len(reaches))):
        begun = ends.filter(F.col("steps").between(2**level + 1, 2 ** (level + 1))).select(*place)
        known = begun if paths is None else paths.unionByName(begun)
        here = F.struct("message_id", "back")
        there = F.struct(F.col("up").alias("message_id"), (F.col("back") + 2**level).alias("back"))
        paths = (
            known.join(reaches[level], key, "left")
            .withColumn("at", F.explode(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))))
            .select("tree_id", "leaf_id", "branch", "path_score", "at.*")
        )
    single = ends.filter("steps = 1").select(*place)
    return single if paths is None else paths.unionByName(single)


def _add_mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``loss``: the stretches of ``formatted`` that hold the learned role's texts."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    for batch in batches:
        masks = [
            [
                {"start": turn.start(2), "stop": turn.end(2)}
                for turn in _TURN.finditer(text)
                if unescaped(turn[1]) == LEARNED_ROLE
            ]
            for text in batch["formatted"].to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(masks, kind)], names=[*batch.schema.names, "loss"])


def format_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``tree_id, leaf_id, branch, path_score, formatted, loss``: a conversation for each chosen path.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``. ``formatted`` holds the
    turns from root to leaf, with control strings inside roles and texts broken by a backslash so
    that :func:`read_turns` restores them. ``loss`` lists the code point ranges of the texts to
    learn from. ``branch`` ranks a tree's paths, best first, see :func:`best_paths`.

    A null role or text is empty and a null score 0. A message whose parent is null or absent is a
    root. Of rows that share a tree and a message id, which should not happen, the first by role
    and text is used. Messages without an id, or in a circle of replies, are on no path.
    """
    paths = best_paths(messages, branches).repartition("tree_id")
    places = paths.select("tree_id", "message_id", *[F.lit(None).cast("string").alias(c) for c in ("role", "text")], *PLACE)
    said = messages.filter("tree_id is not null and message_id is not null").select(
        "tree_id",
        "message_id",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        *[F.lit(None).cast(paths.schema[c].dataType).alias(c) for c in PLACE],
    )
    # Each message is followed by its places on the chosen paths, which take its text. All steps deal
    # rows by tree, so texts are shuffled once.
    rows = said.union(places)
    order = Window.partitionBy("tree_id", "message_id").orderBy(F.asc_nulls_first("leaf_id"), F.desc("role"), F.desc("text"))
    latest = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = rows.withColumns({c: F.last(c, ignorenulls=True).over(latest) for c in ("role", "text")})
    grouped = turns.filter("leaf_id is not null").groupBy("tree_id", "leaf_id", "branch", "path_score").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("back")).alias("place"), "role", "text"))).alias("turns")
    )
    written = F.transform(
        "turns",
        lambda turn: F.concat(F.lit(START), escaped(turn["role"]), F.lit(TEXT), escaped(turn["text"]), F.lit(END)),
    )
    whole = grouped.select("tree_id", "leaf_id", "branch", "path_score", F.array_join(written, "").alias("formatted"))
    return whole.mapInArrow(
        _add_mask,
        "tree_id bigint, leaf_id bigint, branch int, path_score double, formatted string, loss array<struct<start: int, stop: int>>",
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation, as they were before formatting."""
    return [(unescaped(turn[1]), unescaped(turn[2])) for turn in _TURN.finditer(formatted)]


def masked_text(formatted: str, loss: Sequence[dict]) -> str:
    """The texts under the mask one after the other, as they were before formatting."""
    return "".join(unescaped(formatted[part["start"] : part["stop"]]) for part in loss)
