"""Conversations merged into one tree of shared beginnings.

Identical conversations are collapsed into one sequence with a weight and the list of their ids.
Every beginning of a sequence is a node of the tree, and the sequences that are no other one's
beginning are its leaves. Nodes are counted by one aggregate over the beginnings of the distinct
sequences, so work and memory grow with the turns, however deep the tree is and however many
conversations share a node. After a first narrow pass over the texts only digests are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.turns import numbered_turns
from tarmac.session import materialize

#: Ids per piece of an end list: those that agree in all but their last 12 bits.
PIECE_BITS = 12
#: Key of the empty beginning.
ROOT = bytearray(16)


def _node(depth: Column, left: Column, right: Column) -> Column:
    """128-bit key of a beginning, from its length and two sums of turn hashes."""
    return F.unhex(F.md5(F.concat_ws("/", depth, left, right).cast("binary")))


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, before, length, total`` for every turn of numbered turns.

    ``node`` names the first ``depth`` turns and is equal wherever their roles and texts are.
    ``before`` counts the code points of the turns before, ``total`` those of the whole
    conversation, which has ``length`` turns.
    """
    brief = turns.select(
        "conv_id",
        F.col("turn").alias("depth"),
        F.xxhash64(F.lit(1), "turn", "role", "text").cast("decimal(20,0)").alias("left"),
        F.xxhash64(F.lit(2), "turn", "text", "role").cast("decimal(20,0)").alias("right"),
        F.char_length("text").cast("bigint").alias("chars"),
    )
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("depth")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = brief.select(
        "conv_id",
        "depth",
        _node(F.col("depth"), F.sum("left").over(running), F.sum("right").over(running)).alias("node"),
        (F.sum("chars").over(running) - F.col("chars")).alias("before"),
        F.count(F.lit(1)).over(whole).alias("length"),
        F.sum("chars").over(whole).alias("total"),
    )
    return keyed.withColumn("parent", F.coalesce(F.lag("node").over(order), F.lit(ROOT)))


def weighted_sequences(begun: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(members, sequences)``: each conversation's whole sequence, and the distinct ones.

    ``ids`` has the ``conv_id`` of every conversation; those without turns have the empty sequence.
    A sequence is known by ``conv_id``, the smallest of the ``weight`` conversations that are equal.
    """
    ends = begun.filter("depth = length").select("conv_id", "node", "length", "total")
    members = ids.select("conv_id").distinct().join(ends, "conv_id", "left").select(
        "conv_id",
        F.coalesce("node", F.lit(ROOT)).alias("node"),
        F.coalesce("length", F.lit(0)).alias("length"),
        F.coalesce("total", F.lit(0)).alias("total"),
    )
    sequences = members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("weight"),
        F.max("length").alias("length"),
        F.max("total").alias("total"),
    )
    return members, sequences


def _all_beginnings(begun: DataFrame, sequences: DataFrame) -> DataFrame:
    """Every beginning of every sequence, the empty one included, with the code points from its last turn on."""
    facts = sequences.drop("node", "total")
    turns = begun.drop("length").join(facts, "conv_id").withColumn("rest", F.col("total") - F.col("before"))
    empty = sequences.withColumns(
        {"node": F.lit(ROOT), "depth": F.lit(0), "parent": F.lit(None).cast("binary"), "rest": F.col("total")}
    )
    columns = ["node", "parent", "depth", "rest", *facts.columns]
    return turns.select(*columns).unionByName(empty.select(*columns))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces joined by commas; a node's pieces follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if key == node:
                digest.update(b"," + piece.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(piece.encode())
        yield _digests(done)
    if node is not None:
        yield _digests([(node, digest.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    nodes, texts = ([row[i] for row in rows] for i in range(2))
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(texts, pa.string())], names=["node", "ends_sha256"])


def end_lists(members: DataFrame) -> DataFrame:
    """``node, piece, ids``: the ids of the conversations that end at each node, comma-joined, in pieces.

    Ids ascend within a piece and from one piece to the next. No piece has more than 4,096 ids.
    """
    near = members.groupBy("node", F.shiftright("conv_id", PIECE_BITS).alias("piece"))
    return near.agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))


def prefix_tree(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one at depth 0.

    ``conversations`` has ``conv_id, turn, role, text``, see :func:`numbered_turns` for nulls, ties
    and repeated rows. ``ids`` may list all conversations, so that those without turns count too.
    The turns of a node are the first ``depth`` turns of conversation ``conv_id``, the smallest
    that begins so. ``n_convs`` conversations do, ``n_children`` nodes are one turn longer, and
    ``n_leaves`` counts the sequences below that nothing continues. ``saved_tokens`` adds up, over
    the node and all below it, the code points of its last text for each conversation but one: what
    a training run saves by reading shared turns once. ``ends_sha256`` digests the ascending,
    comma-joined ids of the conversations that end here. No conversations give no rows.
    """
    begun = materialize(beginnings(numbered_turns(conversations)))
    members, sequences = weighted_sequences(begun, begun.select("conv_id") if ids is None else ids.filter("conv_id is not null"))
    members, sequences = materialize(members), materialize(sequences)

    # Each node is owned by its smallest sequence, which then owns all its longer beginnings too.
    owners = materialize(
        _all_beginnings(begun, sequences)
        .groupBy("node")
        .agg(F.min(F.struct("conv_id", "rest")).alias("owner"), F.max("length").alias("longest"), F.max("depth").alias("depth"))
    )
    owned = owners.groupBy("owner.conv_id").agg(F.max("owner.rest").alias("owned"))
    leaves = sequences.join(owners.filter("longest > depth"), "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    known = sequences.join(owned, "conv_id", "left").join(leaves, "conv_id", "left").fillna(0, ["owned", "leaf"])

    # Below a node, a sequence has ``rest`` code points, of which it owns ``least(owned, rest)``.
    saved = F.sum(F.col("weight") * F.col("rest") - F.least("owned", "rest"))
    nodes = materialize(
        _all_beginnings(begun, known)
        .groupBy("node")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.max("depth").cast("bigint").alias("depth"),
            F.max("parent").alias("parent"),
            F.sum("weight").alias("n_convs"),
            F.sum("leaf").alias("n_leaves"),
            saved.alias("saved_tokens"),
        )
    )
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    lists = end_lists(members).repartition("node").sortWithinPartitions("node", "piece")
    ends = lists.mapInArrow(_hash_lists, "node binary, ends_sha256 string")
    return (
        nodes.join(above, "parent", "left")
        .join(children, "node", "left")
        .join(ends, "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
