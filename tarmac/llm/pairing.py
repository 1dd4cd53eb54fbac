"""Bringing the members of a group together in blocks, however large the group is.

Similarity joins post each item under several keys and compare the items that share one. A key
may hold a large part of all items. Its items are then dealt to blocks of bounded size, and each
pair of blocks becomes a unit of work of its own, so no task ever holds a whole large group.
Units return links, never the pairs that they compared.

Where only the connected groups matter, most pairs of a large key need no comparison: all items
near its first member are connected through it. ``beside_first`` compares every item with that
member, and ``apart_in_blocks`` brings together only the pairs that this leaves open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256


def in_blocks(items: DataFrame, key: str, member: str, block: int = BLOCK) -> DataFrame:
    """``items`` that share ``key`` with another, sorted into units where each pair meets.

    Adds ``low`` and ``high``, the two blocks of the unit, and ``side``, true for the rows of
    ``high``. Where the blocks are equal, all rows of the unit are to be compared, else only
    those of different sides. Rows of one unit follow each other within a partition.
    """
    shared = items.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    blocks = _blocks(F.col("_n"), block)
    dealt = items.join(shared, key).withColumns({"_own": _dealt(member, blocks), "_last": blocks - 1})
    return together(_meeting(dealt).drop("_n"), key)


def beside_first(items: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """``items`` that share ``key`` with another, in one unit a block, each with the key's first member.

    Adds ``low`` and ``high``, both the unit's block, ``side``, true for the first member, and
    ``whole``, true where the unit has all items of the key.
    """
    shared = items.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(member).alias("_first")).filter("_n > 1")
    blocks = _blocks(F.col("_n"), block)
    dealt = items.join(shared, key).withColumns(
        {"side": F.col(member) == F.col("_first"), "whole": blocks == 1, "_own": _dealt(member, blocks)}
    )
    place = F.when(F.col("side"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array("_own"))
    return dealt.withColumn("low", F.explode(place)).withColumn("high", F.col("low")).drop("_n", "_first", "_own")


def apart_in_blocks(items: DataFrame, apart: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """Units, as of ``in_blocks``, where those pairs meet of which ``apart`` (``key``, ``member``) has at least one.

    The blocks of ``apart`` come first and meet all blocks; the others meet only those.
    """
    apart = apart.select(key, member).distinct()
    few = apart.groupBy(key).agg(F.count(F.lit(1)).alias("_few"))
    sizes = items.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).join(few, key)
    flagged = items.join(sizes, key).join(apart.withColumn("_apart", F.lit(True)), [key, member], "left")
    mine, first = F.col("_apart").isNotNull(), _blocks(F.col("_few"), block)
    others = _blocks(F.col("_n") - F.col("_few"), block)
    dealt = flagged.withColumns(
        {
            "_own": F.when(mine, _dealt(member, first)).otherwise(first + _dealt(member, others)),
            "_last": F.when(mine, first + others).otherwise(first) - 1,
        }
    )
    return _meeting(dealt).drop("_few", "_n", "_apart")


def _blocks(count: Column, block: int) -> Column:
    return F.ceil(count / F.lit(float(block))).cast("int")


def _dealt(member: str, blocks: Column) -> Column:
    """One of ``blocks`` blocks, by a hash of ``member``."""
    return F.pmod(F.xxhash64(member, F.lit(3)), F.greatest(blocks, F.lit(1))).cast("int")


def _meeting(dealt: DataFrame) -> DataFrame:
    """A row for each unit in which a row's block ``_own`` meets one of the blocks up to ``_last``."""
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_last"))))
    return met.withColumns(
        {
            "low": F.least("_own", "_other"),
            "high": F.greatest("_own", "_other"),
            "side": F.col("_own") > F.col("_other"),
        }
    ).drop("_own", "_last", "_other")


def together(dealt: DataFrame, key: str) -> DataFrame:
    """The rows of each unit in one partition, one after the other."""
    unit = [key, "low", "high"]
    return dealt.repartition(*unit).sortWithinPartitions(*unit)


def units(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole units, each with the bounds of its units."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        edges = _edges(table, key)
        if len(edges) > 1:
            last = int(edges[-1])
            yield table.slice(0, last).combine_chunks(), np.concatenate([[0], edges[1:]])
            held = table.slice(last).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.append(_edges(table, key), len(table))


def _edges(table: pa.Table, key: str) -> np.ndarray:
    """Rows at which a unit begins."""
    new = np.zeros(len(table), dtype=bool)
    new[:1] = True
    for name in (key, "low", "high"):
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def fixed_width(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """A binary column whose values all have one length, as a matrix with a row each."""
    array = column.combine_chunks()
    array = array.chunk(0) if isinstance(array, pa.ChunkedArray) else array
    start, stop = (np.frombuffer(array.buffers()[1], np.int32)[i] for i in (array.offset, array.offset + len(array)))
    return np.frombuffer(array.buffers()[2], np.uint8)[start:stop].view(dtype).reshape(len(array), -1)


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect the same nodes as the given pairs, at most one less than the nodes."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while parent.get(x, x) != x:
            parent[x] = parent.get(parent[x], parent[x])
            x = parent[x]
        return x

    kept = []
    for a, b in linked.reshape(-1, 2).tolist():
        roots = top(a), top(b)
        if roots[0] != roots[1]:
            parent[max(roots)] = min(roots)
            kept.append((a, b))
    return kept


def settle(
    ids: np.ndarray, first: np.ndarray, whole: bool, near: Callable[[int, bool], np.ndarray]
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links of a unit of ``beside_first``, and the ids that are not near its first member.

    ``near(row, True)`` tells which rows are near ``row``; with False it may leave out pairs that
    meet under another key. A unit that is the whole group is finished here and leaves no ids.
    """
    head = int(first.argmax())
    settled = near(head, True)
    links = [(ids[head], ids[other]) for other in np.flatnonzero(settled)]
    rest = np.flatnonzero(~settled)
    if not whole:
        return forest(np.array(links)), ids[rest]
    for row in rest:
        links += [(ids[row], ids[other]) for other in np.flatnonzero(near(row, False))]
    return forest(np.array(links)), ids[:0]


def compare(
    ids: np.ndarray, side: np.ndarray, across: bool, near: Callable[[int, bool], np.ndarray]
) -> list[tuple[int, int]]:
    """Links of a unit of ``apart_in_blocks``: between its sides if ``across``, else among all rows."""
    links = []
    for row in np.flatnonzero(~side) if across else range(len(ids)):
        found = near(row, False)
        links += [(ids[row], ids[other]) for other in np.flatnonzero(found & side if across else found)]
    return forest(np.array(links))
