"""Near-duplicate documents by MinHash with an inverted join on signature coordinates.

Each document's word shingles are reduced to a MinHash signature. Documents are posted under
coordinate and value of the signature's first ``POSTED`` coordinates, the prefix. Where
documents meet, their agreeing coordinates are counted over whole signatures; a pair that
already met under an earlier coordinate is skipped. Pairs that agree often enough form
candidate groups, and only there are whole shingle sets compared.

Both comparisons begin with the first member of each key or group. Those near it are connected
through it and need no comparison with each other, so a very large group of copies costs about
as much as its rows.

Two documents of Jaccard similarity 0.8 miss each other in the prefix with probability
0.2 ** 12, and agree on fewer than ``AGREE`` of 64 coordinates about once in 100,000 pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.exchange import only_array
from tarmac.llm.pairing import apart_in_blocks, beside_first, compare, fixed_width, settle, together, units
from tarmac.llm.words import find_words, mix, shingles, slices
from tarmac.operators.lookups import bounded_broadcast
from tarmac.session import materialize, read_table

#: Signatures are small, so units of work on them may hold more documents than units on texts.
SIGNATURES_PER_BLOCK = 2048
TEXTS_PER_BLOCK = 256
COORDINATES = 64
POSTED = 12
AGREE = 36
_TURNS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = _TURNS[:COORDINATES] | np.uint64(1), _TURNS[COORDINATES:]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and its range in them.

    A text of fewer than ``size`` words has its whole word sequence as its only shingle.
    """
    words = find_words(texts, lower=True)
    grams, bounds = shingles(words, size)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    counts = words.counts
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        part = words.hashes[words.bounds[row] : words.bounds[row + 1]]
        whole = np.uint64(len(part))
        for value in part:
            whole = mix(np.array([whole ^ value]))[0]
        grams, owner = np.append(grams, whole), np.append(owner, row)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[fresh], owner[fresh]
    return grams, np.searchsorted(owner, np.arange(len(texts) + 1))


def signatures(docs: DataFrame, id_col: str, text: str, size: int) -> DataFrame:
    """Per document: ``n_shingles``, ``set_hash`` (equal for equal sets), ``posts`` (the keys
    under which to post it) and ``signature``: one byte of each coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch[1]):
                grams, bounds = shingle_sets(batch[1].slice(start, stop - start), size)
                counts = np.diff(bounds)
                full = counts > 0
                lows = np.zeros((len(counts), COORDINATES), np.uint64)
                sums = np.zeros((2, len(counts)), np.uint64)
                if full.any():
                    heads = bounds[:-1][full]
                    for k in range(COORDINATES):
                        lows[full, k] = np.minimum.reduceat(grams * _FACTORS[k] + _SHIFTS[k], heads)
                    sums[0, full] = np.add.reduceat(grams, heads)
                    sums[1, full] = np.bitwise_xor.reduceat(mix(grams), heads)
                marks = mix(lows).astype(np.uint8)
                posts = mix(lows[:, :POSTED] + np.arange(POSTED, dtype=np.uint64) * _FACTORS[0])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[0].slice(start, stop - start),
                        pa.array(counts, pa.int64()),
                        pa.array(mix(sums[0] ^ mix(sums[1])).view(np.int64)),
                        pa.array([row.tobytes() for row in marks], pa.binary()),
                        pa.ListArray.from_arrays(
                            np.arange(0, len(counts) * POSTED + 1, POSTED, dtype=np.int32),
                            pa.array(posts.view(np.int64).ravel()),
                        ),
                    ],
                    names=["id", "n_shingles", "set_hash", "signature", "posts"],
                )

    columns = "id bigint, n_shingles bigint, set_hash bigint, signature binary, posts array<bigint>"
    return docs.select(F.col(id_col).cast("bigint"), text).mapInArrow(run, columns)


#: A link from ``a`` to ``b``; or, where ``apart`` is set, ``a`` is not near the first member of that key.
FOUND = "a bigint, b bigint, apart bigint"


def _found(links: list[tuple[int, int]], apart: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    left = np.array(apart, dtype=np.int64).reshape(-1, 2)
    columns = [
        pa.array(np.concatenate([pairs[:, 0], left[:, 0]])),
        pa.concat_arrays([pa.array(pairs[:, 1]), pa.nulls(len(left), pa.int64())]),
        pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(left[:, 1])]),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["a", "b", "apart"])


def _linked(key: str, nearness: Callable[[pa.Table], Callable[[int, bool], np.ndarray]]):
    """Links within units of ``key``. ``nearness`` of a unit's rows tells which of them are near a given one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in units(batches, key):
            links, apart = [], []
            for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
                rows = table.slice(start, stop - start)
                ids, side = rows["id"].to_numpy(), rows["side"].to_numpy()
                near = nearness(rows)
                if "whole" in rows.column_names:
                    new, left = settle(ids, side, rows["whole"][0].as_py(), near)
                    apart += [(one, rows[key][0].as_py()) for one in left]
                else:
                    new = compare(ids, side, rows["low"][0].as_py() != rows["high"][0].as_py(), near)
                links += new
            yield _found(links, apart)

    return run


def _agreeing(rows: pa.Table) -> Callable[[int, bool], np.ndarray]:
    """Near are documents whose signatures agree on at least ``AGREE`` coordinates.

    A pair with one of its ``earlier`` posts in common has met there.
    """
    marks = fixed_width(rows["signature"], np.uint8)
    earlier = only_array(rows["earlier"]).flatten().to_numpy().reshape(len(rows), rows["coordinate"][0].as_py())

    def near(row: int, again: bool) -> np.ndarray:
        found = (marks == marks[row]).sum(axis=1) >= AGREE
        return found if again else found & ~(earlier == earlier[row]).any(axis=1)

    return near


def _similar(size: int, percent: int) -> Callable[[pa.Table], Callable[[int, bool], np.ndarray]]:
    """Near are texts whose whole shingle sets have at least ``percent`` similarity."""

    def nearness(rows: pa.Table) -> Callable[[int, bool], np.ndarray]:
        grams, ranges = shingle_sets(only_array(rows["text"]), size)
        distinct, place = np.unique(grams, return_inverse=True)
        sizes = np.diff(ranges)
        owner = np.repeat(np.arange(len(rows)), sizes)

        def near(row: int, again: bool) -> np.ndarray:
            here = np.zeros(len(distinct), dtype=bool)
            here[place[ranges[row] : ranges[row + 1]]] = True
            both = np.bincount(owner, weights=here[place], minlength=len(rows))
            return (both > 0) & (100 * both >= percent * (sizes + sizes[row] - both))

        return near

    return nearness


def _apart(found: DataFrame, key: str) -> DataFrame:
    return found.filter("apart is not null").select(F.col("apart").alias(key), F.col("a").alias("id"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` by document.

    Documents are linked when their sets of ``size``-word shingles have a Jaccard similarity of
    ``percent`` or more; A-Z count as a-z. ``component_id`` is the smallest id reachable by
    links, and the document that has it is kept. A text that is null or has no words is linked
    with nothing. Rows that share an id are one document, each row with its own set size; a row
    without an id is kept, with a null component.
    """
    marks = materialize(signatures(docs, id_col, text, size))
    usable = marks.filter("id is not null and n_shingles > 0")
    classes = materialize(usable.groupBy("set_hash", "n_shingles").agg(F.min("id").alias("rep")))
    # One document stands for all that have the same set of shingles.
    single = (
        usable.join(classes, ["set_hash", "n_shingles"])
        .filter("id = rep")
        .select("id", "signature", "posts", F.posexplode("posts").alias("coordinate", "post"))
        .withColumn("earlier", F.slice("posts", F.lit(1), F.col("coordinate")))
        .drop("posts")
    )
    agreeing = _linked("post", _agreeing)
    first = together(beside_first(single, "post", "id", SIGNATURES_PER_BLOCK), "post")
    first = materialize(first.mapInArrow(agreeing, FOUND))
    rest = apart_in_blocks(single, _apart(first, "post"), "post", "id", SIGNATURES_PER_BLOCK)
    candidates = first.filter("apart is null").union(together(rest, "post").mapInArrow(agreeing, FOUND))
    groups = components(candidates).select(F.col("node").alias("id"), F.col("component").alias("group"))

    similar = _linked("group", _similar(size, percent))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).alias("text"))
    first = texts.join(beside_first(groups, "group", "id", TEXTS_PER_BLOCK), "id")
    first = materialize(together(first, "group").mapInArrow(similar, FOUND))
    rest = apart_in_blocks(groups, _apart(first, "group"), "group", "id", TEXTS_PER_BLOCK)
    rest = texts.join(bounded_broadcast(rest, save=True), "id")
    rest = together(rest, "group").mapInArrow(similar, FOUND)
    links = first.filter("apart is null").union(rest).select("a", "b")
    copies = usable.join(classes, ["set_hash", "n_shingles"]).filter("id <> rep").select("id", "rep")
    found = components(links.union(copies))
    return marks.join(found, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, over shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=4)
