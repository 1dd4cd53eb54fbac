"""Near-duplicate embeddings by lattice hashing.

Vectors are scaled to length one and projected at random onto eight dimensions, once per table.
There the closest point of the E8 lattice, the densest packing in eight dimensions, names the
vector's cell. A vector is posted under its own cell and the neighbouring cells closest to it.
Vectors that share a cell in any table are compared by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.pairing import forest, in_blocks, units
from tarmac.llm.words import mix
from tarmac.session import materialize, read_table

#: Vectors of cosine 0.9 share a cell of one table with probability 0.62, and of no table once in 2,500.
TABLES = 8
PROBES = 3
SCALE = 2.0


def _shortest_vectors() -> np.ndarray:
    """The 240 steps from a point of E8 to its neighbours."""
    whole = []
    for places in combinations(range(8), 2):
        for signs in product((1, -1), repeat=2):
            step = np.zeros(8)
            step[list(places)] = signs
            whole.append(step)
    halves = [np.array(s) / 2 for s in product((1, -1), repeat=8) if s.count(-1) % 2 == 0]
    return np.array(whole + halves)


NEIGHBOURS = _shortest_vectors()


def _closest_even(x: np.ndarray) -> np.ndarray:
    """Closest points with whole coordinates of even sum."""
    near = np.rint(x)
    error = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(error[odd]).argmax(axis=1)
    near[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return near


def closest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The point of E8 closest to each row."""
    whole, half = _closest_even(x), _closest_even(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


def cells(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """Keys of each unit vector's own cell and its ``probes`` closest neighbours, by table."""
    width = vectors.shape[1]
    rng = np.random.default_rng(width)
    keys = []
    for table in range(tables):
        plane = np.linalg.qr(rng.standard_normal((max(width, 8), 8)))[0][:width]
        x = vectors @ plane * (scale * np.sqrt(width / 8))
        own = closest_lattice_points(x)
        steps = np.argsort(-((x - own) @ NEIGHBOURS.T), axis=1, kind="stable")[:, :probes]
        points = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[steps]], axis=1)
        key = np.full(points.shape[:2], table * 1000003 + width, dtype=np.uint64)
        for k in range(8):
            key = mix(key ^ np.rint(2 * points[:, :, k]).astype(np.int64).view(np.uint64))
        keys.append(key)
    return np.stack(keys, axis=1)


def _links(least: float):
    """Links of cosine ``least`` or more within units, and what each link adds to both ends' counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in units(batches, "cell"):
            ids, sizes, low, high, side, cell = (
                table[name].to_numpy() for name in ("id", "n", "low", "high", "side", "cell")
            )
            out = []
            for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
                rows = table.slice(start, stop - start)
                vectors = _matrix(rows["vector"])
                lengths = np.sqrt((vectors**2).sum(axis=1))
                near = (vectors @ vectors.T) / np.outer(lengths, lengths) >= least
                across = low[start] != high[start]
                apart = np.outer(~side[start:stop], side[start:stop]) if across else np.triu(np.ones_like(near), 1)
                a, b = np.nonzero(near & apart)
                if not len(a):
                    continue
                posted = _matrix(rows["cells"]).astype(np.int64).reshape(len(rows), -1, PROBES + 1)
                first = []
                for left, right in zip(np.array_split(a, len(a) // 4096 + 1), np.array_split(b, len(a) // 4096 + 1)):
                    shared = (posted[left][:, :, :, None] == posted[right][:, :, None, :]).any(axis=3)
                    least_cell = np.where(shared, posted[left], np.iinfo(np.int64).max).min(axis=(1, 2))
                    first.append(least_cell == cell[start])
                once = np.concatenate(first)  # a pair that shares several cells counts in one of them
                a, b = a[once] + start, b[once] + start
                ends, place = np.unique(np.concatenate([a, b]), return_inverse=True)
                added = np.bincount(place, np.concatenate([sizes[b], sizes[a]])).astype(np.int64)
                out.append(np.stack([ids[ends], ids[ends], added], axis=1))
                tree = np.array(forest(np.stack([ids[a], ids[b]], axis=1)), dtype=np.int64).reshape(-1, 2)
                out.append(np.column_stack([tree, np.zeros(len(tree), np.int64)]))
            found = np.concatenate(out) if out else np.zeros((0, 3), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, i]) for i in range(3)], names=["a", "b", "n"])

    return run


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    array = array.chunk(0) if isinstance(array, pa.ChunkedArray) else array
    values = array.flatten().to_numpy(zero_copy_only=False)
    values = values.astype(np.float64) if values.dtype.kind == "f" else values
    return values.reshape(len(array), -1)


def _post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each vector the cells under which it is posted."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for width in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == width))
            vectors = _matrix(rows["vector"])
            unit = vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
            keys = cells(unit).view(np.int64).reshape(len(rows), -1)
            ends = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*rows.schema.names, "cells"])


def near_vectors(
    docs: DataFrame, id_col: str = "vec_id", vector: str = "embedding", least: float = 0.9
) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors of equal length are linked when their cosine is ``least`` or more. ``n_links``
    counts the rows linked directly to a row, equal vectors included. ``component_id`` is the
    smallest id reachable by links; the row that has it is kept. A vector that is null, empty
    or zero, or that holds a null or a value that isn't finite, is linked with nothing.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.when(usable, F.col(vector)).alias("vector"),
    ).withColumn("same", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    # One vector stands for all rows that are equal to it.
    classes = materialize(
        rows.filter("vector is not null")
        .groupBy("same")
        .agg(F.min("id").alias("least_id"), F.count(F.lit(1)).alias("n"), F.any_value("vector").alias("vector"))
    )
    single = classes.select(F.col("same").alias("id"), "n", "vector")
    posted = single.mapInArrow(_post, single.withColumn("cells", F.array(F.lit(0).cast("bigint"))).schema)
    posted = posted.withColumn("cell", F.explode("cells"))
    found = materialize(in_blocks(posted, "cell", "id").mapInArrow(_links(least), "a bigint, b bigint, n bigint"))
    counts = found.filter("a = b").groupBy(F.col("a").alias("same")).agg(F.sum("n").alias("linked"))
    groups = components(found.filter("a <> b")).withColumnRenamed("node", "same")
    labelled = (
        classes.select("same", "least_id", "n")
        .join(groups, "same", "left")
        .join(counts, "same", "left")
        .withColumn("component", F.coalesce("component", "same"))
    )
    smallest = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labelled = labelled.join(smallest, "component").select(
        "same", "component_id", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")
    )
    return rows.select("id", "same").join(labelled, "same", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and representative of every embedding at cosine 0.9."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
