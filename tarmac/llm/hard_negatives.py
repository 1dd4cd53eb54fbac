"""Hard negatives for contrastive training, found with bounding boxes.

Vectors are packed sort-tile-recursively: Spark deals them by label and two coordinates to blocks
of bounded size, and within a block a tree of boxes is packed over them. A box holds the least
and greatest value of each coordinate, which give an interval for the inner product with any
anchor. Every anchor searches the blocks that may answer it, best box first, and leaves out boxes
outside its window of scores or strictly below its k-th best so far. Each task holds one block and
one batch of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import materialize

#: Vectors per block, per leaf of its tree, and boxes per box above the leaves.
BLOCK, LEAF, FANOUT = 8192, 128, 8
#: Slabs into which blocks are cut along the first coordinate, at most.
SLABS = 64
#: Coordinates are held within these bounds, so that scores of up to 32,768 coordinates fit in a long.
LARGEST = 1 << 24


def whole_vectors(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(
        vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int")
    )


# --- Trees of boxes -----------------------------------------------------------------------------


def _tiles(points: np.ndarray, rows: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Rows packed into leaves: sorted and cut into slabs along one coordinate after the other, widest first."""
    axes = list(np.argsort(-np.ptp(points[rows], axis=0), kind="stable")) if points.shape[1] else []

    def cut(part: np.ndarray, depth: int) -> list[np.ndarray]:
        leaves = -(-len(part) // leaf)
        if leaves <= 1 or depth == len(axes):
            return [part[i : i + leaf] for i in range(0, len(part), leaf)]
        part = part[np.argsort(points[part, axes[depth]], kind="stable")]
        width = leaf * -(-leaves // max(2, round(leaves ** (1 / min(3, len(axes) - depth)))))
        return [tile for i in range(0, len(part), width) for tile in cut(part[i : i + width], depth + 1)]

    return cut(rows, 0)


class BoxTree:
    """A block's vectors of one length, packed under boxes of coordinates and labels."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        tiles = [tile for label in np.unique(labels) for tile in _tiles(points, np.flatnonzero(labels == label), LEAF)]
        order = np.concatenate(tiles)
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        edges = np.cumsum([0, *map(len, tiles)])
        children = [(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        low = np.minimum.reduceat(self.points, edges[:-1]) if points.shape[1] else np.zeros((len(tiles), 0))
        high = np.maximum.reduceat(self.points, edges[:-1]) if points.shape[1] else np.zeros((len(tiles), 0))
        first, last = self.labels[edges[:-1]], self.labels[edges[:-1]]
        self.leaves = len(tiles)
        start, stop = 0, len(tiles)
        while stop - start > 1:
            groups = np.arange(start, stop, FANOUT)
            children += [(a, min(a + FANOUT, stop)) for a in groups]
            low = np.concatenate([low, np.minimum.reduceat(low[start:stop], groups - start)])
            high = np.concatenate([high, np.maximum.reduceat(high[start:stop], groups - start)])
            first = np.concatenate([first, np.minimum.reduceat(first[start:stop], groups - start)])
            last = np.concatenate([last, np.maximum.reduceat(last[start:stop], groups - start)])
            start, stop = stop, stop + len(groups)
        self.children, self.low, self.high, self.first, self.last = children, low, high, first, last
        self.largest = np.abs(self.points).max(initial=0)

    def search(self, anchor: int, label: int, same: bool, vector: np.ndarray, windows: list, k: int) -> Iterator[tuple]:
        """``(window id, score, row id)`` of the ``k`` best rows of each window of scores."""
        exact = self.largest * np.abs(vector).max(initial=0) * max(len(vector), 1) < 2.0**52
        kind = np.float64 if exact else np.int64
        vector, points, low, high = (x.astype(kind, copy=False) for x in (vector, self.points, self.low, self.high))
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        most, least = high @ up + low @ down, low @ up + high @ down
        fits = (self.first <= label) & (label <= self.last) if same else (self.first != label) | (self.last != label)
        scored: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for window, floor, ceiling in windows:
            open_boxes = fits & (most >= floor) & (least <= ceiling)
            best: list[tuple[int, int]] = []
            queue = [(-min(most[-1], ceiling), len(most) - 1)] if open_boxes[-1] else []
            while queue:
                bound, box = heappop(queue)
                if len(best) == k and -bound < -best[-1][0]:
                    break
                a, b = self.children[box]
                if box >= self.leaves:
                    for child in range(a, b):
                        if open_boxes[child]:
                            heappush(queue, (-min(most[child], ceiling), child))
                    continue
                if box not in scored:
                    scored[box] = points[a:b] @ vector, self.ids[a:b]
                scores, ids = scored[box]
                worst = max(floor, -best[-1][0]) if len(best) == k else floor
                found = np.flatnonzero((scores >= worst) & (scores <= ceiling) & (ids != anchor))
                if len(found) > k:
                    found = found[np.lexsort((ids[found], -scores[found]))[:k]]
                best = sorted([*best, *((-int(scores[i]), int(ids[i])) for i in found)])[:k]
            yield from ((window, -score, row) for score, row in best)


# --- Searching in Spark -------------------------------------------------------------------------

FOUND = "anchor_id bigint, window_id bigint, score bigint, found_id bigint"


def _pack(parts: list[pa.RecordBatch]) -> dict[int, BoxTree]:
    """A tree for each length of vector in a block."""
    table = pa.Table.from_batches(parts).combine_chunks()
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    vectors = table["vector"].combine_chunks()
    widths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    trees = {}
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        trees[int(width)] = BoxTree(ids[rows], labels[rows], values.reshape(len(rows), int(width)).astype(np.float64))
    return trees


def _search(k: int):
    """Answers the anchors that follow each block's vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, trees = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)], axis=1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(batch)]
            answers: list[tuple] = []
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                part = batch.slice(start, stop - start)
                if keys[start, 0] != block:
                    block, held, trees = keys[start, 0], [], None
                if not keys[start, 1]:
                    held.append(part)
                    continue
                if trees is None:
                    trees, held = (_pack(held) if held else {}), []
                names = ("id", "label", "same", "vector", "windows")
                for anchor, label, same, vector, windows in zip(*(part[n].to_pylist() for n in names), strict=True):
                    if len(vector) not in trees:
                        continue
                    spans = [(w["id"], w["floor"], w["ceiling"]) for w in windows]
                    found = trees[len(vector)].search(anchor, label, same, np.array(vector, np.float64), spans, k)
                    answers += [(anchor, *row) for row in found]
            columns = np.array(answers, dtype=np.int64).reshape(-1, 4)
            names = [part.split()[0] for part in FOUND.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(columns[:, i]) for i in range(4)], names=names)

    return run


def _in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``block`` they are dealt to: slabs of the first coordinate, cut along the second.

    Blocks follow labels, so most have vectors of one label only. Equal vectors are told apart by id,
    so no value, however frequent, makes a block larger.
    """
    blocks = -(-rows.count() // BLOCK)
    slabs = min(SLABS, max(1, round(blocks**0.5)))
    x, y = (F.coalesce(F.get("vector", i), F.lit(0)) for i in (0, 1))
    slab = F.lit(0)
    if slabs > 1:
        shares = [i / slabs for i in range(1, slabs)]
        cuts = rows.agg(F.percentile_approx(x, shares)).first()[0]
        slab = F.size(F.filter(F.lit(cuts), lambda cut: cut <= x))
    keyed = rows.withColumns({"_slab": slab, "_y": y})
    dealt = keyed.repartitionByRange(max(blocks, 1), "label", "_slab", "_y", "id").drop("_slab", "_y")
    return materialize(dealt.withColumn("block", F.spark_partition_id()))


def _best(index: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of every window of every anchor over all blocks, ranked from 1."""
    nothing = F.lit(None).cast(asked.schema["windows"].dataType)
    held = index.select("block", "id", "label", "vector", F.lit(False).alias("same"), nothing.alias("windows"), F.lit(False).alias("asks"))
    rows = held.unionByName(asked.withColumn("asks", F.lit(True)))
    found = rows.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(_search(k), FOUND).distinct()
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` tells which rows are anchors. Components
    are multiplied by ``scale`` and rounded down, so scores, the inner products, are whole numbers
    and ties are exact. An anchor's positives are the other rows of its label with the highest
    scores. Its negatives for a positive are the rows of other labels that score highest among
    those with ``least_percent`` to ``most_percent`` of the positive's score. Ties go to the
    smaller id. All rows are searched.

    Rows without an id, a label or a vector, or with a component that is null or not finite, take
    no part. Only vectors of equal length are compared. Repeated rows of an id count once. Scaled
    components beyond 16,777,216 count as that. No anchors give no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    index = _in_blocks(
        usable.select(
            F.col("vec_id").cast("bigint").alias("id"),
            F.col("label").cast("bigint").alias("label"),
            whole_vectors(F.col("embedding"), scale).alias("vector"),
            F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
        )
    )
    asking = index.filter("is_anchor").select("id", "label", "vector").distinct()
    places = materialize(index.groupBy("block", "label").agg(F.count(F.lit(1)).alias("n")))
    blocks = (places.agg(F.max("block")).first()[0] or 0) + 1

    anything = F.array(F.struct(F.lit(0).cast("bigint").alias("id"), F.lit(-(2**63)).alias("floor"), F.lit(2**63 - 1).alias("ceiling")))
    alike = asking.join(places.select("block", "label"), "label").withColumns({"same": F.lit(True), "windows": anything})
    best = _best(index, alike, positives).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = materialize(best)

    # Whole numbers from least_percent to most_percent of the score, without rounding errors.
    window = F.struct(
        F.col("positive_id").alias("id"),
        F.expr(f"-((-{least_percent} * positive_score - pmod(-{least_percent} * positive_score, 100)) div 100)").alias("floor"),
        F.expr(f"({most_percent} * positive_score - pmod({most_percent} * positive_score, 100)) div 100").alias("ceiling"),
    )
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    # An anchor visits every block but those that hold its own label only.
    pure = places.groupBy("block").agg(F.min("label").alias("label"), F.count(F.lit(1)).alias("labels")).filter("labels = 1")
    unlike = asking.join(windows, "id").withColumns({"same": F.lit(False), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    unlike = unlike.join(pure.select("block", "label"), ["block", "label"], "left_anti")
    mined = _best(index, unlike, negatives).withColumnRenamed("window_id", "positive_id")
    return mined.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
