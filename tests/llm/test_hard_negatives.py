"""Hard negatives against a full comparison of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, block int"


def vectors(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)


def plain(rows, every: int):
    used = {r[0]: r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None}
    used = [r for r in used.values() if all(x is not None and math.isfinite(x) for x in r[1])]
    whole = {r[0]: [math.floor(256 * float(np.float32(x))) for x in r[1]] for r in used}
    out = []
    for a, _, label, *_ in used:
        if a % every:
            continue
        score = {r[0]: sum(x * y for x, y in zip(whole[a], whole[r[0]], strict=True)) for r in used if len(r[1]) == len(whole[a])}
        ranked = sorted((-s, i) for i, s in score.items() if i != a)
        labels = {r[0]: r[2] for r in used}
        for s, p in [x for x in ranked if labels[x[1]] == label][:5]:
            near = [x for x in ranked if labels[x[1]] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            out += [(a, p, rank, n, -s, -t) for rank, (t, n) in enumerate(near, 1)]
    return sorted(out)


def made_up(count: int, width: int, grid: int):
    """Vectors on a coarse grid, so that many scores tie, in clusters, one label holding a third of all."""
    draw = np.random.default_rng(width)
    centres = draw.normal(size=(12, width))
    points = np.round((centres[draw.integers(0, 12, count)] + 0.3 * draw.normal(size=(count, width))) * grid) / grid
    return [(i, points[i].tolist(), int(0 if i % 3 == 0 else draw.integers(1, 6))) for i in range(count)]


@pytest.mark.parametrize("block", [mining.BLOCK, 150])
def test_results_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK", block)
    rows = made_up(1200, 8, 4)
    got = mining.hard_negatives(vectors(spark, rows), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, 20)


def test_odd_vectors_take_no_part_or_count_once(spark):
    good = made_up(60, 3, 2)
    odd = [
        (100, None, 1), (101, [1.0, None, 0.0], 1), (102, [1.0, math.nan, 0.0], 1), (103, [math.inf, 0.0, 0.0], 1),
        (104, [1.0, 0.0, 0.0], None), (None, [1.0, 0.0, 0.0], 1), (105, [], 1), (110, [], 1), (106, [1.0, 1.0], 0), (120, [1.0, 1.0], 0), (107, [1.0, 1.0], 1),
        (130, [0.0, 0.0, 0.0], 0), good[10], good[10],
    ]
    got = mining.hard_negatives(vectors(spark, good + odd), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(good + odd, 10)


def test_huge_components_are_held_within_bounds(spark):
    rows = [(0, [3e38, 1.0], 0), (1, [3e38, 0.0], 0), (2, [-3e38, 0.0], 1), (3, [3e38, 0.0], 1)]
    (got,) = mining.hard_negatives(vectors(spark, rows), F.col("vec_id") == 0).collect()
    assert (got.negative_id, got.negative_score) == (3, mining.LARGEST**2)


def test_nothing_to_mine(spark):
    assert mining.hard_negatives(vectors(spark, []), F.lit(True)).count() == 0
    assert mining.hard_negatives(vectors(spark, made_up(30, 3, 2)), F.lit(False)).count() == 0


def test_boxes_bound_every_score_below_them():
    rows = made_up(900, 6, 50)
    points = np.array([r[1] for r in rows])
    tree = mining.BoxTree(np.arange(900), np.array([r[2] for r in rows]), points)
    anchor = points[3]
    most = tree.high @ np.maximum(anchor, 0) + tree.low @ np.minimum(anchor, 0)
    for leaf in range(tree.leaves):
        a, b = tree.children[leaf]
        assert b - a <= mining.LEAF and (tree.points[a:b] @ anchor <= most[leaf] + 1e-9).all()
        assert len(set(tree.labels[a:b])) == 1
