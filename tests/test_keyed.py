"""Tables that later arrivals update by key: merging, restarts and replays."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.streaming.keyed import KeyedTable

SCHEMA = "k int, at int, v string"


def table(spark, tmp_path, order=None, **options):
    return KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"], order or [F.col("at")], **options)


def shuffled_values(best) -> int:
    """How many values a row has on its way through the shuffle, those in structs counted one by one."""
    plan = best._jdf.queryExecution().sparkPlan()
    while "partial_" not in plan.simpleString(1000):
        plan = plan.children().head()

    def values(kind) -> int:
        return sum(values(field.dataType) for field in kind) if isinstance(kind, StructType) else 1

    return values(StructType.fromJson(json.loads(plan.schema().json())))


def batches(count: int, size: int):
    """Made-up rows whose keys come back in later batches, not always newer."""
    draw = random.Random(count)
    stamps = draw.sample(range(10**6), count * size)
    return [[(draw.randrange(60), stamps.pop(), f"b{b}") for _ in range(size)] for b in range(count)]


@pytest.mark.parametrize("order", [None, ["at"]])
@pytest.mark.parametrize("first", [False, True])
def test_table_has_the_best_row_of_each_key_after_every_batch(spark, tmp_path, first, order):
    kept = table(spark, tmp_path, order, first=first)
    assert kept.read().count() == 0
    best = {}
    for batch_id, rows in enumerate(batches(7, 12)):
        for row in rows:
            held = best.get(row[0], row)
            best[row[0]] = min(row, held, key=lambda r: r[1]) if first else max(row, held, key=lambda r: r[1])
        for _ in range(2 if batch_id in (2, 6) else 1):  # some batches are replayed
            kept.publish(spark.createDataFrame(rows, SCHEMA), batch_id, only_news=batch_id % 2 == 0)
        assert sorted(map(tuple, kept.read().collect())) == sorted(best.values())


def test_reading_costs_distinct_keys_not_batches(spark, tmp_path):
    kept = table(spark, tmp_path)
    rows = [(k, 0, "x") for k in range(50)]
    for batch_id in range(12):
        kept.publish(spark.createDataFrame([(k, batch_id, v) for k, _, v in rows], SCHEMA), batch_id)
        merged = kept._merged()
        assert merged.rows + kept._later(merged, None).count() <= 50 * (1 + kept.merge_share)


def test_a_merge_that_stops_midway_loses_nothing(spark, tmp_path, monkeypatch):
    kept = table(spark, tmp_path)
    first, second = ([(1, 1, "a"), (2, 1, "a")], [(2, 2, "b"), (3, 2, "b")])
    kept.publish(spark.createDataFrame(first, SCHEMA), 0)

    def stop(*_):
        raise KeyboardInterrupt("stopped before the merge was recorded")

    monkeypatch.setattr(KeyedTable, "_record", stop)
    with pytest.raises(KeyboardInterrupt):
        kept.publish(spark.createDataFrame(second, SCHEMA), 1)
    monkeypatch.undo()
    want = [(1, 1, "a"), (2, 2, "b"), (3, 2, "b")]
    again = table(spark, tmp_path)
    assert sorted(map(tuple, again.read().collect())) == want
    again.publish(spark.createDataFrame(second, SCHEMA), 1)  # the batch is replayed on restart
    assert sorted(map(tuple, again.read().collect())) == want and again._merged().upto == 1


def test_copies_are_not_published_again(spark, tmp_path):
    kept = table(spark, tmp_path, first=True, merge_share=100)
    rows = [(k, 5, "x") for k in range(20)]
    kept.publish(spark.createDataFrame(rows, SCHEMA), 0, only_news=True)
    kept.publish(spark.createDataFrame([(k, 6, "copy") for k in range(20)] + [(3, 4, "earlier"), (99, 9, "new")], SCHEMA), 1, only_news=True)
    later = kept._later(kept._merged(), None)
    assert sorted(map(tuple, later.collect())) == [(3, 4, "earlier"), (99, 9, "new")]


def test_rows_ranked_by_columns_are_shuffled_once(spark, tmp_path):
    kept = table(spark, tmp_path, ["at"])
    assert shuffled_values(kept.best(spark.createDataFrame([(1, 1, "a")], SCHEMA))) == 3


def test_equal_ranks_are_decided_by_the_other_values_and_missing_ranks_come_first(spark, tmp_path):
    kept = table(spark, tmp_path, ["at"])
    rows = [(1, 5, "a"), (1, 5, "c"), (1, 5, "b"), (1, 5, None), (2, None, "z"), (2, 0, None), (3, None, None), (None, 1, "n"), (None, 2, "m")]
    want = {(1, 5, "c"), (2, 0, None), (3, None, None), (None, 2, "m")}
    for some in (rows, rows[::-1], rows + rows):
        found = [tuple(r) for r in kept.best(spark.createDataFrame(some, SCHEMA)).collect()]
        assert len(found) == len(want) and set(found) == want


def test_derived_columns_are_saved_but_not_shuffled(spark, tmp_path):
    schema = f"{SCHEMA}, size int"
    sized = {"derived": ["size"], "derive": lambda rows: rows.withColumn("size", F.length("v"))}
    kept = KeyedTable(spark, str(tmp_path / "t"), schema, ["k"], ["at"], **sized)
    first = spark.createDataFrame([(1, 1, "a", 1), (1, 2, "bb", 2), (2, 1, None, None)], schema)
    assert shuffled_values(kept.best(first)) == 3
    kept.publish(first, 0)
    kept.publish(spark.createDataFrame([(2, 2, "ccc", 3), (1, 0, "dddd", 4)], schema), 1)
    assert sorted(map(tuple, kept.read().collect())) == [(1, 2, "bb", 2), (2, 2, "ccc", 3)]
    assert spark.read.parquet(kept._merged().folder).columns == ["k", "at", "v", "size"]
