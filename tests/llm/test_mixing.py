"""Raked weights fit their margins, and the sample follows them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.llm import mixing
from tests.llm.conftest import text_rows


def test_raked_weights_fit_every_margin(spark):
    rows = [("a", "en", "x", 900), ("a", "de", "x", 50), ("b", "en", "y", 30), ("b", "de", "x", 20), ("c", None, "y", 10)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens bigint")
    targets = {
        "source": spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.2)], "source string, target double"),
        "lang": spark.createDataFrame([("en", 0.5), ("de", 0.3), (None, 0.2)], "lang string, target double"),
    }
    weights = mixing.rake(cells, targets, rounds=30)
    for margin, target in targets.items():
        wanted = {row[0]: row[1] for row in target.collect()}
        found = {row[0]: row[1] for row in weights.groupBy(margin).agg(F.sum("weight")).collect()}
        assert found == pytest.approx(wanted, abs=1e-4)


def test_sample_keeps_the_share_and_flattens_sources(spark):
    rows = [(i, f"word{i} " * 40, "en", "big" if i % 10 else f"small{i % 3}") for i in range(3000)]
    mixed = mixing.mix(text_rows(spark, rows), share=0.5).cache()
    kept, total = (mixed.filter(c).agg(F.sum("tokens")).first()[0] for c in ("sampled", "true"))
    assert kept == pytest.approx(0.5 * total, rel=0.06)
    rates = {row["source"]: row["rate"] for row in mixed.groupBy("source").agg(F.avg("probability").alias("rate")).collect()}
    assert rates["big"] < min(rate for source, rate in rates.items() if source != "big")


def test_sample_meets_every_target(spark):
    """Made-up documents; the small topics and languages have fewer tokens than the sample needs of them."""
    ends = {"prose": "word", "legal": "copyright", "data": "2024-01-01 12:30:00"}
    rows = []
    for i in range(6000):
        end = ends["legal" if i % 25 == 0 else "data" if i % 31 == 0 else "prose"]
        rows.append((i, f"word{i} " * 40 + end, "es" if i % 11 == 0 else "en", "big" if i % 7 else "small"))
    mixed = mixing.mix(text_rows(spark, rows)).cache()
    total = mixed.agg(F.sum("tokens")).first()[0]
    sample = mixed.withColumn("taken", F.col("tokens") * F.col("copies"))
    assert sample.agg(F.sum("taken")).first()[0] == pytest.approx(0.75 * total, rel=0.03)
    for margin in mixing.MARGINS:
        sums = sample.groupBy(margin).agg(F.sum("tokens"), F.sum("taken")).collect()
        raised = sum(had**0.7 for _, had, _ in sums)
        for value, had, taken in sums:
            assert taken / (0.75 * total) == pytest.approx(had**0.7 / raised, rel=0.06), value
    assert mixed.filter("sampled <> (copies > 0)").count() == 0


def test_given_targets_are_met(spark):
    """Made-up documents with topics of their own; one source has no target, one target has no source."""
    rows = [(i, f"word{i} " * 40, "es" if i % 5 else "en", "abc"[i % 3]) for i in range(6000)]
    docs = text_rows(spark, rows)
    sources = [("a", 30.0), ("b", 10.0), ("gone", 60.0), ("b", None)]
    targets = {
        "source": spark.createDataFrame(sources, "source string, target double"),
        "topic": spark.createDataFrame([("odd", 0.2), ("even", 0.8)], "topic string, target double"),
    }
    topic = F.when(F.col("doc_id") % 2 == 0, "even").otherwise("odd")
    mixed = mixing.mix(docs, topic=topic, targets=targets).withColumn("taken", F.col("tokens") * F.col("copies")).cache()
    total = mixed.agg(F.sum("taken")).first()[0]
    for margin, wanted in {"source": {"a": 0.75, "b": 0.25, "c": 0}, "topic": {"odd": 0.2, "even": 0.8}}.items():
        found = {row[0]: row[1] / total for row in mixed.groupBy(margin).agg(F.sum("taken")).collect()}
        assert found == pytest.approx(wanted, abs=0.02)
    with pytest.raises(ValueError, match="has any tokens"):
        mixing.mix(docs, targets={"source": targets["source"].filter("source = 'gone'")})
    with pytest.raises(ValueError, match="none of"):
        mixing.mix(docs, targets={"author": targets["source"]})


def test_odd_rows(odd_docs, no_docs):
    rows = mixing.mix(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= row["probability"] <= 1 and row["sampled"] is not None for row in rows)
    assert {row["probability"] for row in rows if row["tokens"] == 0} == {1.0}
    assert len({row["sampled"] for row in rows if row["doc_id"] == 1}) == 1
    assert mixing.mix(no_docs).count() == 0
