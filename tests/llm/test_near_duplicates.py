"""Near-duplicate groups against all pairs compared in plain Python, and components of chains and stars."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tarmac.llm import near_duplicates, pairing
from tarmac.llm.components import components
from tarmac.session import read_table
from tests.llm.conftest import text_rows
from tests.llm.plain import groups, similar_sets, word_sets


def check(docs, size=4):
    texts = {row["doc_id"]: row["text"] for row in docs.collect() if row["doc_id"] is not None}
    sets = word_sets(texts, size)
    expected = groups(sets, similar_sets(sets, 80))
    rows = near_duplicates.near_duplicates(docs, size=size).collect()
    assert len(rows) == docs.count()
    found = {row["doc_id"]: row for row in rows if row["doc_id"] is not None}
    assert {key: row["component_id"] for key, row in found.items()} == expected
    assert {key: row["n_shingles"] for key, row in found.items()} == {key: len(s) for key, s in sets.items()}
    assert all(row["kept"] == (row["component_id"] == row["doc_id"]) for row in rows if row["doc_id"] is not None)
    return rows


@pytest.mark.parametrize("tables", ["small_dir", "odd_tables"])
def test_same_groups_as_comparing_all_pairs(spark, request, tables):
    docs = read_table(spark, request.getfixturevalue(tables), "documents")
    check(docs.dropDuplicates(["doc_id"]))


def test_odd_rows(odd_docs):
    rows = check(odd_docs)
    assert [row["kept"] for row in rows if row["doc_id"] is None] == [True]


def test_no_rows(no_docs):
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_group_larger_than_a_block(spark, monkeypatch):
    """Edited copies of one text, many of them only linked through others, in blocks of eight."""
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "SIGNATURES_PER_BLOCK", 8)
    draw = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for key in range(90):
        words = list(base)
        for _ in range(draw.randrange(8)):
            words[draw.randrange(120)] = f"x{draw.randrange(10**6)}"
        rows.append((key, " ".join(words), "en", "a"))
    check(text_rows(spark, rows))


def test_pairs_are_skipped_only_where_they_share_an_earlier_post():
    """Equal signatures don't show that two documents met before; only equal posts do."""
    earlier = [[5, 8], [6, 9], [5, 9]]
    rows = {"signature": [bytes(near_duplicates.COORDINATES)] * 3, "coordinate": [2] * 3, "earlier": earlier}
    near = near_duplicates._agreeing(pa.table(rows))
    assert near(0, False).tolist() == [False, True, False]
    assert near(0, True).tolist() == [True] * 3


def test_members_far_from_the_first_still_meet(spark):
    """Every pair of items meets in a unit, unless neither is apart; none meets in two units twice."""
    items = spark.createDataFrame([(1, i) for i in range(50)] + [(2, i) for i in range(9)], "key int, id bigint")
    apart = spark.createDataFrame([(1, i) for i in range(0, 50, 3)], "key int, id bigint")
    met = set()
    unit_rows = {}
    for row in pairing.apart_in_blocks(items, apart, "key", "id", 4).collect():
        unit_rows.setdefault((row["key"], row["low"], row["high"]), []).append((row["id"], row["side"]))
    for (key, low, high), rows in unit_rows.items():
        assert key == 1
        for a, side in rows:
            for b, other in rows:
                if a < b and (low == high or side != other):
                    assert (a, b) not in met
                    met.add((a, b))
    assert met == {(a, b) for a in range(50) for b in range(a + 1, 50) if a % 3 == 0 or b % 3 == 0}


def test_large_group_costs_its_rows(spark):
    """A group near its first member is sent once, with that member added to each block."""
    items = spark.createDataFrame([(1, i) for i in range(1000)], "key int, id bigint")
    assert pairing.beside_first(items, "key", "id", 10).count() == 1000 + 99
    nothing = items.filter("false")
    assert pairing.apart_in_blocks(items, nothing, "key", "id", 10).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    links = [*chain, *star, (7, 7), (None, 3), (300, 200), (200, 300), (300, 200)]
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert found == groups({a for pair in [*chain, *star, (200, 300)] for a in pair}, [*chain, *star, (200, 300)])
    assert components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0
