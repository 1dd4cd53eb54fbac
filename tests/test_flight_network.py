"""Clean flights, their quarantine, and the airports' importance and busiest hours."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators.graph import pagerank
from tarmac.plans import flight_network as network
from tarmac.plans.flights import airports_table, flights_table
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(params=["regular", "odd"])
def folder(request, tables_dir, odd_dir, duck, odd_duck):
    return (tables_dir, duck) if request.param == "regular" else (odd_dir, odd_duck)


def test_clean_flights_and_busy_hours_match_sql(spark, folder, tmp_path):
    tables, con = folder
    clean = network.flights_prepare(spark, tables, str(tmp_path))
    assert_matches_sql(clean, con, network.CLEAN_FLIGHTS_SQL)
    assert_matches_sql(network.airport_busy_hour(spark, tables, clean), con, network.AIRPORT_BUSY_HOUR_SQL)
    aside = spark.read.parquet(str(tmp_path / "quarantine"))
    assert clean.count() + aside.count() == flights_table(spark, tables).count()
    assert aside.filter("size(reasons) = 0").isEmpty()
    raw = flights_table(spark, tables)
    assert_same_rows(aside.drop("reasons").exceptAll(raw), [])


def test_case_and_white_space_of_codes_change_nothing(spark, tables_dir, tmp_path):
    flights, airports = flights_table(spark, tables_dir), airports_table(spark, tables_dir)
    want = network.save_clean_flights(flights, airports, str(tmp_path / "a")).collect()
    padded = flights.withColumns({c: F.concat(F.lit("\t "), F.lower(c), F.lit(" ")) for c in ("origin", "destination")})
    twice = airports.union(airports).withColumn("IATA", F.lower("IATA"))
    assert_same_rows(network.save_clean_flights(padded, twice, str(tmp_path / "b")), want)


def test_every_reason_is_named_and_a_rerun_replaces(spark, tmp_path):
    """Made-up flights: one in order, one with every fault."""
    flights = spark.createDataFrame(
        [("07451130", 5, 100, "aaa ", "BBB"), ("2400", None, None, None, "XXX")],
        "date string, delay int, distance int, origin string, destination string",
    )
    airports = spark.createDataFrame([("AAA",), ("bbb",), (None,)], "IATA string")
    for _ in range(2):
        clean = network.save_clean_flights(flights, airports, str(tmp_path))
        assert [(r.origin, r.destination) for r in clean.collect()] == [("AAA", "BBB")]
        (bad,) = spark.read.parquet(str(tmp_path / "quarantine")).collect()
        assert bad.date == "2400" and len(bad.reasons) == 6


def solved(edges, damping=0.85):
    nodes = sorted({end for a, b, _ in edges for end in (a, b)})
    place = {node: i for i, node in enumerate(nodes)}
    move = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        move[place[b], place[a]] += weight
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.where(out > 0, out, 1), 1 / len(nodes))
    ranks = np.linalg.solve(np.eye(len(nodes)) - damping * move, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, ranks, strict=True))


def assert_ranks(got, want):
    got = {r[0]: r[1] for r in got.collect()}
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-6
    assert all(abs(got[node] / want[node] - 1) < 1e-3 for node in want)


def test_pagerank_of_airports_is_the_solution(spark, tables_dir):
    clean = network.flights_prepare(spark, tables_dir)
    routes = [(r.origin, r.destination, r["count"]) for r in clean.groupBy("origin", "destination").count().collect()]
    assert_ranks(network.airport_importance(clean), solved(routes))


def test_pagerank_of_odd_graphs(spark):
    """A ring with a dead end, a loop, repeated edges and edges that don't count."""
    edges = [("a", "b", 1), ("b", "c", 2), ("b", "c", 1), ("c", "a", 1), ("c", "dead", 3), ("own", "own", 1), ("far", "a", 5)]
    ignored = [("x", None, 1), (None, "y", 1), ("a", "z", 0), ("a", "z", None)]
    schema = "s string, d string, w int"
    assert_ranks(pagerank(spark.createDataFrame(edges + ignored, schema), "s", "d", "w"), solved(edges))
    assert pagerank(spark.createDataFrame([], schema), "s", "d", "w").count() == 0
