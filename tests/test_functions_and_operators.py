"""Edge cases of the column functions and DataFrame operators."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.functions import calendar, parsing
from tarmac.operators import columns, lookups, modeling
from tests.compare import assert_same_rows


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_lenient_int_edges(spark):
    cases = {
        "": None, "n/a": None, " 8 ": 8, "12.7": 12, "-12.7": -12, ".5": 0, "1e2": None,
        "3000000000": None, None: None, "+5": 5, "12.": 12, ".": None, "-": None, "0012": 12,
        "\t8": None, "8\n": None, " \t8 ": None, "8:": None,
    }
    got = one_col(spark, list(cases)).select("v", parsing.lenient_int("v").alias("i")).collect()
    assert {r.v: r.i for r in got} == cases


def test_packed_clock_edges(spark):
    df = one_col(spark, ["07451130", "24000761", "0745113", "0745113099", None, "ab451130"])
    got = {
        r.v: (r.a, r.b)
        for r in df.select("v", parsing.hhmm_clock("v", 1).alias("a"), parsing.hhmm_clock("v", 5).alias("b")).collect()
    }
    assert got["07451130"] == (dt.datetime(1970, 1, 1, 7, 45), dt.datetime(1970, 1, 1, 11, 30))
    assert got["24000761"] == (None, None)
    assert got["0745113"] == (dt.datetime(1970, 1, 1, 7, 45), None)
    assert got["0745113099"] == (dt.datetime(1970, 1, 1, 7, 45), dt.datetime(1970, 1, 1, 11, 30))
    assert got[None] == (None, None)
    assert got["ab451130"] == (None, dt.datetime(1970, 1, 1, 11, 30))


def test_report_date_and_clock(spark):
    df = spark.createDataFrame(
        [("2020-02-29T00:00:00", "00:14:00"), ("2019-02-30T00:00:00", "23:59:00"), ("01/02/2019", "24:00:00"), ("", "")],
        "d string, c string",
    )
    rows = df.select(
        parsing.iso_date_prefix("d").alias("date"),
        parsing.at_clock(parsing.iso_date_prefix("d"), "c").alias("ts"),
        parsing.clock_hour("c").alias("h"),
        parsing.clock_hour_1_to_24("c").alias("h24"),
    ).collect()
    assert rows[0] == (dt.date(2020, 2, 29), dt.datetime(2020, 2, 29, 0, 14), 0, 24)
    assert rows[1] == (None, None, 23, 23)
    assert rows[2] == (None, None, None, None)
    assert rows[3] == (None, None, None, None)


def test_two_calendar_routes_agree(spark):
    dates = [dt.date(2019, 1, 6), dt.date(2020, 2, 29), dt.date(2020, 12, 31)]
    df = spark.createDataFrame([(d,) for d in dates], "D date")
    numbered = calendar.expand_calendar(df, "D").collect()
    named = calendar.expand_calendar_named(df, "D").collect()
    for a, b in zip(numbered, named):
        assert (a.DYear, a.DMonth, a.DDay) == (b.DYear, b.DMonth, b.DDay)
    assert numbered[0].DWeekday == 1 and named[0].DWeekday == "Sun"


def test_sanitize_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`0 - 520 cm` int, `1160+ cm` int")
    assert columns.sanitize_names(df).columns == ["0-520cm", "1160+cm"]
    with pytest.raises(ValueError):
        columns.sanitize_names(spark.createDataFrame([(1, 2)], "`a b` int, ab int"))
    assert columns.prefix_columns(df.toDF("x", "y"), "origin").columns == ["origin_x", "origin_y"]


def test_rename_ignores_case(spark):
    df = spark.createDataFrame([(1, 2)], "Site int, `Avg mph` int")
    assert columns.rename(df, {"SITE": "site_name"}).columns == ["site_name", "Avg mph"]
    with pytest.raises(ValueError):
        columns.rename(df, {"speed": "x"})


def test_wide_dimension_is_not_broadcast(spark):
    dim = spark.range(2000).selectExpr("cast(id as string) code", "repeat('x', 1000) note")
    assert lookups.size_in_bytes(dim) > 2_000_000
    fact = spark.createDataFrame([("1",)], "code string")
    narrow, wide = (lookups.lookup(fact, dim, ["code"], max_broadcast_bytes=size) for size in (3_000_000, 1_000_000))
    hints = [df._jdf.queryExecution().analyzed().toString().count("strategy=broadcast") for df in (narrow, wide)]
    assert hints == [1, 0]


def test_lookup_semantics(spark):
    # Made-up facts and a dimension with an unmatched key, a NULL key and a duplicated key.
    fact = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "D")], "id int, code string")
    dim = spark.createDataFrame([("A", "x"), ("D", "y"), ("D", "z"), (None, "n")], "IATA string, city string")
    got = lookups.lookup(fact, dim, [("code", "IATA")]).select("id", "city")
    assert_same_rows(got, [(1, "x"), (2, None), (3, None), (4, "y"), (4, "z")])
    roles = lookups.lookup_roles(
        spark.createDataFrame([("A", "D")], "o string, d string"), dim, "IATA", {"origin": "o", "dest": "d"}
    )
    assert {"origin_city", "dest_city"} <= set(roles.columns) and roles.count() == 2


def test_align_keeps_both_sides_and_null_keys_apart(spark):
    left = spark.createDataFrame([(1, 10), (2, 20), (None, 5)], "m int, a int")
    right = spark.createDataFrame([(2, 200), (3, 300), (None, 7)], "m int, b int")
    got = lookups.align(left, right, ["m"])
    assert_same_rows(got, [(1, 10, None), (2, 20, 200), (3, None, 300), (None, 5, None), (None, None, 7)])


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from(["X", "Y"]), st.integers(-5, 50)),
        min_size=1,
        max_size=30,
    )
)
def test_normalise_then_denormalise_restores_rows(spark, rows):
    distance = {(o, d): 100 + 7 * ord(o) + ord(d) for o, d, _ in rows}
    flights = spark.createDataFrame(
        [(o, d, delay, distance[(o, d)]) for o, d, delay in rows], "origin string, destination string, delay int, distance int"
    )
    rest, routes = modeling.normalize(flights, ["origin", "destination"], ["distance"])
    rebuilt = lookups.denormalize(rest, [(routes, ["origin", "destination"])])
    assert_same_rows(rebuilt.select(*flights.columns), [tuple(r) for r in flights.collect()])


def test_dependency_conflicts_list_distinct_values(spark):
    df = spark.createDataFrame(
        [("A", "B", 10), ("A", "B", 12), ("A", "B", 10), ("A", "B", None), ("A", "C", 5), (None, "B", 1), (None, "B", 2)],
        "origin string, destination string, distance int",
    )
    got = modeling.dependency_conflicts(df, ["origin", "destination"], "distance", "distances", "flights")
    assert_same_rows(got, [("A", "B", (10, 12), 4)])


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.sampled_from(["A", "B", "C", "D", "a", "A "])), min_size=1, max_size=40),
    st.sets(st.sampled_from(["A", "B", "C", "Z"]), max_size=4),
)
def test_lookup_on_a_unique_key_keeps_every_fact_once(spark, codes, dim_codes):
    fact = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "id int, code string")
    dim = spark.createDataFrame([(c, c.lower()) for c in sorted(dim_codes)], "IATA string, city string")
    got = lookups.lookup(fact, dim, [("code", "IATA")]).select("id", "city").collect()
    assert sorted(r.id for r in got) == list(range(len(codes)))
    expected = {i: (c.lower() if c in dim_codes else None) for i, c in enumerate(codes)}
    assert {r.id: r.city for r in got} == expected
