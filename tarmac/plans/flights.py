"""Flight delay jobs: clock times, airport lookups, normalising and validating, delay summaries.

Airports are a small lookup table: every lookup broadcasts it after checking its row count, so
the flight records are never shuffled for a join, and the hub airport's share of flights puts
no extra load on any one task. Aggregates combine partially on each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parsing import hhmm_clock
from tarmac.operators.graph import shortest_legs
from tarmac.operators.lookups import bounded_broadcast, denormalize, lookup_roles
from tarmac.operators.modeling import dependency_conflicts, normalize
from tarmac.operators.sketches import distinct_estimate, heavy_hitters
from tarmac.operators.summaries import rank_within, top_k
from tarmac.session import new_work_dir, read_table
from tarmac.sources.files import read_parquet, write_parquet

# Departures later than this many minutes count as late.
LATE_MINUTES = 15
# Code of the hub airport.
HUB = "KV4"


def flights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def airports_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airports")


# --- Transforms ------------------------------------------------------------------------------


def with_clock_times(flights: DataFrame, col: str = "date") -> DataFrame:
    """Add ``lift_off`` and ``touch_down``: characters 1-4 and 5-8 of the packed field as HHmm on 1970-01-01."""
    return flights.withColumns({"lift_off": hhmm_clock(col, 1), "touch_down": hhmm_clock(col, 5)})


def with_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Widen flights with ``origin_*`` and ``dest_*`` airport columns and clock times."""
    wide = lookup_roles(flights, airports, "IATA", {"origin": "origin", "dest": "destination"})
    return with_clock_times(wide)


def normalized_tables(flights: DataFrame, airports: DataFrame) -> dict[str, DataFrame]:
    """The four normalised tables: delays, routes, codes and states."""
    delays, routes = normalize(flights, ["origin", "destination"], ["distance"])
    codes, states = normalize(airports, ["State"], ["Country"])
    return {"delays": delays, "routes": routes, "codes": codes.select("City", "State", "IATA"), "states": states}


def denormalized(tables: dict[str, DataFrame]) -> DataFrame:
    """Rebuild wide flights from the normalised tables, for the origin airport."""
    wide = with_origin_details(tables["delays"], tables)
    return wide.select("date", "delay", "origin", "destination", "distance", "City", "State", "Country")


def with_origin_details(delays: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Widen rows that have ``origin`` and ``destination`` from the other normalised tables.

    Rows look up routes on both codes, codes on origin = IATA and states on the code's
    State. Plain equality: NULL never matches and repeated dimension keys multiply rows.
    """
    # Routes come from the facts themselves: save them once, then check their size.
    routes = bounded_broadcast(tables["routes"], save=True)
    return denormalize(
        delays,
        [
            (routes, ["origin", "destination"]),
            (tables["codes"], [("origin", "IATA")]),
            (tables["states"], ["State"]),
        ],
    )


def is_late(delay: str = "delay"):
    return F.col(delay) > LATE_MINUTES


def count_where(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# --- Jobs ------------------------------------------------------------------------------------


def flight_clock_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight with its packed date split into lift-off and touch-down clock timestamps."""
    return with_clock_times(flights_table(spark, tables_dir))


def _save_and_reload(spark: SparkSession, df: DataFrame, label: str, out_dir: str | None) -> DataFrame:
    path = out_dir or new_work_dir(spark, label)
    write_parquet(df, path)
    return read_parquet(spark, path)


def normalize_flight_routes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save and return the routes table: distinct (origin, destination, distance)."""
    _, routes = normalize(flights_table(spark, tables_dir), ["origin", "destination"], ["distance"])
    return _save_and_reload(spark, routes, "routes", out_dir)


def normalize_flight_delays(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save and return the delays table: flights without the route-dependent distance."""
    delays, _ = normalize(flights_table(spark, tables_dir), ["origin", "destination"], ["distance"])
    return _save_and_reload(spark, delays, "delays", out_dir)


def normalize_airport_codes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save and return the codes table: airports without country."""
    codes = airports_table(spark, tables_dir).select("City", "State", "IATA")
    return _save_and_reload(spark, codes, "codes", out_dir)


def normalize_airport_states(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save and return the states table: distinct (State, Country) pairs."""
    _, states = normalize(airports_table(spark, tables_dir), ["State"], ["Country"])
    return _save_and_reload(spark, states, "states", out_dir)


def denormalize_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide flights table rebuilt from the normalised delays, routes, codes and states."""
    tables = normalized_tables(flights_table(spark, tables_dir), airports_table(spark, tables_dir))
    return denormalized(tables)


def unmatched_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes used by flights, per role, that equal no airport code exactly, with flight counts.

    One scan turns each flight into its two (role, code) pairs, which are counted with partial
    aggregation, so the anti-join against the airport codes only sees distinct codes.
    """
    flights = flights_table(spark, tables_dir)
    pairs = flights.select(
        F.expr("stack(2, 'origin', origin, 'destination', destination) AS (role, code)")
    )
    counted = pairs.groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights"))
    codes = bounded_broadcast(airports_table(spark, tables_dir).select("IATA").distinct())
    return counted.join(codes, counted["code"] == codes["IATA"], "left_anti").select(
        "role", "code", "flights"
    )


def route_distance_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes flown with two or more distinct distances, with the distances and the flight count."""
    return dependency_conflicts(
        flights_table(spark, tables_dir), ["origin", "destination"], "distance", "distances", "flights"
    )


def state_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States listed under two or more countries, with the countries and the airport count."""
    return dependency_conflicts(
        airports_table(spark, tables_dir), ["State"], "Country", "countries", "airports"
    )


def duplicate_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport codes found on more than one airport row, with the rows' cities."""
    airports = airports_table(spark, tables_dir).filter(F.col("IATA").isNotNull())
    return (
        airports.groupBy("IATA")
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list("City")).alias("cities"))
        .filter(F.col("rows") >= 2)
    )


def route_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: flights, mean and worst delay, and flights leaving more than 15 minutes late."""
    return flights_table(spark, tables_dir).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"),
        count_where(is_late()).alias("late_flights"),
    )


def origin_state_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and mean delay by the origin airport's state and country, over the denormalised flights.

    Flights are first counted per route; lookups then meet routes, not flights.
    """
    tables = normalized_tables(flights_table(spark, tables_dir), airports_table(spark, tables_dir))
    per_route = tables["delays"].groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("delay").alias("_total"), F.count("delay").alias("_known")
    )
    known = F.sum("_known")
    return with_origin_details(per_route, tables).groupBy("State", "Country").agg(
        F.sum("flights").alias("flights"), (F.sum("_total") / F.when(known > 0, known)).alias("mean_delay")
    )


def _delay_by_hour(flights: DataFrame) -> DataFrame:
    hour = F.hour(hhmm_clock("date", 1))
    has_delay = F.count("delay")
    return flights.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("delay").alias("mean_delay"),
        (count_where(is_late()) / F.when(has_delay > 0, has_delay)).alias("late_share"),
    )


def delay_by_departure_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, mean delay and share of late departures by lift-off hour (NULL hour for bad clocks)."""
    return _delay_by_hour(flights_table(spark, tables_dir)).orderBy(F.col("hour").asc_nulls_first())


def top_routes_by_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most flown routes, ranked (ties by origin, then destination)."""
    flights = flights_table(spark, tables_dir).filter(
        F.col("origin").isNotNull() & F.col("destination").isNotNull()
    )
    counted = flights.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("flights"))
    return top_k(counted, 20, [F.desc("flights"), F.asc("origin"), F.asc("destination")])


def origin_delay_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure airports ranked by mean delay within their country.

    A code's country comes from the airport rows with that exact code; a code with no row, or
    with rows in different countries, has no country and is ranked in the NULL group.
    """
    flights = flights_table(spark, tables_dir).filter(F.col("origin").isNotNull())
    per_origin = flights.groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("mean_delay")
    ).filter(F.col("mean_delay").isNotNull())
    countries = (
        airports_table(spark, tables_dir)
        .filter(F.col("IATA").isNotNull())
        .groupBy("IATA")
        .agg(F.min("Country").alias("lo"), F.max("Country").alias("hi"))
        .select("IATA", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("Country"))
    )
    joined = per_origin.join(
        bounded_broadcast(countries), per_origin["origin"] == countries["IATA"], "left"
    ).select("Country", "origin", "flights", "mean_delay")
    return rank_within(joined, ["Country"], [F.desc("mean_delay"), F.asc("origin")], "delay_rank")


def route_reachability_from_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest flight legs from the hub to each reachable airport code over the flown routes."""
    legs = (
        flights_table(spark, tables_dir)
        .filter(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .select("origin", "destination")
        .distinct()
    )
    return shortest_legs(legs, "origin", "destination", HUB).select(
        F.col("node").alias("code"), F.col("hops").alias("legs")
    )


def hub_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lift-off hour: departures, departures from the hub, and the hub's share."""
    flights = with_clock_times(flights_table(spark, tables_dir)).filter(F.col("lift_off").isNotNull())
    out = flights.groupBy(F.hour("lift_off").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        count_where(F.col("origin") == HUB).alias("hub_flights"),
    )
    return out.withColumn("hub_share", F.col("hub_flights") / F.col("flights")).orderBy("hour")


def approx_distinct_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin code: exact flight count and an estimate of the distinct destinations served."""
    flights = flights_table(spark, tables_dir).filter(F.col("origin").isNotNull())
    return flights.groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"),
        distinct_estimate("destination", 0.01).alias("destinations_estimate"),
    )


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes carrying at least 0.3 percent of all flights with both codes present."""
    flights = flights_table(spark, tables_dir).filter(
        F.col("origin").isNotNull() & F.col("destination").isNotNull()
    )
    return heavy_hitters(flights, ["origin", "destination"], 0.003, "estimated_flights")


# --- Reference SQL (DuckDB) used by the tests ---------------------------------------------------

DUCK_LIFT_OFF = (
    "CASE WHEN regexp_matches(substr(date, 1, 4), '^([01][0-9]|2[0-3])[0-5][0-9]$') "
    "THEN TIMESTAMP '1970-01-01' + to_minutes(CAST(substr(date, 1, 2) AS INTEGER) * 60 "
    "+ CAST(substr(date, 3, 2) AS INTEGER)) END"
)
DUCK_TOUCH_DOWN = (
    "CASE WHEN regexp_matches(substr(date, 5, 4), '^([01][0-9]|2[0-3])[0-5][0-9]$') "
    "THEN TIMESTAMP '1970-01-01' + to_minutes(CAST(substr(date, 5, 2) AS INTEGER) * 60 "
    "+ CAST(substr(date, 7, 2) AS INTEGER)) END"
)

FLIGHT_CLOCK_TIMES_SQL = f"""
SELECT date, delay, distance, origin, destination, {DUCK_LIFT_OFF} AS lift_off, {DUCK_TOUCH_DOWN} AS touch_down
FROM flights
"""

NORMALIZE_FLIGHT_ROUTES_SQL = "SELECT DISTINCT origin, destination, distance FROM flights"
NORMALIZE_FLIGHT_DELAYS_SQL = "SELECT date, delay, origin, destination FROM flights"
NORMALIZE_AIRPORT_CODES_SQL = 'SELECT "City", "State", "IATA" FROM airports'
NORMALIZE_AIRPORT_STATES_SQL = 'SELECT DISTINCT "State", "Country" FROM airports'

DENORMALIZE_FLIGHTS_SQL = """
SELECT d.date, d.delay, d.origin, d.destination, r.distance, c."City", c."State", s."Country"
FROM flights d
LEFT JOIN (SELECT DISTINCT origin, destination, distance FROM flights) r
  ON d.origin = r.origin AND d.destination = r.destination
LEFT JOIN airports c ON d.origin = c."IATA"
LEFT JOIN (SELECT DISTINCT "State", "Country" FROM airports) s ON c."State" = s."State"
"""

UNMATCHED_AIRPORT_CODES_SQL = """
SELECT 'origin' AS role, origin AS code, count(*) AS flights FROM flights
WHERE origin IS NULL OR origin NOT IN (SELECT "IATA" FROM airports WHERE "IATA" IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'destination', destination, count(*) FROM flights
WHERE destination IS NULL OR destination NOT IN (SELECT "IATA" FROM airports WHERE "IATA" IS NOT NULL) GROUP BY 2
"""

ROUTE_DISTANCE_CONFLICTS_SQL = """
SELECT origin, destination, list_sort(list_distinct(list(distance) FILTER (WHERE distance IS NOT NULL))) AS distances,
       count(*) AS flights
FROM flights WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT distance) >= 2
"""

STATE_COUNTRY_CONFLICTS_SQL = """
SELECT "State", list_sort(list_distinct(list("Country") FILTER (WHERE "Country" IS NOT NULL))) AS countries,
       count(*) AS airports
FROM airports WHERE "State" IS NOT NULL GROUP BY 1 HAVING count(DISTINCT "Country") >= 2
"""

DUPLICATE_AIRPORT_CODES_SQL = """
SELECT "IATA", count(*) AS rows, list_sort(list("City") FILTER (WHERE "City" IS NOT NULL)) AS cities
FROM airports WHERE "IATA" IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

ROUTE_DELAY_SUMMARY_SQL = """
SELECT origin, destination, count(*) AS flights, avg(delay) AS mean_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 15) AS late_flights
FROM flights GROUP BY 1, 2
"""

ORIGIN_STATE_DELAY_SUMMARY_SQL = f"""
SELECT "State", "Country", count(*) AS flights, avg(delay) AS mean_delay
FROM ({DENORMALIZE_FLIGHTS_SQL}) w GROUP BY 1, 2
"""

DELAY_BY_DEPARTURE_HOUR_SQL = f"""
SELECT CAST(hour({DUCK_LIFT_OFF}) AS INTEGER) AS hour, count(*) AS flights, avg(delay) AS mean_delay,
       CASE WHEN count(delay) > 0 THEN (count(*) FILTER (WHERE delay > 15)) / count(delay) END AS late_share
FROM flights GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

TOP_ROUTES_BY_FLIGHTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, origin, destination) AS INTEGER) AS rank, origin, destination, n AS flights
FROM (SELECT origin, destination, count(*) AS n FROM flights
      WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2) r
ORDER BY n DESC, origin, destination LIMIT 20
"""

ORIGIN_DELAY_RANK_SQL = """
SELECT c.country AS "Country", o.origin, o.flights, o.mean_delay,
       CAST(row_number() OVER (PARTITION BY c.country ORDER BY o.mean_delay DESC, o.origin) AS INTEGER) AS delay_rank
FROM (SELECT origin, count(*) AS flights, avg(delay) AS mean_delay FROM flights
      WHERE origin IS NOT NULL GROUP BY 1 HAVING avg(delay) IS NOT NULL) o
LEFT JOIN (SELECT "IATA", CASE WHEN min("Country") = max("Country") THEN min("Country") END AS country
           FROM airports WHERE "IATA" IS NOT NULL GROUP BY 1) c ON o.origin = c."IATA"
"""

ROUTE_REACHABILITY_FROM_HUB_SQL = """
WITH RECURSIVE legs AS (
  SELECT DISTINCT origin, destination FROM flights WHERE origin IS NOT NULL AND destination IS NOT NULL
), walk(code, legs) AS (
  SELECT 'KV4', 0
  UNION
  SELECT l.destination, w.legs + 1 FROM walk w JOIN legs l ON l.origin = w.code
  WHERE w.legs < (SELECT count(DISTINCT destination) FROM legs)
)
SELECT code, CAST(min(legs) AS INTEGER) AS legs FROM walk GROUP BY code
"""

HUB_SHARE_BY_HOUR_SQL = f"""
SELECT hour, flights, hub_flights, hub_flights / flights AS hub_share
FROM (SELECT CAST(hour({DUCK_LIFT_OFF}) AS INTEGER) AS hour, count(*) AS flights,
             count(*) FILTER (WHERE origin = 'KV4') AS hub_flights
      FROM flights WHERE ({DUCK_LIFT_OFF}) IS NOT NULL GROUP BY 1) t
ORDER BY 1
"""
