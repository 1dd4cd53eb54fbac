"""The cleaned flights and what they tell of the airports they connect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.graph import pagerank
from tarmac.operators.lookups import bounded_broadcast
from tarmac.plans.flights import airports_table, flights_table, with_clock_times
from tarmac.session import new_work_dir
from tarmac.sources.files import read_parquet, write_parquet

FLIGHT_COLUMNS = ["lift_off", "touch_down", "delay", "distance", "origin", "destination"]
# Span of a busy hour and length of a day, in minutes.
SPAN, DAY = 60, 1440


def standard_code(code: str | Column) -> Column:
    """An airport code without surrounding white space, in upper case."""
    return F.upper(F.regexp_replace(code, r"^\s+|\s+$", ""))


def checked_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight with clock times, standardised codes and ``reasons``: all that make it unusable.

    Each distinct code is matched once, so an airport listed twice doesn't repeat a flight.
    """
    codes = bounded_broadcast(airports.select(standard_code("IATA").alias("_code")).filter("_code is not null").distinct())
    out = with_clock_times(flights)
    for role in ("origin", "destination"):
        known = codes.select(F.col("_code").alias(f"_{role}"), F.lit(True).alias(f"_{role}_known"))
        out = out.withColumn(f"_{role}", standard_code(role)).join(known, f"_{role}", "left")
    faults = {
        "no delay": F.col("delay").isNull(),
        "no distance": F.col("distance").isNull(),
        "no valid lift-off time": F.col("lift_off").isNull(),
        "no valid touch-down time": F.col("touch_down").isNull(),
        "origin is no known airport": F.col("_origin_known").isNull(),
        "destination is no known airport": F.col("_destination_known").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(wrong, F.lit(reason)) for reason, wrong in faults.items()]))
    return out.withColumn("reasons", reasons)


def save_clean_flights(flights: DataFrame, airports: DataFrame, out_dir: str) -> DataFrame:
    """Save usable flights under ``clean`` and the others, as they came, under ``quarantine`` with their reasons.

    Both replace what an earlier run saved. Returns the clean flights read back.
    """
    checked = checked_flights(flights, airports)
    write_parquet(checked.filter("size(reasons) > 0").select(*flights.columns, "reasons"), f"{out_dir}/quarantine")
    clean = checked.filter("size(reasons) = 0").drop("origin", "destination")
    clean = clean.withColumnsRenamed({"_origin": "origin", "_destination": "destination"})
    write_parquet(clean.select(*FLIGHT_COLUMNS), f"{out_dir}/clean")
    return read_parquet(flights.sparkSession, f"{out_dir}/clean")


def flights_prepare(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean flights table that reports start from; unusable flights are set aside with every reason."""
    out_dir = out_dir or new_work_dir(spark, "flights")
    return save_clean_flights(flights_table(spark, tables_dir), airports_table(spark, tables_dir), out_dir)


def airport_importance(clean: DataFrame) -> DataFrame:
    """PageRank of each airport in the network of clean flights, an edge weighing as much as its flights."""
    routes = clean.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("flights"))
    return pagerank(routes, "origin", "destination", "flights").withColumnRenamed("node", "code")


def airport_pagerank(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Airports by their importance in the network of flights: of ``clean`` where it is given, else prepared anew."""
    return airport_importance(clean if clean is not None else flights_prepare(spark, tables_dir))


def busiest_hours(clean: DataFrame) -> DataFrame:
    """Per airport, the 60 minutes of the day with most departures and arrivals; ties go to the earliest start.

    Movements are first counted per airport and minute. Each minute then counts in the 60 spans that cover it,
    so an airport has at most 86,400 rows however many flights it has.
    """

    def minute(clock: str) -> Column:
        return F.hour(clock) * 60 + F.minute(clock)

    moves = F.array(
        F.struct(F.col("origin").alias("code"), minute("lift_off").alias("minute"), F.lit(1).alias("departures"), F.lit(0).alias("arrivals")),
        F.struct(F.col("destination").alias("code"), minute("touch_down").alias("minute"), F.lit(0).alias("departures"), F.lit(1).alias("arrivals")),
    )
    counts = [F.sum(c).alias(c) for c in ("departures", "arrivals")]
    minutes = clean.select(F.inline(moves)).groupBy("code", "minute").agg(*counts)
    starts = F.transform(F.sequence(F.lit(0), F.lit(SPAN - 1)), lambda back: F.pmod(F.col("minute") - back, F.lit(DAY)))
    spans = minutes.withColumn("start", F.explode(starts)).groupBy("code", "start").agg(*counts)
    spans = spans.withColumn("movements", F.col("departures") + F.col("arrivals"))
    best = F.max_by(F.struct("start", "movements", "departures", "arrivals"), F.struct("movements", -F.col("start"))).alias("best")
    start = F.format_string("%02d:%02d", F.expr("best.start div 60"), F.col("best.start") % 60)
    return spans.groupBy("code").agg(best).select("code", start.alias("start"), "best.movements", "best.departures", "best.arrivals")


def airport_busy_hour(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Each airport's busiest 60 minutes of the day, from ``clean`` flights where they are given."""
    return busiest_hours(clean if clean is not None else flights_prepare(spark, tables_dir))


# --- Reference SQL (DuckDB) used by the tests ---------------------------------------------------

CLEAN_FLIGHTS_SQL = r"""
WITH codes AS (SELECT DISTINCT upper(regexp_replace("IATA", '^\s+|\s+$', '', 'g')) AS code FROM airports),
f AS (SELECT substr(date, 1, 4) AS up, substr(date, 5, 4) AS down, delay, distance,
             upper(regexp_replace(origin, '^\s+|\s+$', '', 'g')) AS origin,
             upper(regexp_replace(destination, '^\s+|\s+$', '', 'g')) AS destination FROM flights)
SELECT strptime('1970-01-01 ' || up, '%Y-%m-%d %H%M') AS lift_off,
       strptime('1970-01-01 ' || down, '%Y-%m-%d %H%M') AS touch_down, delay, distance, origin, destination
FROM f WHERE delay IS NOT NULL AND distance IS NOT NULL
  AND regexp_matches(up, '^([01][0-9]|2[0-3])[0-5][0-9]$') AND regexp_matches(down, '^([01][0-9]|2[0-3])[0-5][0-9]$')
  AND origin IN (SELECT code FROM codes) AND destination IN (SELECT code FROM codes)
"""

AIRPORT_BUSY_HOUR_SQL = f"""
WITH c AS ({CLEAN_FLIGHTS_SQL}),
m AS (SELECT origin AS code, hour(lift_off) * 60 + minute(lift_off) AS minute, 1 AS dep, 0 AS arr FROM c
      UNION ALL SELECT destination, hour(touch_down) * 60 + minute(touch_down), 0, 1 FROM c),
s AS (SELECT code, s.start, sum(dep) AS departures, sum(arr) AS arrivals
      FROM m JOIN range(0, 1440) s(start) ON (m.minute - s.start + 1440) % 1440 < 60 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY departures + arrivals DESC, start) AS n FROM s)
SELECT code, printf('%02d:%02d', start // 60, start % 60) AS start, CAST(departures + arrivals AS BIGINT) AS movements,
       CAST(departures AS BIGINT) AS departures, CAST(arrivals AS BIGINT) AS arrivals
FROM r WHERE n = 1
"""
