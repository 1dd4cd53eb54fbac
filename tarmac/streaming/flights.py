"""Streaming job over landing flight records: running departure totals per origin airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.flights import LATE_MINUTES
from tarmac.session import new_work_dir
from tarmac.streaming.incremental import latest_per_key, publish_batch, run_available, stream_table


def origin_totals(flights: DataFrame) -> DataFrame:
    """Running flights, late departures and total delay per origin code (NULL its own group).

    The state holds one row per origin code, so it is bounded by the number of airports.
    """
    return flights.groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("delay") > LATE_MINUTES, F.lit(1))).alias("late_flights"),
        F.sum("delay").alias("total_delay"),
    )


def stream_origin_delay_totals(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep per-origin departure totals up to date as flight records land; returns the final totals.

    After each micro-batch the updated origins are published to ``<out>/updates``; the final
    totals are each origin's last published row.
    """
    out = out_dir or new_work_dir(spark, "origin-delay-totals")

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, f"{out}/updates", batch_id)

    totals = origin_totals(stream_table(spark, tables_dir, "flights", max_files))
    run_available(totals.writeStream.outputMode("update").foreachBatch(publish), f"{out}/checkpoint")
    return latest_per_key(spark, f"{out}/updates", ["origin"]).select(
        "origin", "flights", "late_flights", "total_delay"
    )


# --- Reference SQL (DuckDB) used by the tests ---------------------------------------------------

STREAM_ORIGIN_DELAY_TOTALS_SQL = """
SELECT origin, count(*) AS flights, count(*) FILTER (WHERE delay > 15) AS late_flights,
       CAST(sum(delay) AS BIGINT) AS total_delay
FROM flights GROUP BY 1
"""
