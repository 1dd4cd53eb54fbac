"""Streaming jobs over landing sensor readings: live hourly volume, first arrivals, current readings.

Each micro-batch is reduced on its own and published under its id, and a batch that is replayed
replaces its earlier attempt. So neither the order in which files arrive nor a restart changes a
result. Volumes of several batches are added up when they are read; readings are kept in tables
with one row per reading, see ``tarmac.streaming.keyed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import expand_calendar
from tarmac.functions.util import quote
from tarmac.plans.readings import CLEAN_BANDS, CLEAN_COLUMNS, clean_readings_sql, prepare_reports
from tarmac.session import new_work_dir
from tarmac.streaming.keyed import KeyedTable
from tarmac.streaming.incremental import publish_batch, read_published, run_available, stream_table

# Readings landing more than this long after their slot are late.
LATENESS = "7 days"
HOURLY_PARTS = "site string, window_start timestamp_ntz, total_volume bigint, readings bigint"
ARRIVALS = (
    "site string, report_date string, slot string, total_volume string, source_file string, "
    "ingested_at timestamp_ntz"
)
READING_KEY = ["site", "report_date", "slot"]
CURRENT_KEY = ["SiteName", "ReportDate", "TimeInterval"]
CURRENT = "SiteName string, ReportDate date, TimePeriodEnding timestamp_ntz, " + ", ".join(
    [*(f"{quote(c)} int" for c in CLEAN_COLUMNS[3:]), "ingested_at timestamp_ntz"]
)


def timed_readings(readings: DataFrame) -> DataFrame:
    """Clean readings with their site and ``late``: landed over seven days after the end of their slot.

    The rule looks at each row alone, so which rows are late never depends on batches.
    """
    clean = prepare_reports(readings, keep=["ingested_at", "source_file"]).select(
        F.trim("SiteName").alias("site"),
        F.date_trunc("hour", "TimePeriodEnding").cast("timestamp_ntz").alias("window_start"),
        "TimePeriodEnding",
        "TotalVolume",
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        "source_file",
    )
    limit = F.col("TimePeriodEnding") + F.expr(f"INTERVAL {LATENESS}")
    return clean.withColumn("late", F.coalesce(F.col("ingested_at") > limit, F.lit(False)))


def hourly_totals(timed: DataFrame) -> DataFrame:
    """Volume and number of on-time readings per site and hour."""
    return (
        timed.filter("not late")
        .groupBy("site", "window_start")
        .agg(F.sum("TotalVolume").alias("total_volume"), F.count(F.lit(1)).alias("readings"))
    )


def stream_site_hourly_volume(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Live hourly volume per site as readings land, late readings set aside; returns the final totals.

    Each micro-batch is parsed once. Its late rows go to ``<out>/late`` and its hourly totals to
    ``<out>/updates``; the result adds up the totals of all batches.
    """
    out = out_dir or new_work_dir(spark, "site-hourly-volume")

    def publish(batch: DataFrame, batch_id: int) -> None:
        timed = timed_readings(batch).persist()
        try:
            publish_batch(timed.filter("late").drop("late"), f"{out}/late", batch_id)
            publish_batch(hourly_totals(timed), f"{out}/updates", batch_id)
        finally:
            timed.unpersist()

    landing = stream_table(spark, tables_dir, "sensor_reports", max_files)
    run_available(landing.writeStream.foreachBatch(publish), f"{out}/checkpoint")
    return (
        read_published(spark, f"{out}/updates", HOURLY_PARTS)
        .groupBy("site", "window_start")
        .agg(F.sum("total_volume").alias("total_volume"), F.sum("readings").alias("readings"))
    )


def reading_keys(readings: DataFrame) -> DataFrame:
    """Readings with their identity: trimmed site, report date text, trimmed slot; incomplete keys dropped."""
    keyed = readings.select(
        F.trim("site_name").alias("site"),
        F.substring("report_date", 1, 10).alias("report_date"),
        F.trim("time_interval").alias("slot"),
        "total_volume",
        "source_file",
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
    )
    complete = F.lit(True)
    for k in READING_KEY:
        complete = complete & F.col(k).isNotNull() & (F.col(k) != "")
    return keyed.filter(complete)


def stream_readings_dedup(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Each reading once, as it first landed, from readings that arrive in any order.

    The readings passed through are saved as a keyed table, which is also the record of those seen:
    a batch adds only readings that it lacks, or that landed before what it has. A restart, a
    replayed batch and later copies add nothing.
    """
    out = out_dir or new_work_dir(spark, "readings-dedup")
    landed = F.coalesce("ingested_at", F.lit("9999-12-31").cast("timestamp_ntz"))
    passed = KeyedTable(spark, f"{out}/passed", ARRIVALS, READING_KEY, [landed], first=True)

    def publish(batch: DataFrame, batch_id: int) -> None:
        passed.publish(batch, batch_id, only_news=True)

    keyed = reading_keys(stream_table(spark, tables_dir, "sensor_reports", max_files))
    run_available(keyed.writeStream.foreachBatch(publish), f"{out}/checkpoint")
    return passed.read()


def current_readings(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The saved table of current clean readings, brought up to date with the reports landed since.

    It has one row per site, day and slot: the reading that landed last, of several at the same
    time the one with the largest total. Site names have no surrounding spaces. Reports start from
    this table, so readings sent again count once and raw text is parsed once, when it lands.
    """
    out = out_dir or new_work_dir(spark, "current-readings")
    order = ["ingested_at", "TotalVolume", *CLEAN_BANDS, "Avgmph"]
    current = KeyedTable(
        spark,
        f"{out}/table",
        CURRENT,
        CURRENT_KEY,
        order,
        derived=CLEAN_COLUMNS[10:],
        derive=lambda rows: expand_calendar(rows, "ReportDate", "TimePeriodEnding"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        clean = prepare_reports(batch, keep=["ingested_at"]).withColumn("SiteName", F.trim("SiteName"))
        current.publish(clean.withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz")), batch_id)

    landing = stream_table(spark, tables_dir, "sensor_reports", max_files)
    run_available(landing.writeStream.foreachBatch(publish), f"{out}/checkpoint")
    return current.read()


# --- Reference SQL (DuckDB) used by the tests ---------------------------------------------------

STREAM_SITE_HOURLY_VOLUME_SQL = f"""
SELECT trim("SiteName") AS site, date_trunc('hour', "TimePeriodEnding") AS window_start,
       CAST(sum("TotalVolume") AS BIGINT) AS total_volume, count(*) AS readings
FROM ({clean_readings_sql(keep="ingested_at")}) c
WHERE NOT (ingested_at > "TimePeriodEnding" + INTERVAL 7 DAY)
GROUP BY 1, 2
"""

# Keys of the first arrival of every reading; which row wins a tie on landing time is open.
STREAM_READINGS_DEDUP_KEYS_SQL = """
SELECT site, report_date, slot, min(ingested_at) AS ingested_at FROM (
  SELECT trim(site_name) AS site, substr(report_date, 1, 10) AS report_date, trim(time_interval) AS slot, ingested_at
  FROM sensor_reports) k
WHERE site <> '' AND report_date <> '' AND slot <> ''
GROUP BY 1, 2, 3
"""
