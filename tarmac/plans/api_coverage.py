"""What the report API still has to deliver, and whether what it delivered agrees with the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.intervals import open_ranges
from tarmac.operators.lookups import DEFAULT_BROADCAST_BYTES, size_in_bytes
from tarmac.plans.ingest import api_readings_prepare
from tarmac.plans.readings import clean_readings
from tarmac.plans.sites import site_directory
from tarmac.session import materialize, read_table
from tarmac.sources.api import DEFAULT_PAGE_SIZE, REPORTS_BASE, report_request_url
from tarmac.streaming.readings import current_readings


def missing_requests(sites: DataFrame, clean: DataFrame, requests: DataFrame, base: str = REPORTS_BASE) -> DataFrame:
    """Per site, the date ranges with neither readings nor a request, with the URL that asks for them.

    ``sites`` has ``site_id, name``; ``clean`` are clean readings, whose first and last day bound the
    period; ``requests`` has ``site_id, start_date, end_date``. Readings are reduced to distinct
    site-days before they meet the sites.
    """
    days = materialize(clean.select(F.trim("SiteName").alias("name"), F.col("ReportDate").alias("start_date")).distinct())
    first, last = days.agg(F.min("start_date"), F.max("start_date")).first()
    reported = days.join(sites.select("site_id", "name"), "name").withColumn("end_date", F.col("start_date"))
    covered = reported.select("site_id", "start_date", "end_date").unionByName(requests.select("site_id", "start_date", "end_date"))
    period = [F.lit(day).cast("date") for day in (first, last)]
    runs = open_ranges(sites.select("site_id"), covered, "site_id", *period)
    return runs.select(
        "site_id",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("days"),
        report_request_url(F.col("site_id"), F.col("start_date"), F.col("end_date"), F.lit(1), F.lit(DEFAULT_PAGE_SIZE), base).alias("url"),
    )


def api_backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests that the next download has to make so that every site has every day."""
    requests = read_table(spark, tables_dir, "api_requests")
    return missing_requests(site_directory(spark, tables_dir), clean_readings(spark, tables_dir), requests)


def within_fetched_periods(landed: DataFrame, fetched: DataFrame) -> DataFrame:
    """The landed readings from the first to the last fetched day of their site; other sites are left out.

    The periods have one row per site, however many readings there are, so they are broadcast and no
    reading is shuffled. Should they be too large for that after all, every landed reading is returned.
    """
    first, last = F.min("report_date").alias("_first"), F.max("report_date").alias("_last")
    periods = materialize(fetched.groupBy(F.col("site").alias("_site")).agg(first, last))
    if size_in_bytes(periods) > DEFAULT_BROADCAST_BYTES:
        return landed
    inside = (F.col("site") == F.col("_site")) & F.col("report_date").between(F.col("_first"), F.col("_last"))
    return landed.join(F.broadcast(periods), inside, "left_semi")


def reconciled(fetched: DataFrame, landed: DataFrame) -> DataFrame:
    """Per site and day with fetched readings, how many slots either side has and whether volumes agree.

    Both have ``site, report_date, slot, volume``. ``fetched`` may have a slot several times; it is
    equal when one of its volumes is the landed one. ``landed`` has each slot once. Both sides are
    aggregated together, by slot and then by day, so no join meets a busy site's readings. Landed readings
    far from any fetched day are left out before the rest are shuffled.
    """
    asked = fetched.select("site", "report_date").distinct()
    near = within_fetched_periods(landed, fetched)
    sides = fetched.withColumn("landed", F.lit(False)).unionByName(
        near.join(asked, ["site", "report_date"], "left_semi").withColumn("landed", F.lit(True))
    )
    slots = sides.groupBy("site", "report_date", "slot").agg(
        F.collect_set(F.when(~F.col("landed"), F.col("volume"))).alias("fetched"),
        F.max(F.when(F.col("landed"), F.col("volume"))).alias("landed"),
    )
    here, there = F.size("fetched") > 0, F.col("landed").isNotNull()
    same = F.array_contains("fetched", F.col("landed"))
    kinds = {"api_only": here & ~there, "landed_only": there & ~here, "equal": here & there & same, "different": here & there & ~same}
    counts = [F.count_if(F.coalesce(kind, F.lit(False))).cast("int").alias(name) for name, kind in kinds.items()]
    return slots.groupBy("site", "report_date").agg(*counts)


def api_landing_reconciliation(spark: SparkSession, tables_dir: str, saved_dir: str | None = None) -> DataFrame:
    """Readings fetched through the API against the current landed ones, slot by slot, per site and day."""

    def slots(clean: DataFrame) -> DataFrame:
        return clean.select(
            F.trim("SiteName").alias("site"), F.col("ReportDate").alias("report_date"), F.col("TimeInterval").alias("slot"), F.col("TotalVolume").alias("volume")
        )

    fetched = materialize(slots(api_readings_prepare(spark, tables_dir)).distinct())
    return reconciled(fetched, slots(current_readings(spark, tables_dir, saved_dir)))
