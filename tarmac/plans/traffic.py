"""Traffic reports by month, weekday and hour, over the clean or the typed readings.

Every report is one grouped aggregate: partial aggregation on each task, one hash shuffle of
small partial results, a final aggregate and, where the result is ordered, a sort of at most a
few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import expand_calendar_named, weekday_name
from tarmac.functions.parsing import clock_hour_1_to_24, is_clock, iso_date_prefix, lenient_int
from tarmac.operators.summaries import pivot_sum, rank_within, summarize, top_k
from tarmac.plans.readings import (
    BAND_FIELDS,
    CLEAN_BANDS,
    CLEAN_READINGS_SQL,
    DUCK_DATE,
    INT_FIELDS,
    TYPED_READINGS_SQL,
    clean_readings,
    duck_int,
    sensor_reports,
    typed_readings,
)

# --- Transforms over the clean table ------------------------------------------------------------


def monthly_volume(clean: DataFrame) -> DataFrame:
    """Total volume per month number, years pooled, ordered by month."""
    return summarize(clean, ["ReportDateMonth"], ["TotalVolume"], "sum").orderBy("ReportDateMonth")


def band_totals_by_month(clean: DataFrame) -> DataFrame:
    """Total of each of the four vehicle-length bands per month, ordered by month."""
    return summarize(clean, ["ReportDateMonth"], CLEAN_BANDS, "sum").orderBy("ReportDateMonth")


def band_means_by_hour(clean: DataFrame) -> DataFrame:
    """Mean of each vehicle-length band per hour 0-23, ordered by hour."""
    return summarize(clean, ["TimePeriodEndingHour"], CLEAN_BANDS, "avg").orderBy(
        "TimePeriodEndingHour"
    )


def weekday_mean_volume(clean: DataFrame) -> DataFrame:
    """Mean volume of one reading (not of a day) per weekday number, 1 = Sunday."""
    return summarize(clean, ["ReportDateWeekday"], ["TotalVolume"], "avg").orderBy(
        "ReportDateWeekday"
    )


def with_site(clean: DataFrame) -> DataFrame:
    """Add ``site``: the site name with surrounding spaces removed."""
    return clean.withColumn("site", F.trim("SiteName"))


# --- Transforms over the typed table ------------------------------------------------------------


def monthly_volume_typed(typed: DataFrame) -> DataFrame:
    """Total volume per month of the report date, incomplete rows included; NULL month first."""
    return (
        typed.groupBy(F.month("report_date").alias("Month"))
        .agg(F.sum("total_volume").alias("TotalVolume"))
        .orderBy(F.col("Month").asc_nulls_first())
    )


def busiest_weekday_totals(typed: DataFrame) -> DataFrame:
    """Total volume per weekday name, busiest first (ties by name)."""
    return (
        typed.groupBy(weekday_name("report_date").alias("Weekday"))
        .agg(F.sum("total_volume").alias("TotalVolume"))
        .orderBy(F.desc_nulls_last("TotalVolume"), F.asc("Weekday"))
    )


def small_vs_large(typed: DataFrame) -> DataFrame:
    """Shortest and longest band totals side by side per clock hour 1-24, in one aggregate.

    The hour comes from the clock text alone, so rows without a valid date keep their hour.
    """
    return (
        typed.groupBy(clock_hour_1_to_24("time_period_ending").alias("Hour"))
        .agg(
            F.sum("count_0_520_cm").alias("Small"),
            F.sum("count_over_1160_cm").alias("Large"),
        )
        .orderBy(F.col("Hour").asc_nulls_first())
    )


# --- Jobs ----------------------------------------------------------------------------------------


def volume_by_month(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Total traffic volume per calendar month number, pooling years, from the clean readings."""
    return monthly_volume(clean_readings(spark, tables_dir, clean))


def length_volume_by_month(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Totals of the four vehicle-length bands per month number, from the clean readings."""
    return band_totals_by_month(clean_readings(spark, tables_dir, clean))


def length_mean_by_hour(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Mean of each vehicle-length band per hour of day, from the clean readings."""
    return band_means_by_hour(clean_readings(spark, tables_dir, clean))


def mean_volume_by_weekday(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Mean total volume of a 15-minute reading per weekday number, from the clean readings."""
    return weekday_mean_volume(clean_readings(spark, tables_dir, clean))


def volume_by_month_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total volume per month number over the typed readings, incomplete rows included."""
    return monthly_volume_typed(typed_readings(sensor_reports(spark, tables_dir)))


def busiest_weekdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total volume per weekday name over the typed readings, busiest first."""
    return busiest_weekday_totals(typed_readings(sensor_reports(spark, tables_dir)))


def small_vs_large_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest and longest band totals per clock hour 1-24 over the typed readings."""
    return small_vs_large(typed_readings(sensor_reports(spark, tables_dir)))


def monthly_clean_vs_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume of the clean and the typed readings side by side.

    The clean readings are the typed readings with all ten fields present, so both totals come
    from one scan and one aggregate: the clean total sums only complete rows. This equals the
    full outer alignment of the two monthly reports (a month with no clean rows gets a NULL
    clean total, and the NULL month has no clean rows) without scanning the input twice.
    """
    raw = sensor_reports(spark, tables_dir)
    typed = typed_readings(raw)
    complete = is_clock("time_period_ending")
    for c in typed.columns:
        complete = complete & F.col(c).isNotNull()
    return (
        typed.groupBy(F.month("report_date").alias("month"))
        .agg(
            F.sum(F.when(complete, F.col("total_volume"))).alias("clean_total"),
            F.sum("total_volume").alias("typed_total"),
        )
        .withColumn("difference", F.col("typed_total") - F.col("clean_total"))
        .select("month", "clean_total", "typed_total", "difference")
        .orderBy(F.col("month").asc_nulls_first())
    )


def null_total_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings whose total volume does not parse as a whole number, for review."""
    raw = sensor_reports(spark, tables_dir)
    return raw.filter(lenient_int("total_volume").isNull()).select(
        "site_name", "report_date", "time_interval", "total_volume", "source_file"
    )


def calendar_fields_named(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean readings with year, month and day read from the date's text and the weekday's name."""
    clean = clean_readings(spark, tables_dir, clean).select("SiteName", "TimeInterval", "ReportDate")
    return expand_calendar_named(clean, "ReportDate")


def top_sites_by_volume(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The ten sites with the largest total clean volume, ranked 1..10 (ties by site)."""
    totals = summarize(with_site(clean_readings(spark, tables_dir, clean)), ["site"], ["TotalVolume"])
    return top_k(totals, 10, [F.desc("TotalVolume"), F.asc("site")])


def site_daily_volume(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Daily total volume and reading count per site."""
    return daily_site_totals(clean_readings(spark, tables_dir, clean))


def daily_site_totals(clean: DataFrame) -> DataFrame:
    return (
        with_site(clean)
        .groupBy("site", F.col("ReportDate").alias("report_date"))
        .agg(F.sum("TotalVolume").alias("total_volume"), F.count(F.lit(1)).alias("readings"))
    )


def mean_speed_by_hour(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Plain mean of the reported speed per hour of day, with the number of readings."""
    clean = clean_readings(spark, tables_dir, clean)
    return (
        clean.groupBy(F.col("TimePeriodEndingHour").alias("hour"))
        .agg(F.avg("Avgmph").alias("mean_mph"), F.count(F.lit(1)).alias("readings"))
        .orderBy("hour")
    )


def weekday_hour_volume_grid(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Weekday by hour grid of total volume: one row per weekday, columns h00..h23."""
    clean = clean_readings(spark, tables_dir, clean).select(
        F.col("ReportDateWeekday").alias("weekday"), "TimePeriodEndingHour", "TotalVolume"
    )
    grid = pivot_sum(clean, "weekday", "TimePeriodEndingHour", range(24), "TotalVolume", "h{:02d}")
    return grid.orderBy("weekday")


def heavy_share_by_month(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Share of long vehicles (661 cm and over) in each calendar month's traffic."""
    clean = clean_readings(spark, tables_dir, clean)
    bands = [F.col(f"`{b}`").cast("bigint") for b in CLEAN_BANDS]
    out = clean.groupBy(
        F.col("ReportDateYear").alias("year"), F.col("ReportDateMonth").alias("month")
    ).agg(
        F.sum(bands[0] + bands[1] + bands[2] + bands[3]).alias("vehicles"),
        F.sum(bands[2] + bands[3]).alias("heavy"),
    )
    share = F.when(F.col("vehicles") != 0, F.col("heavy") / F.col("vehicles"))
    return out.withColumn("heavy_share", share).orderBy("year", "month")


def year_over_year_monthly_volume(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Each month's 2020 total volume against the same month in 2019."""
    clean = clean_readings(spark, tables_dir, clean).filter(F.col("ReportDateYear").isin(2019, 2020))
    out = clean.groupBy(F.col("ReportDateMonth").alias("month")).agg(
        F.sum(F.when(F.col("ReportDateYear") == 2019, F.col("TotalVolume"))).alias("total_2019"),
        F.sum(F.when(F.col("ReportDateYear") == 2020, F.col("TotalVolume"))).alias("total_2020"),
    )
    change = F.when(
        F.col("total_2019") != 0,
        (F.col("total_2020") - F.col("total_2019")) / F.col("total_2019"),
    )
    return out.withColumn("change", change).orderBy("month")


def site_monthly_rank(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Sites ranked by total volume within each calendar month (distinct ranks, ties by site)."""
    clean = with_site(clean_readings(spark, tables_dir, clean))
    totals = clean.groupBy(
        F.col("ReportDateYear").alias("year"), F.col("ReportDateMonth").alias("month"), "site"
    ).agg(F.sum("TotalVolume").alias("total_volume"))
    return rank_within(totals, ["year", "month"], [F.desc("total_volume"), F.asc("site")])


def peak_hour_by_site(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Per site, the hour of day with the highest mean volume per reading (ties to the earlier hour).

    Two aggregates and no window: the per-(site, hour) means are reduced per site with a max
    over (mean, -hour), so a site's rows never have to meet in one task.
    """
    clean = with_site(clean_readings(spark, tables_dir, clean))
    hourly = clean.groupBy("site", F.col("TimePeriodEndingHour").alias("hour")).agg(
        F.avg("TotalVolume").alias("mean_volume"), F.count(F.lit(1)).alias("readings")
    )
    best = hourly.groupBy("site").agg(
        F.max(F.struct("mean_volume", (-F.col("hour")).alias("neg_hour"), "readings")).alias("b")
    )
    return best.select(
        "site",
        (-F.col("b.neg_hour")).alias("peak_hour"),
        F.col("b.mean_volume").alias("mean_volume"),
        F.col("b.readings").alias("readings"),
    )


# An hour is congested when its mean speed is below this share of the site's mean speed
# while its mean volume is above the site's mean volume.
CONGESTED_SPEED_SHARE = 0.9


def congested_hours_by_site(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Per site, the hours of day whose mean speed is well below the site's usual speed while
    their mean volume is above the site's usual volume.

    Both levels are grouped aggregates (per site and hour, then per site from those sums), so
    a busy site is never gathered in one task; the per-site figures join back by site.
    """
    clean = with_site(clean_readings(spark, tables_dir, clean))
    hourly = clean.groupBy("site", F.col("TimePeriodEndingHour").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("Avgmph").alias("_mph"),
        F.sum("TotalVolume").alias("_vol"),
    )
    site = hourly.groupBy("site").agg(
        (F.sum("_mph") / F.sum("readings")).alias("site_mean_mph"),
        (F.sum("_vol") / F.sum("readings")).alias("site_mean_volume"),
    )
    joined = hourly.join(site, "site").select(
        "site",
        "hour",
        (F.col("_mph") / F.col("readings")).alias("mean_mph"),
        (F.col("_vol") / F.col("readings")).alias("mean_volume"),
        "site_mean_mph",
        "site_mean_volume",
        "readings",
    )
    return joined.filter(
        (F.col("mean_mph") < F.lit(CONGESTED_SPEED_SHARE) * F.col("site_mean_mph"))
        & (F.col("mean_volume") > F.col("site_mean_volume"))
    )


def band_total_mismatch(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean readings whose total differs from the sum of the four length bands.

    A sum or difference outside the int range is NULL; the row is still reported.
    """
    return band_mismatches(clean_readings(spark, tables_dir, clean))


def band_mismatches(clean: DataFrame) -> DataFrame:
    """Rows of the clean table whose total differs from the sum of the four length bands."""
    band_sum = sum((F.col(f"`{b}`").cast("bigint") for b in CLEAN_BANDS[1:]), F.col(f"`{CLEAN_BANDS[0]}`").cast("bigint"))
    return (
        clean.withColumn("band_sum", band_sum)
        .filter(F.col("TotalVolume") != F.col("band_sum"))
        .select(
            "SiteName",
            "ReportDate",
            "TimeInterval",
            F.col("band_sum").try_cast("int").alias("band_sum"),
            "TotalVolume",
            (F.col("TotalVolume") - F.col("band_sum")).try_cast("int").alias("difference"),
        )
    )


def sensor_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, blank rows, rows without total, without speed, with a bad date, and clean rows."""
    typed = sensor_reports(spark, tables_dir).select(
        "source_file",
        F.col("site_name"),
        iso_date_prefix("report_date").alias("report_date"),
        F.col("time_period_ending"),
        *[lenient_int(c).alias(c) for c in INT_FIELDS],
    )
    blank = F.lit(True)
    for c in [*BAND_FIELDS, "total_volume", "avg_mph"]:
        blank = blank & F.col(c).isNull()
    clean = F.col("site_name").isNotNull() & F.col("report_date").isNotNull() & is_clock("time_period_ending")
    for c in INT_FIELDS:
        clean = clean & F.col(c).isNotNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(blank).alias("blank_rows"),
        count_if(F.col("total_volume").isNull()).alias("null_total_rows"),
        count_if(F.col("avg_mph").isNull() & F.col("total_volume").isNotNull()).alias(
            "missing_speed_rows"
        ),
        count_if(F.col("report_date").isNull()).alias("bad_date_rows"),
        count_if(clean).alias("clean_rows"),
    )


def late_readings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report month: readings, readings landed more than 7 days after their date, worst lag in days."""
    raw = sensor_reports(spark, tables_dir)
    dated = raw.select(
        iso_date_prefix("report_date").alias("d"), F.col("ingested_at").cast("timestamp_ntz").alias("at")
    ).filter(F.col("d").isNotNull())
    # Whole days from the report date's midnight to landing, rounded down: the calendar-day
    # difference between the landing date and the report date (no time zone involved).
    lag_days = F.datediff(F.col("at").cast("date"), F.col("d"))
    return (
        dated.withColumn("lag_days", lag_days)
        .groupBy(F.year("d").alias("year"), F.month("d").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("lag_days") > 7, 1).otherwise(0)).cast("bigint").alias("late_rows"),
            F.max("lag_days").alias("max_lag_days"),
        )
        .orderBy("year", "month")
    )


def readings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings with exact repeated rows removed (all columns compared, NULL equal to NULL)."""
    return sensor_reports(spark, tables_dir).distinct()


# --- Reference SQL (DuckDB) used by the tests ---------------------------------------------------

VOLUME_BY_MONTH_SQL = f"""
SELECT "ReportDateMonth", CAST(sum("TotalVolume") AS BIGINT) AS "TotalVolume"
FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1 ORDER BY 1
"""

MEAN_VOLUME_BY_WEEKDAY_SQL = f"""
SELECT "ReportDateWeekday", avg("TotalVolume") AS "TotalVolume"
FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1 ORDER BY 1
"""

VOLUME_BY_MONTH_TYPED_SQL = f"""
SELECT CAST(month(report_date) AS INTEGER) AS "Month", CAST(sum(total_volume) AS BIGINT) AS "TotalVolume"
FROM ({TYPED_READINGS_SQL}) t GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SMALL_VS_LARGE_BY_HOUR_SQL = f"""
SELECT CASE WHEN h = 0 THEN 24 ELSE h END AS "Hour",
       CAST(sum(count_0_520_cm) AS BIGINT) AS "Small", CAST(sum(count_over_1160_cm) AS BIGINT) AS "Large"
FROM (SELECT *, CASE WHEN regexp_matches(time_period_ending, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
                     THEN CAST(substr(time_period_ending, 1, 2) AS INTEGER) END AS h
      FROM ({TYPED_READINGS_SQL}) t) x
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MONTHLY_CLEAN_VS_TYPED_SQL = f"""
SELECT COALESCE(c.m, t.m) AS month, c.total AS clean_total, t.total AS typed_total,
       t.total - c.total AS difference
FROM (SELECT "ReportDateMonth" AS m, CAST(sum("TotalVolume") AS BIGINT) AS total
      FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1) c
FULL OUTER JOIN (SELECT CAST(month(report_date) AS INTEGER) AS m, CAST(sum(total_volume) AS BIGINT) AS total
                 FROM ({TYPED_READINGS_SQL}) t GROUP BY 1) t
ON c.m = t.m
"""

NULL_TOTAL_AUDIT_SQL = (
    "SELECT site_name, report_date, time_interval, total_volume, source_file "
    f"FROM sensor_reports WHERE ({duck_int('total_volume')}) IS NULL"
)

CALENDAR_FIELDS_NAMED_SQL = f"""
SELECT "SiteName", "TimeInterval", "ReportDate", "ReportDateYear", "ReportDateMonth", "ReportDateDay",
       strftime("ReportDate", '%a') AS "ReportDateWeekday"
FROM ({CLEAN_READINGS_SQL}) c
"""

TOP_SITES_BY_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, site) AS INTEGER) AS rank, site, total AS "TotalVolume"
FROM (SELECT trim("SiteName") AS site, CAST(sum("TotalVolume") AS BIGINT) AS total
      FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1) s
ORDER BY total DESC, site LIMIT 10
"""

SITE_DAILY_VOLUME_SQL = f"""
SELECT trim("SiteName") AS site, "ReportDate" AS report_date,
       CAST(sum("TotalVolume") AS BIGINT) AS total_volume, count(*) AS readings
FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1, 2
"""

MEAN_SPEED_BY_HOUR_SQL = f"""
SELECT "TimePeriodEndingHour" AS hour, avg("Avgmph") AS mean_mph, count(*) AS readings
FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1 ORDER BY 1
"""

WEEKDAY_HOUR_VOLUME_GRID_SQL = f"""
SELECT "ReportDateWeekday" AS weekday,
       {", ".join(f'CAST(sum(CASE WHEN "TimePeriodEndingHour" = {h} THEN "TotalVolume" END) AS BIGINT) AS h{h:02d}' for h in range(24))}
FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1 ORDER BY 1
"""

HEAVY_SHARE_BY_MONTH_SQL = f"""
SELECT year, month, vehicles, heavy, CASE WHEN vehicles <> 0 THEN heavy / vehicles END AS heavy_share
FROM (SELECT "ReportDateYear" AS year, "ReportDateMonth" AS month,
             CAST(sum(CAST("0-520cm" AS BIGINT) + "521-660cm" + "661-1160cm" + "1160+cm") AS BIGINT) AS vehicles,
             CAST(sum(CAST("661-1160cm" AS BIGINT) + "1160+cm") AS BIGINT) AS heavy
      FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1, 2) t
ORDER BY 1, 2
"""

YEAR_OVER_YEAR_MONTHLY_VOLUME_SQL = f"""
SELECT month, total_2019, total_2020,
       CASE WHEN total_2019 <> 0 THEN (total_2020 - total_2019) / total_2019 END AS change
FROM (SELECT "ReportDateMonth" AS month,
             CAST(sum(CASE WHEN "ReportDateYear" = 2019 THEN "TotalVolume" END) AS BIGINT) AS total_2019,
             CAST(sum(CASE WHEN "ReportDateYear" = 2020 THEN "TotalVolume" END) AS BIGINT) AS total_2020
      FROM ({CLEAN_READINGS_SQL}) c WHERE "ReportDateYear" IN (2019, 2020) GROUP BY 1) t
ORDER BY 1
"""

SITE_MONTHLY_RANK_SQL = f"""
SELECT year, month, site, total_volume,
       CAST(row_number() OVER (PARTITION BY year, month ORDER BY total_volume DESC, site) AS INTEGER) AS rank
FROM (SELECT "ReportDateYear" AS year, "ReportDateMonth" AS month, trim("SiteName") AS site,
             CAST(sum("TotalVolume") AS BIGINT) AS total_volume
      FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1, 2, 3) t
"""

PEAK_HOUR_BY_SITE_SQL = f"""
SELECT site, hour AS peak_hour, mean_volume, readings FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY mean_volume DESC, hour) AS rn
  FROM (SELECT trim("SiteName") AS site, "TimePeriodEndingHour" AS hour,
               avg("TotalVolume") AS mean_volume, count(*) AS readings
        FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1, 2) h) r
WHERE rn = 1
"""

BAND_TOTAL_MISMATCH_SQL = f"""
SELECT "SiteName", "ReportDate", "TimeInterval",
       "0-520cm" + "521-660cm" + "661-1160cm" + "1160+cm" AS band_sum, "TotalVolume",
       "TotalVolume" - ("0-520cm" + "521-660cm" + "661-1160cm" + "1160+cm") AS difference
FROM ({CLEAN_READINGS_SQL}) c
WHERE "TotalVolume" <> "0-520cm" + "521-660cm" + "661-1160cm" + "1160+cm"
"""

LATE_READINGS_BY_MONTH_SQL = """
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS rows,
       CAST(sum(CASE WHEN lag_days > 7 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (SELECT d, CAST(floor((epoch_us(ingested_at) - epoch_us(CAST(d AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS lag_days
      FROM (SELECT TRY_CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) AS d, ingested_at
            FROM sensor_reports) s
      WHERE d IS NOT NULL) t
GROUP BY 1, 2 ORDER BY 1, 2
"""

READINGS_DEDUP_SQL = "SELECT DISTINCT * FROM sensor_reports"

LENGTH_VOLUME_BY_MONTH_SQL = f"""
SELECT "ReportDateMonth", CAST(sum("0-520cm") AS BIGINT) AS "0-520cm", CAST(sum("521-660cm") AS BIGINT) AS "521-660cm",
       CAST(sum("661-1160cm") AS BIGINT) AS "661-1160cm", CAST(sum("1160+cm") AS BIGINT) AS "1160+cm"
FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1 ORDER BY 1
"""

LENGTH_MEAN_BY_HOUR_SQL = f"""
SELECT "TimePeriodEndingHour", avg("0-520cm") AS "0-520cm", avg("521-660cm") AS "521-660cm",
       avg("661-1160cm") AS "661-1160cm", avg("1160+cm") AS "1160+cm"
FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1 ORDER BY 1
"""

BUSIEST_WEEKDAYS_SQL = f"""
SELECT strftime(report_date, '%a') AS "Weekday", CAST(sum(total_volume) AS BIGINT) AS "TotalVolume"
FROM ({TYPED_READINGS_SQL}) t GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1
"""

SENSOR_QUALITY_BY_FILE_SQL = f"""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE count_0_520_cm IS NULL AND count_521_660_cm IS NULL AND count_661_1160_cm IS NULL
                        AND count_over_1160_cm IS NULL AND total_volume IS NULL AND avg_mph IS NULL) AS blank_rows,
       count(*) FILTER (WHERE total_volume IS NULL) AS null_total_rows,
       count(*) FILTER (WHERE avg_mph IS NULL AND total_volume IS NOT NULL) AS missing_speed_rows,
       count(*) FILTER (WHERE report_date IS NULL) AS bad_date_rows,
       count(*) FILTER (WHERE site_name IS NOT NULL AND report_date IS NOT NULL AND clock_ok AND time_interval IS NOT NULL
                        AND count_0_520_cm IS NOT NULL AND count_521_660_cm IS NOT NULL AND count_661_1160_cm IS NOT NULL
                        AND count_over_1160_cm IS NOT NULL AND total_volume IS NOT NULL AND avg_mph IS NOT NULL) AS clean_rows
FROM (SELECT source_file, site_name, {DUCK_DATE} AS report_date,
             coalesce(regexp_matches(time_period_ending, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'), false) AS clock_ok,
             {", ".join(f"{duck_int(c)} AS {c}" for c in INT_FIELDS)}
      FROM sensor_reports) t
GROUP BY 1
"""

CONGESTED_HOURS_BY_SITE_SQL = f"""
WITH c AS (SELECT trim("SiteName") AS site, "TimePeriodEndingHour" AS hour, "Avgmph", "TotalVolume"
           FROM ({CLEAN_READINGS_SQL}) x),
h AS (SELECT site, hour, count(*) AS readings, avg("Avgmph") AS mean_mph, avg("TotalVolume") AS mean_volume
      FROM c GROUP BY 1, 2),
s AS (SELECT site, avg("Avgmph") AS site_mean_mph, avg("TotalVolume") AS site_mean_volume FROM c GROUP BY 1)
SELECT h.site, h.hour, h.mean_mph, h.mean_volume, s.site_mean_mph, s.site_mean_volume, h.readings
FROM h JOIN s ON h.site = s.site
WHERE h.mean_mph < 0.9 * s.site_mean_mph AND h.mean_volume > s.site_mean_volume
"""
