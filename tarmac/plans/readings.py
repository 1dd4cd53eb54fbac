"""Road-sensor readings: the typed and the clean table every traffic report starts from.

Landed report rows arrive with every field as text. Two views are built from them:

* **typed** keeps every row and parses the measures leniently (junk becomes NULL), for
  exploratory reports that want to see incomplete rows;
* **clean** additionally drops any row with one of the ten report fields missing, attaches the
  clock to the report date and adds calendar columns; this is the table saved as Parquet.

Both are single narrow projections over the scan: no shuffle, and the column set read from
the files is exactly the fields used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import expand_calendar
from tarmac.functions.parsing import at_clock, blank_to_null, iso_date_prefix, lenient_int
from tarmac.operators.columns import drop_incomplete, sanitize_names
from tarmac.session import read_table
from tarmac.sources.files import read_parquet, write_parquet

# The ten report fields: name in the landed table -> name used by the report API and files.
REPORT_FIELDS = {
    "site_name": "Site Name",
    "report_date": "Report Date",
    "time_period_ending": "Time Period Ending",
    "time_interval": "Time Interval",
    "count_0_520_cm": "0 - 520 cm",
    "count_521_660_cm": "521 - 660 cm",
    "count_661_1160_cm": "661 - 1160 cm",
    "count_over_1160_cm": "1160+ cm",
    "total_volume": "Total Volume",
    "avg_mph": "Avg mph",
}
# Report fields holding whole numbers.
INT_FIELDS = [
    "time_interval",
    "count_0_520_cm",
    "count_521_660_cm",
    "count_661_1160_cm",
    "count_over_1160_cm",
    "total_volume",
    "avg_mph",
]
BAND_FIELDS = ["count_0_520_cm", "count_521_660_cm", "count_661_1160_cm", "count_over_1160_cm"]
# Column names of the clean table, in saved order.
CLEAN_COLUMNS = [
    "SiteName",
    "ReportDate",
    "TimePeriodEnding",
    "TimeInterval",
    "0-520cm",
    "521-660cm",
    "661-1160cm",
    "1160+cm",
    "TotalVolume",
    "Avgmph",
    "ReportDateYear",
    "ReportDateMonth",
    "ReportDateDay",
    "ReportDateWeekday",
    "TimePeriodEndingHour",
]
CLEAN_BANDS = ["0-520cm", "521-660cm", "661-1160cm", "1160+cm"]


def sensor_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_reports")


def typed_readings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every landed row with measures as int, the date as a date and the clock as text (blank -> NULL).

    Columns named in ``keep`` are carried through unchanged after the others.
    """
    return raw.select(
        F.col("site_name"),
        iso_date_prefix("report_date").alias("report_date"),
        blank_to_null("time_period_ending").alias("time_period_ending"),
        *[lenient_int(c).alias(c) for c in INT_FIELDS],
        *keep,
    )


def prepare_reports(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The clean table: parse, drop incomplete rows, clean names, add calendar columns.

    Fields are first given their report names, cast leniently, and the clock is attached to
    the report date as a timestamp without time zone. Rows with any of the ten fields NULL are
    dropped; repeats are kept. Spaces are removed from the names (``0 - 520 cm`` ->
    ``0-520cm``) and year, month, day, weekday (1 = Sunday) and hour (0-23) are added.
    Columns named in ``keep`` are carried through unchanged after the clean columns.
    """
    report_date = iso_date_prefix("report_date")
    fields = F.struct(
        F.col("site_name").alias(REPORT_FIELDS["site_name"]),
        report_date.alias(REPORT_FIELDS["report_date"]),
        at_clock(report_date, "time_period_ending").alias(REPORT_FIELDS["time_period_ending"]),
        F.transform(F.array(*INT_FIELDS), lenient_int).alias("_ints"),
    )
    # Unpacked as a one-row table, the fields are parsed once, and not again to filter by them.
    parsed = raw.select(*keep, F.inline(F.array(fields)))
    typed = parsed.withColumns({REPORT_FIELDS[c]: F.col("_ints")[i] for i, c in enumerate(INT_FIELDS)})
    clean = sanitize_names(drop_incomplete(typed, list(REPORT_FIELDS.values())))
    return expand_calendar(clean, "ReportDate", "TimePeriodEnding").select(*CLEAN_COLUMNS, *keep)


def clean_readings(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The clean table that a report starts from: ``clean`` where it is given, else parsed from the landed rows.

    Every report on clean readings takes ``clean``, so many reports can share one saved table.
    """
    return clean if clean is not None else prepare_reports(sensor_reports(spark, tables_dir))


def save_clean_readings(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Parse the landed rows once, save the clean table at ``path``, and return it read back."""
    write_parquet(clean_readings(spark, tables_dir), path)
    return read_parquet(spark, path)


def sensor_reports_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings: every landed row kept, measures parsed leniently."""
    return typed_readings(sensor_reports(spark, tables_dir))


def sensor_reports_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean readings table (15 columns), as saved for the reports."""
    return clean_readings(spark, tables_dir)


# --- Reference SQL (DuckDB) used by the tests -------------------------------------------------


def duck_int(col: str) -> str:
    """DuckDB form of :func:`tarmac.functions.parsing.lenient_int`."""
    t = f"trim({col}, ' ')"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
        f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?', 0) || '0' || "
        f"regexp_extract({t}, '^[+-]?([0-9]*)', 1) AS INTEGER) END"
    )


DUCK_DATE = "TRY_CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE)"
DUCK_CLOCK_OK = "regexp_matches(time_period_ending, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')"

TYPED_READINGS_SQL = f"""
SELECT site_name, {DUCK_DATE} AS report_date,
       CASE WHEN time_period_ending <> '' THEN time_period_ending END AS time_period_ending,
       {", ".join(f"{duck_int(c)} AS {c}" for c in INT_FIELDS)}
FROM sensor_reports
"""


def clean_readings_sql(table: str = "sensor_reports", keep: str = "") -> str:
    """DuckDB form of :func:`prepare_reports` over ``table``; ``keep`` lists extra columns to carry."""
    extra = f", {keep}" if keep else ""
    return f"""
SELECT "SiteName", "ReportDate", "TimePeriodEnding", "TimeInterval", "0-520cm", "521-660cm",
       "661-1160cm", "1160+cm", "TotalVolume", "Avgmph",
       CAST(year("ReportDate") AS INTEGER) AS "ReportDateYear",
       CAST(month("ReportDate") AS INTEGER) AS "ReportDateMonth",
       CAST(day("ReportDate") AS INTEGER) AS "ReportDateDay",
       CAST(dayofweek("ReportDate") + 1 AS INTEGER) AS "ReportDateWeekday",
       CAST(hour("TimePeriodEnding") AS INTEGER) AS "TimePeriodEndingHour"{extra}
FROM (
  SELECT site_name AS "SiteName", {DUCK_DATE} AS "ReportDate",
         CASE WHEN {DUCK_CLOCK_OK} THEN {DUCK_DATE} + CAST(time_period_ending AS TIME) END AS "TimePeriodEnding",
         {duck_int("time_interval")} AS "TimeInterval",
         {duck_int("count_0_520_cm")} AS "0-520cm",
         {duck_int("count_521_660_cm")} AS "521-660cm",
         {duck_int("count_661_1160_cm")} AS "661-1160cm",
         {duck_int("count_over_1160_cm")} AS "1160+cm",
         {duck_int("total_volume")} AS "TotalVolume",
         {duck_int("avg_mph")} AS "Avgmph"{extra}
  FROM {table}
) t
WHERE "SiteName" IS NOT NULL AND "ReportDate" IS NOT NULL AND "TimePeriodEnding" IS NOT NULL
  AND "TimeInterval" IS NOT NULL AND "0-520cm" IS NOT NULL AND "521-660cm" IS NOT NULL
  AND "661-1160cm" IS NOT NULL AND "1160+cm" IS NOT NULL AND "TotalVolume" IS NOT NULL
  AND "Avgmph" IS NOT NULL
"""


CLEAN_READINGS_SQL = clean_readings_sql()
