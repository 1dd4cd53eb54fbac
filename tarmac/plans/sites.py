"""Site metadata: the current directory, the status history, and volume by site with location.

Fetched documents are kept as raw JSON text. They are parsed once into Spark's semi-structured
variant type: invalid or truncated documents parse to NULL and are skipped, and each field is
read with its own type, so a missing or null field gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.lookups import bounded_broadcast
from tarmac.plans.readings import CLEAN_READINGS_SQL, clean_readings
from tarmac.plans.traffic import with_site
from tarmac.session import read_table

# Document fields read into the directory, with their types.
DOC_FIELDS = {
    "name": "string",
    "description": "string",
    "latitude": "double",
    "longitude": "double",
    "status": "string",
    "lanes": "int",
}


def parsed_docs(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Documents that parse as a JSON object, with their fields as typed columns."""
    parsed = docs.withColumn("_v", F.try_parse_json(doc_col))
    is_object = F.schema_of_variant(F.col("_v")).startswith("OBJECT")
    fields = {name: F.try_variant_get("_v", f"$.{name}", kind) for name, kind in DOC_FIELDS.items()}
    return parsed.filter(F.col("_v").isNotNull() & is_object).withColumns(fields).drop("_v", doc_col)


def latest_per_key(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """For each ``key``, the values of ``cols`` from its row with the largest ``order``.

    A plain aggregate (max by order) rather than a window, so it combines partially on each
    task and a key with many rows is never gathered in one place.
    """
    latest = df.groupBy(key).agg(F.max_by(F.struct(order, *cols), F.col(order)).alias("_l"))
    return latest.select(key, *[F.col(f"_l.{c}").alias(c) for c in [order, *cols]])


def directory(docs: DataFrame) -> DataFrame:
    """One row per site: its latest valid document's fields."""
    return latest_per_key(parsed_docs(docs), "site_id", "fetched_at", list(DOC_FIELDS))


def status_periods(docs: DataFrame) -> DataFrame:
    """Runs of consecutive fetches with the same status per site (NULL being a status of its own)."""
    valid = parsed_docs(docs).select("site_id", "fetched_at", "status")
    by_time = Window.partitionBy("site_id").orderBy("fetched_at")
    prev = F.lag("status").over(by_time)
    first = F.row_number().over(by_time) == 1
    changed = first | ~F.coalesce(prev.eqNullSafe(F.col("status")), F.lit(False))
    marked = valid.withColumn("_new", changed.cast("int"))
    numbered = marked.withColumn("_period", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    periods = numbered.groupBy("site_id", "_period").agg(
        F.first("status").alias("status"), F.min("fetched_at").alias("valid_from")
    )
    later = Window.partitionBy("site_id").orderBy("valid_from")
    next_from: Column = F.lead("valid_from").over(later)
    return periods.select(
        "site_id",
        "status",
        "valid_from",
        next_from.alias("valid_to"),
        next_from.isNull().alias("is_current"),
    )


# --- Jobs ------------------------------------------------------------------------------------


def site_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current site directory: one row per site from its latest valid document."""
    return directory(read_table(spark, tables_dir, "site_docs"))


def site_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of status periods per site from repeated document fetches."""
    return status_periods(read_table(spark, tables_dir, "site_docs"))


def site_volume_with_location(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Total clean volume per site with the site's id, location and status from the directory."""
    totals = (
        with_site(clean_readings(spark, tables_dir, clean))
        .groupBy("site")
        .agg(F.sum("TotalVolume").alias("total_volume"))
    )
    sites = directory(read_table(spark, tables_dir, "site_docs")).select(
        "site_id", "name", "latitude", "longitude", "status"
    )
    joined = totals.join(bounded_broadcast(sites), totals["site"] == sites["name"], "left")
    return joined.select("site", "site_id", "latitude", "longitude", "status", "total_volume")


# --- Reference SQL (DuckDB) used by the tests ---------------------------------------------------

_DUCK_VALID_DOCS = """
SELECT site_id, fetched_at, doc->>'$.name' AS name, doc->>'$.description' AS description,
       TRY_CAST(doc->>'$.latitude' AS DOUBLE) AS latitude, TRY_CAST(doc->>'$.longitude' AS DOUBLE) AS longitude,
       doc->>'$.status' AS status, TRY_CAST(doc->>'$.lanes' AS INTEGER) AS lanes
FROM site_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
"""

SITE_DIRECTORY_SQL = f"""
SELECT site_id, fetched_at, name, description, latitude, longitude, status, lanes FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY fetched_at DESC) AS rn FROM ({_DUCK_VALID_DOCS}) d
) t WHERE rn = 1
"""

SITE_STATUS_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT site_id, fetched_at, status FROM ({_DUCK_VALID_DOCS}) d),
m AS (SELECT *, CASE WHEN lag(status) OVER w IS NOT DISTINCT FROM status AND row_number() OVER w > 1
                     THEN 0 ELSE 1 END AS new FROM v WINDOW w AS (PARTITION BY site_id ORDER BY fetched_at)),
g AS (SELECT *, sum(new) OVER (PARTITION BY site_id ORDER BY fetched_at ROWS UNBOUNDED PRECEDING) AS period FROM m),
p AS (SELECT site_id, period, any_value(status) AS status, min(fetched_at) AS valid_from FROM g GROUP BY 1, 2)
SELECT site_id, status, valid_from, lead(valid_from) OVER (PARTITION BY site_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY site_id ORDER BY valid_from) IS NULL AS is_current
FROM p
"""

SITE_VOLUME_WITH_LOCATION_SQL = f"""
SELECT t.site, d.site_id, d.latitude, d.longitude, d.status, t.total_volume
FROM (SELECT trim("SiteName") AS site, CAST(sum("TotalVolume") AS BIGINT) AS total_volume
      FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1) t
LEFT JOIN ({SITE_DIRECTORY_SQL}) d ON t.site = d.name
"""
