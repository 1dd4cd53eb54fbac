"""Catalog jobs: typed person rows, clean readings under plain names, and a database lifecycle check."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.columns import rename
from tarmac.plans.readings import CLEAN_READINGS_SQL, clean_readings
from tarmac.session import new_work_dir, read_table
from tarmac.sources.catalog import (
    create_database,
    create_table,
    drop_database,
    drop_table,
    insert_rows,
    publish_rows,
    qualified,
    table_rows,
    type_violations,
)

# Declared columns of the persons table.
PERSONS_COLUMNS = {"name": "VARCHAR(50)", "birth_date": "DATE", "phone": "VARCHAR(11)"}


def split_valid(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: rows that fit the declared types, and the rest with the rule they break."""
    checked = staged.withColumn("failed_rule", type_violations(staged, PERSONS_COLUMNS))
    valid = checked.filter(F.col("failed_rule").isNull()).drop("failed_rule")
    return valid, checked.filter(F.col("failed_rule").isNotNull())


def load_persons(spark: SparkSession, staged: DataFrame, database: str) -> DataFrame:
    """Create ``database.persons`` if absent, quarantine invalid rows, load the rest, read the table back.

    A load replaces what an earlier one put into both tables. Each table has its old rows until all
    its new ones are saved; the persons come last, so a load that fails leaves them as they were.
    """
    table = f"{database}.persons"
    valid, quarantined = split_valid(staged)
    publish_rows(quarantined, f"{database}.persons_quarantine")
    publish_rows(valid, table, PERSONS_COLUMNS)
    return spark.table(qualified(table))


def persons_catalog_load(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Load the staged persons rows into a typed catalog table and return the table's rows.

    Without ``database`` a fresh database is created under the shared checkpoint folder, so
    each run starts from an empty table.
    """
    if database is None:
        database = f"persons_{uuid.uuid4().hex[:12]}"
        create_database(spark, database, new_work_dir(spark, database))
    return load_persons(spark, read_table(spark, tables_dir, "persons"), database)


# Plain names for the clean table's columns, which SQL users otherwise have to quote.
PLAIN_NAMES = {
    "sitename": "site_name",
    "reportdate": "report_date",
    "timeperiodending": "time_period_ending",
    "timeinterval": "time_interval",
    "0-520cm": "count_0_520_cm",
    "521-660cm": "count_521_660_cm",
    "661-1160cm": "count_661_1160_cm",
    "1160+cm": "count_over_1160_cm",
    "totalvolume": "total_volume",
    "avgmph": "avg_mph",
    "reportdateyear": "report_year",
    "reportdatemonth": "report_month",
    "reportdateday": "report_day",
    "reportdateweekday": "report_weekday",
    "timeperiodendinghour": "ending_hour",
}


def publish_readings(clean: DataFrame, database: str, table: str, names: Mapping[str, str] = PLAIN_NAMES) -> DataFrame:
    """Publish clean readings as ``database.table`` with columns renamed by ``names``, and read the table back.

    Old names match whatever their case. Names that would clash or are missing stop the job before
    anything is written. Publishing again replaces the rows.
    """
    spark = clean.sparkSession
    renamed = rename(clean, names)
    create_database(spark, database)
    publish_rows(renamed, f"{database}.{table}")
    return spark.table(qualified(f"{database}.{table}"))


def readings_catalog_publish(
    spark: SparkSession, tables_dir: str, database: str = "traffic", table: str = "readings"
) -> DataFrame:
    """The clean readings as a catalog table that SQL users can query without quoting."""
    return publish_readings(clean_readings(spark, tables_dir), database, table)


def catalog_database_lifecycle(
    spark: SparkSession, tables_dir: str, database: str | None = None
) -> DataFrame:
    """Drop, create, fill, read and drop a database and table, reporting catalog state after each step.

    Without ``database`` the name is new, so runs at the same time don't meet.
    """
    database = database or f"lifecycle_{uuid.uuid4().hex[:12]}"
    table = f"{database}.persons"
    staged = read_table(spark, tables_dir, "persons")
    state = []

    def record(step: str) -> None:
        exists = spark.catalog.databaseExists(database)
        has_table = exists and spark.catalog.tableExists(table)
        rows = table_rows(spark, table) if has_table else None
        state.append((len(state) + 1, step, exists, has_table, rows))

    drop_database(spark, database, cascade=True)
    record("drop_database")
    create_database(spark, database, new_work_dir(spark, database))
    record("create_database")
    create_table(spark, table, PERSONS_COLUMNS)
    record("create_table")
    valid, _ = split_valid(staged)
    insert_rows(valid, table, PERSONS_COLUMNS)
    record("insert")
    drop_table(spark, table)
    record("drop_table")
    drop_database(spark, database)
    record("drop_database")
    return spark.createDataFrame(
        state, "step_no int, step string, database_exists boolean, table_exists boolean, rows bigint"
    )


# --- Reference SQL (DuckDB) used by the tests ---------------------------------------------------

PERSONS_CATALOG_LOAD_SQL = """
SELECT name, CAST(birth_date AS DATE) AS birth_date, phone FROM persons
WHERE (name IS NULL OR length(name) <= 50)
  AND (phone IS NULL OR length(phone) <= 11)
  AND (birth_date IS NULL OR (regexp_matches(birth_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                              AND TRY_CAST(birth_date AS DATE) IS NOT NULL))
"""

READINGS_CATALOG_PUBLISH_SQL = f"""
SELECT {", ".join(f'"{old}" AS {new}' for old, new in PLAIN_NAMES.items())} FROM ({CLEAN_READINGS_SQL}) c
"""
