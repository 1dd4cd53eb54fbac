"""Publishing tables in the catalog: replaced whole or not at all."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tarmac.plans import catalog_jobs
from tarmac.plans.readings import clean_readings
from tarmac.sources.catalog import create_database, publish_rows
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def database(spark):
    return f"published_{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("which", ["regular", "odd"])
def test_published_readings_match_sql_and_are_replaced(spark, tables_dir, odd_dir, duck, odd_duck, database, which):
    folder, con = (tables_dir, duck) if which == "regular" else (odd_dir, odd_duck)
    for names in (catalog_jobs.PLAIN_NAMES, {old.upper(): new for old, new in catalog_jobs.PLAIN_NAMES.items()}):
        got = catalog_jobs.publish_readings(clean_readings(spark, folder), database, "readings", names)
        assert_matches_sql(got, con, catalog_jobs.READINGS_CATALOG_PUBLISH_SQL)
    assert spark.sql(f"SELECT count(total_volume) FROM {database}.readings").first()[0] == got.count()


def test_clashing_names_stop_before_anything_is_written(spark, tables_dir, database):
    names = catalog_jobs.PLAIN_NAMES | {"avgmph": "Total_Volume"}
    with pytest.raises(ValueError, match="collide"):
        catalog_jobs.publish_readings(clean_readings(spark, tables_dir), database, "readings", names)
    assert not spark.catalog.databaseExists(database)


def test_a_failed_run_leaves_the_old_rows(spark, database):
    create_database(spark, database)
    rows = spark.range(3)
    publish_rows(rows, f"{database}.t")
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        publish_rows(broken, f"{database}.t")
    assert_same_rows(spark.table(f"{database}.t"), [(0,), (1,), (2,)])
    # The table may be rebuilt from itself, and take other columns.
    publish_rows(spark.table(f"{database}.t").filter("id > 0"), f"{database}.t")
    assert_same_rows(spark.table(f"{database}.t"), [(1,), (2,)])
    publish_rows(spark.table(f"{database}.t").withColumn("twice", F.col("id") * 2), f"{database}.t")
    assert_same_rows(spark.table(f"{database}.t"), [(1, 2), (2, 4)])
