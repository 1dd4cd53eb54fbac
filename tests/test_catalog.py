"""Catalog jobs: typed load with quarantine, and the database lifecycle."""

from __future__ import annotations

from tarmac.plans import catalog_jobs
from tests.compare import assert_matches_sql, assert_same_rows


def test_persons_load_matches_sql(spark, tables_dir, duck, odd_dir, odd_duck):
    assert_matches_sql(catalog_jobs.persons_catalog_load(spark, tables_dir), duck, catalog_jobs.PERSONS_CATALOG_LOAD_SQL)
    assert_matches_sql(catalog_jobs.persons_catalog_load(spark, odd_dir), odd_duck, catalog_jobs.PERSONS_CATALOG_LOAD_SQL)


def test_loading_again_replaces_the_rows(spark, tables_dir, tmp_path):
    from tarmac.sources import catalog

    catalog.create_database(spark, "reload_test", str(tmp_path / "db"))
    counts = [catalog_jobs.persons_catalog_load(spark, tables_dir, "reload_test").count() for _ in range(2)]
    assert counts[0] == counts[1] > 0
    catalog.drop_database(spark, "reload_test", cascade=True)


def test_quarantine_names_the_broken_rule(spark):
    # Made-up staged rows: one too-long name, one impossible date, one 12-digit phone, one good row.
    staged = spark.createDataFrame(
        [("x" * 51, None, None), ("Ann", "2019-02-30", "01234567890"), ("Bo", None, "012345678901"), ("Cy", "2000-01-31", None)],
        "name string, birth_date string, phone string",
    )
    valid, bad = catalog_jobs.split_valid(staged)
    assert [r.name for r in valid.collect()] == ["Cy"]
    rules = sorted(r.failed_rule for r in bad.collect())
    assert rules == [
        "birth_date is not a calendar date written yyyy-MM-dd",
        "name longer than 50 characters",
        "phone longer than 11 characters",
    ]


def test_lifecycle_reports_state_and_repeats(spark, tables_dir, duck):
    valid = duck.sql(f"SELECT count(*) FROM ({catalog_jobs.PERSONS_CATALOG_LOAD_SQL})").fetchall()[0][0]
    expected = [
        (1, "drop_database", False, False, None),
        (2, "create_database", True, False, None),
        (3, "create_table", True, True, 0),
        (4, "insert", True, True, valid),
        (5, "drop_table", True, False, None),
        (6, "drop_database", False, False, None),
    ]
    for _ in range(2):
        assert_same_rows(catalog_jobs.catalog_database_lifecycle(spark, tables_dir, "lifecycle_test"), expected, ordered=True)


def test_catalog_operations_keep_their_guards(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    from tarmac.sources import catalog

    catalog.create_database(spark, "guards_test", str(tmp_path / "db"))
    catalog.create_table(spark, "guards_test.t", {"name": "VARCHAR(3)"})
    catalog.create_table(spark, "guards_test.t", {"name": "VARCHAR(3)"})
    with pytest.raises(AnalysisException):
        catalog.create_table(spark, "guards_test.t", {"name": "VARCHAR(3)"}, if_not_exists=False)
    with pytest.raises(Exception):
        catalog.insert_rows(spark.createDataFrame([("abcd",)], "name string"), "guards_test.t", {"name": "VARCHAR(3)"})
    assert catalog.table_rows(spark, "guards_test.t") == 0
    with pytest.raises(AnalysisException):
        catalog.drop_database(spark, "guards_test")
    catalog.drop_table(spark, "guards_test.t")
    catalog.drop_table(spark, "guards_test.t")
    assert catalog.table_rows(spark, "guards_test.t") is None
    catalog.drop_database(spark, "guards_test")
    assert not spark.catalog.databaseExists("guards_test")
