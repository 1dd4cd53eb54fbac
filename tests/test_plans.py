"""Physical plans: what Spark runs matters as much as what it returns."""

from __future__ import annotations

from tarmac.plans import readings, traffic
from tarmac.sources.files import write_parquet
from tests.compare import assert_same_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_pipeline_has_no_shuffle(spark, tables_dir):
    plan = plan_text(readings.sensor_reports_prepare(spark, tables_dir))
    assert "Exchange" not in plan


def test_clean_reports_parse_each_field_once(spark, tables_dir):
    for job in (readings.sensor_reports_prepare, traffic.volume_by_month, traffic.site_monthly_rank):
        plan = plan_text(job(spark, tables_dir))
        assert plan.count("transform(array(time_interval") == 1


def test_hourly_band_report_scans_once_and_prunes_columns(spark, tables_dir):
    plan = plan_text(traffic.small_vs_large_by_hour(spark, tables_dir))
    assert plan.count("FileScan parquet") == 1
    assert "source_file" not in plan and "spare_1" not in plan


def test_monthly_report_reads_only_report_fields(spark, tables_dir):
    plan = plan_text(traffic.volume_by_month(spark, tables_dir))
    assert "ingested_at" not in plan and "source_file" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_a_dominant_month_is_written_by_several_tasks(spark, tmp_path):
    """Made-up readings, nearly all of one month; each task writes a file of its own."""
    rows = spark.range(400_000).selectExpr("id", "uuid() note", "if(id % 100 = 0, 2, 1) month")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "2m")
    try:
        write_parquet(rows, str(tmp_path / "out"), partition_by=["month"])
    finally:
        spark.conf.unset(size)
    assert len(list((tmp_path / "out" / "month=1").glob("*.parquet"))) > 2
    assert spark.read.parquet(str(tmp_path / "out")).count() == 400_000


def test_mismatch_of_very_large_bands(spark):
    clean = spark.createDataFrame(
        [("s", None, 1, 2_000_000_000, 2_000_000_000, 0, 0, 5), ("s", None, 2, 1, 1, 1, 1, 4), ("s", None, 3, 1, 1, 1, 1, 5)],
        "SiteName string, ReportDate date, TimeInterval int, `0-520cm` int, `521-660cm` int, `661-1160cm` int, `1160+cm` int, TotalVolume int",
    )
    got = traffic.band_mismatches(clean).select("TimeInterval", "band_sum", "difference")
    assert_same_rows(got, [(1, None, None), (3, 4, 1)])


def test_airport_lookups_never_shuffle_the_flights(spark, tables_dir):
    from tarmac.plans import flights

    airports = flights.airports_table(spark, tables_dir)
    wide = flights.with_airports(flights.flights_table(spark, tables_dir), airports)
    plan = plan_text(wide)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    denorm = plan_text(flights.denormalize_flights(spark, tables_dir))
    assert denorm.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in denorm


def test_top_k_does_not_sort_the_whole_input(spark, tables_dir):
    from tarmac.plans import flights

    plan = plan_text(flights.top_routes_by_flights(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan


def test_reports_aggregate_partially_before_the_shuffle(spark, tables_dir):
    plan = plan_text(traffic.site_monthly_rank(spark, tables_dir))
    assert "partial_sum" in plan
