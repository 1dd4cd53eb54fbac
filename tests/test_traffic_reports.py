"""Traffic reports against independent SQL over the same tables, on regular and odd data."""

from __future__ import annotations

import pytest

from tarmac.plans import readings, traffic
from tests.compare import assert_matches_sql

CASES = [
    (traffic.volume_by_month, traffic.VOLUME_BY_MONTH_SQL, True),
    (traffic.mean_volume_by_weekday, traffic.MEAN_VOLUME_BY_WEEKDAY_SQL, True),
    (traffic.volume_by_month_typed, traffic.VOLUME_BY_MONTH_TYPED_SQL, True),
    (traffic.small_vs_large_by_hour, traffic.SMALL_VS_LARGE_BY_HOUR_SQL, True),
    (traffic.monthly_clean_vs_typed, traffic.MONTHLY_CLEAN_VS_TYPED_SQL, False),
    (traffic.null_total_audit, traffic.NULL_TOTAL_AUDIT_SQL, False),
    (traffic.calendar_fields_named, traffic.CALENDAR_FIELDS_NAMED_SQL, False),
    (traffic.top_sites_by_volume, traffic.TOP_SITES_BY_VOLUME_SQL, True),
    (traffic.site_daily_volume, traffic.SITE_DAILY_VOLUME_SQL, False),
    (traffic.mean_speed_by_hour, traffic.MEAN_SPEED_BY_HOUR_SQL, True),
    (traffic.weekday_hour_volume_grid, traffic.WEEKDAY_HOUR_VOLUME_GRID_SQL, True),
    (traffic.heavy_share_by_month, traffic.HEAVY_SHARE_BY_MONTH_SQL, True),
    (traffic.year_over_year_monthly_volume, traffic.YEAR_OVER_YEAR_MONTHLY_VOLUME_SQL, True),
    (traffic.site_monthly_rank, traffic.SITE_MONTHLY_RANK_SQL, False),
    (traffic.peak_hour_by_site, traffic.PEAK_HOUR_BY_SITE_SQL, False),
    (traffic.band_total_mismatch, traffic.BAND_TOTAL_MISMATCH_SQL, False),
    (traffic.late_readings_by_month, traffic.LATE_READINGS_BY_MONTH_SQL, True),
    (traffic.readings_dedup, traffic.READINGS_DEDUP_SQL, False),
    (traffic.length_volume_by_month, traffic.LENGTH_VOLUME_BY_MONTH_SQL, True),
    (traffic.length_mean_by_hour, traffic.LENGTH_MEAN_BY_HOUR_SQL, True),
    (traffic.busiest_weekdays, traffic.BUSIEST_WEEKDAYS_SQL, True),
    (traffic.sensor_quality_by_file, traffic.SENSOR_QUALITY_BY_FILE_SQL, False),
    (traffic.congested_hours_by_site, traffic.CONGESTED_HOURS_BY_SITE_SQL, False),
    (readings.sensor_reports_typed, readings.TYPED_READINGS_SQL, False),
    (readings.sensor_reports_prepare, readings.CLEAN_READINGS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, tables_dir, duck, job, sql, ordered):
    assert_matches_sql(job(spark, tables_dir), duck, sql, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), odd_duck, sql, ordered)
