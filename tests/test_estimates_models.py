"""Estimates and learned models, checked against exact answers computed another way."""

from __future__ import annotations

import math
import os

import pytest

from tarmac.plans import estimates, flights, models
from tarmac.plans.readings import CLEAN_READINGS_SQL
from tests.conftest import data_root, duck_connection


@pytest.mark.parametrize("which", ["regular", "odd"])
def test_sampled_monthly_volume_is_reproducible_and_within_bound(spark, tables_dir, duck, odd_dir, odd_duck, which):
    tables_dir, duck = (tables_dir, duck) if which == "regular" else (odd_dir, odd_duck)
    got = estimates.sampled_monthly_volume(spark, tables_dir)
    first = sorted(got.collect())
    assert first == sorted(estimates.sampled_monthly_volume(spark, tables_dir).collect())
    exact = {
        (y, m): (t, s)
        for y, m, t, s in duck.sql(
            f'SELECT "ReportDateYear", "ReportDateMonth", sum("TotalVolume"), sum("TotalVolume"::DOUBLE ^ 2) '
            f"FROM ({CLEAN_READINGS_SQL}) c GROUP BY 1, 2"
        ).fetchall()
    }
    assert first
    for row in first:
        total, squares = exact[(row.year, row.month)]
        assert abs(row.estimated_total - float(total)) <= 4 * math.sqrt(19 * squares)


@pytest.mark.parametrize("which", ["regular", "odd"])
def test_quantiles_are_values_near_their_exact_rank(spark, tables_dir, duck, odd_dir, odd_duck, which):
    tables_dir, duck = (tables_dir, duck) if which == "regular" else (odd_dir, odd_duck)
    got = estimates.approx_volume_quantiles_by_hour(spark, tables_dir).collect()
    values = {}
    for hour, v in duck.sql(f'SELECT "TimePeriodEndingHour", "TotalVolume" FROM ({CLEAN_READINGS_SQL}) c').fetchall():
        values.setdefault(hour, []).append(v)
    assert {r.hour for r in got} == set(values)
    for row in got:
        ordered = sorted(values[row.hour])
        n = len(ordered)
        assert row.readings == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_distinct_destination_estimates_within_ten_percent(spark, tables_dir, duck):
    got = {r.origin: r for r in flights.approx_distinct_destinations(spark, tables_dir).collect()}
    exact = duck.sql(
        "SELECT origin, count(*), count(DISTINCT destination) FROM flights WHERE origin IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {o for o, _, _ in exact}
    for origin, n, d in exact:
        assert got[origin].flights == n
        assert abs(got[origin].destinations_estimate - d) <= round(0.1 * d)


def test_top_routes_meet_the_heavy_hitter_bounds(spark, tables_dir, duck):
    got = {(r.origin, r.destination): r.estimated_flights for r in flights.approx_top_routes(spark, tables_dir).collect()}
    counts = duck.sql(
        "SELECT origin, destination, count(*) FROM flights WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    n = sum(c for _, _, c in counts)
    for o, d, c in counts:
        if c >= 0.003 * n:
            assert (o, d) in got
        if c < 0.0025 * n:
            assert (o, d) not in got
        if (o, d) in got:
            assert abs(got[(o, d)] - c) <= 0.0005 * n


def test_volume_forecast_beats_the_site_hour_mean(spark, tables_dir, duck):
    row = models.volume_forecast(spark, tables_dir).collect()[0]
    test_rows = duck.sql(
        f"SELECT count(*) FROM ({CLEAN_READINGS_SQL}) c WHERE \"ReportDate\" >= DATE '2020-07-01'"
    ).fetchall()[0][0]
    assert row.test_rows == test_rows
    assert row.mae <= row.baseline_mae


@pytest.mark.parametrize("tables", ["sf0.001", "odd", "sf0.01"])
def test_delay_risk_model_ranks_late_flights(spark, tables):
    folder = os.path.join(data_root(), tables)
    row = models.delay_risk_model(spark, folder).collect()[0]
    examples = duck_connection(folder).sql("SELECT count(*) FROM flights WHERE delay IS NOT NULL").fetchall()[0][0]
    assert 0.1 * examples < row.test_rows < 0.3 * examples
    assert 0 < row.positives < row.test_rows
    assert row.auc >= 0.6


def test_site_profile_clusters_cover_every_site(spark, tables_dir, duck):
    got = models.site_profile_clusters(spark, tables_dir).collect()
    sites = duck.sql(f'SELECT count(DISTINCT trim("SiteName")) FROM ({CLEAN_READINGS_SQL}) c').fetchall()[0][0]
    assert len(got) == sites
    assert all(0 <= r.cluster < models.PROFILE_CLUSTERS for r in got)
    assert all(0.0 <= r.weekend_share <= 1.0 and 0 <= r.peak_hour <= 23 for r in got)
