"""Yearly averages, filled gaps, missing requests and reconciliation, against SQL and plain versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.operators.intervals import open_ranges
from tarmac.plans import api_coverage
from tarmac.plans.readings import clean_readings
from tarmac.plans.sites import site_directory
from tarmac.streaming.readings import current_readings
from tests.compare import assert_same_rows


@pytest.fixture(params=["regular", "odd"])
def folder(request, tables_dir, odd_dir):
    return tables_dir if request.param == "regular" else odd_dir


def test_missing_requests_are_the_uncovered_days(spark, folder):
    sites, clean = site_directory(spark, folder), clean_readings(spark, folder)
    requests = spark.read.parquet(f"{folder}/api_requests.parquet")
    got = api_coverage.api_backfill_requests(spark, folder).collect()
    days = {(r.SiteName.strip(" "), r.ReportDate) for r in clean.select("SiteName", "ReportDate").distinct().collect()}
    first, last = min(d for _, d in days), max(d for _, d in days)
    asked = defaultdict(list)
    for r in requests.collect():
        asked[r.site_id].append((r.start_date, r.end_date))
    want = set()
    for site in sites.collect():
        for n in range((last - first).days + 1):
            day = first + dt.timedelta(n)
            if (site.name, day) not in days and not any(a <= day <= b for a, b in asked[site.site_id]):
                want.add((site.site_id, day))
    listed = [(r.site_id, r.start_date + dt.timedelta(n)) for r in got for n in range(r.days)]
    assert len(listed) == len(set(listed)) and set(listed) == want
    assert all((r.end_date - r.start_date).days + 1 == r.days for r in got)
    ends = {(r.site_id, r.end_date + dt.timedelta(1)) for r in got}
    assert not ends & {(r.site_id, r.start_date) for r in got}  # runs are as long as they can be
    more = spark.createDataFrame([(r.site_id, r.start_date, r.end_date) for r in got], "site_id bigint, start_date date, end_date date")
    after = api_coverage.missing_requests(sites, clean, requests.select(*more.columns).unionByName(more))
    assert after.isEmpty()


def test_open_ranges_of_odd_ranges(spark):
    day = lambda n: dt.date(2020, 1, n)
    ranges = [(1, 3, 5), (1, 4, 4), (1, 8, 7), (1, 9, 40), (2, 1, 31), (9, 1, 2), (9, 6, 7)]
    at = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n - 1)
    covered = spark.createDataFrame([(k, at(a), at(b)) for k, a, b in ranges], "k int, start_date date, end_date date")
    keys = spark.createDataFrame([(1,), (2,), (3,), (3,)], "k int")
    got = open_ranges(keys, covered, "k", F.lit(day(2)), F.lit(day(12)))
    assert_same_rows(got, [(1, day(2), day(2)), (1, day(6), day(8)), (3, day(2), day(12))])


def test_landed_readings_far_from_fetched_days_are_left_out_before_the_shuffle(spark, monkeypatch):
    schema = "site string, report_date date, slot int, volume int"
    day = [dt.date(2020, 6, n) for n in range(1, 8)]
    fetched = [("s", day[1], 0, 5), ("s", day[1], 0, 6), ("s", day[1], 1, 7), ("s", day[5], 0, None), ("t", day[3], 2, 1), (None, day[3], 0, 1), ("u", None, 0, 1)]
    landed = [("s", d, slot, 6) for d in day for slot in (0, 2)] + [("t", day[2], 2, 1), ("t", None, 2, 1), ("v", day[1], 0, 5), (None, day[3], 0, 1), ("u", day[0], 0, 1)]
    fetched, landed = spark.createDataFrame(fetched, schema), spark.createDataFrame(landed, schema)
    near = api_coverage.within_fetched_periods(landed, fetched)
    assert_same_rows(near, [("s", d, slot, 6) for d in day[1:6] for slot in (0, 2)])
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    want = [
        ("s", day[1], 1, 1, 1, 0), ("s", day[5], 0, 2, 0, 0), ("t", day[3], 1, 0, 0, 0),
        (None, day[3], 1, 0, 0, 0), ("u", None, 1, 0, 0, 0),
    ]
    assert_same_rows(api_coverage.reconciled(fetched, landed), want)
    monkeypatch.setattr(api_coverage, "DEFAULT_BROADCAST_BYTES", 0)
    assert api_coverage.within_fetched_periods(landed, fetched) is landed
    assert_same_rows(api_coverage.reconciled(fetched, landed), want)
