"""Flight jobs against independent SQL over the same tables, on regular and odd data."""

from __future__ import annotations

import pytest

from tarmac.plans import flights
from tests.compare import assert_matches_sql

CASES = [
    (flights.flight_clock_times, flights.FLIGHT_CLOCK_TIMES_SQL, False),
    (flights.normalize_flight_routes, flights.NORMALIZE_FLIGHT_ROUTES_SQL, False),
    (flights.normalize_flight_delays, flights.NORMALIZE_FLIGHT_DELAYS_SQL, False),
    (flights.normalize_airport_codes, flights.NORMALIZE_AIRPORT_CODES_SQL, False),
    (flights.normalize_airport_states, flights.NORMALIZE_AIRPORT_STATES_SQL, False),
    (flights.denormalize_flights, flights.DENORMALIZE_FLIGHTS_SQL, False),
    (flights.unmatched_airport_codes, flights.UNMATCHED_AIRPORT_CODES_SQL, False),
    (flights.route_distance_conflicts, flights.ROUTE_DISTANCE_CONFLICTS_SQL, False),
    (flights.state_country_conflicts, flights.STATE_COUNTRY_CONFLICTS_SQL, False),
    (flights.duplicate_airport_codes, flights.DUPLICATE_AIRPORT_CODES_SQL, False),
    (flights.route_delay_summary, flights.ROUTE_DELAY_SUMMARY_SQL, False),
    (flights.origin_state_delay_summary, flights.ORIGIN_STATE_DELAY_SUMMARY_SQL, False),
    (flights.delay_by_departure_hour, flights.DELAY_BY_DEPARTURE_HOUR_SQL, True),
    (flights.top_routes_by_flights, flights.TOP_ROUTES_BY_FLIGHTS_SQL, True),
    (flights.origin_delay_rank, flights.ORIGIN_DELAY_RANK_SQL, False),
    (flights.route_reachability_from_hub, flights.ROUTE_REACHABILITY_FROM_HUB_SQL, False),
    (flights.hub_share_by_hour, flights.HUB_SHARE_BY_HOUR_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_flight_job_matches_sql(spark, tables_dir, duck, job, sql, ordered):
    assert_matches_sql(job(spark, tables_dir), duck, sql, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_flight_job_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), odd_duck, sql, ordered)
