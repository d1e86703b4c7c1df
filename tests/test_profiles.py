"""Approximate profiles checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from helpers import assert_matches_sql

from roadpulse import jobs
from roadpulse.operators import profiles


def test_exact_profiles_match_reference_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(jobs.duplicate_readings_report(spark, tables),
                           profiles.DUPLICATE_READINGS_REPORT_SQL, tables)
        assert_matches_sql(jobs.arrival_lateness_profile(spark, tables),
                           profiles.ARRIVAL_LATENESS_PROFILE_SQL, tables)


def test_no_stage_of_the_duplicates_report_holds_two_tables_of_keys(spark, sf001):
    report = jobs.duplicate_readings_report(spark, sf001)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert max(stage.count("HashAggregate(keys=[vehicle_id") for stage in plan.split("Exchange ")) == 1


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, which):
    drive_log = spark.read.parquet(f"{data_root}/{which}/drive_log.parquet")
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in drive_log.selectExpr("to_date(event_time) AS d", "area_id", "vehicle_id").collect():
        exact[(r.d, r.area_id)].add(r.vehicle_id)  # area_id None is its own group
        rows[(r.d, r.area_id)] += 1
    got = profiles.approx_distinct_vehicles_by_area_day(drive_log).collect()
    assert len(got) == len(exact)
    for r in got:
        n = len(exact[(r.event_date, r.area_id)])
        assert r.n_readings == rows[(r.event_date, r.area_id)]
        assert math.floor(n * 0.95) <= r.approx_vehicles <= math.ceil(n * 1.05)


def _within_rank(values: list, q: float, got, tolerance: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    slack = max(tolerance * n, 1)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= slack for p in positions)


def test_speed_percentiles_rank_error(spark, sf001):
    drive_log = spark.read.parquet(f"{sf001}/drive_log.parquet")
    keyed = drive_log.selectExpr(
        "vehicle_id", "event_time", "max_by(struct(area_id, speed_kmh), reading_id) "
        "OVER (PARTITION BY vehicle_id, event_time) AS w").distinct()
    speeds = defaultdict(list)
    for r in keyed.collect():
        if r.w.area_id is not None and r.w.speed_kmh is not None:
            speeds[r.w.area_id].append(r.w.speed_kmh)
    for r in profiles.speed_percentiles_by_area(drive_log).collect():
        values = sorted(speeds[r.area_id])
        assert r.n_speeds == len(values)
        for q, v in ((0.5, r.p50_kmh), (0.9, r.p90_kmh), (0.99, r.p99_kmh)):
            assert _within_rank(values, q, v, 0.01)


def test_lateness_quantiles_rank_error(spark, sf001):
    drive_log = spark.read.parquet(f"{sf001}/drive_log.parquet")
    lags = defaultdict(list)
    for r in drive_log.selectExpr(
            "reading_id", "to_date(event_time) AS d",
            "(unix_micros(received_time) - unix_micros(event_time)) / 1e6 AS lag").distinct().collect():
        lags[r.d].append(r.lag)
    for r in profiles.lateness_quantiles_by_day(drive_log).collect():
        values = sorted(lags[r.event_date])
        assert r.n_readings == len(values) and r.max_lag == values[-1]
        for q, v in ((0.5, r.lag_p50), (0.99, r.lag_p99), (0.999, r.lag_p999)):
            assert _within_rank(values, q, v, 0.001)
