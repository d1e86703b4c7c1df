"""Car usage and condition: reference SQL, slice borders and exact ties."""

from __future__ import annotations

from decimal import Decimal

import pytest
from helpers import assert_matches_sql, driving, ts

from roadpulse import jobs
from roadpulse.operators import condition, speed_analysis, usage
from roadpulse.streaming import feed

CASES = [
    ("vehicle_daily_distance", usage.VEHICLE_DAILY_DISTANCE_SQL),
    ("area_flows_daily", usage.AREA_FLOWS_DAILY_SQL),
    ("abnormal_driving_vehicles", usage.ABNORMAL_DRIVING_VEHICLES_SQL),
    ("driving_with_status", condition.DRIVING_WITH_STATUS_SQL),
    ("status_fault_episodes", condition.STATUS_FAULT_EPISODES_SQL),
    ("stream_near_misses", usage.NEAR_MISSES_SQL),
    ("stream_publish_driving_json", feed.PUBLISH_DRIVING_JSON_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, sql):
    for tables in (sf001, odd):
        assert_matches_sql(getattr(jobs, name)(spark, tables), sql, tables)


def test_legs_and_moves_cross_hours_and_midnight(spark):
    rows = driving(spark, [
        (1, "2024-01-01T23:55:00", "A", "n", "60.00"),
        (2, "2024-01-01T23:59:00", "A", None, None),
        (3, "2024-01-02T00:05:00", "A", "s", "120.00"),
        (4, "2024-01-02T00:15:00.000001", "A", "n", "120.00"),
    ])
    (leg,) = usage.vehicle_daily_distance(rows).collect()
    assert (str(leg.event_date), leg.distance_km, leg.n_legs) == ("2024-01-01", 15.0, 1)
    (move,) = usage.area_flows_daily(rows).collect()
    assert (str(move.event_date), move.from_area, move.to_area) == ("2024-01-02", "n", "s")


def test_status_is_carried_over_days_and_counts_at_its_own_time(spark):
    rows = driving(spark, [(1, "2024-01-01T10:00:00", "A", "n", "50.00"),
                           (2, "2024-01-01T09:59:59", "A", "n", "50.00"),
                           (3, "2024-01-09T00:00:00", "A", "n", "50.00"),
                           (4, "2024-01-09T00:00:00", "B", "n", "50.00")])
    at = ts("2024-01-01T10:00:00")
    status = spark.createDataFrame(
        [(90, at, at, "A", "f", '{"engine":"ok"}'), (91, at, at, "A", "f", '{"engine":"fail"}')],
        "reading_id long, event_time timestamp, received_time timestamp, vehicle_id string, "
        "source_file string, payload string")
    got = {r.reading_id: (r.status_id, r.engine)
           for r in condition.driving_with_status(rows, status).collect()}
    assert got == {1: (91, "fail"), 2: (None, None), 3: (91, "fail"), 4: (None, None)}


def test_leaders_compare_exact_means(spark):
    big = 300_000_000
    sums = spark.createDataFrame(
        [("n", "A", big * 8000 + 1, big), ("n", "B", (big - 1) * 8000 + 1, big - 1)],
        "area_id string, vehicle_id string, _sum_cents long, n_readings long")
    (leader,) = speed_analysis.leaders(sums, ["area_id"]).collect()
    assert leader.vehicle_id == "B"
    assert Decimal(8000 * (big - 1) + 1) / (big - 1) > Decimal(8000 * big + 1) / big
