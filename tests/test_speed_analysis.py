"""Speed analytics: reference SQL on the shared tables, and hand-made edge cases."""

from __future__ import annotations

import pytest
from helpers import assert_matches_sql, driving, plan_text

from roadpulse import jobs
from roadpulse.operators import speed_analysis as sa
from roadpulse.operators import windows

CASES = [
    ("top_vehicle_per_area", sa.TOP_VEHICLE_PER_AREA_SQL),
    ("avg_speed_by_vehicle", sa.AVG_SPEED_BY_VEHICLE_SQL),
    ("avg_speed_by_area_vehicle", sa.AVG_SPEED_BY_AREA_VEHICLE_SQL),
    ("top_area_vehicle_pairs", sa.TOP_AREA_VEHICLE_PAIRS_SQL),
    ("filter_overspeed", sa.FILTER_OVERSPEED_SQL),
    ("vehicle_daily_speed", sa.VEHICLE_DAILY_SPEED_SQL),
    ("area_daily_speed", sa.AREA_DAILY_SPEED_SQL),
    ("hourly_overspeed_readings", sa.HOURLY_OVERSPEED_READINGS_SQL),
    ("daily_overspeed_vehicles", sa.DAILY_OVERSPEED_VEHICLES_SQL),
    ("latest_reading_per_vehicle", sa.LATEST_READING_PER_VEHICLE_SQL),
    ("overspeed_windows_batch", windows.OVERSPEED_WINDOWS_BATCH_SQL),
    ("rules_batch_eval", windows.RULES_BATCH_EVAL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, sql):
    for tables in (sf001, odd):
        assert_matches_sql(getattr(jobs, name)(spark, tables), sql, tables)


# Speed edge cases: exactly 80, a spike under a low mean, ties, nulls, window edges.
EDGE = [
    (1, "2024-01-01T00:00:00", "A", "north", "80.00"),
    (2, "2024-01-01T00:00:10", "A", "north", "80.00"),
    (3, "2024-01-01T00:00:05", "B", "north", "100.00"),
    (4, "2024-01-01T00:00:15", "B", "north", "60.00"),
    (5, "2024-01-01T00:00:20", "C", "south", "80.01"),
    (6, "2024-01-01T00:00:25", "C", "south", None),
    (7, "2024-01-01T00:00:59.999999", "D", "south", "90.00"),
    (8, "2024-01-01T00:01:00", "D", "east", "30.00"),
    (9, "2024-01-01T00:00:30", "E", "west", None),
    (10, "2024-01-01T00:00:40", "F", None, "120.00"),
]


@pytest.fixture()
def edge(spark):
    return driving(spark, EDGE)


def test_exactly_80_is_not_overspeed(edge):
    ids = sorted(r.reading_id for r in sa.filter_overspeed(edge).collect())
    assert ids == [3, 5, 7, 10]


def test_vehicle_means_ignore_nulls(edge):
    got = {r.vehicle_id: (r.avg_speed_kmh, r.is_overspeed)
           for r in sa.avg_speed_by_vehicle(edge).collect()}
    assert got == {"A": (80.0, False), "B": (80.0, False), "C": (80.01, True),
                   "D": (60.0, False), "F": (120.0, True)}


def test_area_leaders_keep_ties_and_skip_null_area(edge):
    got = sorted((r.area_id, r.vehicle_id, r.avg_speed_kmh)
                 for r in sa.top_vehicle_per_area(edge).collect())
    assert got == [("east", "D", 30.0), ("north", "A", 80.0), ("north", "B", 80.0),
                   ("south", "D", 90.0)]


def test_top_pairs_break_ties_by_area_then_vehicle(edge):
    got = [(r.position, r.area_id, r.vehicle_id)
           for r in sa.top_area_vehicle_pairs(edge, 3).orderBy("position").collect()]
    assert got == [(1, "south", "D"), (2, "south", "C"), (3, "north", "A")]


def test_one_minute_windows(edge):
    got = sorted((r.vehicle_id, r.avg_speed_kmh, str(r.window_start))
                 for r in windows.overspeed_windows_batch(edge, "1 minute").collect())
    assert got == [("C", 80.01, "2024-01-01 00:00:00"), ("D", 90.0, "2024-01-01 00:00:00"),
                   ("F", 120.0, "2024-01-01 00:00:00")]


def test_corrections_replace_and_repeats_count_once(spark):
    rows = driving(spark, [
        (1, "2024-01-01T00:00:00", "A", "north", "70.00"),
        (2, "2024-01-01T00:00:00", "A", "north", "90.00"),
        (2, "2024-01-01T00:00:00", "A", "north", "90.00"),
        (3, "2024-01-01T00:00:10", "A", "north", "80.00"),
    ])
    (r,) = sa.avg_speed_by_vehicle(rows).collect()
    assert (r.avg_speed_kmh, r.n_readings, r.is_overspeed) == (85.0, 2, True)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    drive_log = spark.read.parquet(f"{sf001}/drive_log.parquet")
    one = sa.top_vehicle_per_area(drive_log.coalesce(1)).collect()
    many = sa.top_vehicle_per_area(drive_log.repartition(13)).collect()
    assert sorted(one) == sorted(many)


def test_flagship_plan_limits_rows_before_the_area_shuffle(spark, sf001):
    plan = plan_text(sa.top_vehicle_per_area(spark.read.parquet(f"{sf001}/drive_log.parquet")))
    assert plan.count("WindowGroupLimit") >= 2
    assert "ReadSchema: struct<reading_id:bigint,event_time:timestamp,vehicle_id:string," \
           "area_id:string,speed_kmh:decimal(7,2)>" in plan


def test_overspeed_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(sa.filter_overspeed(spark.read.parquet(f"{sf001}/drive_log.parquet")))
    assert "PushedFilters: [IsNotNull(speed_kmh), GreaterThan(speed_kmh,80.00)]" in plan


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    tables = sf001
    utc = assert_matches_sql
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        utc(jobs.vehicle_daily_speed(spark, tables), sa.VEHICLE_DAILY_SPEED_SQL, tables)
        utc(jobs.hourly_overspeed_readings(spark, tables), sa.HOURLY_OVERSPEED_READINGS_SQL, tables)
        utc(jobs.overspeed_windows_batch(spark, tables), windows.OVERSPEED_WINDOWS_BATCH_SQL, tables)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
