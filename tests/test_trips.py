"""Trips: reference SQL, and trips that cross midnight or span several days."""

from __future__ import annotations

from helpers import assert_matches_sql, driving

from roadpulse import jobs
from roadpulse.operators import trips


def test_matches_reference_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(jobs.trip_summary(spark, tables), trips.TRIP_SUMMARY_SQL, tables)


def test_trips_cross_midnight_and_days(spark):
    rows = driving(spark, [
        (1, "2024-01-01T23:55:00", "A", "n", "100.00"),
        (2, "2024-01-02T00:04:00", "A", "n", "60.00"),
        (3, "2024-01-02T23:59:00", "A", "n", None),
        (4, "2024-01-02T10:00:00", "A", "n", "10.00"),
        (5, "2024-01-02T10:10:00", "A", "n", "20.00"),
        (6, "2024-01-02T10:20:01", "A", "n", "30.00"),
        (7, "2024-01-03T00:08:00", "A", "n", "90.00"),
        (8, "2024-01-05T00:00:00", "A", "n", "90.00"),
        (9, "2024-01-01T00:00:00", "B", "n", "50.00"),
    ])
    got = sorted((r.vehicle_id, r.trip_no, str(r.trip_start), str(r.trip_end), r.n_readings,
                  r.n_speeds, r.avg_speed_kmh, r.is_overspeed)
                 for r in trips.trip_summary(rows).collect())
    assert got == [
        ("A", 1, "2024-01-01 23:55:00", "2024-01-02 00:04:00", 2, 2, 80.0, False),
        ("A", 2, "2024-01-02 10:00:00", "2024-01-02 10:10:00", 2, 2, 15.0, False),
        ("A", 3, "2024-01-02 10:20:01", "2024-01-02 10:20:01", 1, 1, 30.0, False),
        ("A", 4, "2024-01-02 23:59:00", "2024-01-03 00:08:00", 2, 1, 90.0, True),
        ("A", 5, "2024-01-05 00:00:00", "2024-01-05 00:00:00", 1, 1, 90.0, True),
        ("B", 1, "2024-01-01 00:00:00", "2024-01-01 00:00:00", 1, 1, 50.0, False),
    ]


def test_long_trip_spans_several_days(spark):
    rows = driving(spark, [(i, f"2024-01-0{1 + i // 288}T{(i % 288) // 12:02d}:{(i % 12) * 5:02d}:00",
                            "R", "n", "50.00") for i in range(3 * 288)])
    (trip,) = trips.trip_summary(rows).collect()
    assert (trip.trip_no, trip.n_readings) == (1, 864)
