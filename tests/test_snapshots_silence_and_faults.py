"""Store snapshots, the watch for silent cars, and driving before faults."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_matches_sql, driving, normalized, ts

from roadpulse import jobs
from roadpulse.operators import fault_causes
from roadpulse.plans import snapshots
from roadpulse.schemas import DRIVE_LOG, STATUS_LOG
from roadpulse.sources import read_table, stream_folder
from roadpulse.streaming import runner, silence


@pytest.mark.parametrize("name,sql", [
    ("overspeed_store_snapshots", snapshots.OVERSPEED_STORE_SNAPSHOTS_SQL),
    ("stream_silent_vehicles", silence.SILENT_VEHICLES_SQL),
    ("driving_before_faults", fault_causes.DRIVING_BEFORE_FAULTS_SQL),
])
def test_matches_reference_sql(spark, sf001, odd, name, sql):
    for tables in (sf001, odd):
        assert_matches_sql(getattr(jobs, name)(spark, tables), sql, tables)


def test_nightly_snapshots_equal_one_run_and_restore_the_store(spark, sf001, scratch):
    log = read_table(spark, sf001, "drive_log")
    for day in (9, 9, 10, 20):
        snapshots.take_snapshots(log, f"{scratch}/nightly", dt.date(2026, 3, day))
    early = normalized(snapshots.overspeed_snapshots(spark, f"{scratch}/nightly").collect())
    snapshots.take_snapshots(log, f"{scratch}/nightly")
    snapshots.take_snapshots(log, f"{scratch}/once")
    once = normalized(snapshots.stored_totals(spark, f"{scratch}/once").collect())
    assert normalized(snapshots.stored_totals(spark, f"{scratch}/nightly").collect()) == once
    saved = normalized(snapshots.overspeed_snapshots(spark, f"{scratch}/once").collect())
    assert early and early == [row for row in saved if row[0] <= ts("2026-03-20T00:00:00")]

    restored = snapshots.restored_totals(spark, f"{scratch}/nightly", log, dt.date(2026, 3, 10))
    last = max(row[3] for row in once)
    assert normalized(restored.collect()) == [row[:3] for row in once if row[3] == last]


def test_snapshots_of_an_empty_log(spark, scratch):
    snapshots.take_snapshots(driving(spark, []), scratch)
    assert snapshots.overspeed_snapshots(spark, scratch).collect() == []


def test_silences_show_while_they_last_and_end_later(spark, scratch):
    def deliver(table, number, *times):
        rows = spark.createDataFrame([(number, ts(t), ts(t), car) for car, t in times],
                                     "reading_id long, event_time timestamp, received_time timestamp, vehicle_id string")
        rows.write.parquet(f"{scratch}/{table}/{number}")

    def watch():
        sources = {"drive_log": stream_folder(spark, f"{scratch}/drive_log", DRIVE_LOG),
                   "status_log": stream_folder(spark, f"{scratch}/status_log", STATUS_LOG)}
        runner.drain(silence.start_silence_watch(f"{scratch}/store", sources))
        return normalized(silence.silences(spark, f"{scratch}/store", 2).collect())

    start = "2024-01-01T12:00:00"
    deliver("drive_log", 1, ("A", start), ("B", start), ("B", "2024-01-04T12:00:00"), ("C", "2024-01-20T00:00:00"))
    spark.createDataFrame([], STATUS_LOG).write.parquet(f"{scratch}/status_log/0")
    assert watch() == []
    deliver("status_log", 2, ("B", "2024-01-07T12:00:00.000001"), ("C", "2024-01-13T00:00:00"))
    silent_a, silent_b = ("A", ts(start), None), ("B", ts("2024-01-04T12:00:00"), ts("2024-01-07T12:00:00.000001"))
    assert watch() == normalized([silent_a, silent_b])
    assert watch() == normalized([silent_a, silent_b])
    deliver("drive_log", 3, ("A", "2024-01-12T00:00:00"), ("B", "2024-01-05T00:00:00"))
    assert watch() == [("A", ts(start), ts("2024-01-12T00:00:00"))]


def test_a_reading_at_the_time_of_the_fault_does_not_count(spark):
    rows = driving(spark, [(1, "2024-01-01T10:00:00", "A", "n", "90.00"), (2, "2024-01-01T09:59:59", "A", "n", "70.00"),
                           (3, "2024-01-08T09:59:59", "A", "n", None), (4, "2024-01-08T10:00:00", "A", "n", "10.00")])
    at = ts("2024-01-08T10:00:00")
    status = spark.createDataFrame([(7, at, at, "A", "f", '{"engine":"fail"}'), (8, at, at, "B", "f", '{"engine":"fail"}')],
                                   STATUS_LOG)
    found = {row[0]: tuple(row)[3:] for row in fault_causes.driving_before_faults(rows, status).collect()}
    assert found == {7: (2, 90.0, 1.0, 0.0, 1, 70.0, 0.0, 0.0), 8: (0, None, None, None, 0, None, None, None)}
