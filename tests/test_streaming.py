"""Structured Streaming jobs: late data, restarts, corrections and upserts.

Each test lands small files into a folder and runs availableNow queries on
the same checkpoint, one run per delivery, as a live feed would be consumed.
"""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_matches_sql, driving, normalized

from roadpulse import jobs
from roadpulse.operators import speed_analysis as sa
from roadpulse.operators import windows
from roadpulse.schemas import DRIVE_LOG, DRIVE_MSGS
from roadpulse.sources import stream_folder
from roadpulse.streaming import alerts, cumulative, feed, runner, upsert


class Landing:
    """A landing folder receiving one delivery (a folder of files) per call."""

    def __init__(self, spark, root: str):
        self.spark, self.root, self.n = spark, f"{root}/landing", 0

    def deliver(self, df) -> None:
        self.n += 1
        df.write.parquet(f"{self.root}/delivery-{self.n:04d}")


def test_late_rows_and_restarts(spark, scratch):
    landing = Landing(spark, scratch)
    store, ck = f"{scratch}/alerts", f"{scratch}/ck"
    emitted = []
    plan = [(1, "2024-01-01T00:00:40", "G", "90"), (2, "2024-01-01T00:01:10", "H", "10"),
            (3, "2024-01-01T00:00:20", "G", "100"), (4, "2024-01-01T00:05:00", "H", "10"),
            (5, "2024-01-01T00:00:30", "G", "0")]
    for rid, when, vehicle, speed in plan:
        landing.deliver(driving(spark, [(rid, when, vehicle, "north", speed)]))
        stream = stream_folder(spark, landing.root, DRIVE_LOG)
        q = runner.start_file_sink(alerts.overspeed_alerts(stream, "1 minute", None, "1 minute"),
                                   store, ck, "late_rows")
        runner.drain(q)
        rows = runner.read_files(spark, store, feed.ALERTS).collect()
        emitted.append(sorted((r.vehicle_id, str(r.window_start), r.avg_speed_kmh, r.n_readings)
                              for r in rows))
    assert emitted[:3] == [[], [], []]
    assert emitted[3] == [("G", "2024-01-01 00:00:00", 95.0, 2)]
    assert emitted[4] == emitted[3]


def test_cumulative_flag_turns_false_again(spark, scratch):
    landing = Landing(spark, scratch)
    flags = []
    for rid, when, speed in [(1, "2024-01-01T00:00:00", "100"), (2, "2024-01-01T00:00:10", "20")]:
        landing.deliver(driving(spark, [(rid, when, "G", "north", speed)]))
        runner.drain(cumulative.start_cumulative(stream_folder(spark, landing.root, DRIVE_LOG),
                                                 scratch, "cumulative"))
        (row,) = cumulative.cumulative_vehicles(spark, scratch).collect()
        flags.append((row.avg_speed_kmh, row.is_overspeed))
    assert flags == [(100.0, True), (60.0, False)]


def test_cumulative_applies_corrections(spark, scratch):
    landing = Landing(spark, scratch)
    deliveries = [[(1, "2024-01-01T00:00:00", "G", "north", "90")],
                  [(2, "2024-01-01T00:00:00", "G", "north", "50"),
                   (2, "2024-01-01T00:00:00", "G", "north", "50")],
                  [(1, "2024-01-01T00:00:00", "G", "north", "90")]]
    for rows in deliveries:
        landing.deliver(driving(spark, rows))
        runner.drain(cumulative.start_cumulative(stream_folder(spark, landing.root, DRIVE_LOG),
                                                 scratch, "corrections"))
    (row,) = cumulative.cumulative_vehicles(spark, scratch).collect()
    assert (row.avg_speed_kmh, row.n_readings, row.is_overspeed) == (50.0, 1, False)


def _messages(spark, values, start=0):
    rows = [(start + i, "car-driving", "A", v, dt.datetime(2024, 1, 1, 0, 0, i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, DRIVE_MSGS)


def test_keyed_store_holds_greatest_reading_per_key(spark, scratch):
    landing = Landing(spark, scratch)
    paths = feed.FanoutPaths(f"{scratch}/fanout")
    values = ["2,2024-01-01T00:00:00,A,north,75.00", "1,2024-01-01T00:00:00,A,north,70.00",
              "3,2024-01-01T00:00:10,A,north,60.00", "3,2024-01-01T00:00:10,A,north,60.00",
              "x,bad"]
    for i, v in enumerate(values):
        landing.deliver(_messages(spark, [v], start=i))
        runner.drain(*feed.start_fanout(stream_folder(spark, landing.root, DRIVE_MSGS), paths,
                                        name="repeats"))
    got = sorted((r.reading_id, str(r.speed_kmh)) for r in feed.keyed_store(spark, paths).collect())
    assert got == [(2, "75.00"), (3, "60.00")]
    rejects = feed.rejects_store(spark, paths).collect()
    assert [(r.msg_offset, r.reason) for r in rejects] == [(4, "malformed")]


def test_status_upsert_ignores_late_older_records(spark, scratch):
    landing = Landing(spark, scratch)
    schema = ("reading_id long, event_time timestamp, received_time timestamp, "
              "vehicle_id string, source_file string, payload string")
    deliveries = [
        [(2, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2), "A", "f1", '{"engine":"ok"}')],
        [(1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3), "A", "f2", '{"engine":"fail"}'),
         (3, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 3), "B", "f2", '{"engine":')],
    ]
    path = f"{scratch}/current"
    for rows in deliveries:
        landing.deliver(spark.createDataFrame(rows, schema))
        stream = stream_folder(spark, landing.root, spark.createDataFrame([], schema).schema)
        accepted = upsert.accepted_status(stream)
        runner.drain(runner.start_batch_sink(accepted, upsert.current_status_sink(path),
                                             f"{scratch}/ck", "status_upsert"))
    current = upsert.current_status(spark, path, upsert.status_schema(
        upsert.accepted_status(spark.createDataFrame([], schema)))).collect()
    assert [(r.vehicle_id, r.reading_id, r.engine) for r in current] == [("A", 2, "ok")]


@pytest.mark.parametrize("name,sql", [
    ("stream_overspeed_sliding", alerts.STREAM_OVERSPEED_SLIDING_SQL),
    ("stream_area_leaders_hourly", alerts.STREAM_AREA_LEADERS_HOURLY_SQL),
    ("stream_rules", alerts.stream_rules_sql(windows.RULES_BATCH_EVAL_SQL)),
    ("overspeed_alert_stream", feed.OVERSPEED_ALERT_STREAM_SQL),
    ("driving_stream_rejects", feed.DRIVING_STREAM_REJECTS_SQL),
    ("stream_reject_counts", feed.STREAM_REJECT_COUNTS_SQL),
    ("stream_area_leaders_daily", sa.DAILY_AREA_LEADERS_SQL),
    ("stream_overspeed_cumulative", sa.AVG_SPEED_BY_VEHICLE_SQL),
])
def test_streams_match_reference_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, odd), sql, odd)


def test_closed_stream_windows_equal_batch_windows(spark, sf001):
    stream_rows = normalized(jobs.overspeed_alert_stream(spark, sf001).collect())
    keyed = jobs.driving_stream_ingest(spark, sf001)
    horizon = keyed.agg({"event_time": "max"}).first()[0] - dt.timedelta(days=4)
    batch = windows.overspeed_windows(keyed, "10 minutes").where(
        f"window_end <= timestamp'{horizon.isoformat(sep=' ')}'")
    assert normalized(batch.collect()) == stream_rows
