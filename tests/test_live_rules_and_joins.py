"""Sequence rules, rule versions, trips and the live condition join, fed in several deliveries."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from helpers import assert_matches_sql, driving, normalized, ts

from roadpulse import jobs
from roadpulse.operators import condition, sequences, speed_summaries, trips, usage
from roadpulse.schemas import DRIVE_LOG, STATUS_LOG
from roadpulse.sources import read_table, stream_folder
from roadpulse.streaming import live_condition, live_rules, live_trips, runner


@pytest.mark.parametrize("name,sql", [
    ("stream_sequence_rules", sequences.CLOSED_SEQUENCE_MATCHES_SQL),
    ("stream_trips", trips.CLOSED_TRIPS_SQL),
    ("stream_driving_with_status", condition.CLOSED_DRIVING_WITH_STATUS_SQL),
])
def test_live_jobs_match_reference_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, odd), sql, odd)


def every_match(rows, rule):
    """All combinations of readings, looked at one by one."""
    tests = {">": float.__gt__, ">=": float.__ge__, "<": float.__lt__, "<=": float.__le__}
    met = [[when for when, values in rows if values.get(column) is not None
            and tests[comparison](float(values[column]), float(limit))] for column, comparison, limit in rule.steps]
    latest = {}
    for times in itertools.product(*met):
        if all(a < b for a, b in itertools.pairwise(times)) and (times[-1] - times[0]).total_seconds() <= rule.within_seconds:
            latest[times[-1]] = max(times[0], latest.get(times[-1], times[0]))
    return [(rule.name, "A", start, end) for end, start in latest.items()]


def test_sequences_of_any_length_equal_trying_all_combinations(spark):
    numbers = random.Random(5)
    rules = [*sequences.DRIVING_RULES, sequences.SequenceRule(
        "four", (("speed_kmh", ">", 60), ("brake_step", ">=", 3), ("speed_kmh", "<", 40), ("accel_step", ">=", 2)), 45)]
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(seconds=k * 5), {"speed_kmh": numbers.choice([None, 30, 70, 80, 95]),
                                                  "brake_step": numbers.choice([None, *range(6)]),
                                                  "accel_step": numbers.choice([None, *range(6)])}) for k in range(60)]
    frame = spark.createDataFrame([("A", when, *values.values()) for when, values in rows],
                                  "vehicle_id string, event_time timestamp, speed_kmh int, brake_step int, accel_step int")
    want = [match for rule in rules for match in every_match(rows, rule)]
    assert len({match[0] for match in want}) == 3
    assert normalized(sequences.sequence_matches(frame, rules).collect()) == normalized(want)


def test_near_misses_are_one_such_rule(spark, sf001):
    readings = read_table(spark, sf001, "drive_log").dropDuplicates(["vehicle_id", "event_time"])
    found = sequences.sequence_matches(readings, sequences.DRIVING_RULES[:1]).select("vehicle_id", "ended_at")
    misses = usage.near_misses(readings).select("vehicle_id", "brake_time")
    assert found.count() > 50 and normalized(found.collect()) == normalized(misses.collect())


def test_sequences_reach_across_deliveries(spark, scratch):
    def reading(number, when, speed, brake):
        return driving(spark, [(number, when, "A", "x", speed)]).withColumn("brake_step", live_rules.F.lit(brake))

    deliveries = [reading(1, "2024-01-01T00:00:00", "90", 0), reading(2, "2024-01-01T00:00:20", "10", 0),
                  reading(3, "2024-01-01T00:00:30", "10", 5), reading(4, "2024-01-01T00:00:31", "10", 5),
                  reading(5, "2024-01-02T00:00:00", "10", 0), reading(6, "2024-01-03T00:00:00", "10", 0)]
    for number, rows in enumerate(deliveries):
        rows.write.parquet(f"{scratch}/landing/{number}")
        runner.drain(live_rules.start_sequence_rules(stream_folder(spark, f"{scratch}/landing", DRIVE_LOG),
                                                     sequences.DRIVING_RULES, f"{scratch}/run", "1 second"))
    found = live_rules.recorded_sequences(spark, f"{scratch}/run").collect()
    assert normalized(found) == [("near_miss", "A", ts("2024-01-01T00:00:00"), ts("2024-01-01T00:00:30"))]


def test_a_new_rule_version_holds_without_a_restart(spark, scratch):
    version = "rule_name string, measure string, aggregate string, comparison string, threshold double, enabled boolean, valid_from timestamp"
    rules = [("fast", "speed_kmh", "avg", ">", 80.0, True, None)]
    for number, (day, speed) in enumerate([(1, "75"), (3, "75"), (5, "75"), (7, "75")]):
        if number == 1:
            rules.append(("fast", "speed_kmh", "avg", ">", 70.0, True, ts("2024-01-03T00:00:00")))
            rules.append(("any", "accel_step", "count", ">=", 1.0, True, ts("2024-01-05T00:00:00")))
        driving(spark, [(number, f"2024-01-0{day}T00:00:00", "A", "x", speed)]).write.parquet(f"{scratch}/landing/{number}")
    stream = stream_folder(spark, f"{scratch}/landing", DRIVE_LOG, max_files_per_trigger=1)
    runner.drain(live_rules.start_versioned_rules(stream, lambda session: session.createDataFrame(rules, version),
                                                  f"{scratch}/run", delay="1 hour"))
    found = live_rules.recorded_alerts(spark, f"{scratch}/run").select("rule_name", "window_start", "threshold").collect()
    assert normalized(found) == normalized([("fast", ts("2024-01-03T00:00:00"), 70.0), ("fast", ts("2024-01-05T00:00:00"), 70.0),
                                            ("any", ts("2024-01-05T00:00:00"), 1.0)])


def test_a_gap_of_exactly_ten_minutes_does_not_end_a_trip(spark, scratch):
    deliveries = [[(1, "2024-01-01T00:00:00", "A", "x", "50"), (2, "2024-01-01T00:20:00", "A", "x", None)],
                  [(3, "2024-01-01T00:10:00", "A", "x", "100"), (4, "2024-01-01T00:30:00.000001", "A", "x", "10")],
                  [(5, "2024-01-03T00:00:00", "B", "x", "10")]]
    for number, rows in enumerate(deliveries):
        driving(spark, rows).write.parquet(f"{scratch}/landing/{number}")
        trips_so_far = live_trips.closed_trips(stream_folder(spark, f"{scratch}/landing", DRIVE_LOG), delay="1 hour")
        runner.drain(runner.start_file_sink(trips_so_far, f"{scratch}/trips", f"{scratch}/ck", "trips"))
    rows = runner.read_files(spark, f"{scratch}/trips", live_trips.TRIPS).orderBy("start_time").collect()
    assert [(r.end_time.minute, r.n_readings, r.n_speeds, r.avg_speed_kmh) for r in rows] == [(20, 3, 2, 75.0), (30, 1, 1, 10.0)]


def test_a_status_lasts_until_the_next_whichever_stream_runs_ahead(spark, scratch):
    def status(*rows):
        return spark.createDataFrame([(number, ts(when), ts(when), "A", "f", payload) for number, when, payload in rows],
                                     STATUS_LOG)

    steps = [(status((1, "2024-01-01T00:00:00", '{"engine":"ok"}'), (2, "2024-01-04T00:00:00", '{"engine":"fail"}')),
              driving(spark, [(1, "2023-12-31T00:00:00", "A", "x", "1"), (2, "2024-01-01T00:00:00", "A", "x", "2")])),
             (status(), driving(spark, [(3, "2024-01-03T00:00:00", "A", "x", "3"), (4, "2024-01-05T00:00:00", "A", "x", "4")])),
             (status((3, "2024-01-06T00:00:00", "{"), (4, "2024-01-09T00:00:00", None)),
              driving(spark, [(5, "2024-01-09T00:00:00", "B", "x", "5")]))]
    for number, rows in enumerate(steps):
        for folder, delivered in zip(("status", "driving"), rows):
            delivered.coalesce(1).write.parquet(f"{scratch}/{folder}/{number}")
        runner.drain(live_condition.start_driving_with_status(
            stream_folder(spark, f"{scratch}/driving", DRIVE_LOG), stream_folder(spark, f"{scratch}/status", STATUS_LOG),
            f"{scratch}/run", "1 hour"))
    rows = live_condition.joined_readings(spark, f"{scratch}/run").orderBy("event_time").collect()
    assert [(r.reading_id, r.status_id, r.engine) for r in rows] == [(1, None, None), (2, 1, "ok"), (3, 1, "ok"), (4, 2, "fail")]


def test_readings_wait_on_disk_and_are_joined_once(spark, scratch):
    def deliver(number, readings, statuses):
        """New rows of both sources, fed to a restarted stream."""
        rows = driving(spark, [(key, when, "A", "x", "1") for key, when in readings])
        rows.coalesce(1).write.parquet(f"{scratch}/driving/{number}")
        rows = spark.createDataFrame([(key, ts(when), ts(when), "A", "f", "{}") for key, when in statuses], STATUS_LOG)
        rows.coalesce(1).write.parquet(f"{scratch}/status/{number}")
        query = live_condition.start_driving_with_status(
            stream_folder(spark, f"{scratch}/driving", DRIVE_LOG), stream_folder(spark, f"{scratch}/status", STATUS_LOG),
            f"{scratch}/run", "1 day")
        runner.drain(query)
        assert not any(progress.stateOperators for progress in query.recentProgress)
        found = live_condition.joined_readings(spark, f"{scratch}/run").orderBy("event_time").collect()
        return [(r.reading_id, r.status_id) for r in found]

    first = deliver(0, [(1, "2024-01-01T00:00:00"), (2, "2024-01-04T00:00:00"), (3, "2024-01-05T00:00:00")],
                    [(1, "2024-01-03T00:00:00"), (2, "2024-01-08T00:00:00")])
    assert first == [(1, None), (2, 1)]
    # A correction of a reading that waits; the other source has nothing new to tell.
    rows = ([(4, "2024-01-05T00:00:00"), (5, "2024-01-06T00:00:00"), (6, "2024-01-07T00:00:00")], [])
    second = [*first, (4, 1), (5, 1)]
    assert deliver(1, *rows) == second
    # The batch is done again if the stream stopped before it was noted as done.
    for noted in ("1", ".1.crc"):
        os.remove(f"{scratch}/run/_checkpoint/commits/{noted}")
    assert deliver(2, [], []) == second
    assert deliver(3, [(7, "2024-01-09T00:00:00")], [(3, "2024-01-06T12:00:00"), (4, "2024-01-09T00:00:00")]) == [
        *second, (6, 3)]


def test_range_summaries_stay_within_their_errors(spark, odd):
    rows = jobs.speed_summary_by_range(spark, odd).collect()
    readings = [(r.event_time.date(), r.area_id, r.vehicle_id, r.speed_kmh) for r in speed_summaries.keyed_readings(
        read_table(spark, odd, "drive_log")).collect()]
    first = min(day for day, *_ in readings)
    start_of = {"day": lambda day: day, "week": lambda day: day - dt.timedelta(days=day.weekday()), "all": lambda day: first}
    groups = {}
    for day, area, vehicle, speed in readings:
        for period, start in start_of.items():
            for place in {area, None}:
                groups.setdefault((period, start(day), place), []).append((vehicle, speed))
    assert {(r.period, r.period_start, r.area_id) for r in rows} == set(groups) and len(rows) == len(groups)
    for r in rows:
        held = groups[r.period, r.period_start, r.area_id]
        speeds = sorted(speed for _, speed in held if speed is not None)
        assert (r.n_readings, r.n_speeds) == (len(held), len(speeds))
        assert abs(r.approx_vehicles - len({vehicle for vehicle, _ in held})) <= 0.05 * len(held) + 1
        for q, value in ((0.5, r.p50_kmh), (0.9, r.p90_kmh)):
            if speeds:
                near = [k + 1 for k, speed in enumerate(speeds) if speed == value]
                slack = max(1, 0.01 * len(speeds))
                assert near and near[0] - slack <= -(-q * len(speeds) // 1) <= near[-1] + slack
