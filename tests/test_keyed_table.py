"""Keyed tables fed in many batches, and what is kept current from their changes."""

from __future__ import annotations

import os
import random

import pytest
from helpers import assert_matches_sql, driving, normalized, plan_text
from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.functions.keys import keyed_readings
from roadpulse.operators import speed_analysis as sa
from roadpulse.plans.keyed_table import KeyedTable, merged, signed_changes
from roadpulse.schemas import DRIVE_LOG, DRIVE_MSGS
from roadpulse.sources import read_table, stream_folder
from roadpulse.streaming import cumulative, feed, leaders, runner, unified

SCHEMA = "vehicle_id string, n long, version long"


def table(spark, path, **options):
    return KeyedTable(path, spark.createDataFrame([], SCHEMA).schema, ["vehicle_id"], ["version"], **options)


def test_runs_grow_with_the_logarithm_of_the_batches(spark, scratch):
    held = table(spark, scratch, fan_in=4)
    assert held.runs(0) == []
    assert [run.removeprefix(scratch) for run in held.runs(27)] == [
        "/level=0/run=24", "/level=0/run=25", "/level=0/run=26", "/level=1/run=4", "/level=1/run=5", "/level=2/run=0"]
    assert max(len(held.runs(n)) for n in range(100_000)) <= 3 * 9


def test_table_equals_the_newest_row_of_each_key(spark, scratch):
    held, want, states = table(spark, scratch, fan_in=3), {}, []
    numbers = random.Random(4)
    for number in range(13):
        rows = [(f"v{numbers.randrange(9)}", numbers.randrange(99), numbers.randrange(50)) for _ in range(number % 5)]
        held.add(spark.createDataFrame(rows, SCHEMA), number)
        held.add(spark.createDataFrame([("v0", 0, 999)], SCHEMA), number)  # a batch sent again
        for row in rows:
            if row[0] not in want or (row[2], row[1]) > want[row[0]][:2]:
                want[row[0]] = (row[2], row[1])
        states.append(sorted((key, n, version) for key, (version, n) in want.items()))
        assert normalized(held.current(spark).collect()) == states[-1]
    assert held.count(spark) == 13
    assert normalized(held.current(spark, before=5).collect()) == states[4]
    assert len(held.runs(13)) == 3


def test_a_recycled_table_keeps_only_what_is_needed(spark, scratch):
    held = table(spark, scratch, fan_in=2, recycled=True)
    for number in range(11):
        held.add(spark.createDataFrame([(f"v{number}", number, 0)], SCHEMA), number, needed=F.col("n") > number - 3)
        kept = {row.n for row in held.current(spark).collect()}
        assert set(range(max(0, number - 2), number + 1)) <= kept and len(kept) <= 8
        before = {row.n for row in held.current(spark, before=number).collect()}
        assert set(range(max(0, number - 3), number)) <= before
    assert len(os.listdir(f"{scratch}/level=0")) == 4


def test_tables_of_several_sources_are_read_as_one(spark, scratch):
    one, other = table(spark, f"{scratch}/one"), table(spark, f"{scratch}/other")
    one.append(spark.createDataFrame([("a", 1, 1), ("b", 1, 5)], SCHEMA))
    other.append(spark.createDataFrame([("a", 2, 2), ("b", 2, 4)], SCHEMA))
    other.append(spark.createDataFrame([("c", 2, 0)], SCHEMA))
    assert normalized(merged(spark, one, other).collect()) == [("a", 2, 2), ("b", 1, 5), ("c", 2, 0)]


def test_a_lookup_reads_the_files_of_its_day_only(spark, scratch):
    held = cumulative.counted_readings(scratch)
    for number, day in enumerate((1, 2, 3)):
        rows = [(number, f"2024-01-0{day}T00:00:00", "A", "x", "50")]
        held.add(cumulative.with_day(driving(spark, rows)), number)
    found = held.current(spark).where("event_date = date'2024-01-02' and vehicle_id = 'A'")
    assert len(found.inputFiles()) == 3 and found.count() == 1
    plan = plan_text(found)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "EqualTo(vehicle_id,A)" in plan


def test_changes_carry_what_was_replaced(spark, scratch):
    held = table(spark, scratch)
    held.add(spark.createDataFrame([("a", 10, 1), ("b", 20, 5)], SCHEMA), 0)
    held.add(spark.createDataFrame([("a", 11, 2), ("b", 21, 4), ("c", 30, 1)], SCHEMA), 1)
    changes = signed_changes(spark, held, 1).select("sign", "vehicle_id", "n").collect()
    assert sorted(map(tuple, changes)) == [(-1, "a", 10), (1, "a", 11), (1, "c", 30)]


@pytest.mark.parametrize("parts", [1, 7])
def test_live_means_and_leaders_do_not_depend_on_how_readings_arrive(spark, scratch, parts):
    numbers = random.Random(parts)
    rows = [(k, f"2024-01-0{numbers.randrange(1, 4)}T00:00:{numbers.randrange(12):02d}", numbers.choice("ABC"),
             numbers.choice(["north", "south", None]), numbers.choice(["50", "80", "110", None])) for k in range(120)]
    numbers.shuffle(rows)
    for part in range(parts):
        driving(spark, rows[part::parts] + rows[:2]).write.parquet(f"{scratch}/landing/{part}")
        stream = stream_folder(spark, f"{scratch}/landing", DRIVE_LOG)
        runner.drain(cumulative.start_cumulative(stream, f"{scratch}/means"),
                     leaders.start_daily_leaders(stream, f"{scratch}/leaders"))
    every = driving(spark, rows)
    assert normalized(cumulative.cumulative_vehicles(spark, f"{scratch}/means").collect()) == \
        normalized(sa.avg_speed_by_vehicle(every).collect())
    dated = keyed_readings(every).withColumn("event_date", sa.F.to_date("event_time"))
    assert normalized(leaders.daily_leaders(spark, f"{scratch}/leaders").collect()) == \
        normalized(sa.daily_area_leaders(dated).select("event_date", "area_id", "vehicle_id", "avg_speed_kmh",
                                                       "n_readings").collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_loaded_and_live_readings_equal_reference_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(jobs.unified_driving_store(spark, tables), feed.UNIFIED_DRIVING_STORE_SQL, tables)


def test_order_of_loads_and_repeats_change_nothing_in_the_unified_store(spark, scratch, odd):
    log = read_table(spark, odd, "drive_log")
    messages = read_table(spark, odd, "drive_msgs")
    for part in range(3):
        unified.load_readings(log.where(f"reading_id % 3 = {2 - part}"), scratch)
        messages.where(f"msg_offset % 3 = {part}").write.parquet(f"{scratch}/feed/{part}")
        runner.drain(unified.start_live_readings(stream_folder(spark, f"{scratch}/feed", DRIVE_MSGS), scratch))
        unified.load_readings(log.where("reading_id % 3 = 1"), scratch)
    got = unified.unified_readings(spark, scratch).select("vehicle_id", "event_time", "reading_id", "area_id",
                                                          "speed_kmh", "source")
    assert_matches_sql(got, feed.UNIFIED_DRIVING_STORE_SQL, odd)
    assert_matches_sql(unified.quarantined(spark, scratch), feed.DRIVING_STREAM_REJECTS_SQL, odd)
