"""Readings stored in buckets: no shuffle for keyed work, and lookups in few files."""

from __future__ import annotations

import re

from helpers import normalized, plan_text

from roadpulse.functions.keys import keyed_readings
from roadpulse.operators import speed_analysis as sa
from roadpulse.plans import bucketed, explore
from roadpulse.sources import read_table


def test_keyed_reduction_needs_no_shuffle_and_lookups_read_few_buckets(spark, scratch, sf001):
    log = read_table(spark, sf001, "drive_log")
    stored = bucketed.store_in_buckets(log, "readings_in_buckets", f"{scratch}/t", 16)
    assert set(stored.spread) >= {"SC00000000"} and max(stored.spread.values()) <= 16
    keyed = stored.keyed(spark)
    assert "Exchange" not in plan_text(keyed)
    assert normalized(keyed.select(log.columns).collect()) == normalized(keyed_readings(log).collect())
    for vehicle in ("SC00000000", log.where("vehicle_id > 'SC0000001'").first().vehicle_id):
        found = stored.of_vehicle(spark, vehicle).select(*explore.LOOKUP_COLUMNS)
        few, of = map(int, re.search(r"SelectedBucketsCount: (\d+) out of (\d+)", plan_text(found)).groups())
        assert few == stored.spread.get(vehicle, 1) and of == 16
        assert normalized(found.collect()) == normalized(explore.lookup_by_key(log, vehicle).collect())


def test_leaders_over_buckets_equal_leaders_over_the_log(spark, scratch, odd):
    log = read_table(spark, odd, "drive_log")
    keyed = bucketed.store_in_buckets(log, "odd_readings_in_buckets", f"{scratch}/t", 8).keyed(spark)
    assert normalized(bucketed.top_vehicle_per_area(keyed).collect()) == normalized(sa.top_vehicle_per_area(log).collect())
