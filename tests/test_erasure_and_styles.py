"""Erasing vehicles from every store, and segments of vehicles driven alike."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from helpers import DRIVING_SCHEMA, assert_matches_sql, normalized, ts

from roadpulse import jobs
from roadpulse.operators import driving_styles
from roadpulse.plans import erasure
from roadpulse.sources import read_table, stream_table
from roadpulse.streaming import feed, runner

RIG = "SC00000000"


def test_erasure_report_matches_reference_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(jobs.erase_vehicle_data(spark, tables), erasure.ERASED_VEHICLE_SQL, tables)


def test_live_stores_forget_the_vehicle_and_nothing_else(spark, sf001, scratch):
    paths = feed.FanoutPaths(scratch)
    runner.drain(*feed.start_fanout(stream_table(spark, sf001, "drive_msgs"), paths))
    views = [feed.keyed_store, feed.overspeed_store, feed.rejects_store]
    about = lambda view: erasure.messages_of([RIG]) if view is feed.rejects_store else erasure.rows_of([RIG])
    kept = [normalized(view(spark, paths).where(~about(view)).collect()) for view in views]
    assert all(not view(spark, paths).where(about(view)).isEmpty() for view in views[:2])
    for held in feed.erasable_stores(paths):
        erasure.erase(spark, held, [RIG])
        assert held.rows(spark).where(held.about([RIG])).isEmpty()
    assert [normalized(view(spark, paths).collect()) for view in views] == kept


def test_messages_name_a_vehicle_by_key_or_field(spark):
    # Made-up messages, some broken on purpose.
    rows = [("A", None, True), (None, '1,2024,"A",x', True), (None, "A", True), ("B", "1,A", True), (None, "AA,BA", False),
            (None, None, False), ("a", "1, A", False), ("B", "", False)]
    found = spark.createDataFrame(rows, "msg_key string, msg_value string, named boolean")
    assert all(row[0] == row[1] for row in found.select("named", erasure.messages_of(["A"])).collect())


def _cost(points, weights, centres):
    return float((((points[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1) * weights).sum())


def _least_cost(points, weights, k, tries=150):
    draw, least = np.random.default_rng(7), np.inf
    for _ in range(tries):
        centres = points[draw.choice(len(points), k, replace=False)]
        for _ in range(100):
            nearest = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([np.average(points[nearest == i], axis=0, weights=weights[nearest == i])
                                if (nearest == i).any() else centres[i] for i in range(k)])
        least = min(least, _cost(points, weights, centres))
    return least


def test_segments_are_about_as_tight_as_can_be(spark, sf001):
    log = read_table(spark, sf001, "drive_log")
    weights = {row.vehicle_id: row.n_readings for row in driving_styles.vehicle_styles(log).collect()}
    rows = driving_styles.driving_style_segments(log).collect()
    assert {row.vehicle_id for row in rows} == set(weights)
    w = np.array([weights[row.vehicle_id] for row in rows], dtype=float)
    means = np.array([row[1:5] for row in rows])
    middle = np.average(means, axis=0, weights=w)
    points = (means - middle) / np.sqrt(np.average((means - middle) ** 2, axis=0, weights=w))
    segment = np.array([row.segment for row in rows])
    centres = np.array([np.average(points[segment == i], axis=0, weights=w[segment == i]) for i in range(1, 6)])
    apart = np.sqrt(((points[:, None] - centres[None]) ** 2).sum(axis=2))
    own = apart[np.arange(len(rows)), segment - 1]
    assert np.allclose(own, [row.distance for row in rows])
    assert (own <= apart.min(axis=1) * 1.01 + 1e-9).all()
    assert (np.diff(centres[:, 0]) > 0).all()
    assert (own ** 2 * w).sum() <= 1.1 * _least_cost(points, w, 5)


@pytest.mark.parametrize("speeds,segments", [([], 0), ([50], 1), ([50, 50, 50], 1), ([10, 20], 2),
                                             ([10, 10.01, 10.02, 90, 90.01], 5), ([1, 2, 3, 4, 5, 6, 900], 5)])
def test_small_fleets(spark, speeds, segments):
    rows = [(i, ts("2024-01-01T10:00:00"), ts("2024-01-01T10:00:00"), f"V{i}", None, Decimal(str(v)), 1, 0, -3, None)
            for i, v in enumerate(speeds)]
    rows.append((99, ts("2024-01-01T10:00:00"), ts("2024-01-01T10:00:00"), "no speed", None, None, 1, 0, 0, None))
    found = driving_styles.driving_style_segments(spark.createDataFrame(rows, DRIVING_SCHEMA)).collect()
    assert len(found) == len(speeds)
    assert {row.segment for row in found} == set(range(1, segments + 1))
