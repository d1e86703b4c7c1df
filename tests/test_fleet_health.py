"""Fleet health views: reference SQL and a hand-made case."""

from __future__ import annotations

import datetime as dt

from helpers import assert_matches_sql, driving

from roadpulse import jobs
from roadpulse.functions import status_codec
from roadpulse.operators import fleet_health


def test_matches_reference_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(jobs.status_fault_codes_daily(spark, tables),
                           fleet_health.STATUS_FAULT_CODES_DAILY_SQL, tables)
        assert_matches_sql(jobs.vehicle_health_latest(spark, tables),
                           fleet_health.VEHICLE_HEALTH_LATEST_SQL, tables)
        assert_matches_sql(jobs.fleet_daily_report(spark, tables),
                           fleet_health.FLEET_DAILY_REPORT_SQL, tables)


def test_live_status_quarantine_equals_the_batch_one(spark, sf001, odd):
    for tables in (sf001, odd):
        live = jobs.status_stream_rejects(spark, tables).drop("received_time")
        batch = jobs.status_rejects(spark, tables).select(*live.columns)
        assert live.count() == batch.count() > 0 and live.exceptAll(batch).isEmpty()


def test_repeated_member_names_are_accepted(spark):
    record = '{"engine":"ok","engine":"fail"}'  # made up: the same member twice
    row = spark.createDataFrame([(record,)], "payload string")
    assert status_codec.with_document(row).selectExpr(
        "variant_get(_doc, '$.engine', 'string') as engine").first().engine == "fail"


def test_health_row_per_vehicle_in_either_table(spark):
    schema = ("reading_id long, event_time timestamp, received_time timestamp, "
              "vehicle_id string, source_file string, payload string")
    t = dt.datetime(2024, 1, 1, 8)
    status = spark.createDataFrame([
        (1, t, t, "A", "f", '{"engine":"ok","tire_fl":30,"tire_fr":"28","dtc":["P1","P1"]}'),
        (2, t, t, "S", "f", '{"engine":"check"}'),
    ], schema)
    rows = driving(spark, [(1, "2024-01-01T09:00:00", "A", "n", "90.00"),
                           (2, "2024-01-01T10:00:00", "D", "n", "50.00")])
    got = {r.vehicle_id: r for r in fleet_health.vehicle_health_latest(rows, status).collect()}
    assert set(got) == {"A", "S", "D"}
    assert (got["A"].min_tire_psi, got["A"].n_overspeed_days) == (28, 1)
    assert got["S"].last_reading_time is None and got["D"].engine is None
    (code,) = fleet_health.status_fault_codes_daily(status).collect()
    assert (code.dtc_code, code.n_reports, code.n_vehicles) == ("P1", 1, 1)
