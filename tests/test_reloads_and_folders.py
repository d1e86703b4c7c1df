"""Tables stored as folders, late readings, many rules and corrected reloads."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.functions import feed_codec
from roadpulse.operators import fleet_health, windows
from roadpulse.plans import status_load
from roadpulse.schemas import TABLES
from roadpulse.sources import read_table, stream_folder
from roadpulse.streaming import alerts, cumulative, runner

START = datetime(2026, 3, 1, 12)


def test_live_jobs_read_tables_of_several_files(spark, sf001, scratch):
    for name in ("drive_msgs", "drive_log", "status_log", "speed_rules"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.feed_raw_archive, jobs.driving_stream_ingest, jobs.status_current_upsert):
        one, several = job(spark, sf001), job(spark, scratch)
        assert one.count() > 0
        assert one.exceptAll(several).isEmpty() and several.exceptAll(one).isEmpty()


def test_a_reading_nine_days_late_counts(spark, scratch):
    schema = "reading_id long, event_time timestamp, vehicle_id string, speed_kmh decimal(7,2)"
    deliveries = [[(1, START, "A", Decimal(100))], [(2, START + timedelta(days=9), "A", Decimal(100))],
                  [(3, START - timedelta(days=1), "A", Decimal(10))]]
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        readings = stream_folder(spark, f"{scratch}/feed", spark.createDataFrame([], schema).schema)
        runner.drain(cumulative.start_cumulative(readings, f"{scratch}/run"))
    row = cumulative.cumulative_vehicles(spark, f"{scratch}/run").first()
    assert (row.avg_speed_kmh, row.n_readings, row.is_overspeed) == (70.0, 3, False)


def test_any_number_of_rules(spark, sf001):
    driving = read_table(spark, sf001, "drive_log").limit(200)
    rules = spark.createDataFrame([(f"r{k}", "speed_kmh", "max", ">=", 0.0, True) for k in range(1001)],
                                  TABLES["speed_rules"])
    found = windows.rules_batch_eval(driving, rules)
    assert found.select("rule_name").distinct().count() == 1001
    assert alerts.rule_matches(driving, []).count() == 0


def test_message_fields_are_neither_trimmed_nor_capped(spark):
    # Made-up messages: leading zeros are fine, line breaks inside fields are not.
    values = ["000000000000000000000017,2026-03-01T00:00:00,A,X,000080.5",
              '"1\n",2026-03-01T00:00:00,A,X,80', '1,2026-03-01T00:00:00,A,X,"80\n"']
    rows = feed_codec.decode_messages(spark.createDataFrame([(v,) for v in values], "msg_value string")).collect()
    assert [r.reason for r in rows] == [None, "malformed", "malformed"]
    assert (rows[0].reading_id, rows[0].speed_kmh) == (17, Decimal("80.50"))


def _status(spark, payloads):
    return spark.createDataFrame([(k, START, START, "A", "f", p) for k, p in enumerate(payloads)],
                                 TABLES["status_log"])


def test_reloading_a_day_leaves_nothing_of_the_old_load(spark, scratch):
    good, bad = '{"engine":"ok","battery_v":true,"dtc":["P1",null]}', '{"engine":'  # bad: cut off on purpose
    for payloads, stored, rejected in (([good, bad], 1, 1), ([good, good], 2, 0), ([bad, bad], 0, 2)):
        both = status_load.ingest_status(_status(spark, payloads), f"{scratch}/status", f"{scratch}/rejects")
        assert (both["status"].count(), both["rejects"].count()) == (stored, rejected)
        assert both["status"].where(F.col("battery_v").isNotNull()).count() == 0
    codes = fleet_health.status_fault_codes_daily(_status(spark, [good])).collect()
    assert [(r.dtc_code, r.n_reports) for r in codes] == [("P1", 1)]
