"""Day-partitioned storage: idempotent loads, refresh laws, keyed merges, compaction."""

from __future__ import annotations

import datetime as dt

from helpers import assert_matches_sql, normalized, plan_text
from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.operators import documents
from roadpulse.plans import explore


def test_lookup_filter_is_pushed_to_scan(spark, sf001):
    plan = plan_text(explore.lookup_by_key(spark.read.parquet(f"{sf001}/drive_log.parquet"),
                                           "SC00000000"))
    assert "EqualTo(vehicle_id,SC00000000)" in plan


def test_sql_flagship_equals_dataframe_flagship(spark, sf001):
    assert normalized(jobs.area_leaders_sql(spark, sf001).collect()) == \
        normalized(jobs.top_vehicle_per_area(spark, sf001).collect())


def test_keyed_documents_round_trip(spark, odd):
    drive_log = spark.read.parquet(f"{odd}/drive_log.parquet")
    back = documents.keyed_documents_inverse(documents.keyed_documents(drive_log))
    assert_matches_sql(back, documents.KEYED_DOCUMENTS_INVERSE_SQL, odd)
    docs = documents.keyed_documents(drive_log).where("attributes['area_id'] IS NULL").first()
    assert docs is None or "area_id" not in docs.attributes


def test_status_reload_replaces_only_that_day(spark, sf001, scratch):
    from roadpulse.plans import status_load
    status = spark.read.parquet(f"{sf001}/status_log.parquet")
    first = status_load.ingest_status(status, f"{scratch}/s", f"{scratch}/r")
    full = normalized(first["status"].collect())
    day = dt.date(2026, 3, 5)
    one_day = status.where(F.to_date("event_time") == F.lit(day))
    again = status_load.ingest_status(one_day, f"{scratch}/s", f"{scratch}/r")
    assert normalized(again["status"].collect()) == full
    twice = status_load.ingest_status(status, f"{scratch}/s", f"{scratch}/r")
    assert normalized(twice["status"].collect()) == full


# The example ad-hoc question restated in DuckDB: overspeed readings per area
# and UTC day, with the threshold taken from the named rule.
AREA_DAY_RULE_DUCKDB = """
SELECT d.area_id, CAST(timezone('UTC', d.event_time) AS DATE) AS event_date, COUNT(*) AS n_readings,
       COUNT(DISTINCT d.vehicle_id) AS n_vehicles, MAX(d.speed_kmh) AS max_speed_kmh
FROM drive_log d
WHERE d.speed_kmh > (SELECT threshold FROM speed_rules WHERE rule_name = 'overspeed_avg')
GROUP BY 1, 2
"""


def test_sql_query_binds_parameters(spark, odd):
    assert_matches_sql(jobs.sql_query(spark, odd), AREA_DAY_RULE_DUCKDB, odd)
    stricter = explore.sql_query(
        spark, "SELECT count(*) AS n FROM drive_log WHERE speed_kmh > :limit",
        {"drive_log": spark.read.parquet(f"{odd}/drive_log.parquet")}, {"limit": 150})
    loose = explore.sql_query(
        spark, "SELECT count(*) AS n FROM drive_log WHERE speed_kmh > :limit",
        {"drive_log": spark.read.parquet(f"{odd}/drive_log.parquet")}, {"limit": 80})
    assert stricter.first().n < loose.first().n
