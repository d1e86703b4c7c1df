"""Fleet health views combining status documents with driving data.

- ``status_fault_codes_daily``: how often each diagnostic fault code is
  reported per UTC day, and by how many vehicles.
- ``vehicle_health_latest``: one row per vehicle joining its current status,
  its latest driving reading and how many days it averaged over the limit.

Every input is first reduced to one row per vehicle (or per record), so the
joins are between per-vehicle tables, hash-partitioned on ``vehicle_id`` and
joined without skew: no vehicle contributes more than one row per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.keys import keyed_readings, latest_by
from roadpulse.functions.speed import OVERSPEED_LIMIT_KMH, cents
from roadpulse.functions.timecols import utc_date
from roadpulse.operators import documents
from roadpulse.operators import speed_analysis as sa

TYRES = ("tire_fl", "tire_fr", "tire_rl", "tire_rr")


def status_fault_codes_daily(status: DataFrame) -> DataFrame:
    """Per UTC day and fault code: status records reporting it, and distinct vehicles.

    A code listed twice in one record counts once for that record. Vehicles
    are counted in two aggregation levels (per vehicle, then per day and
    code), each partially aggregated before its shuffle.
    """
    typed = documents.typed_status(status)
    codes = typed.select("event_date", "vehicle_id",
                         F.explode(F.array_distinct("dtc")).alias("dtc_code")).where("dtc_code is not null")
    per_vehicle = (codes.groupBy("event_date", "dtc_code", "vehicle_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_vehicle.groupBy("event_date", "dtc_code")
            .agg(F.sum("n").alias("n_reports"), F.count(F.lit(1)).alias("n_vehicles")))


STATUS_FAULT_CODES_DAILY_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id, event_time, vehicle_id, payload FROM status_log
  WHERE CASE WHEN payload IS NOT NULL AND json_valid(payload)
             THEN json_type(payload) = 'OBJECT' ELSE FALSE END
), c AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, vehicle_id,
         unnest(list_distinct(CAST(json_extract(payload, '$.dtc') AS VARCHAR[]))) AS dtc_code
  FROM r WHERE json_type(payload, '$.dtc') = 'ARRAY'
)
SELECT event_date, dtc_code, COUNT(*) AS n_reports, COUNT(DISTINCT vehicle_id) AS n_vehicles
FROM c WHERE dtc_code IS NOT NULL GROUP BY 1, 2
"""


def vehicle_health_latest(driving: DataFrame, status: DataFrame,
                          limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """One row per vehicle seen in either table: current status, latest reading, overspeed days.

    Columns: vehicle_id, status_time, engine, battery_v, min_tire_psi,
    fuel_pct, last_reading_time, last_area_id, last_speed_kmh,
    n_overspeed_days (UTC days whose exact mean speed is above ``limit``).
    """
    current = latest_by(
        documents.typed_status(status).select(
            "vehicle_id", "event_time", "reading_id", "engine", "battery_v", "fuel_pct",
            F.least(*TYRES).alias("min_tire_psi")),
        ["vehicle_id"], ["event_time", "reading_id"])
    latest = sa.latest_reading_per_vehicle(driving)
    overspeed_days = (sa.vehicle_daily_speed(driving, limit).where("is_overspeed")
                      .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n_overspeed_days")))
    joined = (current.join(latest, "vehicle_id", "full")
              .join(overspeed_days, "vehicle_id", "left"))
    return joined.select(
        "vehicle_id",
        current["event_time"].alias("status_time"), "engine", "battery_v", "min_tire_psi",
        "fuel_pct",
        latest["event_time"].alias("last_reading_time"),
        F.col("area_id").alias("last_area_id"), F.col("speed_kmh").alias("last_speed_kmh"),
        F.coalesce("n_overspeed_days", F.lit(0)).cast("long").alias("n_overspeed_days"))


def _vehicle_health_sql() -> str:
    from roadpulse.plans.status_load import STATUS_BATCH_INGEST_SQL
    return f"""
WITH s AS (
  SELECT vehicle_id, event_time AS status_time, engine, battery_v,
         least(tire_fl, tire_fr, tire_rl, tire_rr) AS min_tire_psi, fuel_pct
  FROM ({STATUS_BATCH_INGEST_SQL}) x
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, reading_id DESC) = 1
), d AS ({sa.LATEST_READING_PER_VEHICLE_SQL}
), o AS (
  SELECT vehicle_id, COUNT(*) AS n_overspeed_days FROM ({sa.DAILY_OVERSPEED_VEHICLES_SQL}) y
  GROUP BY vehicle_id
)
SELECT COALESCE(s.vehicle_id, d.vehicle_id) AS vehicle_id, s.status_time, s.engine, s.battery_v,
       s.min_tire_psi, s.fuel_pct, d.event_time AS last_reading_time, d.area_id AS last_area_id,
       d.speed_kmh AS last_speed_kmh, COALESCE(o.n_overspeed_days, 0) AS n_overspeed_days
FROM s FULL OUTER JOIN d ON s.vehicle_id = d.vehicle_id
LEFT JOIN o ON o.vehicle_id = COALESCE(s.vehicle_id, d.vehicle_id)
"""


VEHICLE_HEALTH_LATEST_SQL = _vehicle_health_sql()


def fleet_daily_report(driving: DataFrame, status: DataFrame,
                       limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """Per UTC day over both collected sources: cars seen, speeds, faulty cars, broken records.

    Readings count once per key, with their last correction; status records once per id. Both
    sources are first summed per day and vehicle, so each vehicle costs a few rows a day
    however often it reports. Days without data in one source have 0 in its counts.
    """
    speed = cents("speed_kmh")
    drives = (keyed_readings(driving, ["speed_kmh"])
              .groupBy(utc_date("event_time").alias("event_date"), "vehicle_id")
              .agg(F.count("*").alias("n_readings"), F.count("speed_kmh").alias("n_speeds"),
                   F.sum(speed).alias("sum_cents")))
    records = documents.status_records(status)
    doc = F.col("_doc")
    engine, *lights = (documents.status_codec.typed_attribute(
        doc, name, documents.status_codec.STATUS_ATTRIBUTES[name])
        for name in ("engine", "light_head", "light_brake", "light_turn"))
    faulty = engine.isin("check", "fail")
    faulty = F.coalesce(faulty, F.lit(False))
    for light in lights:
        faulty = faulty | F.coalesce(light == "fault", F.lit(False))
    states = (records.select(utc_date("event_time").alias("event_date"), "vehicle_id",
                             F.col("reason").isNotNull().alias("rejected"), faulty.alias("faulty"))
              .groupBy("event_date", "vehicle_id")
              .agg(F.count("*").alias("n_statuses"), F.count_if("rejected").alias("n_rejected"),
                   F.max("faulty").alias("faulty")))
    days = (drives.unionByName(states, allowMissingColumns=True).groupBy("event_date", "vehicle_id")
            .agg(*[F.sum(c).alias(c) for c in ("n_readings", "n_speeds", "sum_cents", "n_statuses", "n_rejected")],
                 F.max("faulty").alias("faulty")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return days.groupBy("event_date").agg(
        F.count("*").alias("n_vehicles"), total("n_readings").alias("n_readings"),
        F.when(F.sum("n_speeds") > 0, F.sum("sum_cents").cast("double") / (F.sum("n_speeds") * 100))
        .alias("avg_speed_kmh"),
        F.count_if(F.col("sum_cents") > F.col("n_speeds") * int(limit * 100)).alias("n_overspeed_vehicles"),
        total("n_statuses").alias("n_statuses"), total("n_rejected").alias("n_rejected"),
        F.count_if("faulty").alias("n_faulty_vehicles"))


FLEET_DAILY_REPORT_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, vehicle_id, speed_kmh FROM drive_log
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
), s AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, vehicle_id, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload)
              THEN json_type(payload) = 'OBJECT' ELSE FALSE END AS ok
  FROM status_log QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_time) = 1
), f AS (
  SELECT event_date, vehicle_id FROM s WHERE ok AND (
    json_extract_string(payload, '$.engine') IN ('check', 'fail')
    OR json_extract_string(payload, '$.light_head') = 'fault'
    OR json_extract_string(payload, '$.light_brake') = 'fault'
    OR json_extract_string(payload, '$.light_turn') = 'fault')
), o AS (
  SELECT event_date, vehicle_id FROM r GROUP BY ALL
  HAVING SUM(CAST(speed_kmh * 100 AS BIGINT)) > 8000 * COUNT(speed_kmh)
), v AS (SELECT event_date, vehicle_id FROM r UNION SELECT event_date, vehicle_id FROM s),
rd AS (SELECT event_date, COUNT(*) AS n, CAST(SUM(CAST(speed_kmh * 100 AS BIGINT)) AS DOUBLE)
       / (COUNT(speed_kmh) * 100) AS mean FROM r GROUP BY 1),
sd AS (SELECT event_date, COUNT(*) AS n, COUNT(*) FILTER (NOT ok) AS bad FROM s GROUP BY 1),
fd AS (SELECT event_date, COUNT(DISTINCT vehicle_id) AS n FROM f GROUP BY 1),
od AS (SELECT event_date, COUNT(*) AS n FROM o GROUP BY 1)
SELECT event_date, COUNT(*) AS n_vehicles, COALESCE(ANY_VALUE(rd.n), 0) AS n_readings,
       ANY_VALUE(rd.mean) AS avg_speed_kmh, COALESCE(ANY_VALUE(od.n), 0) AS n_overspeed_vehicles,
       COALESCE(ANY_VALUE(sd.n), 0) AS n_statuses, COALESCE(ANY_VALUE(sd.bad), 0) AS n_rejected,
       COALESCE(ANY_VALUE(fd.n), 0) AS n_faulty_vehicles
FROM v LEFT JOIN rd USING (event_date) LEFT JOIN sd USING (event_date)
LEFT JOIN fd USING (event_date) LEFT JOIN od USING (event_date) GROUP BY event_date
"""
