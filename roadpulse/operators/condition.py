"""The condition of cars over time, from their status records.

Status records are parsed once and the parsed rows stored, since each is looked at twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.keys import keyed_readings
from roadpulse.functions.timeline import with_latest_fact
from roadpulse.operators import documents
from roadpulse.plans.status_load import STATUS_BATCH_INGEST_SQL
from roadpulse.session import storage_root

CONDITION = ("engine", "brake_pad_pct", "battery_v", "tire_fl", "tire_fr", "tire_rl", "tire_rr")
FAULTY = {"engine": ("check", "fail"), "light_head": ("fault",), "light_brake": ("fault",),
          "light_turn": ("fault",)}


def _parsed(rows: DataFrame) -> DataFrame:
    storage_root(rows.sparkSession)
    return rows.checkpoint()


def driving_with_status(driving: DataFrame, status: DataFrame) -> DataFrame:
    """Each keyed reading with the vehicle's newest status record at that time.

    Among records of the same time the greatest reading_id counts. Readings before a vehicle's
    first status have nulls; an attribute that the newest record lacks is null too.
    """
    facts = _parsed(documents.typed_status(status).select(
        "vehicle_id", F.struct("event_time", "reading_id").alias("at"),
        F.struct(F.col("reading_id").alias("status_id"), F.col("event_time").alias("status_time"),
                 *CONDITION).alias("fact")))
    # A status of the same moment comes before the reading, whatever its id.
    at = F.struct("event_time", F.lit((1 << 63) - 1).alias("reading_id")).alias("at")
    readings = keyed_readings(driving, ["area_id", "speed_kmh"])
    found = with_latest_fact(
        readings.select("vehicle_id", at, F.struct("reading_id", "area_id", "speed_kmh").alias("reading")),
        facts, ["vehicle_id"], times=driving.select("vehicle_id", at))
    return found.select("vehicle_id", "at.event_time", "reading.*", "fact.*")


DRIVING_WITH_STATUS_SQL = f"""
WITH r AS (
  SELECT * FROM drive_log
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
), s AS (
  SELECT * FROM ({STATUS_BATCH_INGEST_SQL}) x
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
)
SELECT r.vehicle_id, r.event_time, r.reading_id, r.area_id, r.speed_kmh, s.reading_id AS status_id,
       s.event_time AS status_time, {', '.join('s.' + name for name in CONDITION)}
FROM r ASOF LEFT JOIN s ON r.vehicle_id = s.vehicle_id AND r.event_time >= s.event_time
"""

#: The same for readings that no later row of either table can change.
CLOSED_DRIVING_WITH_STATUS_SQL = f"""
SELECT * FROM ({DRIVING_WITH_STATUS_SQL}) j
WHERE event_time <= (SELECT LEAST((SELECT MAX(event_time) FROM drive_log),
                                  (SELECT MAX(event_time) FROM status_log))) - INTERVAL 4 DAY
  AND EXISTS (FROM status_log)
"""


def status_fault_episodes(status: DataFrame) -> DataFrame:
    """When each engine or light fault of a vehicle began, how often it was sent, when it was gone.

    An episode is a run of faulty records of one component without a sound one between. It is
    told by the sound record that ends it, so reports are summed without ordering them.
    """
    records = documents.status_records(status).where("reason is null")
    doc = F.col("_doc")
    texts = F.array(*[F.struct(
        F.lit(name).alias("component"),
        F.when(F.schema_of_variant(F.try_variant_get(doc, f"$.{name}", "variant")) == "STRING",
               F.try_variant_get(doc, f"$.{name}", "string")).alias("text")) for name in FAULTY])
    faulty = F.lit(False)
    for name, values in FAULTY.items():
        faulty = faulty | ((F.col("component") == name) & F.col("text").isin(*values))
    states = _parsed(records.select("vehicle_id", F.struct("event_time", "reading_id").alias("at"),
                                    F.inline(texts))
                     .where("text is not null")
                     .select("vehicle_id", "component", "at", faulty.alias("faulty")))
    key = ["vehicle_id", "component"]
    sound = states.where("not faulty").select(*key, "at", F.struct("at").alias("fact"))
    reports = with_latest_fact(states.where("faulty").select(*key, "at"), sound, key, ahead=True)
    return (reports.groupBy(*key, "fact")
            .agg(F.min("at").alias("first"), F.max("at.event_time").alias("last_fault_at"),
                 F.count("*").alias("n_reports"))
            .select(*key, F.col("first.reading_id").alias("first_reading_id"),
                    F.col("first.event_time").alias("started_at"), "last_fault_at",
                    F.col("fact.at.event_time").alias("ended_at"), "n_reports"))


STATUS_FAULT_EPISODES_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id, event_time, vehicle_id, payload FROM status_log
  WHERE CASE WHEN payload IS NOT NULL AND json_valid(payload)
             THEN json_type(payload) = 'OBJECT' ELSE FALSE END
), c AS (
  SELECT r.*, component, json_extract_string(payload, '$.' || component) AS text
  FROM r, (VALUES ('engine'), ('light_head'), ('light_brake'), ('light_turn')) k(component)
  WHERE json_type(payload, '$.' || component) = 'VARCHAR'
), f AS (
  SELECT *, CASE WHEN component = 'engine' THEN text IN ('check', 'fail') ELSE text = 'fault' END AS faulty
  FROM c
), runs AS (
  SELECT *, COUNT(*) FILTER (NOT faulty) OVER w AS run,
         MIN(CASE WHEN NOT faulty THEN event_time END) OVER (
           PARTITION BY vehicle_id, component ORDER BY event_time, reading_id
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended_at
  FROM f WINDOW w AS (PARTITION BY vehicle_id, component ORDER BY event_time, reading_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT vehicle_id, component, arg_min(reading_id, (event_time, reading_id)) AS first_reading_id,
       MIN(event_time) AS started_at, MAX(event_time) AS last_fault_at, ANY_VALUE(ended_at) AS ended_at,
       COUNT(*) AS n_reports
FROM runs WHERE faulty GROUP BY vehicle_id, component, run
"""
