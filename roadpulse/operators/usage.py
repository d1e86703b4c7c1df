"""How cars are used: distance driven, moves between areas, near misses and unusual driving.

All start from readings reduced to one per vehicle and event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.keys import keyed_readings
from roadpulse.functions.speed import OVERSPEED_LIMIT_KMH, cents
from roadpulse.functions.timecols import MICROS_PER_HOUR, utc_date
from roadpulse.functions.timeline import at_most_after, in_slice, with_overlap, with_previous

PARKED_SECONDS = 600
HARD_BRAKING = 5
NEAR_MISS_SECONDS = 30
#: A vehicle is unusual if its mean lies further from the fleet's than this many standard errors.
ABNORMAL_Z = 3


def vehicle_daily_distance(driving: DataFrame, gap_seconds: int = PARKED_SECONDS) -> DataFrame:
    """Per vehicle and UTC day: kilometres and hours driven, estimated between readings.

    Two neighbouring readings with a speed form a leg unless they are further apart than
    ``gap_seconds`` (the car was parked). A leg counts for the day it began on. Sums are whole
    numbers (hundredths of km/h times microseconds), so they do not depend on row order.
    """
    readings = keyed_readings(driving, ["speed_kmh"]).where("speed_kmh is not null")
    legs = with_previous(readings.select("vehicle_id", "event_time", cents().alias("cents")),
                         gap_seconds)
    micros = F.unix_micros("event_time") - F.unix_micros("previous.event_time")
    return (legs.groupBy("vehicle_id", utc_date("previous.event_time").alias("event_date"))
            .agg(F.sum(micros * (F.col("cents") + F.col("previous.cents"))).alias("travelled"),
                 F.sum(micros).alias("micros"), F.count("*").alias("n_legs"))
            .select("vehicle_id", "event_date",
                    (F.col("travelled") / F.lit(200.0 * MICROS_PER_HOUR)).alias("distance_km"),
                    (F.col("micros") / F.lit(float(MICROS_PER_HOUR))).alias("driving_hours"), "n_legs"))


VEHICLE_DAILY_DISTANCE_SQL = """
WITH r AS (
  SELECT * FROM drive_log
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
), legs AS (
  SELECT vehicle_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
         CAST(speed_kmh * 100 AS BIGINT) + CAST(lead(speed_kmh) OVER w * 100 AS BIGINT) AS cents,
         epoch_us(lead(event_time) OVER w) - epoch_us(event_time) AS us
  FROM r WHERE speed_kmh IS NOT NULL WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)
)
SELECT vehicle_id, event_date, CAST(SUM(cents * us) AS DOUBLE) / 720000000000.0 AS distance_km,
       CAST(SUM(us) AS DOUBLE) / 3600000000.0 AS driving_hours, COUNT(*) AS n_legs
FROM legs WHERE us <= 600000000 GROUP BY 1, 2
"""


def area_flows_daily(driving: DataFrame, gap_seconds: int = PARKED_SECONDS) -> DataFrame:
    """Per UTC day and pair of areas: moves from one to the other, and the vehicles that made them.

    A move is a reading in another area than the vehicle's one before, at most ``gap_seconds``
    later. Readings without an area are passed over. Vehicles are counted in two steps.
    """
    readings = keyed_readings(driving, ["area_id"]).where("area_id is not null")
    moves = (with_previous(readings.select("vehicle_id", "event_time", "area_id"), gap_seconds)
             .where("area_id <> previous.area_id"))
    flow = ["event_date", "from_area", "to_area"]
    return (moves.select("vehicle_id", utc_date("event_time").alias("event_date"),
                         F.col("previous.area_id").alias("from_area"), F.col("area_id").alias("to_area"))
            .groupBy(*flow, "vehicle_id").count()
            .groupBy(*flow).agg(F.sum("count").alias("n_moves"), F.count("*").alias("n_vehicles")))


AREA_FLOWS_DAILY_SQL = """
WITH r AS (
  SELECT * FROM drive_log
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
), steps AS (
  SELECT vehicle_id, event_time, area_id, lag(area_id) OVER w AS from_area, lag(event_time) OVER w AS earlier
  FROM r WHERE area_id IS NOT NULL WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)
)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, from_area, area_id AS to_area,
       COUNT(*) AS n_moves, COUNT(DISTINCT vehicle_id) AS n_vehicles
FROM steps WHERE from_area <> area_id AND epoch_us(event_time) - epoch_us(earlier) <= 600000000
GROUP BY 1, 2, 3
"""


def near_misses(readings: DataFrame, limit=OVERSPEED_LIMIT_KMH, braking: int = HARD_BRAKING,
                within_seconds: int = NEAR_MISS_SECONDS) -> DataFrame:
    """Hard braking shortly after driving above ``limit``, with the latest such speed before it.

    ``readings`` holds one row per vehicle and event time; rows that neither brake hard nor
    exceed the limit may be missing.
    """
    fast = F.when(F.col("speed_kmh") > limit, F.struct("event_time", "speed_kmh"))
    before = in_slice().rowsBetween(Window.unboundedPreceding, -1)
    return (with_overlap(readings, within_seconds)
            .withColumn("fast", F.last(fast, ignorenulls=True).over(before))
            .where(F.col("is_own") & (F.col("brake_step") >= braking)
                   & at_most_after("event_time", "fast.event_time", within_seconds))
            .select("vehicle_id", F.col("event_time").alias("brake_time"), "area_id",
                    F.col("fast.event_time").alias("overspeed_time"),
                    F.col("fast.speed_kmh").alias("overspeed_kmh")))


NEAR_MISSES_SQL = """
WITH r AS (
  SELECT * FROM drive_log
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
)
SELECT b.vehicle_id, b.event_time AS brake_time, b.area_id, f.event_time AS overspeed_time,
       f.speed_kmh AS overspeed_kmh
FROM r b JOIN r f ON b.vehicle_id = f.vehicle_id AND f.event_time < b.event_time
                 AND f.event_time >= b.event_time - INTERVAL 30 SECOND
WHERE b.brake_step >= 5 AND f.speed_kmh > 80
  AND b.event_time <= (SELECT MAX(event_time) FROM drive_log) - INTERVAL 4 DAY
QUALIFY row_number() OVER (PARTITION BY b.vehicle_id, b.event_time ORDER BY f.event_time DESC) = 1
"""


def abnormal_driving_vehicles(driving: DataFrame, z_limit: float = ABNORMAL_Z) -> DataFrame:
    """Per vehicle: mean pedal and steering use, and how far each lies from the fleet's.

    The distance (z) is in standard errors of a mean over as many values. It is null for a
    vehicle without values and where the whole fleet's values are equal. The fleet's figures
    are sums of the vehicles' own, read back as a single row.
    """
    readings = keyed_readings(driving, ["accel_step", "brake_step", "steer_angle"])
    values = {"accel": F.col("accel_step").cast("long"), "brake": F.col("brake_step").cast("long"),
              "steer": F.abs(F.col("steer_angle").cast("long"))}
    vehicles = readings.groupBy("vehicle_id").agg(F.count("*").alias("n_readings"), *[
        total.alias(f"{name}_{part}") for name, value in values.items()
        for part, total in (("n", F.count(value)), ("sum", F.sum(value)), ("squares", F.sum(value * value)))])
    fleet = vehicles.agg(F.struct(*[
        F.sum(f"{name}_{part}").cast("decimal(19,0)").alias(f"{name}_{part}")
        for name in values for part in ("n", "sum", "squares")])).scalar()
    rows = vehicles.withColumn("fleet", fleet)
    means, distances = [], []
    for name in values:
        n, total = F.col(f"{name}_n"), F.col(f"{name}_sum")
        all_n, all_total = F.col(f"fleet.{name}_n"), F.col(f"fleet.{name}_sum")
        mean = total / n
        spread = (all_n * F.col(f"fleet.{name}_squares") - all_total * all_total).cast("double")
        fleet_n = all_n.cast("double")
        z = (mean - all_total.cast("double") / fleet_n) * F.sqrt(n) / (F.sqrt(spread) / fleet_n)
        means.append(F.when(n > 0, mean).alias(f"{name}_mean"))
        distances.append(F.when((n > 0) & (spread > 0), z).alias(f"{name}_z"))
    far = F.greatest(*[F.coalesce(F.abs(F.col(f"{name}_z")), F.lit(0.0)) for name in values])
    return (rows.select("vehicle_id", "n_readings", *means, *distances)
            .withColumn("is_abnormal", far > z_limit))


def _z_sql(name: str) -> str:
    return (f"CASE WHEN COUNT({name}) > 0 AND ANY_VALUE({name}_sd) > 0 THEN "
            f"(AVG({name}) - ANY_VALUE({name}_mean)) * sqrt(COUNT({name})) / ANY_VALUE({name}_sd) END")


ABNORMAL_DRIVING_VEHICLES_SQL = f"""
WITH r AS (
  SELECT vehicle_id, accel_step AS accel, brake_step AS brake, abs(steer_angle) AS steer FROM drive_log
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
), fleet AS (
  SELECT AVG(accel) AS accel_mean, stddev_pop(accel) AS accel_sd, AVG(brake) AS brake_mean,
         stddev_pop(brake) AS brake_sd, AVG(steer) AS steer_mean, stddev_pop(steer) AS steer_sd FROM r
), v AS (
  SELECT vehicle_id, COUNT(*) AS n_readings, AVG(accel) AS accel_mean, AVG(brake) AS brake_mean,
         AVG(steer) AS steer_mean, {_z_sql('accel')} AS accel_z, {_z_sql('brake')} AS brake_z,
         {_z_sql('steer')} AS steer_z
  FROM r, fleet GROUP BY vehicle_id
)
SELECT *, COALESCE(abs(accel_z) > 3, FALSE) OR COALESCE(abs(brake_z) > 3, FALSE)
          OR COALESCE(abs(steer_z) > 3, FALSE) AS is_abnormal FROM v
"""
