"""Speed analytics over driving readings.

Every aggregate here first reduces readings to one per ``(vehicle_id,
event_time)`` (greatest ``reading_id``), so corrections and redelivered copies
are counted once. The reduction shuffles on the full key; the aggregates that
follow are partially computed before their own shuffle, so a vehicle or area
holding a large share of the rows is pre-aggregated on every map task and only
small partial rows move.

Means are exact (see ``roadpulse.functions.speed``). Text keys are compared
as exact binary text.

Each ``*_SQL`` constant states the same result in portable SQL over a table
named ``drive_log``; the test suite runs it in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.keys import keyed_readings, latest_by
from roadpulse.functions.speed import (
    OVERSPEED_LIMIT_KMH,
    exact_order,
    mean_columns,
    speed_aggregates,
)
from roadpulse.functions.timecols import hour_start, utc_date

# Readings reduced to one per key, shared by the reference SQL below.
KEYED_READINGS_SQL = """
readings AS (
  SELECT * FROM drive_log
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
)"""

EXACT_MEAN_SQL = ("CAST(SUM(CAST(speed_kmh * 100 AS BIGINT)) AS DOUBLE) "
                  "/ (COUNT(speed_kmh) * 100)")


def filter_overspeed(driving: DataFrame, limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """Single readings with speed strictly above ``limit``; a pure row filter.

    The predicate reaches the Parquet scan as a pushed filter, so row groups
    whose speed statistics stay at or under the limit are skipped.
    """
    return driving.where(F.col("speed_kmh") > F.lit(limit).cast("decimal(7,2)"))


FILTER_OVERSPEED_SQL = "SELECT * FROM drive_log WHERE speed_kmh > 80"


def avg_speed_by_vehicle(driving: DataFrame, limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """Mean speed of each vehicle over its readings, with the overspeed flag.

    Columns: vehicle_id, avg_speed_kmh, n_readings, is_overspeed. Vehicles
    with only null speeds are left out.
    """
    readings = keyed_readings(driving, ["speed_kmh"])
    return (readings.groupBy("vehicle_id").agg(*speed_aggregates())
            .where("n_readings > 0")
            .select("vehicle_id", *mean_columns(limit)[:1], "n_readings",
                    *mean_columns(limit)[1:]))


AVG_SPEED_BY_VEHICLE_SQL = f"""
WITH {KEYED_READINGS_SQL}
SELECT vehicle_id, {EXACT_MEAN_SQL} AS avg_speed_kmh, COUNT(speed_kmh) AS n_readings,
       SUM(CAST(speed_kmh * 100 AS BIGINT)) > 8000 * COUNT(speed_kmh) AS is_overspeed
FROM readings GROUP BY vehicle_id HAVING COUNT(speed_kmh) > 0
"""


def _area_vehicle_sums(driving: DataFrame) -> DataFrame:
    readings = keyed_readings(driving, ["area_id", "speed_kmh"])
    return (readings.where(F.col("area_id").isNotNull())
            .groupBy("area_id", "vehicle_id").agg(*speed_aggregates())
            .where("n_readings > 0"))


def avg_speed_by_area_vehicle(driving: DataFrame) -> DataFrame:
    """Mean speed of each vehicle in each (non-null) area.

    Columns: area_id, vehicle_id, avg_speed_kmh, n_readings.
    """
    return _area_vehicle_sums(driving).select(
        "area_id", "vehicle_id", *mean_columns(), "n_readings")


AVG_SPEED_BY_AREA_VEHICLE_SQL = f"""
WITH {KEYED_READINGS_SQL}
SELECT area_id, vehicle_id, {EXACT_MEAN_SQL} AS avg_speed_kmh, COUNT(speed_kmh) AS n_readings
FROM readings WHERE area_id IS NOT NULL
GROUP BY area_id, vehicle_id HAVING COUNT(speed_kmh) > 0
"""


def top_vehicle_per_area(driving: DataFrame) -> DataFrame:
    """In each area, the vehicle(s) with the highest mean speed there; ties kept.

    ``rank() = 1`` over the per-area window lets Spark insert a partial
    window-group limit before the shuffle by area, so each map task forwards
    only its own leaders of each area: the exchange carries a few rows per
    area and task, however many vehicles an area has.
    """
    return leaders(_area_vehicle_sums(driving), ["area_id"])


def leaders(sums: DataFrame, group: list[str]) -> DataFrame:
    """Per group, the vehicle(s) with the greatest exact mean, from sums and counts of speeds."""
    fastest = Window.partitionBy(*group).orderBy(F.desc("_mean"))
    return (sums.withColumn("_mean", exact_order(F.col("_sum_cents"), F.col("n_readings")))
            .withColumn("_rank", F.rank().over(fastest)).where("_rank = 1")
            .select(*[c for c in sums.columns if c not in ("_sum_cents", "n_readings")],
                    *mean_columns(), "n_readings"))


TOP_VEHICLE_PER_AREA_SQL = f"""
WITH pairs AS ({AVG_SPEED_BY_AREA_VEHICLE_SQL})
SELECT area_id, vehicle_id, avg_speed_kmh, n_readings FROM pairs
QUALIFY rank() OVER (PARTITION BY area_id ORDER BY avg_speed_kmh DESC) = 1
"""


def top_area_vehicle_pairs(driving: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` fastest (area, vehicle) pairs by mean speed, numbered from 1.

    Ordered by mean descending, then area and vehicle ascending, so exactly
    ``min(k, pairs)`` rows come out. ``orderBy().limit()`` plans as a
    per-partition top-k merged on one task (no full sort).
    """
    order = [F.desc("_mean"), F.asc("area_id"), F.asc("vehicle_id")]
    means = _area_vehicle_sums(driving).select(
        "area_id", "vehicle_id", *mean_columns(), "n_readings",
        exact_order(F.col("_sum_cents"), F.col("n_readings")).alias("_mean"))
    top = means.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "area_id", "vehicle_id", "avg_speed_kmh", "n_readings")


TOP_AREA_VEHICLE_PAIRS_SQL = f"""
WITH pairs AS ({AVG_SPEED_BY_AREA_VEHICLE_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_speed_kmh DESC, area_id, vehicle_id) AS INTEGER) AS position,
       area_id, vehicle_id, avg_speed_kmh, n_readings
FROM pairs ORDER BY avg_speed_kmh DESC, area_id, vehicle_id LIMIT 20
"""


def vehicle_daily_speed(driving: DataFrame, limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """Per vehicle and UTC day: readings, speeds, mean and top speed, overspeed flag."""
    readings = keyed_readings(driving, ["speed_kmh"])
    return (readings.groupBy("vehicle_id", utc_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("n_all"), *speed_aggregates(),
                 F.max("speed_kmh").alias("max_speed_kmh"))
            .select("vehicle_id", "event_date", F.col("n_all").alias("n_readings"),
                    F.col("n_readings").alias("n_speeds"), *mean_columns()[:1],
                    "max_speed_kmh", *mean_columns(limit)[1:]))


VEHICLE_DAILY_SPEED_SQL = f"""
WITH {KEYED_READINGS_SQL}
SELECT vehicle_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       COUNT(*) AS n_readings, COUNT(speed_kmh) AS n_speeds,
       CASE WHEN COUNT(speed_kmh) > 0 THEN {EXACT_MEAN_SQL} END AS avg_speed_kmh,
       MAX(speed_kmh) AS max_speed_kmh,
       COALESCE(SUM(CAST(speed_kmh * 100 AS BIGINT)) > 8000 * COUNT(speed_kmh), FALSE) AS is_overspeed
FROM readings GROUP BY 1, 2
"""


def area_daily_speed(driving: DataFrame, limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """Per UTC day and area (null area is its own group): traffic and speed profile.

    Distinct vehicles are counted in two aggregation levels (per vehicle,
    then per day and area), which avoids the row-doubling expansion Spark
    uses when a distinct count sits beside other aggregates.
    """
    readings = keyed_readings(driving, ["area_id", "speed_kmh"])
    over = F.col("speed_kmh") > F.lit(limit).cast("decimal(7,2)")
    per_vehicle = (readings.groupBy(utc_date("event_time").alias("event_date"), "area_id",
                                    "vehicle_id")
                   .agg(F.count(F.lit(1)).alias("n_all"), *speed_aggregates(),
                        F.max("speed_kmh").alias("max_speed_kmh"),
                        F.count(F.when(over, 1)).alias("n_over")))
    return (per_vehicle.groupBy("event_date", "area_id")
            .agg(F.sum("n_all").alias("n_all"), F.count(F.lit(1)).alias("n_vehicles"),
                 F.sum("_sum_cents").alias("_sum_cents"),
                 F.sum("n_readings").alias("n_readings"),
                 F.max("max_speed_kmh").alias("max_speed_kmh"),
                 F.sum("n_over").alias("n_overspeed"))
            .select("event_date", "area_id", F.col("n_all").alias("n_readings"),
                    "n_vehicles", *mean_columns(), "max_speed_kmh", "n_overspeed"))


AREA_DAILY_SPEED_SQL = f"""
WITH {KEYED_READINGS_SQL}
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, area_id,
       COUNT(*) AS n_readings, COUNT(DISTINCT vehicle_id) AS n_vehicles,
       CASE WHEN COUNT(speed_kmh) > 0 THEN {EXACT_MEAN_SQL} END AS avg_speed_kmh,
       MAX(speed_kmh) AS max_speed_kmh, COUNT(*) FILTER (WHERE speed_kmh > 80) AS n_overspeed
FROM readings GROUP BY 1, 2
"""


def hourly_overspeed_readings(driving: DataFrame, limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """Per UTC hour and area: overspeed readings, distinct vehicles, top speed.

    The speed filter applies after the keyed reduction, since a correction
    can move a reading across the limit. Vehicles are counted per hour and
    area in two aggregation levels (no distinct-count expansion).
    """
    readings = keyed_readings(driving, ["area_id", "speed_kmh"])
    per_vehicle = (filter_overspeed(readings, limit)
                   .groupBy(hour_start("event_time").alias("hour_start"), "area_id",
                            "vehicle_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.max("speed_kmh").alias("top")))
    return (per_vehicle.groupBy("hour_start", "area_id")
            .agg(F.sum("n").alias("n_overspeed"), F.count(F.lit(1)).alias("n_vehicles"),
                 F.max("top").alias("max_speed_kmh")))


HOURLY_OVERSPEED_READINGS_SQL = f"""
WITH {KEYED_READINGS_SQL}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start, area_id,
       COUNT(*) AS n_overspeed, COUNT(DISTINCT vehicle_id) AS n_vehicles, MAX(speed_kmh) AS max_speed_kmh
FROM readings WHERE speed_kmh > 80 GROUP BY 1, 2
"""


def daily_overspeed_vehicles(driving: DataFrame, limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """Vehicles whose exact mean speed over a whole UTC day is above ``limit``."""
    daily = vehicle_daily_speed(driving, limit)
    return (daily.where("is_overspeed")
            .select("vehicle_id", "event_date", "avg_speed_kmh",
                    F.col("n_speeds").alias("n_readings"), "max_speed_kmh"))


DAILY_OVERSPEED_VEHICLES_SQL = f"""
WITH {KEYED_READINGS_SQL}
SELECT vehicle_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       {EXACT_MEAN_SQL} AS avg_speed_kmh, COUNT(speed_kmh) AS n_readings, MAX(speed_kmh) AS max_speed_kmh
FROM readings GROUP BY 1, 2
HAVING SUM(CAST(speed_kmh * 100 AS BIGINT)) > 8000 * COUNT(speed_kmh)
"""


def latest_reading_per_vehicle(driving: DataFrame) -> DataFrame:
    """Each vehicle's reading with the greatest event_time, the last correction of it.

    Arrival order does not matter: a late reading with an older event time
    never replaces a newer one. The per-vehicle step is partially aggregated
    on every map task, so a vehicle with a huge share of rows costs one row
    per task in the shuffle.
    """
    return latest_by(driving.select("vehicle_id", "event_time", "reading_id",
                                    "area_id", "speed_kmh"),
                     ["vehicle_id"], ["event_time", "reading_id"])


LATEST_READING_PER_VEHICLE_SQL = f"""
WITH {KEYED_READINGS_SQL}
SELECT vehicle_id, event_time, reading_id, area_id, speed_kmh FROM readings
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC) = 1
"""


def daily_area_leaders(driving: DataFrame) -> DataFrame:
    """Per UTC day and area, the vehicle(s) with the highest mean speed; ties kept.

    ``driving`` may carry an ``event_date`` column (a day-partitioned table);
    the keyed reduction never crosses days, since a key's event time fixes
    its day. Columns: event_date, area_id, vehicle_id, avg_speed_kmh, n_readings.
    """
    readings = keyed_readings(driving, ["area_id", "speed_kmh"])
    sums = (readings.where(F.col("area_id").isNotNull())
            .groupBy(utc_date("event_time").alias("event_date"), "area_id", "vehicle_id")
            .agg(*speed_aggregates()).where("n_readings > 0"))
    return leaders(sums, ["event_date", "area_id"])


DAILY_AREA_LEADERS_SQL = f"""
WITH {KEYED_READINGS_SQL}, pairs AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, area_id, vehicle_id,
         {EXACT_MEAN_SQL} AS avg_speed_kmh, COUNT(speed_kmh) AS n_readings
  FROM readings WHERE area_id IS NOT NULL
  GROUP BY 1, 2, 3 HAVING COUNT(speed_kmh) > 0
)
SELECT * FROM pairs
QUALIFY rank() OVER (PARTITION BY event_date, area_id ORDER BY avg_speed_kmh DESC) = 1
"""
