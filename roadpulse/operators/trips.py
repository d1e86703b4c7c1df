"""Trips: each vehicle's readings split wherever the car went quiet.

A trip starts at a vehicle's first reading and whenever the gap to its
previous reading is longer than ``gap_seconds`` (ten minutes by default).
Trips are numbered from 1 per vehicle in time order.

No trip can end inside a stretch of time as short as the gap. Readings are
therefore summed per vehicle and stretch first, partly before the shuffle, and
only these sums are put in order: their number depends on the time covered, not
on how often a vehicle reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.keys import keyed_readings
from roadpulse.functions.speed import OVERSPEED_LIMIT_KMH, above_limit, exact_mean, sum_cents
from roadpulse.functions.timecols import MICROS_PER_SECOND, floor_time
from roadpulse.functions.timeline import at_most_after

TRIP_GAP_SECONDS = 600


def trip_summary(driving: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS,
                 limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """Per vehicle and trip: start, end, readings, speeds, mean and top speed, flag.

    Columns: vehicle_id, trip_no, trip_start, trip_end, n_readings, n_speeds,
    avg_speed_kmh, max_speed_kmh, is_overspeed.
    """
    stretches = (keyed_readings(driving, ["speed_kmh"])
                 .groupBy("vehicle_id", floor_time("event_time", gap_seconds * MICROS_PER_SECOND).alias("stretch"))
                 .agg(F.min("event_time").alias("start"), F.max("event_time").alias("end"),
                      F.count("*").alias("n_readings"), sum_cents().alias("sum_cents"),
                      F.count("speed_kmh").alias("n_speeds"), F.max("speed_kmh").alias("max_speed_kmh")))
    in_order = Window.partitionBy("vehicle_id").orderBy("stretch")
    starts = ~F.coalesce(at_most_after("start", "previous_end", gap_seconds), F.lit(False))
    trips = (stretches.withColumn("previous_end", F.lag("end").over(in_order))
             .withColumn("trip_no", F.sum(starts.cast("long")).over(
                 in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .groupBy("vehicle_id", "trip_no")
             .agg(F.min("start").alias("trip_start"), F.max("end").alias("trip_end"),
                  F.sum("n_readings").alias("n_readings"), F.sum("n_speeds").alias("n_speeds"),
                  F.sum("sum_cents").alias("sum_cents"), F.max("max_speed_kmh").alias("max_speed_kmh")))
    total, n = F.col("sum_cents"), F.col("n_speeds")
    return trips.select(
        "vehicle_id", "trip_no", "trip_start", "trip_end", "n_readings", "n_speeds",
        exact_mean(total, n).alias("avg_speed_kmh"), "max_speed_kmh",
        F.coalesce(above_limit(total, n, limit), F.lit(False)).alias("is_overspeed"))


TRIP_SUMMARY_SQL = """
WITH readings AS (
  SELECT * FROM drive_log
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
), flagged AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 600000000
                 THEN 1 ELSE 0 END AS new_trip
  FROM readings WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)
), numbered AS (
  SELECT *, SUM(new_trip) OVER (PARTITION BY vehicle_id ORDER BY event_time
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
  FROM flagged
)
SELECT vehicle_id, CAST(trip_no AS BIGINT) AS trip_no, MIN(event_time) AS trip_start,
       MAX(event_time) AS trip_end, COUNT(*) AS n_readings, COUNT(speed_kmh) AS n_speeds,
       CASE WHEN COUNT(speed_kmh) > 0
            THEN CAST(SUM(CAST(speed_kmh * 100 AS BIGINT)) AS DOUBLE) / (COUNT(speed_kmh) * 100) END
         AS avg_speed_kmh,
       MAX(speed_kmh) AS max_speed_kmh,
       COALESCE(SUM(CAST(speed_kmh * 100 AS BIGINT)) > 8000 * COUNT(speed_kmh), FALSE) AS is_overspeed
FROM numbered GROUP BY vehicle_id, trip_no
"""

#: Trips that no late reading can change any more.
CLOSED_TRIPS_SQL = f"""
SELECT vehicle_id, trip_start AS start_time, trip_end AS end_time, n_readings, n_speeds, avg_speed_kmh,
       max_speed_kmh, is_overspeed
FROM ({TRIP_SUMMARY_SQL}) t
WHERE trip_end < (SELECT MAX(event_time) FROM drive_log) - INTERVAL 4 DAY - INTERVAL 10 MINUTE
"""
