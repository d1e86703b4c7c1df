"""Live trip log: a car's trip is stored as soon as no reading can change it any more.

Readings of a car that are at most ten minutes apart form a session. Its sums are kept in state,
not its readings, and late readings may join two sessions while both are open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.speed import OVERSPEED_LIMIT_KMH, above_limit, exact_mean, sum_cents
from roadpulse.operators.trips import TRIP_GAP_SECONDS
from roadpulse.schemas import SPEED, columns
from roadpulse.streaming.alerts import LATENESS, keyed_stream

TRIPS = columns(vehicle_id=T.StringType(), start_time=T.TimestampType(), end_time=T.TimestampType(),
                n_readings=T.LongType(), n_speeds=T.LongType(), avg_speed_kmh=T.DoubleType(), max_speed_kmh=SPEED,
                is_overspeed=T.BooleanType())


def closed_trips(readings: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS, delay: str = LATENESS,
                 limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """Trips of a stream of readings, each once, after the lateness allowance has passed.

    A gap of exactly ``gap_seconds`` does not end a trip.
    """
    session = F.session_window("event_time", f"{gap_seconds} seconds")
    trips = (keyed_stream(readings, ["speed_kmh"], delay).groupBy("vehicle_id", session)
             .agg(F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
                  F.count("*").alias("n_readings"), F.count("speed_kmh").alias("n_speeds"),
                  sum_cents().alias("sum_cents"), F.max("speed_kmh").alias("max_speed_kmh")))
    total, n = F.col("sum_cents"), F.col("n_speeds")
    return trips.select("vehicle_id", "start_time", "end_time", "n_readings", "n_speeds",
                        exact_mean(total, n).alias("avg_speed_kmh"), "max_speed_kmh",
                        F.coalesce(above_limit(total, n, limit), F.lit(False)).alias("is_overspeed"))
