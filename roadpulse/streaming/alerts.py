"""Live overspeed alerts, windowed statistics and rule evaluation.

All jobs start from a stream of driving readings (typed rows of
``vehicle_id, event_time, reading_id, ...``), usually the feed decoded by
``roadpulse.streaming.feed`` or a landing folder of collected files.

Readings are first reduced per key in the stream itself: a streaming
aggregation on ``(vehicle_id, event_time)`` keeps the greatest
``reading_id`` and releases the key once the watermark (latest event time
minus the lateness allowance) passes it, i.e. when no correction can still
arrive. Window aggregates chained after it emit a window once the watermark
passes its end. With an allowance longer than any real lateness, nothing is
dropped, and every emitted window is final: append mode, no retractions.

State lives in the state store (RocksDB when configured): per open key and
per open (vehicle, window), both spread by hash over all shuffle partitions,
so a vehicle with a huge share of the readings is not pinned to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.keys import READING_KEY
from roadpulse.functions.speed import OVERSPEED_LIMIT_KMH, mean_columns, speed_aggregates
from roadpulse.operators import windows as batch_windows
from roadpulse.operators.speed_analysis import leaders

# Lateness allowance of the live jobs: longer than any lateness seen in the feed.
LATENESS = "4 days"


def keyed_stream(readings: DataFrame, columns: Sequence[str], delay: str = LATENESS) -> DataFrame:
    """One row per ``(vehicle_id, event_time)`` with the greatest reading_id, on a stream.

    Output columns: vehicle_id, event_time, reading_id, then ``columns``.
    """
    rest = [c for c in columns if c not in (*READING_KEY, "reading_id")]
    winner = F.max(F.struct("reading_id", *rest)).alias("_w")
    return (readings.withWatermark("event_time", delay)
            .groupBy(*READING_KEY).agg(winner)
            .select(*READING_KEY, "_w.*"))


def overspeed_alerts(readings: DataFrame, size: str, slide: str | None = None,
                     delay: str = LATENESS, limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """Vehicles whose exact mean speed over a closed window is above ``limit``.

    Tumbling windows when ``slide`` is None, else sliding ones. Columns:
    vehicle_id, window_start, window_end, avg_speed_kmh, n_readings.
    """
    keyed = keyed_stream(readings, ["speed_kmh"], delay)
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    sums = keyed.groupBy("vehicle_id", window.alias("window")).agg(*speed_aggregates())
    return batch_windows.overspeed_rows(sums, limit)


def area_vehicle_sums(readings: DataFrame, size: str = "1 hour",
                      delay: str = LATENESS) -> DataFrame:
    """Per closed window, non-null area and vehicle: sum and count of speeds."""
    keyed = keyed_stream(readings, ["area_id", "speed_kmh"], delay)
    sums = (keyed.where(F.col("area_id").isNotNull())
            .groupBy(F.window("event_time", size).alias("window"), "area_id", "vehicle_id")
            .agg(*speed_aggregates()))
    return (sums.where(F.col("n_readings") > 0)
            .select(*batch_windows.window_bounds(), "area_id", "vehicle_id",
                    "_sum_cents", "n_readings"))


def area_vehicle_means(readings: DataFrame, size: str = "1 hour",
                       delay: str = LATENESS) -> DataFrame:
    """Per closed window, non-null area and vehicle: exact mean speed and count."""
    return area_vehicle_sums(readings, size, delay).select(
        "window_start", "window_end", "area_id", "vehicle_id", *mean_columns(), "n_readings")


def window_leaders(sums: DataFrame) -> DataFrame:
    """Per window and area, the vehicle(s) with the greatest mean; ties kept.

    Applied to each micro-batch of ``area_vehicle_sums``: a window's rows are
    all emitted in the same micro-batch (when the watermark passes its end),
    so ranking inside the batch ranks the whole window.
    """
    return leaders(sums, ["window_start", "area_id"])


def rule_matches(readings: DataFrame, rules: list[batch_windows.Rule], size: str = "10 minutes",
                 delay: str = LATENESS) -> DataFrame:
    """Closed windows in which an enabled rule fires, all rules in one aggregation."""
    if not rules:
        return readings.where(F.lit(False)).selectExpr(
            "cast(null as string) as rule_name", "vehicle_id", "event_time as window_start",
            "event_time as window_end", "cast(null as double) as value")
    measures = sorted({r.measure for r in rules})
    keyed = keyed_stream(readings, measures, delay)
    aggregated = (keyed.groupBy("vehicle_id", F.window("event_time", size).alias("window"))
                  .agg(*batch_windows.rule_aggregates(rules, keyed.schema)))
    return batch_windows.matches(aggregated, rules, keyed.schema,
                                 [F.col("vehicle_id"), *batch_windows.window_bounds()])


# Reference SQL (DuckDB): the live results restated over a table named drive_log.
# A window is closed when its end is at most the greatest event time minus the
# four-day lateness allowance.

_KEYED_SQL = """readings AS (
  SELECT * FROM drive_log
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
)"""
_CLOSED_SQL = "(SELECT MAX(event_time) FROM drive_log) - INTERVAL 4 DAY"


def _start_sql(minutes: int, shift: int = 0) -> str:
    us = minutes * 60_000_000
    base = f"epoch_us(event_time) - epoch_us(event_time) % {us}"
    if shift:
        base = f"{base} - {shift * 60_000_000}"
    return f"timezone('UTC', make_timestamp({base}))"


STREAM_OVERSPEED_SLIDING_SQL = f"""
WITH {_KEYED_SQL}, assigned AS (
  SELECT vehicle_id, {_start_sql(5)} AS window_start, speed_kmh FROM readings
  UNION ALL
  SELECT vehicle_id, {_start_sql(5, 5)} AS window_start, speed_kmh FROM readings
), w AS (
  SELECT vehicle_id, window_start, SUM(CAST(speed_kmh * 100 AS BIGINT)) AS s, COUNT(speed_kmh) AS n
  FROM assigned GROUP BY 1, 2
)
SELECT vehicle_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       CAST(s AS DOUBLE) / (n * 100) AS avg_speed_kmh, n AS n_readings
FROM w
WHERE n > 0 AND s > 8000 * n AND window_start + INTERVAL 10 MINUTE <= {_CLOSED_SQL}
"""

STREAM_AREA_VEHICLE_AVG_SQL = f"""
WITH {_KEYED_SQL}, w AS (
  SELECT {_start_sql(60)} AS window_start, area_id, vehicle_id,
         SUM(CAST(speed_kmh * 100 AS BIGINT)) AS s, COUNT(speed_kmh) AS n
  FROM readings WHERE area_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, area_id, vehicle_id,
       CAST(s AS DOUBLE) / (n * 100) AS avg_speed_kmh, n AS n_readings
FROM w WHERE n > 0 AND window_start + INTERVAL 1 HOUR <= {_CLOSED_SQL}
"""

STREAM_AREA_LEADERS_HOURLY_SQL = f"""
SELECT * FROM ({STREAM_AREA_VEHICLE_AVG_SQL}) m
QUALIFY rank() OVER (PARTITION BY window_start, area_id ORDER BY avg_speed_kmh DESC) = 1
"""


def stream_rules_sql(rules_batch_sql: str) -> str:
    """The rule back-test restricted to windows closed under the allowance."""
    return f"SELECT * FROM ({rules_batch_sql}) r WHERE r.window_end <= {_CLOSED_SQL}"
