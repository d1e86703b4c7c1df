"""Exploring stored data: searches, key lookups and SQL over the telemetry tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.keys import keyed_readings

SEARCH_COLUMNS = ("reading_id", "event_time", "vehicle_id", "area_id", "speed_kmh")


def search_loaded(table: DataFrame, first_day, last_day, area_id: str | None = None,
                  min_speed=None, columns: Sequence[str] = SEARCH_COLUMNS) -> DataFrame:
    """Rows of a day-partitioned table in ``[first_day, last_day]``, by area and speed.

    The date range is a filter on the partition column, so only those days'
    files are listed and read (``PartitionFilters`` in the plan); the area
    and speed tests are pushed into the Parquet scan. Rows are not
    deduplicated; null areas or speeds never match.
    """
    cond = F.col("event_date").between(F.lit(first_day), F.lit(last_day))
    if area_id is not None:
        cond = cond & (F.col("area_id") == F.lit(area_id))
    if min_speed is not None:
        cond = cond & (F.col("speed_kmh") >= F.lit(min_speed).cast("decimal(7,2)"))
    return table.where(cond).select(*columns)


SEARCH_LOADED_SQL = """
SELECT reading_id, event_time, vehicle_id, area_id, speed_kmh FROM drive_log
WHERE CAST(timezone('UTC', event_time) AS DATE) BETWEEN DATE '2026-03-08' AND DATE '2026-03-14'
  AND area_id = 'A01' AND speed_kmh >= 90.00
"""

LOOKUP_COLUMNS = ("vehicle_id", "event_time", "reading_id", "area_id", "speed_kmh")


def lookup_by_key(readings: DataFrame, vehicle_id: str, event_time=None,
                  columns: Sequence[str] = LOOKUP_COLUMNS) -> DataFrame:
    """Keyed readings of one vehicle (optionally one event time): at most one row per key.

    The key filter sits on grouping columns of the keyed reduction, so
    Catalyst applies it before the reduction and pushes it into the scan:
    only the vehicle's rows are read and shuffled.
    """
    keyed = keyed_readings(readings, [c for c in columns if c not in ("vehicle_id", "event_time")])
    cond = F.col("vehicle_id") == F.lit(vehicle_id)
    if event_time is not None:
        cond = cond & (F.col("event_time") == F.lit(event_time))
    return keyed.where(cond).select(*columns)


LOOKUP_BY_KEY_SQL = """
SELECT vehicle_id, event_time, reading_id, area_id, speed_kmh FROM drive_log
WHERE vehicle_id = 'SC00000000'
QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
"""


def sql_query(spark: SparkSession, text: str, tables: Mapping[str, DataFrame],
              args: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL text over the given tables, each registered as a temporary view.

    ``args`` binds named parameters (``:name`` in the text) safely, without
    string formatting.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args or {}))


# The flagship question in SQL: per area, the vehicle(s) with the highest
# exact mean speed, over readings reduced to one per (vehicle, event time).
AREA_LEADERS_SQL = """
WITH readings AS (
  SELECT vehicle_id, event_time, max_by(named_struct('area_id', area_id, 'speed_kmh', speed_kmh),
                                        reading_id) AS r
  FROM {table} GROUP BY vehicle_id, event_time
), pairs AS (
  SELECT r.area_id AS area_id, vehicle_id,
         CAST(SUM(CAST(r.speed_kmh * 100 AS BIGINT)) AS DOUBLE)
           / CAST(COUNT(r.speed_kmh) * 100 AS DOUBLE) AS avg_speed_kmh,
         COUNT(r.speed_kmh) AS n_readings,
         CAST(SUM(CAST(r.speed_kmh * 100 AS BIGINT)) AS DECIMAL(18,0))
           / CAST(COUNT(r.speed_kmh) AS DECIMAL(18,0)) AS exact_mean
  FROM readings WHERE r.area_id IS NOT NULL
  GROUP BY r.area_id, vehicle_id HAVING COUNT(r.speed_kmh) > 0
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY area_id ORDER BY exact_mean DESC) AS rnk FROM pairs
)
SELECT area_id, vehicle_id, avg_speed_kmh, n_readings FROM ranked WHERE rnk = 1
"""


def area_leaders_sql(spark: SparkSession, driving: DataFrame,
                     table: str = "drive_log") -> DataFrame:
    """The flagship question answered by SQL text over ``driving`` registered as ``table``."""
    return sql_query(spark, AREA_LEADERS_SQL.format(table=table), {table: driving})
