"""Nightly snapshots of the overspeed store, from which a lost store can be restored.

A snapshot holds every vehicle's exact totals over the readings received before a UTC midnight.
It follows from the one before and from what arrived since, so a nightly run reads only the
readings that the new arrivals may correct. Many midnights can be caught up in one run.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.keys import READING_KEY, latest_by
from roadpulse.functions.speed import OVERSPEED_LIMIT_KMH, cents
from roadpulse.functions.timecols import MICROS_PER_DAY, utc_date
from roadpulse.schemas import columns
from roadpulse.streaming.cumulative import vehicle_means
from roadpulse.streaming.runner import read_files

TOTALS = columns(vehicle_id=T.StringType(), sum_cents=T.LongType(), n_speeds=T.LongType(),
                 snapshot_date=T.DateType())
TAKEN = columns(snapshot_date=T.DateType())


def _midnight_after(c: str) -> F.Column:
    return F.date_add(utc_date(c), 1)


def last_taken(spark: SparkSession, root: str) -> datetime.date | None:
    """The midnight of the newest whole snapshot under ``root``."""
    return read_files(spark, f"{root}/taken", TAKEN).agg(F.max("snapshot_date")).first()[0]


def stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per vehicle and snapshot. Snapshots of a run that stopped halfway don't show."""
    return (read_files(spark, f"{root}/snapshots", TOTALS)
            .where(F.col("snapshot_date") <= F.lit(last_taken(spark, root))))


def changes_by_midnight(driving: DataFrame, since: datetime.date | None = None) -> DataFrame:
    """What the arrivals up to each midnight changed in the vehicles' totals.

    With ``since``, only what arrived from that midnight on is a change; it may still replace
    readings that came before.
    """
    rows = driving.select(*READING_KEY, "reading_id", "speed_kmh", _midnight_after("received_time").alias("snapshot_date"))
    if since:
        first = rows.where(F.col("snapshot_date") > F.lit(since)).agg(F.min("event_time")).first()[0]
        rows = rows.where(F.col("event_time") >= F.lit(first))
    newest = latest_by(rows, [*READING_KEY, "snapshot_date"], "reading_id")
    earlier = Window.partitionBy(*READING_KEY).orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    changes = (newest.withColumn("old", F.max(F.struct("reading_id", "speed_kmh")).over(earlier))
               .where("old is null or reading_id > old.reading_id"))
    if since:
        changes = changes.where(F.col("snapshot_date") > F.lit(since))
    gained = lambda value: F.coalesce(value("speed_kmh"), F.lit(0)) - F.coalesce(value("old.speed_kmh"), F.lit(0))
    return (changes.groupBy("vehicle_id", "snapshot_date")
            .agg(F.sum(gained(cents)).alias("sum_cents"),
                 F.sum(gained(lambda c: F.col(c).isNotNull().cast("long"))).alias("n_speeds")))


def restored_totals(spark: SparkSession, root: str, driving: DataFrame, snapshot: datetime.date) -> DataFrame:
    """The store's present totals from one snapshot and the readings received after it."""
    held = stored_totals(spark, root).where(F.col("snapshot_date") == F.lit(snapshot))
    return (held.unionByName(changes_by_midnight(driving, snapshot)).groupBy("vehicle_id")
            .agg(F.sum("sum_cents").alias("sum_cents"), F.sum("n_speeds").alias("n_speeds")))


def take_snapshots(driving: DataFrame, root: str, until: datetime.date | None = None) -> None:
    """Store a snapshot for each midnight that has none yet, up to ``until``.

    By default the last one is the first midnight after the latest arrival. While readings still
    come in, pass the last midnight that has gone by. Snapshots taken before stay as they are,
    and a run that stopped halfway is done again.
    """
    spark = driving.sparkSession
    since = last_taken(spark, root)
    until = until or driving.agg(_midnight_after(F.max("received_time"))).first()[0]
    if until is None or (since and until <= since):
        return
    midnight = datetime.datetime.combine(until, datetime.time(), datetime.timezone.utc)
    arrived = driving.where(F.col("received_time") < F.lit(midnight))
    changes = changes_by_midnight(arrived, since)
    if since:
        changes = changes.unionByName(stored_totals(spark, root).where(F.col("snapshot_date") == F.lit(since)))
    in_order = Window.partitionBy("vehicle_id").orderBy("snapshot_date")
    # Totals hold from one change to the day before the next.
    last = F.coalesce(F.date_sub(F.lead("snapshot_date").over(in_order), 1), F.lit(until))
    totals = (changes.select("vehicle_id", F.sum("sum_cents").over(in_order).alias("sum_cents"),
                             F.sum("n_speeds").over(in_order).alias("n_speeds"),
                             F.sequence("snapshot_date", last).alias("dates"))
              .select("vehicle_id", "sum_cents", "n_speeds", F.explode("dates").alias("snapshot_date")))
    if since:
        totals = totals.where(F.col("snapshot_date") > F.lit(since))
    (totals.hint("rebalance", "snapshot_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(f"{root}/snapshots"))
    # Written last: from here on the new snapshots count.
    (spark.range(1).select(F.lit(until).alias("snapshot_date")).coalesce(1)
     .write.mode("append").parquet(f"{root}/taken"))


def overspeed_snapshots(spark: SparkSession, root: str, limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """The overspeed store at each midnight: vehicles whose mean speed was above the limit."""
    at = F.timestamp_micros(F.unix_date("snapshot_date").cast("long") * MICROS_PER_DAY).alias("snapshot_at")
    return (vehicle_means(stored_totals(spark, root), limit, ["snapshot_date"]).where("is_overspeed")
            .select(at, "vehicle_id", "avg_speed_kmh", "n_readings"))


OVERSPEED_STORE_SNAPSHOTS_SQL = """
WITH midnights AS (
  SELECT UNNEST(generate_series(date_trunc('day', timezone('UTC', MIN(received_time))) + INTERVAL 1 DAY,
                                date_trunc('day', timezone('UTC', MAX(received_time))) + INTERVAL 1 DAY,
                                INTERVAL 1 DAY)) AS midnight
  FROM drive_log
), counted AS (
  SELECT midnight, vehicle_id, event_time, arg_max(COALESCE(speed_kmh, -1), reading_id) AS speed
  FROM midnights JOIN drive_log ON timezone('UTC', received_time) < midnight
  GROUP BY ALL
)
SELECT timezone('UTC', midnight) AS snapshot_at, vehicle_id,
       CAST(SUM(speed) * 100 AS DOUBLE) / (COUNT(*) * 100) AS avg_speed_kmh, COUNT(*) AS n_readings
FROM counted WHERE speed >= 0 GROUP BY ALL HAVING SUM(speed) > 80 * COUNT(*)
"""
