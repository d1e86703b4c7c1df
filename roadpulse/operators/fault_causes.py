"""How cars were driven before their engine faults, against how they were driven earlier.

What is asked of a period is the difference of two running totals: up to its end and up to its
start. Totals are kept per vehicle and hour, and only hours in which a period starts or ends are
looked at reading by reading. No reading is repeated for each fault that follows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.keys import keyed_readings
from roadpulse.functions.speed import OVERSPEED_LIMIT_KMH, exact_mean
from roadpulse.functions.timecols import MICROS_PER_DAY, hour_start
from roadpulse.operators.condition import STATUS_FAULT_EPISODES_SQL, status_fault_episodes
from roadpulse.session import storage_root

DAYS_BEFORE = 7
HARD_BRAKING_STEP = 5
#: What is counted or summed of each reading; nulls add nothing.
TALLIES = {
    "readings": "1",
    "speeds": "int(speed_kmh is not null)",
    "speed_cents": "speed_kmh * 100",
    "overspeed": f"int(speed_kmh > {OVERSPEED_LIMIT_KMH})",
    "brake_steps": "int(brake_step is not null)",
    "hard_braking": f"int(brake_step >= {HARD_BRAKING_STEP})",
}


def totals_before(readings: DataFrame, marks: DataFrame) -> DataFrame:
    """``marks`` with the ``TALLIES`` of their vehicle's readings before their ``event_time``."""
    hour = ["vehicle_id", "hour"]
    tallied = readings.select("vehicle_id", "event_time", hour_start("event_time").alias("hour"),
                              *[F.coalesce(F.expr(value).cast("long"), F.lit(0)).alias(name)
                                for name, value in TALLIES.items()])
    marks = marks.withColumn("hour", hour_start("event_time"))
    marked = marks.select(*hour).distinct()
    earlier = Window.partitionBy("vehicle_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (tallied.drop("event_time").unionByName(marked.withColumn("marked", F.lit(True)), allowMissingColumns=True)
               .groupBy(*hour).agg(F.max("marked").alias("marked"), *[F.sum(name).alias(name) for name in TALLIES])
               .select(*hour, "marked", *[F.sum(name).over(earlier).alias(f"carried_{name}") for name in TALLIES])
               .where("marked").drop("marked"))
    # A reading at the very time of a mark comes after it.
    within = (Window.partitionBy(*hour).orderBy("event_time", F.col("is_mark").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (tallied.join(marked, hour, "left_semi")
            .unionByName(marks.withColumn("is_mark", F.lit(True)), allowMissingColumns=True)
            .select(*marks.columns, "is_mark", *[F.sum(name).over(within).alias(name) for name in TALLIES])
            .where("is_mark").join(carried, hour, "left")
            .select(*[c for c in marks.columns if c != "hour"],
                    *[(F.coalesce(name, F.lit(0)) + F.coalesce(f"carried_{name}", F.lit(0))).alias(name)
                      for name in TALLIES]))


def driving_before_faults(driving: DataFrame, status: DataFrame) -> DataFrame:
    """Speed and braking in the week before each engine fault, and before that week.

    One row per fault, also without any reading. Means and shares are null where nothing counts.
    """
    storage_root(status.sparkSession)
    fault = ["first_reading_id", "vehicle_id", "started_at"]
    week_start = F.timestamp_micros(F.unix_micros("started_at") - DAYS_BEFORE * MICROS_PER_DAY)
    marks = (status_fault_episodes(status).where("component = 'engine'")
             .select(*fault, F.explode(F.array("started_at", week_start)).alias("event_time"))
             .checkpoint())
    totals = totals_before(keyed_readings(driving, ["speed_kmh", "brake_step"]), marks)
    both = totals.groupBy(*fault).agg(*[
        F.max(F.when(at, F.struct(*TALLIES))).alias(name)
        for name, at in (("until_fault", F.col("event_time") == F.col("started_at")),
                         ("usual", F.col("event_time") < F.col("started_at")))])
    week = F.struct(*[(F.col(f"until_fault.{name}") - F.col(f"usual.{name}")).alias(name) for name in TALLIES])
    return both.withColumn("week", week).select(*fault, *[
        column.alias(f"{period}_{name}") for period in ("week", "usual") for name, column in {
            "readings": F.col(f"{period}.readings"),
            "avg_speed_kmh": exact_mean(F.col(f"{period}.speed_cents"), F.col(f"{period}.speeds")),
            "overspeed_share": F.try_divide(f"{period}.overspeed", f"{period}.speeds"),
            "hard_braking_share": F.try_divide(f"{period}.hard_braking", f"{period}.brake_steps"),
        }.items()])


def _period_sql(name: str, condition: str) -> str:
    kept = f"FILTER ({condition})"
    return f"""
  COUNT(r.reading_id) {kept} AS {name}_readings,
  CAST(SUM(speed_kmh) {kept} * 100 AS DOUBLE) / NULLIF(COUNT(speed_kmh) {kept} * 100, 0) AS {name}_avg_speed_kmh,
  COUNT(*) FILTER ({condition} AND speed_kmh > 80) / NULLIF(COUNT(speed_kmh) {kept}, 0) AS {name}_overspeed_share,
  COUNT(*) FILTER ({condition} AND brake_step >= 5) / NULLIF(COUNT(brake_step) {kept}, 0) AS {name}_hard_braking_share"""


DRIVING_BEFORE_FAULTS_SQL = f"""
WITH r AS (
  SELECT * FROM drive_log
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
), f AS (SELECT * FROM ({STATUS_FAULT_EPISODES_SQL}) e WHERE component = 'engine')
SELECT f.first_reading_id, f.vehicle_id, f.started_at,
{_period_sql('week', "r.event_time >= f.started_at - INTERVAL 7 DAY")},
{_period_sql('usual', "r.event_time < f.started_at - INTERVAL 7 DAY")}
FROM f LEFT JOIN r ON r.vehicle_id = f.vehicle_id AND r.event_time < f.started_at
GROUP BY ALL
"""
