"""The fastest vehicles of each area and day, kept current while readings arrive.

Late readings and corrections change stored leaders without looking at a day's readings again:
each micro-batch adds its signed changes to totals per day, area and vehicle, and only areas and
days that it touched are ranked anew, from these totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.speed_analysis import leaders
from roadpulse.plans.keyed_table import KeyedTable, signed_changes
from roadpulse.streaming import cumulative, runner

PLACE = ["event_date", "area_id"]
AREA_TOTALS = T.StructType([T.StructField("event_date", T.DateType()), T.StructField("area_id", T.StringType()),
                            *cumulative.TOTALS.fields])
LEADERS = T.StructType([
    *AREA_TOTALS.fields[:3],
    T.StructField("avg_speed_kmh", T.DoubleType()),
    T.StructField("n_readings", T.LongType()),
    T.StructField("as_of", T.LongType()),
])


def area_totals(root: str) -> KeyedTable:
    """Exact sum and number of speeds of each day, area and vehicle."""
    return KeyedTable(f"{root}/totals", AREA_TOTALS, [*PLACE, "vehicle_id"], ["as_of"], "event_date")


def leaders_table(root: str) -> KeyedTable:
    """Everyone who ever led an area on a day; who leads no more has no mean."""
    return KeyedTable(f"{root}/leaders", LEADERS, [*PLACE, "vehicle_id"], ["as_of"], "event_date")


def start_daily_leaders(readings: DataFrame, root: str, name: str = "daily_leaders", **trigger) -> StreamingQuery:
    """Start the query that keeps the leaders under ``root`` current."""
    counted, totals, led = cumulative.counted_readings(root, "area_id"), area_totals(root), leaders_table(root)

    def update(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        counted.add(cumulative.with_day(batch), number)
        changes = signed_changes(spark, counted, number).where("area_id is not null")
        cumulative.add_to_totals(spark, totals, cumulative.changed_sums(changes, [*PLACE, "vehicle_id"]), number)

        touched = totals.batch(spark, number).select(*PLACE).distinct()
        days = [row[0] for row in touched.select("event_date").distinct().collect()]
        in_touched = lambda df: df.where(F.col("event_date").isin(days)).join(touched, PLACE, "left_semi")
        sums = (in_touched(totals.current(spark, before=number + 1)).where("n_speeds > 0")
                .select(*PLACE, "vehicle_id", F.col("sum_cents").alias("_sum_cents"), F.col("n_speeds").alias("n_readings")))
        now = leaders(sums, PLACE).select(*PLACE, "vehicle_id", "avg_speed_kmh", "n_readings")
        before = in_touched(led.current(spark, before=number)).where("avg_speed_kmh is not null")
        led.add(now.join(before.select(*PLACE, "vehicle_id"), [*PLACE, "vehicle_id"], "full")
                .withColumn("as_of", F.lit(number).cast("long")), number)

    return runner.start_batch_sink(readings, update, f"{root}/_checkpoint", name, **trigger)


def daily_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Who leads each area on each day, over the readings received so far."""
    return leaders_table(root).current(spark).where("avg_speed_kmh is not null").drop("as_of")
