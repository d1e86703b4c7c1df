"""Live cumulative mean speed per vehicle, with corrections applied.

A vehicle's running mean counts each ``(vehicle_id, event_time)`` once, with the speed of its
greatest ``reading_id``. A correction that arrives later replaces the earlier speed, however
late it is, so the mean and the overspeed flag can fall again.

The readings counted so far are a keyed table, not state of the query. Each micro-batch is added
to it, what this changed is summed per vehicle with its sign, and the sums are added to the
vehicle's totals, a second keyed table. A micro-batch reads only the days that it touches, and
repeating one gives the same totals, since both tables can be read as they were before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.keys import READING_KEY
from roadpulse.functions.speed import OVERSPEED_LIMIT_KMH, cents, mean_columns
from roadpulse.functions.timecols import utc_date
from roadpulse.plans.keyed_table import KeyedTable, signed_changes
from roadpulse.schemas import READING
from roadpulse.streaming import runner

TOTALS = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("sum_cents", T.LongType()),
    T.StructField("n_speeds", T.LongType()),
    T.StructField("as_of", T.LongType()),
])


def counted_readings(root: str, *more: str) -> KeyedTable:
    """The readings that count: one per vehicle and event time, with its speed and ``more`` columns."""
    fields = [READING[c] for c in (*READING_KEY, "reading_id", "speed_kmh", *more)]
    return KeyedTable(f"{root}/readings", T.StructType([*fields, T.StructField("event_date", T.DateType())]),
                      READING_KEY, ["reading_id"], "event_date")


def totals_table(root: str) -> KeyedTable:
    """Exact sum and number of speeds of each vehicle as of its last change."""
    return KeyedTable(f"{root}/totals", TOTALS, ["vehicle_id"], ["as_of"])


def changed_sums(changes: DataFrame, by: list[str]) -> DataFrame:
    """Sums of signed changes: hundredths and number of speeds, per ``by``."""
    return (changes.where("speed_kmh is not null").groupBy(*by)
            .agg(F.sum(F.col("sign") * cents("speed_kmh")).alias("sum_cents"),
                 F.sum("sign").alias("n_speeds")))


def add_to_totals(spark: SparkSession, totals: KeyedTable, sums: DataFrame, number: int) -> None:
    """Store the new totals of every key in ``sums`` as batch ``number``."""
    held = totals.current(spark, before=number)
    if totals.day:
        held = held.where(F.col(totals.day).isin([row[0] for row in sums.select(totals.day).distinct().collect()]))
    held = held.withColumnsRenamed({"sum_cents": "held_cents", "n_speeds": "held_speeds"}).drop("as_of")
    totals.add(sums.join(held, list(totals.key), "left").select(
        *totals.key, (F.col("sum_cents") + F.coalesce("held_cents", F.lit(0))).alias("sum_cents"),
        (F.col("n_speeds") + F.coalesce("held_speeds", F.lit(0))).alias("n_speeds"),
        F.lit(number).cast("long").alias("as_of")), number)


def with_day(readings: DataFrame) -> DataFrame:
    """Readings with their UTC ``event_date``."""
    return readings.withColumn("event_date", utc_date("event_time"))


def vehicle_means(totals: DataFrame, limit=OVERSPEED_LIMIT_KMH, more: Sequence[str] = ()) -> DataFrame:
    """Mean, count and overspeed flag from ``(vehicle_id, sum_cents, n_speeds)`` rows and ``more`` columns."""
    sums = (totals.where(F.col("n_speeds") > 0)
            .select(*more, "vehicle_id", F.col("sum_cents").alias("_sum_cents"),
                    F.col("n_speeds").alias("n_readings")))
    return sums.select(*more, "vehicle_id", *mean_columns(limit)[:1], "n_readings",
                       *mean_columns(limit)[1:])


def cumulative_vehicles(spark: SparkSession, root: str,
                        limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """The current row per vehicle: its latest totals as mean, count and flag."""
    return vehicle_means(totals_table(root).current(spark), limit)


def start_cumulative(readings: DataFrame, root: str, name: str = "cumulative",
                     **trigger) -> StreamingQuery:
    """Start the query that keeps the totals under ``root`` current."""
    counted, totals = counted_readings(root), totals_table(root)

    def count(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        counted.add(with_day(batch), number)
        add_to_totals(spark, totals, changed_sums(signed_changes(spark, counted, number), ["vehicle_id"]), number)

    return runner.start_batch_sink(readings, count, f"{root}/_checkpoint", name, **trigger)
