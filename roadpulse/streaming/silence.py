"""Live watch for cars that have stopped reporting.

A silence of more than a day lies between the last report of one day and the first of a later
one. So only these two are kept for each vehicle, day and source, in a keyed table that every
micro-batch brings up to date. Silences are read from it: one shows while the car is still silent,
and gets its end once the car reports again. Batches sent again after a restart change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.timecols import MICROS_PER_DAY, utc_date
from roadpulse.plans.keyed_table import KeyedTable
from roadpulse.schemas import columns
from roadpulse.streaming import runner

SILENT_DAYS = 3
#: Reports may arrive this late and still fill a silence.
LATE_DAYS = 7

REPORTS = columns(source=T.StringType(), vehicle_id=T.StringType(), event_date=T.DateType(),
                  first_at=T.TimestampType(), last_at=T.TimestampType(), as_of=T.LongType())


def reports_table(root: str) -> KeyedTable:
    """First and last report of each vehicle, day and source."""
    return KeyedTable(f"{root}/reports", REPORTS, ["source", "vehicle_id", "event_date"], ["as_of"], "event_date")


def start_silence_watch(root: str, sources: dict[str, DataFrame], name: str = "silence_watch",
                        **trigger) -> StreamingQuery:
    """Start the query that notes the reports of all ``sources``, streams by their names."""
    table = reports_table(root)
    key = list(table.key)

    def note(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        new = (batch.groupBy("source", "vehicle_id", utc_date("event_time").alias("event_date"))
               .agg(F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")))
        days = [row[0] for row in batch.select(utc_date("event_time")).distinct().collect()]
        held = table.current(spark, before=number).where(F.col("event_date").isin(days)).drop("as_of")
        table.add(new.unionByName(held).groupBy(*key)
                  .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
                  .withColumn("as_of", F.lit(number).cast("long")), number)

    reports = None
    for source, stream in sources.items():
        rows = stream.select(F.lit(source).alias("source"), "vehicle_id", "event_time")
        reports = reports.unionByName(rows) if reports else rows
    return runner.start_batch_sink(reports, note, f"{root}/_checkpoint", name, **trigger)


def silences(spark: SparkSession, root: str, n_sources: int, silent_days: int = SILENT_DAYS,
             late_days: int = LATE_DAYS) -> DataFrame:
    """Silences of more than ``silent_days`` that no late report can fill any more.

    Time has come as far as the source that is furthest behind; before all ``n_sources`` have
    brought a report, there are no silences. ``back_at`` is null while the car is silent.
    """
    reports = reports_table(root).current(spark)
    reached = (reports.groupBy("source").agg(F.max("last_at").alias("last_at"))
               .agg(F.when(F.count("*") == n_sources, F.min("last_at"))).first()[0])
    following = F.lead("first_at").over(Window.partitionBy("vehicle_id").orderBy("event_date"))
    return (reports.groupBy("vehicle_id", "event_date")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("silent_from"))
            .select("vehicle_id", "silent_from", following.alias("back_at"))
            .where(F.unix_micros("silent_from") < F.unix_micros(F.lit(reached).cast("timestamp")) - late_days * MICROS_PER_DAY)
            .where(F.col("back_at").isNull()
                   | (F.unix_micros("back_at") - F.unix_micros("silent_from") > silent_days * MICROS_PER_DAY)))


SILENT_VEHICLES_SQL = """
WITH reports AS (
  SELECT vehicle_id, event_time FROM drive_log UNION SELECT vehicle_id, event_time FROM status_log
), gaps AS (
  SELECT vehicle_id, event_time AS silent_from,
         LEAD(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS back_at
  FROM reports
)
SELECT * FROM gaps
WHERE (back_at IS NULL OR back_at > silent_from + INTERVAL 3 DAY)
  AND silent_from < (SELECT LEAST(MAX(event_time), (SELECT MAX(event_time) FROM status_log)) FROM drive_log) - INTERVAL 7 DAY
  AND EXISTS (FROM drive_log) AND EXISTS (FROM status_log)
"""
