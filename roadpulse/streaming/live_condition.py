"""Live join of driving readings with the car's condition at that moment.

A reading is final once neither stream can still bring an earlier row: both must have got further
than it by the lateness allowance. Each micro-batch thus joins all readings and statuses of the
next stretch of time. Its readings look for the latest status there, or else take the one that the
car had before, from a keyed table with one row per car.

Rows that come ahead of that time wait in a keyed table on disk, ordered by time, and leave it
after they were joined. So memory does not grow with the allowance, and rows that are final when
they arrive, as in a backlog, never wait. A status never expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import status_codec
from roadpulse.functions.keys import keyed_readings, latest_by
from roadpulse.functions.timeline import with_latest_fact
from roadpulse.operators.condition import CONDITION
from roadpulse.plans.keyed_table import KeyedTable
from roadpulse.schemas import SPEED, columns
from roadpulse.streaming import runner
from roadpulse.streaming.alerts import LATENESS

STATUS = columns(status_id=T.LongType(), status_time=T.TimestampType(), engine=T.StringType(),
                 brake_pad_pct=T.IntegerType(), battery_v=T.DecimalType(5, 2),
                 **{name: T.IntegerType() for name in CONDITION if name.startswith("tire")})
KEYED = columns(event_time=T.TimestampType(), vehicle_id=T.StringType(), is_status=T.BooleanType(),
                reading_id=T.LongType(), area_id=T.StringType(), speed_kmh=SPEED, status=STATUS)
REACHED = columns(is_status=T.BooleanType(), event_time=T.TimestampType())
JOINED = T.StructType([*[KEYED[c] for c in ("vehicle_id", "event_time", "reading_id", "area_id", "speed_kmh")],
                       *STATUS.fields])

BEFORE_ALL = -62135596800000000  # the year 1, in microseconds


def arriving_rows(readings: DataFrame, status: DataFrame) -> DataFrame:
    """Rows of both streams in the same columns."""
    missing = lambda name: F.lit(None).cast(KEYED[name].dataType).alias(name)
    driven = readings.select("event_time", "vehicle_id", F.lit(False).alias("is_status"), "reading_id", "area_id",
                             "speed_kmh", missing("status"), F.lit(True).alias("usable"))
    # Broken records also tell how far their stream has got, so they are only dropped later.
    parsed = status_codec.with_document(status)
    typed = parsed.select("*", *status_codec.typed_attributes(F.col("_doc")))
    known = typed.select(
        "event_time", "vehicle_id", F.lit(True).alias("is_status"), "reading_id", missing("area_id"),
        missing("speed_kmh"),
        F.struct(F.col("reading_id").alias("status_id"), F.col("event_time").alias("status_time"), *CONDITION)
        .cast(STATUS).alias("status"), F.col("_doc").isNotNull().alias("usable"))
    return driven.union(known)


def waiting_rows(root: str) -> KeyedTable:
    """Rows that came before their time was final."""
    return KeyedTable(f"{root}/waiting", KEYED, ["event_time", "vehicle_id", "is_status"], ["reading_id"],
                      recycled=True)


def latest_status(root: str) -> KeyedTable:
    """The last status of each car among those released."""
    return KeyedTable(f"{root}/latest_status", T.StructType([
        *[KEYED[c] for c in ("vehicle_id", "event_time", "reading_id", "status")]]),
        ["vehicle_id"], ["event_time", "reading_id"])


def final_until(spark: SparkSession, root: str, batches: int, delay: str) -> Column:
    """The time up to which rows are final after so many batches."""
    until = None
    if batches:
        reached = spark.read.schema(REACHED).parquet(f"{root}/reached/{runner.BATCH_COL}={batches - 1}")
        earliest = F.unix_micros(F.min("event_time") - F.expr(f"INTERVAL {delay}"))
        until = reached.agg(F.when(F.count("event_time") == 2, earliest)).first()[0]
    return F.timestamp_micros(F.lit(BEFORE_ALL if until is None else until))


def start_driving_with_status(readings: DataFrame, status: DataFrame, root: str, delay: str = LATENESS,
                              name: str = "driving_with_status", **trigger) -> StreamingQuery:
    """Append each reading with the car's condition to the table under ``root`` once it is final."""
    latest, waiting = latest_status(root), waiting_rows(root)
    note, store = runner.batch_writer(f"{root}/reached"), runner.batch_writer(f"{root}/joined")

    def join(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        # Stored once, since it is looked at several times. The next batch takes its place.
        batch.write.mode("overwrite").parquet(f"{root}/arrived")
        arrived = spark.read.schema(batch.schema).parquet(f"{root}/arrived")
        reached = arrived.select(*REACHED.names)
        if number:
            reached = reached.union(
                spark.read.schema(REACHED).parquet(f"{root}/reached/{runner.BATCH_COL}={number - 1}"))
        note(reached.groupBy("is_status").agg(F.max("event_time").alias("event_time")).coalesce(1), number)
        joined, final = (final_until(spark, root, batches, delay) for batches in (number, number + 1))

        new = arrived.where("usable").select(*KEYED.names)
        due = (waiting.rows(spark, before=number).union(new)
               .where((F.col("event_time") > joined) & (F.col("event_time") <= final)))
        driven = due.where("not is_status")
        known = latest_by(due.where("is_status"), waiting.key, waiting.order)
        before = (latest.current(spark, before=number)
                  .join(driven.select("vehicle_id").distinct(), "vehicle_id", "left_semi"))
        facts = known.select(*before.columns).unionByName(before).select(
            "vehicle_id", F.struct("event_time", "reading_id").alias("at"), F.col("status").alias("fact"))
        # A status of the same moment comes before the reading, whatever its id.
        at = F.struct("event_time", F.lit((1 << 63) - 1).alias("reading_id")).alias("at")
        found = with_latest_fact(
            keyed_readings(driven, ["area_id", "speed_kmh"])
            .select("vehicle_id", at, F.struct("reading_id", "area_id", "speed_kmh").alias("reading")),
            facts, ["vehicle_id"], times=driven.select("vehicle_id", at))
        store(found.select("vehicle_id", "at.event_time", "reading.*", "fact.*"), number)
        latest.add(known, number)
        still_waiting = F.col("event_time") > final
        waiting.add(new.where(still_waiting), number, needed=still_waiting)

    return runner.start_batch_sink(arriving_rows(readings, status), join, f"{root}/_checkpoint", name, **trigger)


def joined_readings(spark: SparkSession, root: str) -> DataFrame:
    """All readings joined so far."""
    return runner.read_batches(spark, f"{root}/joined", JOINED).drop(runner.BATCH_COL)
