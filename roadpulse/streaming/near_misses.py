"""Live near misses: hard braking shortly after driving too fast.

Readings are released in order of time: each micro-batch holds all that the watermark passed
since the one before. The pattern can thus be looked for in one micro-batch at a time, if the
last speeding readings of the one before are put in front. These are stored with each
micro-batch, so a repeated one finds the same and writes the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.speed import OVERSPEED_LIMIT_KMH
from roadpulse.functions.timeline import at_most_after
from roadpulse.operators import usage
from roadpulse.schemas import SPEED
from roadpulse.streaming import runner
from roadpulse.streaming.alerts import LATENESS, keyed_stream

NEAR_MISSES = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("brake_time", T.TimestampType()),
    T.StructField("area_id", T.StringType()),
    T.StructField("overspeed_time", T.TimestampType()),
    T.StructField("overspeed_kmh", SPEED),
])

SPEEDING = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("speed_kmh", SPEED),
])


def start_near_misses(readings: DataFrame, root: str, delay: str = LATENESS,
                      name: str = "near_misses", **trigger) -> StreamingQuery:
    """Append near misses to the store under ``root`` as soon as their readings are final."""
    fast = F.coalesce(F.col("speed_kmh") > OVERSPEED_LIMIT_KMH, F.lit(False))
    of_interest = (keyed_stream(readings, ["area_id", "speed_kmh", "brake_step"], delay)
                   .where(fast | (F.col("brake_step") >= usage.HARD_BRAKING)))
    store, store_speeding = runner.batch_writer(f"{root}/near_misses"), runner.batch_writer(f"{root}/speeding")

    def record(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = (runner.read_batches(spark, f"{root}/speeding", SPEEDING)
                  .where(F.col(runner.BATCH_COL) == batch_id - 1).drop(runner.BATCH_COL))
        rows = batch.drop("reading_id").unionByName(before, allowMissingColumns=True).persist()
        try:
            store(usage.near_misses(rows), batch_id)
            newest = rows.agg(F.max("event_time")).scalar()
            store_speeding(rows.where(fast).withColumn("newest", newest)
                           .where(at_most_after("newest", "event_time", usage.NEAR_MISS_SECONDS))
                           .select(*SPEEDING.names), batch_id)
        finally:
            rows.unpersist()

    return runner.start_batch_sink(of_interest, record, f"{root}/_checkpoint", name, **trigger)


def recorded(spark: SparkSession, root: str) -> DataFrame:
    """All near misses stored so far."""
    return runner.read_batches(spark, f"{root}/near_misses", NEAR_MISSES).drop(runner.BATCH_COL)
