"""Driving readings stored in buckets, so that keyed work needs no shuffle.

All readings of a key lie in one bucket. A vehicle's readings share a bucket too, unless they are
more than a bucket's fair share: such a vehicle is spread over as many buckets as it takes. The
keyed reduction and whatever is grouped by bucket and vehicle then runs where the data is read,
and a lookup opens the vehicle's own buckets only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.keys import READING_KEY, latest_by
from roadpulse.functions.speed import speed_aggregates
from roadpulse.operators.speed_analysis import leaders

BUCKET = "bucket"


@dataclass(frozen=True)
class BucketedReadings:
    """A bucketed table of the catalog. ``spread`` has the buckets of each vehicle with several."""
    name: str
    buckets: int
    spread: dict[str, int]

    def bucket_of(self, vehicle: Column, event_time: Column) -> Column:
        """The bucket of a key."""
        several = F.lit(1)
        if self.spread:
            pairs = [F.lit(x) for pair in self.spread.items() for x in pair]
            several = F.coalesce(F.try_element_at(F.create_map(*pairs), vehicle), several)
        return F.pmod(F.pmod(F.xxhash64(vehicle), F.lit(self.buckets)) + F.pmod(F.xxhash64(event_time), several),
                      F.lit(self.buckets)).cast("int")

    def keyed(self, spark: SparkSession) -> DataFrame:
        """One reading per vehicle and event time, with its ``bucket``; no shuffle."""
        return latest_by(spark.table(self.name), [BUCKET, *READING_KEY], "reading_id")

    def of_vehicle(self, spark: SparkSession, vehicle_id: str) -> DataFrame:
        """Keyed readings of one vehicle, read from its buckets only."""
        first = spark.range(1).select(F.pmod(F.xxhash64(F.lit(vehicle_id)), F.lit(self.buckets))).first()[0]
        own = [(first + k) % self.buckets for k in range(self.spread.get(vehicle_id, 1))]
        return self.keyed(spark).where(F.col(BUCKET).isin(own) & (F.col("vehicle_id") == vehicle_id)).drop(BUCKET)


def store_in_buckets(readings: DataFrame, name: str, path: str, buckets: int = 64) -> BucketedReadings:
    """Store readings as the table ``name`` under ``path``, replacing it.

    Choose ``buckets`` so that one fits into a task. At most as many vehicles as there are
    buckets hold more than a bucket's share, which bounds ``spread``.
    """
    counts = readings.groupBy("vehicle_id").count()
    share = readings.count() / buckets
    spread = {row.vehicle_id: min(buckets, -(-row["count"] // max(1, int(share))))
              for row in counts.where(F.col("count") > share).collect()}
    stored = BucketedReadings(name, buckets, spread)
    (readings.withColumn(BUCKET, stored.bucket_of(F.col("vehicle_id"), F.col("event_time")))
     .repartition(buckets, BUCKET).write.mode("overwrite").bucketBy(buckets, BUCKET).sortBy(*READING_KEY)
     .option("path", path).option("parquet.bloom.filter.enabled#vehicle_id", "true").saveAsTable(name))
    return stored


def top_vehicle_per_area(keyed: DataFrame) -> DataFrame:
    """In each area, the vehicle(s) with the highest mean speed; only sums are shuffled."""
    sums = (keyed.where("area_id is not null").groupBy("area_id", "vehicle_id").agg(*speed_aggregates())
            .where("n_readings > 0"))
    return leaders(sums, ["area_id"])
