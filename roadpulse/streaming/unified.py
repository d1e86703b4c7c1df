"""One keyed store of driving readings for both collection paths.

Files loaded in batches and the live feed each add to a keyed table of their own, so neither
waits for the other and each can be restarted alone. Readers see both as one: per vehicle and
event time the reading with the greatest id, whichever way it came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import feed_codec
from roadpulse.functions.keys import READING_KEY
from roadpulse.functions.timecols import utc_date
from roadpulse.plans.keyed_table import KeyedTable, merged
from roadpulse.schemas import READING
from roadpulse.streaming import runner
from roadpulse.streaming.feed import REJECTS, rejected_messages

#: ``preference`` decides between readings of one id: loaded ones first, then the latest message.
UNIFIED = T.StructType([*READING.fields, T.StructField("source", T.StringType()),
                        T.StructField("preference", T.LongType()), T.StructField("event_date", T.DateType())])
_LOADED = (1 << 63) - 1


def _table(root: str, source: str) -> KeyedTable:
    return KeyedTable(f"{root}/{source}", UNIFIED, READING_KEY, ["reading_id", "preference"], "event_date")


def _from(readings: DataFrame, source: str, preference) -> DataFrame:
    return readings.select(*READING.names, F.lit(source).alias("source"), preference.cast("long").alias("preference"),
                           utc_date("event_time").alias("event_date"))


def load_readings(readings: DataFrame, root: str) -> None:
    """Add a batch of collected readings to the store; adding it again changes nothing."""
    _table(root, "batch").append(_from(readings, "batch", F.lit(_LOADED)))


def start_live_readings(messages: DataFrame, root: str, name: str = "unified_store", **trigger) -> StreamingQuery:
    """Add the readings of the live feed while they arrive; bad messages go to the quarantine."""
    live, quarantine = _table(root, "live"), runner.batch_writer(f"{root}/rejects", ["publish_date"])

    def add(batch: DataFrame, number: int) -> None:
        decoded = feed_codec.decode_messages(batch)
        live.add(_from(decoded.where("reason is null"), "live", F.col("msg_offset")), number)
        quarantine(rejected_messages(decoded), number)

    return runner.start_batch_sink(messages, add, f"{root}/_checkpoint", name, **trigger)


def unified_readings(spark: SparkSession, root: str) -> DataFrame:
    """One reading per vehicle and event time from either path, with its ``source``.

    Filters on vehicle_id, event_time and event_date reach the files.
    """
    return merged(spark, _table(root, "batch"), _table(root, "live")).drop("preference")


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the live feed that could not be decoded, with raw text and reason."""
    return runner.read_batches(spark, f"{root}/rejects", REJECTS).drop("publish_date", runner.BATCH_COL)
