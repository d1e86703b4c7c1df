"""The driving feed: publishing, raw archiving, decoding and the live fan-out.

The fan-out feeds two stores from one message stream, with two streaming
queries, each with its own checkpoint:

- the decode query: every micro-batch is decoded once and written twice --
  accepted readings to the keyed store and rejected messages to the
  quarantine, into the batch's own folder. A replayed batch changes nothing.
  Readers see one reading per ``(vehicle_id, event_time)`` (the greatest
  ``reading_id``) through ``keyed_store``;
- the alert query: the stateful overspeed rule of
  ``roadpulse.streaming.alerts``, appended to the overspeed store.

Each query commits independently; after a stop, restarting with the same
folders resumes both where they left off, and the stores catch up to exactly
what an unbroken run would hold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import feed_codec
from roadpulse.functions.keys import READING_KEY, distinct_readings
from roadpulse.functions.timecols import hour_start, utc_date
from roadpulse.plans.erasure import Store, messages_of, runs_of
from roadpulse.plans.keyed_table import KeyedTable
from roadpulse.schemas import READING
from roadpulse.streaming import alerts, runner

FEED_TOPIC = "car-driving"

REJECTS = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("publish_date", T.DateType()),
])

KEYED = T.StructType(list(READING.fields) + [T.StructField("event_date", T.DateType())])

ALERTS = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_speed_kmh", T.DoubleType()),
    T.StructField("n_readings", T.LongType()),
])

MESSAGES = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])

ARCHIVE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("publish_date", T.DateType()),
])


# Producer side ----------------------------------------------------------------

def feed_messages(driving: DataFrame) -> DataFrame:
    """Readings as keyed CSV messages ``(msg_key, msg_value)``, one per reading_id.

    ``msg_key`` is the vehicle id, so a keyed topic keeps each vehicle's
    messages in order on one partition.
    """
    readings = distinct_readings(driving.select(*READING.fieldNames()))
    return readings.select(F.col("vehicle_id").alias("msg_key"),
                           feed_codec.encode_reading().alias("msg_value"))


def publish_messages(messages: DataFrame, path: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> None:
    """Write messages to a feed: a folder of files, or a topic with ``fmt="kafka"``.

    For Kafka pass ``kafka.bootstrap.servers`` and ``topic`` in ``options``;
    columns are renamed to the connector's ``key`` / ``value``.
    """
    if fmt == "kafka":
        (messages.selectExpr("msg_key AS key", "msg_value AS value")
         .write.format("kafka").options(**(options or {})).save())
        return
    messages.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)


def start_publish_json(driving: DataFrame, path: str, checkpoint: str,
                       name: str = "publish_driving_json", **trigger) -> StreamingQuery:
    """Send readings to a feed folder as keyed JSON messages while they arrive, each id once.

    Ids already sent stay in the query's state, since a copy may arrive at any time.
    """
    messages = (driving.select(*READING.fieldNames()).dropDuplicates(["reading_id"])
                .select(F.col("vehicle_id").alias("msg_key"),
                        feed_codec.encode_reading_json().alias("msg_value")))
    return runner.start_file_sink(messages, path, checkpoint, name, **trigger)


# Raw archive --------------------------------------------------------------------

def start_raw_archive(messages: DataFrame, path: str, checkpoint: str,
                      name: str = "feed_raw_archive", **trigger) -> StreamingQuery:
    """Land every message unchanged, partitioned by UTC publish date, exactly once."""
    dated = messages.select("msg_offset", "topic", "msg_key", "msg_value", "publish_time",
                            utc_date("publish_time").alias("publish_date"))
    return runner.start_file_sink(dated, path, checkpoint, name, ["publish_date"], **trigger)


# Live fan-out -------------------------------------------------------------------

@dataclass(frozen=True)
class FanoutPaths:
    """Folders of one fan-out deployment (stores and their checkpoints)."""
    root: str

    @property
    def keyed(self) -> str:
        return f"{self.root}/keyed_store"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def alerts(self) -> str:
        return f"{self.root}/overspeed_store"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """The columns of the quarantine, for messages with a reason."""
    return (decoded.where("reason is not null")
            .select("msg_offset", "msg_key", "msg_value", "reason", utc_date("publish_time").alias("publish_date")))


def store_decoded(paths: FanoutPaths, decode: Callable[[DataFrame], DataFrame]):
    """``foreachBatch`` handler: one decode, accepted rows and rejects stored per batch."""
    keyed = keyed_table(paths)
    rejects_writer = runner.batch_writer(paths.rejects, ["publish_date"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch).persist()
        try:
            accepted = feed_codec.accepted_readings(decoded)
            keyed.add(accepted.withColumn("event_date", utc_date("event_time")), batch_id)
            rejects_writer(rejected_messages(decoded), batch_id)
        finally:
            decoded.unpersist()
    return handle


def start_ingest(messages: DataFrame, paths: FanoutPaths, name: str = "ingest",
                 decode: Callable[[DataFrame], DataFrame] = feed_codec.decode_messages,
                 **trigger) -> StreamingQuery:
    """Start the query that fills the keyed store and the quarantine from a feed.

    ``decode`` is ``feed_codec.decode_messages`` (CSV) or ``feed_codec.decode_json_messages``.
    """
    return runner.start_batch_sink(messages, store_decoded(paths, decode),
                                   paths.checkpoint("decode"), name, **trigger)


def start_fanout(messages: DataFrame, paths: FanoutPaths, window: str = "10 minutes",
                 delay: str = alerts.LATENESS, name: str = "fanout",
                 **trigger) -> list[StreamingQuery]:
    """Start the decode query (keyed store and quarantine) and the alert query on one feed."""
    accepted = feed_codec.accepted_readings(feed_codec.decode_messages(messages))
    alert_rows = alerts.overspeed_alerts(accepted, window, None, delay)
    return [
        start_ingest(messages, paths, f"{name}_decode", **trigger),
        runner.start_batch_sink(alert_rows, runner.batch_writer(paths.alerts), paths.checkpoint("alerts"),
                                f"{name}_alerts", **trigger),
    ]


def keyed_table(paths: FanoutPaths) -> KeyedTable:
    """The keyed store: one reading per vehicle and event time, by event date."""
    return KeyedTable(paths.keyed, KEYED, READING_KEY, ["reading_id"], "event_date")


def keyed_store(spark: SparkSession, paths: FanoutPaths) -> DataFrame:
    """The keyed store as readers see it: one reading per key, greatest reading_id."""
    return keyed_table(paths).current(spark)


def rejects_store(spark: SparkSession, paths: FanoutPaths) -> DataFrame:
    """Quarantined messages: ``msg_offset, msg_key, msg_value, reason``."""
    rows = runner.read_batches(spark, paths.rejects, REJECTS)
    return rows.drop("publish_date", runner.BATCH_COL)


def overspeed_store(spark: SparkSession, paths: FanoutPaths) -> DataFrame:
    """All alerts appended to the overspeed store."""
    return runner.read_batches(spark, paths.alerts, ALERTS).drop(runner.BATCH_COL)


def erasable_stores(paths: FanoutPaths) -> list[Store]:
    """What ``plans.erasure`` has to go through to erase a vehicle from the fan-out's stores."""
    batch = T.StructField(runner.BATCH_COL, T.LongType())
    return [runs_of(keyed_table(paths)),
            Store(paths.alerts, T.StructType([*ALERTS.fields, batch]), [runner.BATCH_COL]),
            Store(paths.rejects, T.StructType([*REJECTS.fields, batch]), [runner.BATCH_COL, "publish_date"],
                  messages_of)]


def overspeed_vehicles(alert_rows: DataFrame) -> DataFrame:
    """One row per alerted vehicle: first and last alert window, count, top mean."""
    return (alert_rows.groupBy("vehicle_id")
            .agg(F.min("window_start").alias("first_window_start"),
                 F.max("window_start").alias("last_window_start"),
                 F.count(F.lit(1)).alias("n_windows"),
                 F.max("avg_speed_kmh").alias("max_avg_speed_kmh")))


REJECTS_BY_KEY = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("n_messages", T.LongType()),
])


def start_reject_counts(messages: DataFrame, path: str, checkpoint: str,
                        name: str = "reject_counts", **trigger) -> StreamingQuery:
    """Count each micro-batch's rejected messages by publish hour, reason and key.

    The counts of a batch are stored on their own and nothing stays in state;
    ``reject_counts`` adds them up.
    """
    store = runner.batch_writer(path)

    def count(batch: DataFrame, batch_id: int) -> None:
        rejected = feed_codec.decode_messages(batch).where("reason is not null")
        store(rejected.groupBy(hour_start("publish_time").alias("hour_start"), "reason", "msg_key")
              .agg(F.count("*").alias("n_messages")), batch_id)

    return runner.start_batch_sink(messages, count, checkpoint, name, **trigger)


def reject_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per publish hour and reason: rejected messages and distinct non-null keys so far."""
    return (runner.read_batches(spark, path, REJECTS_BY_KEY)
            .groupBy("hour_start", "reason", "msg_key").agg(F.sum("n_messages").alias("n_messages"))
            .groupBy("hour_start", "reason")
            .agg(F.sum("n_messages").alias("n_messages"), F.count("msg_key").alias("n_keys")))


# Reference SQL (DuckDB) ---------------------------------------------------------
# The decoding rule restated in SQL over a table named drive_msgs: split the
# five CSV fields, unquote them, type them, and classify each message.

_SQL_FIELD = r'("(?:[^"]|"")*"|[^,"\r\n]*)'


def _sql_unquote(i: int) -> str:
    f = f"m.f.f{i}"
    return (f"NULLIF(CASE WHEN starts_with({f}, '\"') "
            f"THEN replace(substring({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END, '')")


DECODED_MESSAGES_SQL = f"""
decoded_split AS (
  SELECT msg_offset, msg_key, msg_value, publish_time,
         COALESCE(msg_value <> '' AND regexp_full_match(msg_value,
           '{','.join([_SQL_FIELD] * 5)}'), FALSE) AS shape_ok,
         regexp_extract(msg_value, '^{','.join([_SQL_FIELD] * 5)}$',
                        ['f0', 'f1', 'f2', 'f3', 'f4']) AS f
  FROM drive_msgs
), decoded_text AS (
  SELECT msg_offset, msg_key, msg_value, publish_time, shape_ok,
         {_sql_unquote(0)} AS t_rid, {_sql_unquote(1)} AS t_time, {_sql_unquote(2)} AS t_vehicle,
         {_sql_unquote(3)} AS t_area, {_sql_unquote(4)} AS t_speed
  FROM decoded_split m
), decoded_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_rid, '-?[0-9]+') THEN TRY_CAST(t_rid AS BIGINT) END AS reading_id,
    CASE WHEN regexp_full_match(t_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
         THEN timezone('UTC', TRY_CAST(replace(t_time, 'T', ' ') AS TIMESTAMP)) END AS event_time,
    t_vehicle AS vehicle_id, t_area AS area_id,
    CASE WHEN regexp_full_match(t_speed, '-?[0-9]+(\\.[0-9]{{1,2}})?')
         THEN TRY_CAST(t_speed AS DECIMAL(7,2)) END AS speed_kmh
  FROM decoded_text
), decoded AS (
  SELECT msg_offset, msg_key, msg_value, publish_time, reading_id, event_time, vehicle_id,
         area_id, speed_kmh,
    CASE WHEN NOT shape_ok THEN 'malformed'
         WHEN (t_rid IS NOT NULL AND reading_id IS NULL) OR (t_time IS NOT NULL AND event_time IS NULL)
              OR (t_speed IS NOT NULL AND speed_kmh IS NULL) THEN 'malformed'
         WHEN t_rid IS NULL OR t_time IS NULL OR t_vehicle IS NULL THEN 'missing_required'
         WHEN speed_kmh < 0 THEN 'negative_speed' END AS reason
  FROM decoded_typed
), keyed_feed AS (
  SELECT reading_id, event_time, vehicle_id, area_id, speed_kmh FROM decoded
  WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
)"""

DRIVING_STREAM_INGEST_SQL = f"WITH {DECODED_MESSAGES_SQL}\nSELECT * FROM keyed_feed"

DRIVING_STREAM_REJECTS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT msg_offset, msg_key, msg_value, reason FROM decoded WHERE reason IS NOT NULL"""

OVERSPEED_ALERT_STREAM_SQL = f"""WITH {DECODED_MESSAGES_SQL},
w AS (
  SELECT vehicle_id,
         timezone('UTC', make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 600000000))
           AS window_start,
         SUM(CAST(speed_kmh * 100 AS BIGINT)) AS s, COUNT(speed_kmh) AS n
  FROM keyed_feed GROUP BY 1, 2
)
SELECT vehicle_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       CAST(s AS DOUBLE) / (n * 100) AS avg_speed_kmh, n AS n_readings
FROM w
WHERE n > 0 AND s > 8000 * n
  AND window_start + INTERVAL 10 MINUTE <= (SELECT MAX(event_time) FROM keyed_feed) - INTERVAL 4 DAY"""

OVERSPEED_VEHICLE_STORE_SQL = f"""
SELECT vehicle_id, MIN(window_start) AS first_window_start, MAX(window_start) AS last_window_start,
       COUNT(*) AS n_windows, MAX(avg_speed_kmh) AS max_avg_speed_kmh
FROM ({OVERSPEED_ALERT_STREAM_SQL}) a GROUP BY vehicle_id"""

UNIFIED_DRIVING_STORE_SQL = f"""WITH {DECODED_MESSAGES_SQL}, both_paths AS (
  SELECT vehicle_id, event_time, reading_id, area_id, speed_kmh, 'batch' AS source, 0 AS msg_offset FROM drive_log
  UNION ALL
  SELECT vehicle_id, event_time, reading_id, area_id, speed_kmh, 'live', msg_offset FROM decoded WHERE reason IS NULL
)
SELECT vehicle_id, event_time, reading_id, area_id, speed_kmh, source FROM both_paths
QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time
                           ORDER BY reading_id DESC, source, msg_offset DESC) = 1"""

COMPACT_CLOSED_DAYS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, vehicle_id, event_time, reading_id,
       area_id, speed_kmh
FROM keyed_feed
WHERE CAST(timezone('UTC', event_time) AS DATE) + INTERVAL 1 DAY
      <= timezone('UTC', (SELECT MAX(event_time) FROM keyed_feed) - INTERVAL 4 DAY)"""

STREAM_REJECT_COUNTS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', publish_time))) AS hour_start, reason,
       COUNT(*) AS n_messages, COUNT(DISTINCT msg_key) AS n_keys
FROM decoded WHERE reason IS NOT NULL GROUP BY 1, 2"""

FEED_RAW_ARCHIVE_SQL = """
SELECT msg_offset, topic, msg_key, msg_value, publish_time,
       CAST(timezone('UTC', publish_time) AS DATE) AS publish_date
FROM drive_msgs"""


def _sql_csv_field(c: str) -> str:
    return (f"COALESCE(CASE WHEN regexp_matches({c}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END, '')")


PUBLISH_DRIVING_FEED_SQL = f"""
SELECT DISTINCT vehicle_id AS msg_key,
       CAST(reading_id AS VARCHAR) || ',' || strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%f')
       || ',' || {_sql_csv_field('vehicle_id')} || ',' || {_sql_csv_field('area_id')}
       || ',' || COALESCE(CAST(speed_kmh AS VARCHAR), '') AS msg_value
FROM drive_log"""


PUBLISH_DRIVING_JSON_SQL = """
SELECT DISTINCT vehicle_id AS msg_key,
       '{"reading_id":' || reading_id || ',"event_time":"'
       || strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%f')
       || '","vehicle_id":' || to_json(vehicle_id) || COALESCE(',"area_id":' || to_json(area_id), '')
       || COALESCE(',"speed_kmh":' || speed_kmh, '') || '}' AS msg_value
FROM drive_log"""
