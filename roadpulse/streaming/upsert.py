"""Keyed upsert tables fed by streams (current status).

Each micro-batch is added to a keyed table. Its ordering is
``(event_time, reading_id)``, not arrival, so a late record with an older
event time never replaces a newer one, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions import status_codec
from roadpulse.plans.keyed_table import KeyedTable
from roadpulse.streaming import runner

CURRENT_STATUS_COLUMNS = ["vehicle_id", "reading_id", "event_time",
                          *[n for n in status_codec.STATUS_ATTRIBUTES if n != "note"]]
STATUS_ORDER = ["event_time", "reading_id"]


def accepted_status(status: DataFrame) -> DataFrame:
    """Typed rows of status records whose payload is a complete JSON object (stream or batch)."""
    with_doc = status_codec.with_document(status)
    return (with_doc.where(F.col("_doc").isNotNull())
            .select("vehicle_id", "reading_id", "event_time",
                    *status_codec.typed_attributes(F.col("_doc")))
            .select(*CURRENT_STATUS_COLUMNS))


REJECTED_STATUS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_time", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def rejected_status(status: DataFrame) -> DataFrame:
    """Status records whose payload is not one complete JSON object, with raw text and reason."""
    reason = status_codec.reject_reason("payload", F.col("_doc")).alias("reason")
    return (status_codec.with_document(status).where(F.col("_doc").isNull())
            .select(*REJECTED_STATUS.names[:-2], F.col("payload").alias("raw_payload"), reason))


def status_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected records stored by a live job, each id once: the copy received first."""
    rest = [F.col(c) for c in REJECTED_STATUS.names if c not in ("reading_id", "received_time")]
    first = F.min(F.struct("received_time", *rest)).alias("first")
    return (runner.read_batches(spark, path, REJECTED_STATUS).groupBy("reading_id").agg(first)
            .select("reading_id", "first.*").select(*REJECTED_STATUS.names))


def status_table(path: str, schema: T.StructType) -> KeyedTable:
    """The current-status table: one row per vehicle."""
    return KeyedTable(path, schema, ["vehicle_id"], STATUS_ORDER)


def current_status_sink(path: str):
    """``foreachBatch`` handler: keep each batch's newest record per vehicle."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        status_table(path, status_schema(batch)).add(batch, batch_id)
    return handle


def current_status(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per vehicle: its record with the greatest (event_time, reading_id)."""
    return status_table(path, schema).current(spark)


def status_schema(df: DataFrame) -> T.StructType:
    return T.StructType([df.schema[c] for c in CURRENT_STATUS_COLUMNS])



# Reference SQL (DuckDB): the newest accepted status record per vehicle.
def _current_status_sql() -> str:
    from roadpulse.plans.status_load import STATUS_BATCH_INGEST_SQL
    cols = ", ".join(CURRENT_STATUS_COLUMNS)
    return f"""
SELECT {cols} FROM ({STATUS_BATCH_INGEST_SQL}) s
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, reading_id DESC) = 1
"""


STATUS_CURRENT_UPSERT_SQL = _current_status_sql()
