"""Keyed, loosely typed documents: key columns plus a map of present attributes.

Driving readings become ``(vehicle_id, event_time, attributes)`` where the
map holds each non-null attribute as text, which suits key-value stores and
sparse schemas; the inverse turns documents back into typed rows. Status
payloads become documents of whatever members each car sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import status_codec
from roadpulse.functions.keys import distinct_readings, keyed_readings
from roadpulse.functions.timecols import format_utc_iso, parse_utc_iso, utc_date
from roadpulse.schemas import DRIVE_LOG

DOCUMENT_KEY = ("vehicle_id", "event_time")


def _text_of(field) -> F.Column:
    c = F.col(field.name)
    if field.name == "received_time":
        return format_utc_iso(c)
    return c.cast("string")


def keyed_documents(driving: DataFrame) -> DataFrame:
    """Keyed readings as ``(vehicle_id, event_time, attributes map<string,string>)``.

    Integers are plain decimal digits, speeds keep two fraction digits,
    ``received_time`` is UTC ``yyyy-MM-ddTHH:mm:ss.ffffff``; null attributes
    are left out of the map.
    """
    readings = keyed_readings(driving)
    entries = []
    for field in DRIVE_LOG.fields:
        if field.name in DOCUMENT_KEY:
            continue
        text = _text_of(field)
        entries.append(F.when(text.isNotNull(),
                              F.struct(F.lit(field.name.lower()).alias("key"), text.alias("value"))))
    # Absent attributes are null entries, dropped before the map is built.
    attributes = F.map_from_entries(F.array_compact(F.array(*entries)))
    return readings.select(*DOCUMENT_KEY, attributes.alias("attributes"))


def _typed_from_text(field, text: F.Column) -> F.Column:
    if field.name == "received_time":
        return parse_utc_iso(text)
    if field.dataType.simpleString() == "string":
        return text
    return text.try_cast(field.dataType)


def keyed_documents_inverse(documents: DataFrame) -> DataFrame:
    """Documents back to typed driving rows; a missing or unconvertible entry is null."""
    cols = [F.col(c) for c in DOCUMENT_KEY]
    for field in DRIVE_LOG.fields:
        if field.name in DOCUMENT_KEY:
            continue
        text = F.try_element_at(F.col("attributes"), F.lit(field.name.lower()))
        cols.append(_typed_from_text(field, text).cast(field.dataType).alias(field.name))
    return documents.select(*cols)


def status_documents(status: DataFrame) -> DataFrame:
    """One document per distinct status record whose payload is a complete JSON object.

    Columns: vehicle_id, event_time, reading_id, attributes: each non-null
    top-level member as text (strings unquoted, numbers as written, arrays as
    compact JSON). Rejected payloads are left out.
    """
    records = distinct_readings(status.select("vehicle_id", "event_time",
                                              "reading_id", "payload"))
    parsed = status_codec.with_document(records)
    return (parsed.where(F.col("_doc").isNotNull())
            .select("vehicle_id", "event_time", "reading_id",
                    status_codec.attribute_texts("payload", F.col("_doc")).alias("attributes")))


def status_records(status: DataFrame) -> DataFrame:
    """Distinct status records with their parsed document and reject reason.

    Columns: every input column, ``_doc`` (VARIANT, null when rejected) and
    ``reason`` (null when the payload is a complete JSON object).
    """
    records = distinct_readings(status)
    with_doc = status_codec.with_document(records)
    return with_doc.select(*records.columns, "_doc",
                           status_codec.reject_reason("payload", F.col("_doc")).alias("reason"))


def typed_status(status: DataFrame) -> DataFrame:
    """Accepted status records with each attribute in its own typed column."""
    return typed_status_rows(status_records(status))


def typed_status_rows(records: DataFrame) -> DataFrame:
    """``typed_status`` over the output of ``status_records``."""
    return records.where(F.col("reason").isNull()).select(
        "reading_id", "event_time", utc_date("event_time").alias("event_date"),
        "received_time", "vehicle_id", "source_file",
        *status_codec.typed_attributes(F.col("_doc")))


def status_rejects(status: DataFrame) -> DataFrame:
    """Distinct status records whose payload cannot be stored, with raw text and reason."""
    return status_reject_rows(status_records(status))


def status_reject_rows(records: DataFrame) -> DataFrame:
    """``status_rejects`` over the output of ``status_records``."""
    return (records.where(F.col("reason").isNotNull())
            .select("reading_id", "vehicle_id", "event_time", "source_file",
                    F.col("payload").alias("raw_payload"), "reason"))


KEYED_DOCUMENTS_INVERSE_SQL = """
SELECT vehicle_id, event_time, reading_id, received_time, area_id, speed_kmh,
       accel_step, brake_step, steer_angle, turn_signal
FROM drive_log
QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
"""

# Status records (one per reading_id) whose payload is one complete JSON object.
_VALID_PAYLOAD_SQL = ("(CASE WHEN payload IS NOT NULL AND json_valid(payload) "
                      "THEN json_type(payload) = 'OBJECT' ELSE FALSE END)")

STATUS_REJECTS_SQL = f"""
SELECT DISTINCT reading_id, vehicle_id, event_time, source_file, payload AS raw_payload,
       CASE WHEN payload IS NULL OR payload = '' THEN 'empty' ELSE 'malformed' END AS reason
FROM status_log WHERE NOT {_VALID_PAYLOAD_SQL}
"""
