"""Batch collection of status records into typed tables and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadpulse.operators import documents
from roadpulse.plans import storage
from roadpulse.plans.erasure import Store


def ingest_status(status: DataFrame, table_path: str, rejects_path: str) -> dict[str, DataFrame]:
    """Validate payloads, quarantine bad records, store typed rows by event date.

    Records are deduplicated by ``reading_id`` (repeats are collected copies)
    and each payload is parsed once: the parsed records are kept for the two
    writes (recomputed from their source if an executor holding them is
    lost). Both outputs use dynamic day overwrite, and a loaded day without rows
    for one of them is cleared there, so reloading a day replaces only that day
    in both and loading the same input twice equals loading once.
    Returns the stored ``status`` and ``rejects`` tables.
    """
    records = documents.status_records(status).persist()
    try:
        typed = documents.typed_status_rows(records)
        rejects = storage.with_event_date(documents.status_reject_rows(records))
        days = {part: {row[0] for row in rows.select("event_date").distinct().collect()}
                for part, rows in ((table_path, typed), (rejects_path, rejects))}
        storage.write_days(typed, table_path, sort_within=["vehicle_id", "event_time"])
        storage.write_days(rejects, rejects_path)
        loaded = days[table_path] | days[rejects_path]
        for part, rows in ((table_path, typed), (rejects_path, rejects)):
            storage.clear_days(status.sparkSession, storage.table_schema(rows), part,
                               sorted(loaded - days[part]))
    finally:
        records.unpersist()
    spark = status.sparkSession
    stored = storage.read_days(spark, table_path, storage.table_schema(typed))
    stored_rejects = storage.read_days(spark, rejects_path, storage.table_schema(rejects))
    return {"status": stored.select(*typed.columns),
            "rejects": stored_rejects.select(*[c for c in rejects.columns if c != "event_date"])}


def erasable_stores(stored: dict[str, DataFrame], table_path: str, rejects_path: str) -> list[Store]:
    """What ``plans.erasure`` has to go through to erase a vehicle from the tables of ``ingest_status``."""
    return [Store(path, storage.table_schema(storage.with_event_date(stored[part])), [storage.DATE_COL],
                  order=["vehicle_id", "event_time"])
            for part, path in (("status", table_path), ("rejects", rejects_path))]


def store_status_documents(status: DataFrame, path: str) -> DataFrame:
    """Store status documents by event date, sorted by (vehicle_id, event_time).

    Sorting inside each day's files makes Parquet row-group statistics
    selective for lookups by vehicle and time. Returns the stored documents.
    """
    docs = storage.with_event_date(documents.status_documents(status))
    storage.write_days(docs, path, sort_within=["vehicle_id", "event_time"])
    return storage.read_days(status.sparkSession, path, storage.table_schema(docs))


def _int_member(name: str) -> str:
    path = f"'$.{name}'"
    return (f"CASE WHEN json_type(payload, {path}) IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract(payload, {path}) AS INTEGER) "
            f"WHEN json_type(payload, {path}) = 'VARCHAR' "
            f"AND regexp_full_match(json_extract_string(payload, {path}), '-?[0-9]+') "
            f"THEN TRY_CAST(json_extract_string(payload, {path}) AS INTEGER) END AS {name}")


def _text_member(name: str) -> str:
    return f"json_extract_string(payload, '$.{name}') AS {name}"


STATUS_BATCH_INGEST_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM status_log
  WHERE CASE WHEN payload IS NOT NULL AND json_valid(payload)
             THEN json_type(payload) = 'OBJECT' ELSE FALSE END
)
SELECT reading_id, event_time, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       received_time, vehicle_id, source_file,
       {_int_member('tire_fl')}, {_int_member('tire_fr')}, {_int_member('tire_rl')},
       {_int_member('tire_rr')},
       {_text_member('light_head')}, {_text_member('light_brake')}, {_text_member('light_turn')},
       {_text_member('engine')}, {_int_member('brake_pad_pct')},
       TRY_CAST(json_extract_string(payload, '$.battery_v') AS DECIMAL(5,2)) AS battery_v,
       {_int_member('fuel_pct')},
       CASE WHEN json_type(payload, '$.dtc') = 'ARRAY'
            THEN CAST(json_extract(payload, '$.dtc') AS VARCHAR[]) END AS dtc,
       {_text_member('note')}
FROM r
"""
