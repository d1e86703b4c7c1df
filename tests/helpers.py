"""Comparison helpers: Spark results against DuckDB reference SQL, and row builders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ("drive_log", "drive_msgs", "status_log", "speed_rules")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return normalized(con.execute(sql).fetchall())


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    got = normalized(df.collect())
    want = duck_rows(sql, tables_dir)
    assert len(got) == len(want)
    assert got == want


def ts(text: str) -> dt.datetime:
    """A UTC wall-clock time (the test session runs in UTC)."""
    return dt.datetime.fromisoformat(text)


DRIVING_SCHEMA = ("reading_id bigint, event_time timestamp, received_time timestamp, "
                  "vehicle_id string, area_id string, speed_kmh decimal(7,2), accel_step int, "
                  "brake_step int, steer_angle int, turn_signal string")


def driving(spark, rows):
    """Driving readings from ``(reading_id, event_time, vehicle, area, speed)`` tuples."""
    full = []
    for rid, when, vehicle, area, speed in rows:
        t = ts(when)
        full.append((rid, t, t, vehicle, area, None if speed is None else Decimal(speed),
                     1, 0, 0, "N"))
    return spark.createDataFrame(full, DRIVING_SCHEMA)


def plan_text(df) -> str:
    """The formatted physical plan of ``df`` as text."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
