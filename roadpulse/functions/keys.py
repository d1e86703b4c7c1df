"""Keyed views of readings: one row per key, the newest reading wins.

Driving readings are keyed by ``(vehicle_id, event_time)``; a correction is a
later reading for the same key with a greater ``reading_id``, and redelivered
copies repeat a ``reading_id``. Both are resolved by keeping, per key, the row
with the greatest ``reading_id``.

The reduction shuffles on the full key, never on ``vehicle_id`` alone, so a
vehicle that sends a large share of all readings (the fleet test rig) is spread
over every partition instead of landing on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING_KEY = ("vehicle_id", "event_time")


def latest_by(df: DataFrame, key: Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value(s).

    Column order of ``df`` is kept. The winner is the maximum of a struct
    that leads with the order columns, so a tie on ``order`` (which, for a
    unique ``order`` column, only happens between identical copies) is
    broken by the remaining columns and the result is deterministic. The
    aggregate is partial: each map task forwards one row per key.
    """
    key = list(key)
    order_cols = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in key]
    leading = [F.col(c).alias(f"_order{i}") for i, c in enumerate(order_cols)]
    winner = F.max(F.struct(*leading, *[F.col(c) for c in rest])).alias("_winner")
    return (df.groupBy(*key).agg(winner)
            .select(*[F.col(c) if c in key else F.col(f"_winner.{c}") for c in df.columns]))


def keyed_readings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Readings reduced to one per ``(vehicle_id, event_time)``, greatest reading_id kept.

    ``columns`` prunes the input first (the key and reading_id are always kept),
    so only the needed columns are shuffled.
    """
    if columns is not None:
        keep = list(dict.fromkeys([*READING_KEY, "reading_id", *columns]))
        df = df.select(*[c for c in df.columns if c in keep])
    return latest_by(df, READING_KEY, "reading_id")


def distinct_readings(df: DataFrame, id_col: str = "reading_id") -> DataFrame:
    """One row per id, for tables whose rows with equal ids are exact copies."""
    return df.dropDuplicates([id_col])
