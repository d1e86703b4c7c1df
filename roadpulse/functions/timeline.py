"""Looking back and ahead along each vehicle's time line.

Ordering all rows of a vehicle in one window would put a vehicle that sends a large share of
all rows on a single task. Here windows cover one vehicle and one slice of time (an hour), and
only what must cross a slice's border is carried over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND, floor_time

SLICE_MICROS = MICROS_PER_HOUR


def with_overlap(readings: DataFrame, reach_seconds: int) -> DataFrame:
    """Readings with their ``slice``; the last of a slice are repeated in the next one.

    Every reading thus shares a slice with all that precede it by up to ``reach_seconds`` (an
    hour at most). ``is_own`` is false for the repeats.
    """
    start = floor_time("event_time", SLICE_MICROS)
    following = F.unix_micros(start) + SLICE_MICROS
    near_end = F.unix_micros("event_time") >= following - reach_seconds * MICROS_PER_SECOND
    return readings.select("*", F.inline(F.array_compact(F.array(
        F.struct(start.alias("slice"), F.lit(True).alias("is_own")),
        F.when(near_end, F.struct(F.timestamp_micros(following).alias("slice"),
                                  F.lit(False).alias("is_own")))))))


def in_slice() -> Window:
    """A vehicle's readings of one slice in time order."""
    return Window.partitionBy("vehicle_id", "slice").orderBy("event_time")


def at_most_after(later: str | Column, earlier: str, seconds: int) -> Column:
    """Whether ``later`` comes at most so many seconds after ``earlier``."""
    return F.unix_micros(later) - F.unix_micros(earlier) <= seconds * MICROS_PER_SECOND


def with_previous(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """Readings that follow the vehicle's one before by at most ``gap_seconds``, as ``previous``."""
    before = F.lag(F.struct(*readings.columns)).over(in_slice())
    return (with_overlap(readings, gap_seconds).withColumn("previous", before)
            .where(F.col("is_own") & at_most_after("event_time", "previous.event_time", gap_seconds))
            .select(*readings.columns, "previous"))


def with_latest_fact(rows: DataFrame, facts: DataFrame, key: Sequence[str],
                     times: DataFrame | None = None, ahead: bool = False) -> DataFrame:
    """Rows with the latest ``fact`` of their key up to them (``ahead``: the first from them on).

    ``rows`` and ``facts`` have the key columns and ``at``, a struct that leads with a time and
    gives the order; ``facts`` has the struct ``fact``. Without one it is null. ``times`` may
    give the key and ``at`` of all rows where that is cheaper than reading them twice.
    """
    start = floor_time(F.col("at")[rows.schema["at"].dataType.names[0]], SLICE_MICROS).alias("slice")
    own = [*key, "slice"]
    facts = facts.select("*", start)
    nearest = F.min if ahead else F.max
    ends = facts.groupBy(*own).agg(nearest(F.struct("at", "fact")).alias("end"))
    busy = (times if times is not None else rows).select(*key, start).distinct()
    by_slice = Window.partitionBy(*key).orderBy(F.desc("slice") if ahead else F.asc("slice"))
    carried = (ends.unionByName(busy, allowMissingColumns=True)
               .groupBy(*own).agg(F.max("end").alias("end"))
               .select(*own, F.last("end.fact", ignorenulls=True)
                       .over(by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
               .where("carried is not null"))
    within = (Window.partitionBy(*own).orderBy(F.desc("at") if ahead else F.asc("at"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.select("*", start, F.lit(True).alias("is_row"))
            .unionByName(facts, allowMissingColumns=True)
            .join(carried, own, "left")
            .withColumn("fact", F.coalesce(F.last("fact", ignorenulls=True).over(within), "carried"))
            .where("is_row").select(*rows.columns, "fact"))
