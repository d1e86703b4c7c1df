"""Event-sequence rules: a car's readings that meet a rule's steps one after another.

A match has one reading per step, at rising times, the last within a set time of the first;
other readings may lie between. For each reading that can end a match, the latest possible start
is what counts. It is carried from step to step as a running maximum, so a rule of any number of
steps costs one pass per step over readings in order, and never looks at pairs of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import MICROS_PER_SECOND
from roadpulse.operators.windows import COMPARISONS, compare


@dataclass(frozen=True)
class SequenceRule:
    """Steps are (column, comparison, value); ``within_seconds`` spans the whole match."""
    name: str
    steps: tuple[tuple[str, str, float], ...]
    within_seconds: int

    def __post_init__(self) -> None:
        if len(self.steps) < 2 or any(comparison not in COMPARISONS for _, comparison, _ in self.steps):
            raise ValueError(f"rule {self.name}: needs two steps or more with one of {sorted(COMPARISONS)}")


#: Hard braking soon after driving too fast, and braking, speeding up and braking again.
DRIVING_RULES = (
    SequenceRule("near_miss", (("speed_kmh", ">", 80), ("brake_step", ">=", 5)), 30),
    SequenceRule("stop_and_go", (("brake_step", ">=", 4), ("accel_step", ">=", 4), ("brake_step", ">=", 4)), 60),
)


def measures(rules: Sequence[SequenceRule]) -> list[str]:
    """The columns that the rules look at."""
    return sorted({column for rule in rules for column, _, _ in rule.steps})


def meets_a_step(rules: Sequence[SequenceRule]) -> Column:
    """Whether a reading can take part in any match; nulls meet no step."""
    return F.exists(F.array(*[met for rule in rules for met in _met(rule)]), lambda met: met)


def _met(rule: SequenceRule) -> list[Column]:
    return [F.coalesce(compare(F.col(column), comparison, F.lit(value)), F.lit(False))
            for column, comparison, value in rule.steps]


def sequence_matches(readings: DataFrame, rules: Sequence[SequenceRule]) -> DataFrame:
    """Where matches end: rule_name, vehicle_id, started_at (the latest possible) and ended_at.

    ``readings`` has one row per vehicle and event time. Time is cut into slices as long as the
    rule's span, and each reading also belongs to the slice after its own. A match thus lies in
    one slice, and no task gets more than a car's readings of two spans in order.
    """
    longest = max(len(rule.steps) for rule in rules)
    candidates = F.array(*[F.struct(
        F.lit(rule.name).alias("rule_name"), F.lit(rule.within_seconds * MICROS_PER_SECOND).alias("span"),
        F.lit(len(rule.steps)).alias("n_steps"),
        F.array(*_met(rule), *[F.lit(False)] * (longest - len(rule.steps))).alias("met")) for rule in rules])
    own = F.floor(F.unix_micros("event_time") / F.col("span"))
    rows = (readings.select("vehicle_id", "event_time", F.inline(candidates))
            .where(F.exists("met", lambda met: met))
            .select("*", F.inline(F.array(F.struct(own.alias("slice"), F.lit(True).alias("is_own")),
                                          F.struct((own + 1).alias("slice"), F.lit(False).alias("is_own"))))))
    earlier = (Window.partitionBy("rule_name", "vehicle_id", "slice").orderBy("event_time")
               .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("start_1", F.when(F.col("met")[0], F.col("event_time")))
    for step in range(2, longest + 1):
        rows = rows.withColumn(f"start_{step}", F.when(F.col("met")[step - 1], F.max(f"start_{step - 1}").over(earlier)))
    start = F.element_at(F.array(*[f"start_{step + 1}" for step in range(longest)]), F.col("n_steps"))
    return (rows.withColumn("started_at", start)
            .where(F.col("is_own") & (F.unix_micros("event_time") - F.unix_micros("started_at") <= F.col("span")))
            .select("rule_name", "vehicle_id", "started_at", F.col("event_time").alias("ended_at")))


#: Matches of DRIVING_RULES that no late reading can change.
CLOSED_SEQUENCE_MATCHES_SQL = """
WITH r AS (
  SELECT * FROM drive_log
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
), fast AS (SELECT * FROM r WHERE speed_kmh > 80), braking AS (SELECT * FROM r WHERE brake_step >= 4),
accelerating AS (SELECT * FROM r WHERE accel_step >= 4), m AS (
  SELECT 'near_miss' AS rule_name, b.vehicle_id, a.event_time AS started_at, b.event_time AS ended_at
  FROM fast a JOIN braking b ON a.vehicle_id = b.vehicle_id AND a.event_time < b.event_time
    AND b.event_time - a.event_time <= INTERVAL 30 SECOND AND b.brake_step >= 5
  UNION ALL
  SELECT 'stop_and_go', c.vehicle_id, a.event_time, c.event_time
  FROM braking a JOIN accelerating b ON a.vehicle_id = b.vehicle_id AND a.event_time < b.event_time
    AND b.event_time - a.event_time <= INTERVAL 60 SECOND
  JOIN braking c ON c.vehicle_id = b.vehicle_id AND b.event_time < c.event_time
    AND c.event_time - a.event_time <= INTERVAL 60 SECOND
)
SELECT rule_name, vehicle_id, MAX(started_at) AS started_at, ended_at FROM m
WHERE ended_at <= (SELECT MAX(event_time) FROM drive_log) - INTERVAL 4 DAY
GROUP BY rule_name, vehicle_id, ended_at
"""
