"""Windowed overspeed detection and alert-rule evaluation.

Windows are event-time windows aligned to the epoch in UTC and cover
``[window_start, window_end)``. The batch forms here count every window; the
streaming forms in ``roadpulse.streaming.alerts`` share the same aggregate
and test columns, so a closed stream window equals its batch window.

Rules come from a small configuration table
``(rule_name, measure, aggregate, comparison, threshold, enabled)``. The
enabled rules are read once when a job starts and turned into one aggregate
column each, so all rules are evaluated in a single grouped pass however many
there are.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.keys import keyed_readings
from roadpulse.functions.speed import OVERSPEED_LIMIT_KMH, mean_columns, speed_aggregates

AGGREGATES = ("avg", "max", "min", "count")
COMPARISONS = (">", ">=", "<", "<=")
RULE_COLUMNS = ["rule_name", "vehicle_id", "window_start", "window_end", "value"]


@dataclass(frozen=True)
class Rule:
    rule_name: str
    measure: str
    aggregate: str
    comparison: str
    threshold: float


def window_bounds(window_col: str = "window") -> list[Column]:
    return [F.col(f"{window_col}.start").alias("window_start"),
            F.col(f"{window_col}.end").alias("window_end")]


def overspeed_windows(readings: DataFrame, size: str, slide: str | None = None,
                      limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """Vehicles whose exact mean speed in a window is above ``limit``.

    ``readings`` must already be one per key. Columns: vehicle_id,
    window_start, window_end, avg_speed_kmh, n_readings.
    """
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    sums = readings.groupBy("vehicle_id", window.alias("window")).agg(*speed_aggregates())
    return overspeed_rows(sums, limit)


def overspeed_rows(sums: DataFrame, limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """Rows of ``(vehicle_id, window, _sum_cents, n_readings)`` whose mean is above ``limit``."""
    return (sums.where(F.col("n_readings") > 0)
            .select("vehicle_id", *window_bounds(), *mean_columns(limit), "n_readings")
            .where("is_overspeed").drop("is_overspeed"))


def overspeed_windows_batch(driving: DataFrame, size: str = "10 minutes",
                            limit=OVERSPEED_LIMIT_KMH) -> DataFrame:
    """Overspeed windows over stored readings (keyed first); every window counts."""
    return overspeed_windows(keyed_readings(driving, ["speed_kmh"]), size, None, limit)


def _window_start_sql(minutes: int) -> str:
    us = minutes * 60_000_000
    return f"timezone('UTC', make_timestamp(epoch_us(event_time) - epoch_us(event_time) % {us}))"


OVERSPEED_WINDOWS_BATCH_SQL = f"""
WITH readings AS (
  SELECT * FROM drive_log
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
), w AS (SELECT vehicle_id, {_window_start_sql(10)} AS window_start, speed_kmh FROM readings)
SELECT vehicle_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       CAST(SUM(CAST(speed_kmh * 100 AS BIGINT)) AS DOUBLE) / (COUNT(speed_kmh) * 100) AS avg_speed_kmh,
       COUNT(speed_kmh) AS n_readings
FROM w GROUP BY 1, 2
HAVING SUM(CAST(speed_kmh * 100 AS BIGINT)) > 8000 * COUNT(speed_kmh)
"""


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the enabled rules (a small configuration table) into the driver once."""
    return as_rules(rules.where(F.col("enabled")).select(
        "rule_name", "measure", "aggregate", "comparison", "threshold").collect())


def as_rules(rows: Iterable[Row]) -> list[Rule]:
    """Rows of the rule table as rules; what is unknown raises an error."""
    out = []
    for r in rows:
        if r.aggregate not in AGGREGATES or r.comparison not in COMPARISONS:
            raise ValueError(f"rule {r.rule_name}: unsupported {r.aggregate} {r.comparison}")
        out.append(Rule(r.rule_name, r.measure, r.aggregate, r.comparison, float(r.threshold)))
    return out


def _scale(dtype: T.DataType) -> int | None:
    """Decimal places of an exact numeric column (None for floating point)."""
    if isinstance(dtype, T.DecimalType):
        return dtype.scale
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return 0
    return None


def rule_aggregates(rules: list[Rule], schema: T.StructType) -> list[Column]:
    """The per-window aggregate columns all rules need (shared where rules overlap)."""
    cols: dict[str, Column] = {}
    for r in rules:
        m = r.measure
        scale = _scale(schema[m].dataType)
        if r.aggregate == "avg":
            if scale is None:
                cols[f"_sum__{m}"] = F.sum(F.col(m).cast("double"))
            else:
                cols[f"_sum__{m}"] = F.sum((F.col(m) * (10 ** scale)).cast("decimal(38,0)"))
            cols[f"_cnt__{m}"] = F.count(m)
        elif r.aggregate == "count":
            cols[f"_cnt__{m}"] = F.count(m)
        else:
            cols[f"_{r.aggregate}__{m}"] = getattr(F, r.aggregate)(m)
    return [c.alias(name) for name, c in cols.items()]


def compare(left: Column, op: str, right: Column) -> Column:
    return {">": left > right, ">=": left >= right, "<": left < right, "<=": left <= right}[op]


def rule_results(rules: list[Rule], schema: T.StructType) -> Column:
    """``array<struct<rule_name, value, holds>>`` from the columns of ``rule_aggregates``.

    Rules that differ only in name and threshold are one constant array each, so the
    expression has the same size for any number of rules. An average is exact: its value is
    the correctly rounded double, and its test compares the exact sum with
    ``threshold * count`` whenever the threshold is a whole number of the measure's units
    of precision.
    """
    alike: dict[tuple, list[Column]] = {}
    for r in rules:
        scale = _scale(schema[r.measure].dataType)
        units = Decimal(str(r.threshold)) * 10 ** (scale or 0)
        exact = r.aggregate == "avg" and scale is not None and units == units.to_integral_value()
        limit = F.lit(int(units)).cast("decimal(38,0)") if exact else F.lit(r.threshold)
        alike.setdefault((r.measure, r.aggregate, r.comparison, exact), []).append(
            F.struct(F.lit(r.rule_name).alias("rule_name"), limit.alias("limit")))
    return F.concat(*[_results(F.array(*limits), *kind, _scale(schema[kind[0]].dataType))
                      for kind, limits in alike.items()])


def _results(limits: Column, measure: str, aggregate: str, comparison: str, exact: bool,
             scale: int | None) -> Column:
    """Results of all rules that compare one aggregate of one measure in the same way."""
    if aggregate == "avg":
        total, n = F.col(f"_sum__{measure}"), F.col(f"_cnt__{measure}")
        value = F.when(n > 0, total / n if scale is None
                       else total.cast("double") / (n * (10 ** scale)).cast("double"))
    else:
        value = F.col(f"_{'cnt' if aggregate == 'count' else aggregate}__{measure}").cast("double")

    def result(rule: Column) -> Column:
        holds = (F.when(n > 0, compare(total, comparison, n * rule["limit"])) if exact
                 else compare(value, comparison, rule["limit"]))
        return F.struct(rule["rule_name"].alias("rule_name"), value.alias("value"), holds.alias("holds"))
    return F.transform(limits, result)


def matches(aggregated: DataFrame, rules: list[Rule], schema: T.StructType,
            key_cols: list[Column]) -> DataFrame:
    """One row per (rule, group) where the rule holds; a null value never holds."""
    exploded = aggregated.select(*key_cols, F.explode(rule_results(rules, schema)).alias("_r"))
    return (exploded.where(F.coalesce(F.col("_r.holds"), F.lit(False)))
            .select(F.col("_r.rule_name").alias("rule_name"), "vehicle_id",
                    "window_start", "window_end", F.col("_r.value").alias("value")))


def rules_batch_eval(driving: DataFrame, rules: DataFrame,
                     size: str = "10 minutes") -> DataFrame:
    """Every (rule, vehicle, window) where an enabled rule fires; every window counts."""
    active = load_rules(rules)
    measures = sorted({r.measure for r in active})
    readings = keyed_readings(driving, measures)
    if not active:
        return readings.sparkSession.createDataFrame(
            [], "rule_name string, vehicle_id string, window_start timestamp, "
                "window_end timestamp, value double")
    aggregated = (readings.groupBy("vehicle_id", F.window("event_time", size).alias("window"))
                  .agg(*rule_aggregates(active, readings.schema)))
    return matches(aggregated, active, readings.schema,
                   [F.col("vehicle_id"), *window_bounds()])


RULES_BATCH_EVAL_SQL = f"""
WITH readings AS (
  SELECT * FROM drive_log
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY reading_id DESC) = 1
), w AS (
  SELECT vehicle_id, {_window_start_sql(10)} AS window_start,
         SUM(CAST(speed_kmh * 100 AS BIGINT)) AS s_speed, COUNT(speed_kmh) AS c_speed,
         MAX(speed_kmh) AS max_speed, MIN(speed_kmh) AS min_speed,
         SUM(brake_step) AS s_brake, COUNT(brake_step) AS c_brake,
         MAX(brake_step) AS max_brake, MIN(brake_step) AS min_brake,
         SUM(CAST(reading_id AS HUGEINT)) AS s_rid, COUNT(reading_id) AS c_rid,
         MAX(reading_id) AS max_rid, MIN(reading_id) AS min_rid
  FROM readings GROUP BY 1, 2
), v AS (
  SELECT r.rule_name, r.comparison, r.threshold, w.vehicle_id, w.window_start,
    CASE r.measure || ':' || r.aggregate
      WHEN 'speed_kmh:avg' THEN CASE WHEN c_speed > 0 THEN CAST(s_speed AS DOUBLE) / (c_speed * 100) END
      WHEN 'speed_kmh:max' THEN CAST(max_speed AS DOUBLE)
      WHEN 'speed_kmh:min' THEN CAST(min_speed AS DOUBLE)
      WHEN 'speed_kmh:count' THEN CAST(c_speed AS DOUBLE)
      WHEN 'brake_step:avg' THEN CASE WHEN c_brake > 0 THEN CAST(s_brake AS DOUBLE) / c_brake END
      WHEN 'brake_step:max' THEN CAST(max_brake AS DOUBLE)
      WHEN 'brake_step:min' THEN CAST(min_brake AS DOUBLE)
      WHEN 'brake_step:count' THEN CAST(c_brake AS DOUBLE)
      WHEN 'reading_id:avg' THEN CASE WHEN c_rid > 0 THEN CAST(s_rid AS DOUBLE) / c_rid END
      WHEN 'reading_id:max' THEN CAST(max_rid AS DOUBLE)
      WHEN 'reading_id:min' THEN CAST(min_rid AS DOUBLE)
      WHEN 'reading_id:count' THEN CAST(c_rid AS DOUBLE)
    END AS value
  FROM w, speed_rules r WHERE r.enabled
)
SELECT rule_name, vehicle_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, value
FROM v
WHERE (comparison = '>' AND value > threshold) OR (comparison = '>=' AND value >= threshold)
   OR (comparison = '<' AND value < threshold) OR (comparison = '<=' AND value <= threshold)
"""
