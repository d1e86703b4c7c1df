"""Rules given as data, evaluated while readings arrive: sequences of events, and rule versions.

Readings are released in order of time. For sequences, each micro-batch also sees the last
readings before it, as far back as the longest rule reaches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.timeline import at_most_after
from roadpulse.operators import sequences, windows
from roadpulse.schemas import DRIVE_LOG, columns
from roadpulse.streaming import runner
from roadpulse.streaming.alerts import LATENESS, keyed_stream

SEQUENCES = columns(rule_name=T.StringType(), vehicle_id=T.StringType(), started_at=T.TimestampType(),
                    ended_at=T.TimestampType())


def start_sequence_rules(readings: DataFrame, rules: Sequence[sequences.SequenceRule], root: str,
                         delay: str = LATENESS, name: str = "sequence_rules", **trigger) -> StreamingQuery:
    """Append the matches of all rules to the store under ``root`` once their readings are final."""
    wanted = sequences.measures(rules)
    released = keyed_stream(readings, wanted, delay).where(sequences.meets_a_step(rules)).drop("reading_id")
    reach = max(rule.within_seconds for rule in rules)
    keep, store = runner.batch_writer(f"{root}/recent"), runner.batch_writer(f"{root}/matches")

    def evaluate(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        schema = T.StructType([*batch.schema.fields, T.StructField("is_new", T.BooleanType())])
        recent = lambda k: (runner.read_batches(spark, f"{root}/recent", schema)
                            .where(F.col(runner.BATCH_COL) == k).drop(runner.BATCH_COL))
        before = recent(number - 1)
        newest = before.agg(F.max("event_time")).scalar()
        keep(batch.withColumn("is_new", F.lit(True)).union(
            before.where(at_most_after(newest, "event_time", reach)).withColumn("is_new", F.lit(False))), number)
        rows = recent(number)
        new = rows.where("is_new").select("vehicle_id", F.col("event_time").alias("ended_at"))
        store(sequences.sequence_matches(rows, rules).join(new, ["vehicle_id", "ended_at"], "left_semi")
              .select(*SEQUENCES.names), number)

    return runner.start_batch_sink(released, evaluate, f"{root}/_checkpoint", name, **trigger)


def recorded_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All matches stored so far."""
    return runner.read_batches(spark, f"{root}/matches", SEQUENCES).drop(runner.BATCH_COL)


VERSIONED = columns(rule_name=T.StringType(), vehicle_id=T.StringType(), window_start=T.TimestampType(),
                    window_end=T.TimestampType(), threshold=T.DoubleType(), value=T.DoubleType())


def periods(versions: DataFrame) -> DataFrame:
    """Rule versions with ``valid_to``, the time from which the next one of the same name holds."""
    following = Window.partitionBy("rule_name").orderBy(F.asc_nulls_first("valid_from"))
    return versions.withColumn("valid_to", F.lead("valid_from").over(following))


def judged(aggregated: DataFrame, versions: DataFrame, schema: T.StructType) -> DataFrame:
    """Windows in which a rule fires, each judged by the version in force when it began."""
    spark = aggregated.sparkSession
    valid = periods(versions).where("enabled").collect()
    if not valid:
        return spark.createDataFrame([], VERSIONED)
    rules = [replace(rule, rule_name=str(k)) for k, rule in enumerate(windows.as_rules(valid))]
    times = spark.createDataFrame([(str(k), row.rule_name, row.threshold, row.valid_from, row.valid_to)
                                   for k, row in enumerate(valid)],
                                  "version string, name string, threshold double, valid_from timestamp, valid_to timestamp")
    fired = windows.matches(aggregated, rules, schema, [F.col("vehicle_id"), *windows.window_bounds()])
    in_force = ((F.col("valid_from").isNull() | (F.col("window_start") >= F.col("valid_from")))
                & (F.col("valid_to").isNull() | (F.col("window_start") < F.col("valid_to"))))
    return (fired.withColumnRenamed("rule_name", "version").join(times, "version").where(in_force)
            .withColumnRenamed("name", "rule_name").select(*VERSIONED.names))


def start_versioned_rules(readings: DataFrame, versions: Callable[[SparkSession], DataFrame], root: str,
                          size: str = "10 minutes", delay: str = LATENESS, name: str = "versioned_rules",
                          **trigger) -> StreamingQuery:
    """Append alerts of rules that may change while the query runs.

    ``versions`` reads the rule table, with ``valid_from`` for each version (null: from the
    beginning). It is read anew for each micro-batch. Windows carry every aggregate of every
    numeric column, so a new rule needs no restart.
    """
    numeric = [f.name for f in DRIVE_LOG.fields if isinstance(f.dataType, T.NumericType)]
    keyed = keyed_stream(readings, numeric, delay)
    every = [windows.Rule("", measure, aggregate, ">", 0.0) for measure in numeric for aggregate in windows.AGGREGATES]
    aggregated = (keyed.groupBy("vehicle_id", F.window("event_time", size).alias("window"))
                  .agg(*windows.rule_aggregates(every, keyed.schema)))
    schema, store = keyed.schema, runner.batch_writer(f"{root}/alerts")

    def judge(batch: DataFrame, number: int) -> None:
        store(judged(batch, versions(batch.sparkSession), schema), number)

    return runner.start_batch_sink(aggregated, judge, f"{root}/_checkpoint", name, **trigger)


def recorded_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts of versioned rules stored so far."""
    return runner.read_batches(spark, f"{root}/alerts", VERSIONED).drop(runner.BATCH_COL)
