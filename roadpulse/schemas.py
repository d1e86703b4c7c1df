"""Declared schemas of the telemetry tables and of decoded records.

Sources always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

SPEED = T.DecimalType(7, 2)


def columns(**types: T.DataType) -> T.StructType:
    """A schema of nullable columns."""
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


# Typed driving readings as collected (largest table, arrival order).
DRIVE_LOG = T.StructType([
    T.StructField("reading_id", T.LongType(), False),
    T.StructField("event_time", T.TimestampType(), False),
    T.StructField("received_time", T.TimestampType(), False),
    T.StructField("vehicle_id", T.StringType(), False),
    T.StructField("area_id", T.StringType(), True),
    T.StructField("speed_kmh", SPEED, True),
    T.StructField("accel_step", T.IntegerType(), True),
    T.StructField("brake_step", T.IntegerType(), True),
    T.StructField("steer_angle", T.IntegerType(), True),
    T.StructField("turn_signal", T.StringType(), True),
])

# Raw messages of the driving feed, one CSV record per message value.
DRIVE_MSGS = T.StructType([
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("msg_value", T.StringType(), True),
    T.StructField("publish_time", T.TimestampType(), False),
])

# Status documents collected from hourly status files.
STATUS_LOG = T.StructType([
    T.StructField("reading_id", T.LongType(), False),
    T.StructField("event_time", T.TimestampType(), False),
    T.StructField("received_time", T.TimestampType(), False),
    T.StructField("vehicle_id", T.StringType(), False),
    T.StructField("source_file", T.StringType(), False),
    T.StructField("payload", T.StringType(), True),
])

# Alert rules evaluated over windows of driving readings.
SPEED_RULES = T.StructType([
    T.StructField("rule_name", T.StringType(), False),
    T.StructField("measure", T.StringType(), False),
    T.StructField("aggregate", T.StringType(), False),
    T.StructField("comparison", T.StringType(), False),
    T.StructField("threshold", T.DoubleType(), False),
    T.StructField("enabled", T.BooleanType(), False),
])

# The five fields a driving message carries, in message order.
READING_FIELDS = ("reading_id", "event_time", "vehicle_id", "area_id", "speed_kmh")

READING = T.StructType([f for f in DRIVE_LOG.fields if f.name in READING_FIELDS])

TABLES = {
    "drive_log": DRIVE_LOG,
    "drive_msgs": DRIVE_MSGS,
    "status_log": STATUS_LOG,
    "speed_rules": SPEED_RULES,
}
