"""Data-quality and distribution profiles of the telemetry tables.

Approximate answers use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna for quantiles): each map task builds a
sketch per group and only sketches are shuffled, so memory per group is
bounded however many rows a group (a busy area, the fleet test rig) holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import status_codec
from roadpulse.functions.keys import distinct_readings, keyed_readings
from roadpulse.functions.timecols import MICROS_PER_SECOND, seconds_between, utc_date
from roadpulse.operators.documents import status_records

# Relative standard error of the distinct-vehicle estimate (1%: a 5% bound is
# five standard errors, and small groups are counted exactly by HLL++).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
SPEED_QUANTILE_ACCURACY = 10_000
LAG_QUANTILE_ACCURACY = 100_000


def approx_distinct_vehicles_by_area_day(driving: DataFrame) -> DataFrame:
    """Per UTC day and area (null area its own group): exact rows, approximate vehicles."""
    return (driving.groupBy(utc_date("event_time").alias("event_date"), "area_id")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.approx_count_distinct("vehicle_id", DISTINCT_RSD).alias("approx_vehicles")))


def speed_percentiles_by_area(driving: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile speed per non-null area.

    Values are actual speeds from the data (never interpolated); the rank
    error is at most ``n / SPEED_QUANTILE_ACCURACY``.
    """
    readings = keyed_readings(driving, ["area_id", "speed_kmh"])
    q = F.percentile_approx("speed_kmh", [0.5, 0.9, 0.99], SPEED_QUANTILE_ACCURACY)
    return (readings.where(F.col("area_id").isNotNull() & F.col("speed_kmh").isNotNull())
            .groupBy("area_id")
            .agg(F.count("speed_kmh").alias("n_speeds"), q.alias("_q"))
            .select("area_id", "n_speeds", F.col("_q")[0].alias("p50_kmh"),
                    F.col("_q")[1].alias("p90_kmh"), F.col("_q")[2].alias("p99_kmh")))


def _lags(driving: DataFrame) -> DataFrame:
    """Distinct readings with their arrival lag in microseconds and seconds."""
    readings = distinct_readings(driving.select("reading_id", "event_time", "received_time"))
    lag_us = F.unix_micros("received_time") - F.unix_micros("event_time")
    return readings.select(utc_date("event_time").alias("event_date"),
                           lag_us.alias("lag_us"),
                           seconds_between("received_time", "event_time").alias("lag_seconds"))


def lateness_quantiles_by_day(driving: DataFrame) -> DataFrame:
    """Per UTC day: readings and approximate 50/99/99.9th percentile arrival lag (s)."""
    q = F.percentile_approx("lag_us", [0.5, 0.99, 0.999], LAG_QUANTILE_ACCURACY)
    sec = float(MICROS_PER_SECOND)
    return (_lags(driving).groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("_q"),
                 F.max("lag_us").alias("_max"))
            .select("event_date", "n_readings",
                    (F.col("_q")[0] / sec).alias("lag_p50"),
                    (F.col("_q")[1] / sec).alias("lag_p99"),
                    (F.col("_q")[2] / sec).alias("lag_p999"),
                    (F.col("_max") / sec).alias("max_lag")))


# Arrival lateness bands, tested in order: (band, upper bound of the lag in seconds).
LATENESS_BANDS = [("under_1m", 60), ("under_1h", 3_600), ("under_1d", 86_400)]


def arrival_lateness_profile(driving: DataFrame) -> DataFrame:
    """Per UTC day and lateness band: readings and the greatest lag in seconds."""
    lag_us = F.col("lag_us")
    band = F.when(lag_us < 0, F.lit("ahead"))
    for name, seconds in LATENESS_BANDS:
        band = band.when(lag_us < seconds * MICROS_PER_SECOND, F.lit(name))
    band = band.otherwise(F.lit("over_1d"))
    return (_lags(driving).groupBy("event_date", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.max("lag_seconds").alias("max_lag_seconds")))


ARRIVAL_LATENESS_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT reading_id, event_time, received_time FROM drive_log),
l AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
             epoch_us(received_time) - epoch_us(event_time) AS lag_us FROM r)
SELECT event_date,
       CASE WHEN lag_us < 0 THEN 'ahead' WHEN lag_us < 60000000 THEN 'under_1m'
            WHEN lag_us < 3600000000 THEN 'under_1h' WHEN lag_us < 86400000000 THEN 'under_1d'
            ELSE 'over_1d' END AS band,
       COUNT(*) AS n_readings, MAX(lag_us) / 1e6 AS max_lag_seconds
FROM l GROUP BY 1, 2
"""


def duplicate_readings_report(driving: DataFrame) -> DataFrame:
    """Per UTC day: rows, distinct readings, exact repeats, keys and corrected keys.

    Readings and keys are counted apart, each reduced once and then summed by
    day, so a task holds one table of readings or of keys at a time. Both are
    reduced on the map side first: a reading redelivered millions of times
    costs one row per task in the shuffle.
    """
    day = utc_date("event_time").alias("event_date")
    readings = (driving.select("vehicle_id", "event_time", "reading_id").distinct()
                .groupBy(day).agg(F.count(F.lit(1)).alias("n_distinct_readings")))
    per_key = (driving.groupBy("vehicle_id", "event_time")
               .agg(F.count(F.lit(1)).alias("rows"), F.count("reading_id").alias("ids"),
                    F.min("reading_id").alias("least"), F.max("reading_id").alias("greatest")))
    # A missing id counts as an id of its own.
    corrected = (F.col("least") < F.col("greatest")) | F.col("ids").between(1, F.col("rows") - 1)
    keys = (per_key.groupBy(day)
            .agg(F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"),
                 F.count_if(corrected).alias("n_corrected_keys")))
    counts = ["n_rows", "n_distinct_readings", "n_keys", "n_corrected_keys"]
    return (readings.unionByName(keys, allowMissingColumns=True)
            .groupBy("event_date").agg(*[F.sum(c).alias(c) for c in counts])
            .select("event_date", "n_rows", "n_distinct_readings",
                    (F.col("n_rows") - F.col("n_distinct_readings")).alias("n_exact_repeats"),
                    "n_keys", "n_corrected_keys"))


DUPLICATE_READINGS_REPORT_SQL = """
WITH k AS (SELECT vehicle_id, event_time, COUNT(*) AS rows, COUNT(DISTINCT reading_id) AS ids
           FROM drive_log GROUP BY 1, 2)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, SUM(rows) AS n_rows,
       SUM(ids) AS n_distinct_readings, SUM(rows) - SUM(ids) AS n_exact_repeats,
       COUNT(*) AS n_keys, COUNT(*) FILTER (WHERE ids > 1) AS n_corrected_keys
FROM k GROUP BY 1
"""


def status_file_audit(status: DataFrame) -> DataFrame:
    """Per source file: rows, repeats, rejected payloads, vehicles and time coverage."""
    per_record = (status.groupBy("reading_id")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.first("source_file").alias("source_file"),
                       F.first("vehicle_id").alias("vehicle_id"),
                       F.first("event_time").alias("event_time"),
                       F.first("received_time").alias("received_time"),
                       F.first("payload").alias("payload")))
    with_doc = status_codec.with_document(per_record)
    return (with_doc.groupBy("source_file")
            .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
                 F.count(F.when(F.col("_doc").isNull(), 1)).alias("n_rejected"),
                 F.countDistinct("vehicle_id").alias("n_vehicles"),
                 F.min("event_time").alias("first_event_time"),
                 F.max("event_time").alias("last_event_time"),
                 F.max("received_time").alias("last_received_time"))
            .select("source_file", "n_rows", "n_distinct",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
                    "n_rejected", "n_vehicles", "first_event_time", "last_event_time",
                    "last_received_time"))


def status_attribute_profile(status: DataFrame) -> DataFrame:
    """Per top-level status attribute: how often it is present, null, absent, a string.

    ``n_distinct`` counts distinct present values as text (a quoted "32" and
    the number 32 are one value). ``n_absent`` is the number of stored
    records minus those that carry the attribute; the record count is a
    scalar subquery, so no join is needed.
    """
    records = status_records(status).where(F.col("reason").isNull())
    # Texts are built once per record, in their own projection below the
    # explode (one pass of the number regex over the payload), then looked
    # up per member; in the same select they would be rebuilt per member.
    with_texts = records.select(
        "_doc", status_codec.attribute_texts("payload", F.col("_doc")).alias("_texts"))
    members = with_texts.select(
        "_texts", F.explode(status_codec.members(F.col("_doc"))).alias("attribute", "value"))
    profiled = members.select(
        "attribute",
        F.is_variant_null("value").alias("is_null"),
        (F.schema_of_variant("value") == "STRING").alias("is_string"),
        F.try_element_at(F.col("_texts"), F.col("attribute")).alias("text"))
    n_records = records.select(F.count(F.lit(1))).scalar()
    return (profiled.groupBy("attribute")
            .agg(F.count(F.when(~F.col("is_null"), 1)).alias("n_present"),
                 F.count(F.when(F.col("is_null"), 1)).alias("n_null"),
                 F.count(F.when(F.col("is_string"), 1)).alias("n_string"),
                 F.countDistinct("text").alias("n_distinct"))
            .select("attribute", "n_present", "n_null",
                    (n_records - F.col("n_present") - F.col("n_null")).alias("n_absent"),
                    "n_string", "n_distinct"))


STATUS_FILE_AUDIT_SQL = """
WITH r AS (SELECT reading_id, ANY_VALUE(source_file) AS source_file, COUNT(*) AS copies,
                  ANY_VALUE(vehicle_id) AS vehicle_id, ANY_VALUE(event_time) AS event_time,
                  ANY_VALUE(received_time) AS received_time,
                  BOOL_AND(CASE WHEN payload IS NOT NULL AND json_valid(payload)
                                THEN json_type(payload) = 'OBJECT' ELSE FALSE END) AS ok
           FROM status_log GROUP BY reading_id)
SELECT source_file, SUM(copies) AS n_rows, COUNT(*) AS n_distinct, SUM(copies) - COUNT(*) AS n_repeats,
       COUNT(*) FILTER (WHERE NOT ok) AS n_rejected, COUNT(DISTINCT vehicle_id) AS n_vehicles,
       MIN(event_time) AS first_event_time, MAX(event_time) AS last_event_time,
       MAX(received_time) AS last_received_time
FROM r GROUP BY source_file
"""
