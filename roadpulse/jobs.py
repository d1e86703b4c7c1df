"""Ready-made jobs over a folder of telemetry tables.

Each job takes a SparkSession and the folder holding the tables
(``drive_log``, ``drive_msgs``, ``status_log``, ``speed_rules`` as
``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that store data (loads, streams, refreshes) write under the session's
shared storage root (``spark.checkpoint.dir``) and return the stored table
read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadpulse.functions.timecols import utc_date
from roadpulse.operators import (
    condition,
    documents,
    driving_styles,
    fault_causes,
    fleet_health,
    profiles,
    sequences,
    speed_summaries,
    trips,
    usage,
    windows,
)
from roadpulse.operators import speed_analysis as sa
from roadpulse.plans import bucketed, erasure, explore, snapshots, status_load, storage
from roadpulse.schemas import READING
from roadpulse.session import run_folder, storage_root
from roadpulse.sources import read_table, stream_table
from roadpulse.streaming import (
    alerts,
    cumulative,
    feed,
    leaders,
    live_condition,
    live_rules,
    live_trips,
    near_misses,
    runner,
    silence,
    unified,
    upsert,
)


TEST_RIG = "SC00000000"


def _drive_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drive_log")


def top_vehicle_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In each area, the vehicle(s) with the highest mean speed there."""
    return sa.top_vehicle_per_area(_drive_log(spark, tables_dir))


def avg_speed_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per vehicle with the overspeed flag (mean above 80 km/h)."""
    return sa.avg_speed_by_vehicle(_drive_log(spark, tables_dir))


def avg_speed_by_area_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed of each vehicle in each driving area."""
    return sa.avg_speed_by_area_vehicle(_drive_log(spark, tables_dir))


def top_area_vehicle_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty fastest (area, vehicle) pairs by mean speed."""
    return sa.top_area_vehicle_pairs(_drive_log(spark, tables_dir), 20)


def filter_overspeed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single driving readings above 80 km/h."""
    return sa.filter_overspeed(_drive_log(spark, tables_dir))


def vehicle_daily_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and UTC day: readings, mean and top speed."""
    return sa.vehicle_daily_speed(_drive_log(spark, tables_dir))


def area_daily_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and area: readings, vehicles, mean and top speed."""
    return sa.area_daily_speed(_drive_log(spark, tables_dir))


def hourly_overspeed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour and area: overspeed readings and vehicles."""
    return sa.hourly_overspeed_readings(_drive_log(spark, tables_dir))


def daily_overspeed_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose mean speed over a UTC day is above 80 km/h."""
    return sa.daily_overspeed_vehicles(_drive_log(spark, tables_dir))


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's trips (split at gaps over ten minutes) with speed statistics."""
    return trips.trip_summary(_drive_log(spark, tables_dir))


def vehicle_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated kilometres and hours each vehicle drove per UTC day."""
    return usage.vehicle_daily_distance(_drive_log(spark, tables_dir))


def area_flows_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between driving areas per UTC day, and the vehicles that made them."""
    return usage.area_flows_daily(_drive_log(spark, tables_dir))


def abnormal_driving_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose pedal or steering use departs strongly from the fleet's."""
    return usage.abnormal_driving_vehicles(_drive_log(spark, tables_dir))


def driving_with_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driving reading with the vehicle's condition at that moment."""
    return condition.driving_with_status(_drive_log(spark, tables_dir),
                                         read_table(spark, tables_dir, "status_log"))


def status_fault_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each engine or light fault began, how often it was reported and when it was gone."""
    return condition.status_fault_episodes(read_table(spark, tables_dir, "status_log"))


def status_fault_codes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and diagnostic fault code: reports and distinct vehicles."""
    return fleet_health.status_fault_codes_daily(read_table(spark, tables_dir, "status_log"))


def vehicle_health_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vehicle: current status, latest reading and overspeed days."""
    return fleet_health.vehicle_health_latest(_drive_log(spark, tables_dir),
                                              read_table(spark, tables_dir, "status_log"))


def fleet_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly fleet report, stored by event date; a rerun replaces the days it covers."""
    report = fleet_health.fleet_daily_report(_drive_log(spark, tables_dir),
                                             read_table(spark, tables_dir, "status_log"))
    path = f"{run_folder(spark, 'fleet_daily_report')}/report"
    storage.write_days(report, path)
    return storage.read_days(spark, path, storage.table_schema(report)).select(*report.columns)


def latest_reading_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's most recent reading."""
    return sa.latest_reading_per_vehicle(_drive_log(spark, tables_dir))


def overspeed_windows_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose mean speed in a ten-minute window is above 80 km/h."""
    return windows.overspeed_windows_batch(_drive_log(spark, tables_dir), "10 minutes")


def rules_batch_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-test of the enabled alert rules over ten-minute windows."""
    return windows.rules_batch_eval(_drive_log(spark, tables_dir),
                                    read_table(spark, tables_dir, "speed_rules"))


def approx_distinct_vehicles_by_area_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vehicles per area and UTC day."""
    return profiles.approx_distinct_vehicles_by_area_day(_drive_log(spark, tables_dir))


def speed_percentiles_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per area."""
    return profiles.speed_percentiles_by_area(_drive_log(spark, tables_dir))


def lateness_quantiles_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-lag quantiles per UTC day."""
    return profiles.lateness_quantiles_by_day(_drive_log(spark, tables_dir))


def arrival_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per UTC day and lateness band."""
    return profiles.arrival_lateness_profile(_drive_log(spark, tables_dir))


def duplicate_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of rows, exact repeats and corrected keys."""
    return profiles.duplicate_readings_report(_drive_log(spark, tables_dir))


def status_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status file: rows, repeats, rejects, vehicles and time coverage."""
    return profiles.status_file_audit(read_table(spark, tables_dir, "status_log"))


def status_attribute_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each status attribute is present, null, absent or a string."""
    return profiles.status_attribute_profile(read_table(spark, tables_dir, "status_log"))


def keyed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed readings as sparse key-value documents."""
    return documents.keyed_documents(_drive_log(spark, tables_dir))


def keyed_documents_inverse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents built from the keyed readings, turned back into typed rows."""
    return documents.keyed_documents_inverse(
        documents.keyed_documents(_drive_log(spark, tables_dir)))


# Stored tables and searches -------------------------------------------------

def _stored_driving(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """drive_log loaded into a day-partitioned table of this run; the stored table."""
    return storage.load_batch(_drive_log(spark, tables_dir), f"{run}/driving",
                              sort_within=["vehicle_id", "event_time"])


def driving_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """drive_log stored partitioned by event date, read back (repeats kept)."""
    run = run_folder(spark, "driving_batch_load")
    return _stored_driving(spark, tables_dir, run)


def search_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings of 2026-03-08..14 in area A01 at 90 km/h or more."""
    run = run_folder(spark, "search_loaded")
    stored = _stored_driving(spark, tables_dir, run)
    return explore.search_loaded(stored, datetime.date(2026, 3, 8), datetime.date(2026, 3, 14),
                                 "A01", "90.00")


def lookup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All keyed readings of the fleet test rig SC00000000."""
    return explore.lookup_by_key(_drive_log(spark, tables_dir), TEST_RIG)


# Ad-hoc question answered by sql_query: overspeed readings per area and day,
# the threshold taken from the named rule in the rule table.
AREA_DAY_RULE_SQL = """
SELECT d.area_id, date_from_unix_date(CAST(floor(unix_micros(d.event_time) / 86400000000) AS INT))
         AS event_date,
       count(*) AS n_readings, count(DISTINCT d.vehicle_id) AS n_vehicles,
       max(d.speed_kmh) AS max_speed_kmh
FROM drive_log d
WHERE d.speed_kmh > (SELECT threshold FROM speed_rules WHERE rule_name = :rule)
GROUP BY 1, 2
"""


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User SQL over the four telemetry tables (an overspeed-by-area-and-day example)."""
    tables = {name: read_table(spark, tables_dir, name)
              for name in ("drive_log", "drive_msgs", "status_log", "speed_rules")}
    return explore.sql_query(spark, AREA_DAY_RULE_SQL, tables, {"rule": "overspeed_avg"})


def area_leaders_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship question in SQL text over the stored driving table."""
    return explore.area_leaders_sql(spark, _drive_log(spark, tables_dir), "stored_drive_log")


def area_leaders_bucketed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship question over readings stored in buckets, which need no keyed shuffle."""
    run = run_folder(spark, "area_leaders_bucketed")
    stored = bucketed.store_in_buckets(_drive_log(spark, tables_dir), f"readings_{run.rsplit('/', 1)[-1]}",
                                       f"{run}/readings")
    return bucketed.top_vehicle_per_area(stored.keyed(spark))


def area_leaders_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day fastest vehicles per area, refreshed for every stored day."""
    run = run_folder(spark, "area_leaders_daily_refresh")
    stored = storage.with_event_date(_drive_log(spark, tables_dir))
    days = [r[0] for r in stored.select("event_date").distinct().collect()]
    table = storage.refresh_days(stored, sa.daily_area_leaders, days, f"{run}/daily_leaders")
    return table.select("event_date", "area_id", "vehicle_id", "avg_speed_kmh", "n_readings")


def speed_summary_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeds and vehicles per day, week and overall, from stored hourly summaries."""
    run = run_folder(spark, "speed_summary_by_range")
    dated = storage.with_event_date(_drive_log(spark, tables_dir))
    days = [r[0] for r in dated.select("event_date").distinct().collect()]
    summaries = storage.refresh_days(dated, speed_summaries.hourly_summaries, days, f"{run}/hourly")
    return speed_summaries.summary_by_range(summaries, speed_summaries.calendar_ranges(summaries))


def driving_keyed_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """drive_log merged in arrival order, in four batches, into a keyed table."""
    run = run_folder(spark, "driving_keyed_merge")
    table = storage.merge_in_batches(_drive_log(spark, tables_dir), f"{run}/keyed", 4)
    return table.select("vehicle_id", "event_time", "reading_id", "received_time", "area_id",
                        "speed_kmh", "accel_step", "brake_step", "steer_angle", "turn_signal")


def driving_style_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet in five segments of cars driven alike."""
    storage_root(spark)
    return driving_styles.driving_style_segments(_drive_log(spark, tables_dir))


# Status records ---------------------------------------------------------------

def _status_ingest(spark: SparkSession, tables_dir: str, run: str) -> dict[str, DataFrame]:
    return status_load.ingest_status(read_table(spark, tables_dir, "status_log"),
                                     f"{run}/status", f"{run}/status_rejects")


def status_batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed status rows stored partitioned by event date (bad payloads quarantined)."""
    run = run_folder(spark, "status_batch_ingest")
    return _status_ingest(spark, tables_dir, run)["status"]


def status_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined status records with raw payload and reason."""
    run = run_folder(spark, "status_rejects")
    return _status_ingest(spark, tables_dir, run)["rejects"]


def status_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status records stored as keyed, loosely typed documents."""
    run = run_folder(spark, "status_documents")
    docs = status_load.store_status_documents(read_table(spark, tables_dir, "status_log"),
                                              f"{run}/status_documents")
    return docs.select("vehicle_id", "event_time", "reading_id", "attributes")


# Streams ------------------------------------------------------------------------
# Each streaming job consumes its table as a stream with an availableNow
# trigger (everything present, then stop), writes to its stores under a new
# run folder, and returns the stored result.

def _fanout(spark: SparkSession, tables_dir: str, job: str) -> feed.FanoutPaths:
    paths = feed.FanoutPaths(run_folder(spark, job))
    messages = stream_table(spark, tables_dir, "drive_msgs")
    runner.drain(*feed.start_fanout(messages, paths, name=job))
    return paths


def driving_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live keyed store fed from the driving feed: one reading per key."""
    paths = _fanout(spark, tables_dir, "driving_stream_ingest")
    return feed.keyed_store(spark, paths).select(*READING.fieldNames())


def unified_driving_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded and live readings in one keyed store; the greatest reading_id wins."""
    root = run_folder(spark, "unified_driving_store")
    unified.load_readings(_drive_log(spark, tables_dir), root)
    runner.drain(unified.start_live_readings(stream_table(spark, tables_dir, "drive_msgs"), root))
    return unified.unified_readings(spark, root).select("vehicle_id", "event_time", "reading_id", "area_id",
                                                        "speed_kmh", "source")


def driving_stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of undecodable driving messages."""
    paths = _fanout(spark, tables_dir, "driving_stream_rejects")
    return feed.rejects_store(spark, paths)


def overspeed_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute overspeed alerts appended to the overspeed store by the live fan-out."""
    paths = _fanout(spark, tables_dir, "overspeed_alert_stream")
    return feed.overspeed_store(spark, paths)


def overspeed_vehicle_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vehicle view of the overspeed store."""
    paths = _fanout(spark, tables_dir, "overspeed_vehicle_store")
    return feed.overspeed_vehicles(feed.overspeed_store(spark, paths))


def _collected(spark: SparkSession, tables_dir: str, table: str, root: str, day: str, time: str,
               about=erasure.rows_of) -> erasure.Store:
    """A table stored as collected, by the UTC date of ``time``."""
    dated = read_table(spark, tables_dir, table).withColumn(day, utc_date(time))
    storage.write_days(dated, f"{root}/{table}", day)
    return erasure.Store(f"{root}/{table}", storage.table_schema(dated, day), [day], about)


def erase_vehicle_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet test rig erased from all stores; rows removed from the collected tables by day."""
    paths = _fanout(spark, tables_dir, "erase_vehicle_data")
    ingested = _status_ingest(spark, tables_dir, paths.root)
    erasure.erase_all(spark, [*feed.erasable_stores(paths), *status_load.erasable_stores(
        ingested, f"{paths.root}/status", f"{paths.root}/status_rejects")], [TEST_RIG])
    root = f"{paths.root}/collected"
    tables = {"driving": _collected(spark, tables_dir, "drive_log", root, "event_date", "event_time"),
              "status": _collected(spark, tables_dir, "status_log", root, "event_date", "event_time"),
              "feed": _collected(spark, tables_dir, "drive_msgs", root, "publish_date", "publish_time",
                                 erasure.messages_of)}
    return erasure.erase_with_report(spark, tables, [TEST_RIG], f"{root}/erased")


def compact_closed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed days of the live keyed store copied into a compact daily table."""
    paths = _fanout(spark, tables_dir, "compact_closed_days")
    daily = storage.compact_closed_days(feed.keyed_store(spark, paths), f"{paths.root}/daily", 4,
                                        feed.keyed_table(paths).rows(spark))
    return daily.select("event_date", "vehicle_id", "event_time", "reading_id", "area_id",
                        "speed_kmh")


def feed_raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed message landed unchanged, partitioned by publish date."""
    root = run_folder(spark, "feed_raw_archive")
    messages = stream_table(spark, tables_dir, "drive_msgs")
    runner.drain(feed.start_raw_archive(messages, f"{root}/archive", f"{root}/_checkpoint"))
    return runner.read_files(spark, f"{root}/archive", feed.ARCHIVE)


def publish_driving_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings published as keyed CSV messages to a feed folder."""
    root = run_folder(spark, "publish_driving_feed")
    feed.publish_messages(feed.feed_messages(_drive_log(spark, tables_dir)), f"{root}/feed")
    return spark.read.schema("msg_key string, msg_value string").parquet(f"{root}/feed")


def _driving_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "drive_log")


def _alerts_to_files(spark: SparkSession, stream: DataFrame, job: str,
                     schema) -> DataFrame:
    root = run_folder(spark, job)
    runner.drain(runner.start_file_sink(stream, f"{root}/store", f"{root}/_checkpoint", job))
    return runner.read_files(spark, f"{root}/store", schema)


def stream_overspeed_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overspeed alerts over ten-minute windows starting every five minutes."""
    stream = alerts.overspeed_alerts(_driving_stream(spark, tables_dir), "10 minutes", "5 minutes")
    return _alerts_to_files(spark, stream, "stream_overspeed_sliding", feed.ALERTS)


def stream_area_vehicle_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live hourly mean speed per area and vehicle, appended per closed hour."""
    stream = alerts.area_vehicle_means(_driving_stream(spark, tables_dir), "1 hour")
    return _alerts_to_files(spark, stream, "stream_area_vehicle_avg", AREA_WINDOW_MEANS)


def stream_area_leaders_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per closed hour and area, the fastest vehicle(s), written as windows close."""
    root = run_folder(spark, "stream_area_leaders_hourly")
    sums = alerts.area_vehicle_sums(_driving_stream(spark, tables_dir), "1 hour")
    store = runner.batch_writer(f"{root}/leaders")

    def write_leaders(batch: DataFrame, batch_id: int) -> None:
        store(alerts.window_leaders(batch), batch_id)

    runner.drain(runner.start_batch_sink(sums, write_leaders, f"{root}/_checkpoint",
                                         "stream_area_leaders_hourly"))
    return runner.read_batches(spark, f"{root}/leaders", AREA_WINDOW_MEANS).drop(runner.BATCH_COL)


def stream_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled alert rules evaluated over ten-minute windows of the live stream."""
    rules = windows.load_rules(read_table(spark, tables_dir, "speed_rules"))
    stream = alerts.rule_matches(_driving_stream(spark, tables_dir), rules, "10 minutes")
    return _alerts_to_files(spark, stream, "stream_rules", RULE_MATCHES)


def stream_overspeed_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vehicle running mean with an overspeed flag that can turn false again."""
    root = run_folder(spark, "stream_overspeed_cumulative")
    runner.drain(cumulative.start_cumulative(_driving_stream(spark, tables_dir), root,
                                             "stream_overspeed_cumulative"))
    return cumulative.cumulative_vehicles(spark, root)


def overspeed_store_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overspeed store as saved at each midnight."""
    root = run_folder(spark, "overspeed_store_snapshots")
    snapshots.take_snapshots(_drive_log(spark, tables_dir), root)
    return snapshots.overspeed_snapshots(spark, root)


def stream_silent_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars that sent neither readings nor status records for more than three days."""
    root = run_folder(spark, "stream_silent_vehicles")
    sources = {name: stream_table(spark, tables_dir, name) for name in ("drive_log", "status_log")}
    runner.drain(silence.start_silence_watch(root, sources))
    return silence.silences(spark, root, len(sources))


def driving_before_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each car was driven in the week before an engine fault, and before that week."""
    return fault_causes.driving_before_faults(_drive_log(spark, tables_dir),
                                              read_table(spark, tables_dir, "status_log"))


def stream_area_leaders_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest vehicles per area and day, corrected as late readings come in."""
    root = run_folder(spark, "stream_area_leaders_daily")
    runner.drain(leaders.start_daily_leaders(_driving_stream(spark, tables_dir), root))
    return leaders.daily_leaders(spark, root)


def stream_driving_with_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driving reading with the car's condition, joined while both streams run."""
    root = run_folder(spark, "stream_driving_with_status")
    runner.drain(live_condition.start_driving_with_status(
        _driving_stream(spark, tables_dir), stream_table(spark, tables_dir, "status_log"), root))
    return live_condition.joined_readings(spark, root)


def stream_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each car's trips, appended to the trip log once they are certain to be over."""
    return _alerts_to_files(spark, live_trips.closed_trips(_driving_stream(spark, tables_dir)), "stream_trips",
                            live_trips.TRIPS)


def stream_sequence_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near misses and stop-and-go driving, found by event-sequence rules as readings arrive."""
    root = run_folder(spark, "stream_sequence_rules")
    runner.drain(live_rules.start_sequence_rules(_driving_stream(spark, tables_dir), sequences.DRIVING_RULES, root))
    return live_rules.recorded_sequences(spark, root)


def stream_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected driving messages per publish hour and reason, updated live."""
    root = run_folder(spark, "stream_reject_counts")
    messages = stream_table(spark, tables_dir, "drive_msgs")
    runner.drain(feed.start_reject_counts(messages, f"{root}/counts", f"{root}/_checkpoint"))
    return feed.reject_counts(spark, f"{root}/counts")


def stream_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard braking within 30 seconds of driving above 80 km/h, recorded live."""
    root = run_folder(spark, "stream_near_misses")
    runner.drain(near_misses.start_near_misses(_driving_stream(spark, tables_dir), root))
    return near_misses.recorded(spark, root)


def stream_publish_driving_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings sent to a feed folder as keyed JSON messages while they arrive."""
    root = run_folder(spark, "stream_publish_driving_json")
    runner.drain(feed.start_publish_json(_driving_stream(spark, tables_dir), f"{root}/feed",
                                         f"{root}/_checkpoint"))
    return runner.read_files(spark, f"{root}/feed", feed.MESSAGES)


def status_current_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status per vehicle, upserted from the status stream; newest event wins."""
    root = run_folder(spark, "status_current_upsert")
    accepted = upsert.accepted_status(stream_table(spark, tables_dir, "status_log"))
    schema = upsert.status_schema(accepted)
    runner.drain(runner.start_batch_sink(accepted, upsert.current_status_sink(f"{root}/current"),
                                         f"{root}/_checkpoint", "status_current_upsert"))
    return upsert.current_status(spark, f"{root}/current", schema)


def status_stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status quarantine, filled while status records arrive."""
    root = run_folder(spark, "status_stream_rejects")
    rejected = upsert.rejected_status(stream_table(spark, tables_dir, "status_log"))
    runner.drain(runner.start_batch_sink(rejected, runner.batch_writer(f"{root}/rejects"),
                                         f"{root}/_checkpoint", "status_stream_rejects"))
    return upsert.status_quarantine(spark, f"{root}/rejects")


AREA_WINDOW_MEANS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("area_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("avg_speed_kmh", T.DoubleType()),
    T.StructField("n_readings", T.LongType()),
])

RULE_MATCHES = T.StructType([
    T.StructField("rule_name", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])
