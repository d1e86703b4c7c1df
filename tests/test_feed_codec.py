"""Driving feed messages: strict decoding, reject reasons, and the publish round trip."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from roadpulse.functions import feed_codec
from roadpulse.schemas import READING_FIELDS
from roadpulse.streaming import feed

MESSAGE_CASES = [
    ("1,2024-01-01T00:00:00,A,north,80.00", None),
    ("5,2024-01-01T00:00:00,A,north,", None),
    ('8,2024-01-01T00:00:00,가1,"서울,강남",50', None),
    ('9,2024-01-01T00:00:00.5,"A""x",,0', None),
    ("2,2024-01-01T00:00:00,A,north,fast", "malformed"),
    ("3,2024-01-01T00:00:00,A", "malformed"),
    ("4,2024-01-01T00:00:00,A,north,80.00,x", "malformed"),
    ("6,yesterday,A,north,50", "malformed"),
    ("6,2026-02-30T10:00:00,A,north,50", "malformed"),
    ("6,1772400000,A,north,50", "malformed"),
    ("6,2024-01-01T00:00:00,A,north,80.001", "malformed"),
    ("6,2024-01-01T00:00:00,A,north,\"1,234.50\"", "malformed"),
    ("6,2024-01-01T00:00:00,A,north,12..5", "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    ("7,2024-01-01T00:00:00,,north,50", "missing_required"),
    (",2024-01-01T00:00:00,A,north,50", "missing_required"),
    ("9,2024-01-01T00:00:00,A,north,-5", "negative_speed"),
    ("9,2024-01-01T00:00:00,A,north,-5.5x", "malformed"),
]


@pytest.fixture()
def decoded(spark):
    rows = [(i, "car-driving", None, v, dt.datetime(2024, 1, 1))
            for i, (v, _) in enumerate(MESSAGE_CASES)]
    msgs = spark.createDataFrame(
        rows, "msg_offset long, topic string, msg_key string, msg_value string, "
              "publish_time timestamp")
    return {r.msg_offset: r for r in feed_codec.decode_messages(msgs).collect()}


def test_reasons(decoded):
    for i, (value, reason) in enumerate(MESSAGE_CASES):
        assert decoded[i].reason == reason, value


def test_accepted_values(decoded):
    r = decoded[2]
    assert (r.reading_id, r.vehicle_id, r.area_id, r.speed_kmh) == (8, "가1", "서울,강남", Decimal("50.00"))
    r = decoded[3]
    assert (r.vehicle_id, r.area_id, r.speed_kmh) == ('A"x', None, Decimal("0.00"))
    assert r.event_time == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)
    assert decoded[1].speed_kmh is None


def _reference_decode(v):
    """Brute-force restatement of the decoding rule, for comparison."""
    if v is None or v == "":
        return "malformed"
    fields, i, n = [], 0, len(v)
    while True:
        if i < n and v[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return "malformed"
                if v[j] == '"':
                    if j + 1 < n and v[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(v[j])
                j += 1
            fields.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and v[j] not in ',"\r\n':
                j += 1
            fields.append(v[i:j])
            i = j
        if i == n:
            break
        if v[i] != ",":
            return "malformed"
        i += 1
    if len(fields) != 5:
        return "malformed"
    f = [x if x != "" else None for x in fields]
    if f[0] is not None and not re.fullmatch(r"-?[0-9]{1,19}", f[0]):
        return "malformed"
    if f[1] is not None:
        m = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?", f[1])
        if not m:
            return "malformed"
        try:
            dt.datetime(*(int(m[k]) for k in range(1, 7)))
        except ValueError:
            return "malformed"
    if f[4] is not None and not re.fullmatch(r"-?[0-9]{1,5}(\.[0-9]{1,2})?", f[4]):
        return "malformed"
    if f[0] is None or f[1] is None or f[2] is None:
        return "missing_required"
    if f[4] is not None and Decimal(f[4]) < 0:
        return "negative_speed"
    return None


def test_reasons_match_brute_force_on_feed(spark, sf001, odd):
    for tables in (sf001, odd):
        msgs = spark.read.parquet(f"{tables}/drive_msgs.parquet")
        for r in feed_codec.decode_messages(msgs).select("msg_value", "reason").collect():
            assert r.reason == _reference_decode(r.msg_value), r.msg_value


def test_publish_then_decode_gives_readings_back(spark, sf001):
    drive_log = spark.read.parquet(f"{sf001}/drive_log.parquet")
    messages = feed.feed_messages(drive_log).withColumnRenamed("msg_value", "value")
    decoded = feed_codec.decode_messages(messages.withColumnRenamed("value", "msg_value"),
                                         keep=("msg_key", "msg_value"))
    assert decoded.where("reason IS NOT NULL").count() == 0
    original = drive_log.select("reading_id", "event_time", "vehicle_id", "area_id",
                                "speed_kmh").distinct()
    back = decoded.select("reading_id", "event_time", "vehicle_id", "area_id", "speed_kmh")
    assert original.exceptAll(back).count() == 0 and back.exceptAll(original).count() == 0


def test_publish_quotes_only_when_needed(spark):
    # Made up for the test: ids with a comma and a quote.
    rows = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 0, 0, 0, 7), 'V,1', 'a"b', Decimal("5.00"))],
        "reading_id long, event_time timestamp, vehicle_id string, area_id string, "
        "speed_kmh decimal(7,2)")
    (m,) = feed.feed_messages(rows).collect()
    assert m.msg_value == '1,2024-01-01T00:00:00.000007,"V,1","a""b",5.00'


def test_json_messages_pass_the_same_checks(spark):
    """The messages are made up, most of them broken on purpose."""
    time = '"event_time":"2026-03-01T00:00:00"'
    cases = {
        f'{{"reading_id":7,{time},"vehicle_id":"V","speed_kmh":80.50,"more":[1]}}': None,
        f'{{"reading_id":"7",{time},"vehicle_id":"V","area_id":"","speed_kmh":"80.5"}}': None,
        f'{{"reading_id":7,{time},"vehicle_id":"V","speed_kmh":80.500}}': "malformed",
        f'{{"reading_id":7.0,{time},"vehicle_id":"V"}}': "malformed",
        f'{{"reading_id":7,{time},"vehicle_id":"V"}} x': "malformed",
        f'{{"reading_id":7,{time},"vehicle_id":null}}': "missing_required",
        f'{{"reading_id":7,{time},"vehicle_id":"V","speed_kmh":-1}}': "negative_speed",
        "7,2026-03-01T00:00:00,V,,80.50": "malformed",
        "": "malformed",
    }
    rows = feed_codec.decode_json_messages(
        spark.createDataFrame([(v,) for v in cases], "msg_value string")).collect()
    assert {r.msg_value: r.reason for r in rows} == cases
    assert [str(r.speed_kmh) for r in rows[:2]] == ["80.50", "80.50"]


def test_json_round_trip(spark, sf001):
    from roadpulse.sources import read_table
    log = read_table(spark, sf001, "drive_log").select(*READING_FIELDS).distinct()
    log = log.where("coalesce(speed_kmh, 0) >= 0 and vehicle_id <> '' and coalesce(area_id, 'x') <> ''")
    back = feed_codec.accepted_readings(feed_codec.decode_json_messages(
        log.select(feed_codec.encode_reading_json().alias("msg_value"))))
    assert back.count() == log.count()
    assert back.exceptAll(log).isEmpty()
