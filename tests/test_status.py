"""Status payloads: validation, typed attributes, documents and profiles."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest
from helpers import assert_matches_sql
from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.functions import status_codec
from roadpulse.operators import documents, profiles
from roadpulse.plans import status_load
from roadpulse.streaming import upsert

CASES = [
    ("status_batch_ingest", status_load.STATUS_BATCH_INGEST_SQL),
    ("status_rejects", documents.STATUS_REJECTS_SQL),
    ("status_file_audit", profiles.STATUS_FILE_AUDIT_SQL),
    ("status_current_upsert", upsert.STATUS_CURRENT_UPSERT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, sql):
    for tables in (sf001, odd):
        assert_matches_sql(getattr(jobs, name)(spark, tables), sql, tables)


PAYLOADS = [
    ('{"tire_fl":"32","tire_fr":32.5,"battery_v":12.50,"engine":null,"dtc":["P1","P2"]}', None),
    ('{"tire_fl":32', "malformed"),
    ('{"tire_fl":32} trailing', "malformed"),
    ('{"tire_fl":32}]', "malformed"),
    ('[{"tire_fl":32}]', "malformed"),
    ("", "empty"),
    (None, "empty"),
    ("{}", None),
]


def test_payload_validation_and_types(spark):
    rows = [(i, p) for i, (p, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "reading_id long, payload string")
    got = {r.reading_id: r for r in documents.status_records(
        df.selectExpr("reading_id", "payload", "timestamp'2024-01-01' AS event_time",
                      "timestamp'2024-01-01' AS received_time", "'V' AS vehicle_id",
                      "'f.log' AS source_file")).collect()}
    for i, (_, reason) in enumerate(PAYLOADS):
        assert got[i].reason == reason
    typed = documents.typed_status(df.selectExpr(
        "reading_id", "payload", "timestamp'2024-01-01' AS event_time",
        "timestamp'2024-01-01' AS received_time", "'V' AS vehicle_id", "'f.log' AS source_file"))
    first = typed.where("reading_id = 0").first()
    assert first.tire_fl == 32 and first.tire_fr is None
    assert str(first.battery_v) == "12.50" and first.engine is None
    assert first.dtc == ["P1", "P2"]


def _python_texts(payload: str) -> dict | None:
    try:
        doc = json.loads(payload)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    out = {}
    for k, v in doc.items():
        if v is None:
            continue
        if isinstance(v, str):
            out[k] = v
        elif isinstance(v, list):
            out[k] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        else:
            out[k] = re.search(r'"%s"\s*:\s*(-?[0-9][0-9.eE+-]*)' % re.escape(k), payload).group(1)
    return out


def test_documents_match_python_json(spark, sf001, odd):
    for tables in (sf001, odd):
        status = spark.read.parquet(f"{tables}/status_log.parquet")
        want = {}
        for r in status.select("reading_id", "payload").collect():
            texts = _python_texts(r.payload)
            if texts is not None:
                want[r.reading_id] = texts
        got = {r.reading_id: dict(r.attributes)
               for r in documents.status_documents(status).collect()}
        assert got == want


def test_attribute_profile_by_brute_force(spark, odd):
    status = spark.read.parquet(f"{odd}/status_log.parquet")
    records = {}
    for r in status.select("reading_id", "payload").collect():
        try:
            doc = json.loads(r.payload)
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict):
            records[r.reading_id] = (doc, r.payload)
    stats = defaultdict(lambda: {"present": 0, "null": 0, "string": 0, "values": set()})
    for doc, payload in records.values():
        texts = _python_texts(payload)
        for k, v in doc.items():
            s = stats[k]
            if v is None:
                s["null"] += 1
                continue
            s["present"] += 1
            s["string"] += isinstance(v, str)
            s["values"].add(texts[k])
    got = {r.attribute: r for r in profiles.status_attribute_profile(status).collect()}
    assert set(got) == set(stats)
    for k, s in stats.items():
        r = got[k]
        assert (r.n_present, r.n_null, r.n_string, r.n_distinct) == (
            s["present"], s["null"], s["string"], len(s["values"]))
        assert r.n_present + r.n_null + r.n_absent == len(records)


def test_number_texts_are_those_of_the_document_itself(spark):
    """The payloads are made up: nested members must not lend their numbers to outer ones."""
    payloads = ['{"gps":{"x":5},"x":"abc","y":12.50}', '{"a":{"v":1},"b":{"v":2},"v":12.50,"s":"n: 1.50"}',
                '{"v":[1,2],"e":1.50E+3,"q":"say \\"7\\"","n":null}']
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string")
    parsed = status_codec.with_document(rows)
    got = [r[0] for r in parsed.select(
        status_codec.attribute_texts("payload", F.col("_doc"))).collect()]
    assert got == [{"gps": '{"x":5}', "x": "abc", "y": "12.50"},
                   {"a": '{"v":1}', "b": '{"v":2}', "v": "12.50", "s": "n: 1.50"},
                   {"v": "[1,2]", "e": "1.50E+3", "q": 'say "7"'}]
