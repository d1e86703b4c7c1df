"""Readers: declared schemas on any file format."""

from __future__ import annotations

from helpers import normalized

from roadpulse.schemas import STATUS_LOG
from roadpulse.sources import collect_status, read_table


def test_collect_status_reads_json_files_with_declared_schema(spark, odd, scratch):
    # JSON text keeps microseconds only with an explicit six-digit format.
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    status = read_table(spark, odd, "status_log")
    status.write.mode("overwrite").options(**micros).json(f"{scratch}/status_json")
    back = collect_status(spark, f"{scratch}/status_json", fmt="json", schema=STATUS_LOG,
                          options=micros)
    assert back.schema.fieldNames() == STATUS_LOG.fieldNames()
    assert normalized(back.collect()) == normalized(status.collect())
