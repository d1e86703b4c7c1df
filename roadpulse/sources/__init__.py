"""Readers for telemetry tables, collected files and message feeds."""

from roadpulse.sources.tables import (
    collect_driving_stream,
    collect_status,
    read_table,
    stream_folder,
    stream_table,
    table_path,
)

__all__ = ["collect_driving_stream", "collect_status", "read_table",
           "stream_folder", "stream_table", "table_path"]
