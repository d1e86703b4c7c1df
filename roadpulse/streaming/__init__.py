"""Structured Streaming jobs: live ingest, alerts, fan-out, upserts and recovery."""
