"""Batch loads, per-day refreshes, keyed merges, searches and SQL access."""
