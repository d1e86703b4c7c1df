"""roadpulse: connected-car telemetry analytics on Spark.

Collects vehicle driving readings and status documents from files and message
feeds, stores them in date-partitioned and keyed tables, raises overspeed
alerts while data streams in, and answers analysis questions such as which
vehicle has the highest average speed in each driving area.

Everything runs as Spark DataFrame / SQL / Structured Streaming jobs:

- ``roadpulse.sources``   readers for the raw tables, files and feeds
- ``roadpulse.functions`` column expressions shared by batch and stream jobs
- ``roadpulse.operators`` DataFrame -> DataFrame analytics
- ``roadpulse.plans``     batch loads, refreshes, searches and SQL access
- ``roadpulse.streaming`` live ingest, alerting, fan-out and recovery
- ``roadpulse.jobs``      ready-made jobs over a folder of telemetry tables
"""

__version__ = "0.1.0"
