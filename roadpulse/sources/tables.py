"""Batch and streaming readers with declared schemas.

A telemetry folder holds one Parquet dataset per table
(``<folder>/<table>.parquet``). Batch reads go through ``spark.read`` so that
Catalyst prunes columns and pushes filters into the Parquet scan; streaming
reads use the file source, which tracks processed files in the query's
checkpoint and so resumes exactly where a stopped run left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadpulse.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one telemetry table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one telemetry table as a stream of newly landed files.

    A table is one Parquet file or a folder of them. The path is given as a
    glob, which the file source accepts for either; each new file becomes
    input of the next micro-batch.
    """
    reader = (spark.readStream.schema(TABLES[name])
              .option("recursiveFileLookup", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(tables_dir, name)[:-1] + "[t]")


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType,
                  fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every file landing anywhere under ``folder`` (a landing zone of a feed).

    Sub-folders are searched recursively (each delivery may land as its own
    folder of part files); the declared schema is used as is.
    """
    reader = (spark.readStream.schema(schema).format(fmt)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def collect_status(spark: SparkSession, path: str, fmt: str = "parquet",
                   schema: T.StructType | None = None,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Read raw status records (files of any Spark format) with a declared schema."""
    return (spark.read.schema(schema or TABLES["status_log"]).format(fmt)
            .options(**(options or {})).load(path))


def collect_driving_stream(spark: SparkSession, fmt: str, path: str | None = None,
                           options: dict[str, str] | None = None,
                           schema: T.StructType | None = None) -> DataFrame:
    """Consume driving messages as they arrive.

    ``fmt="kafka"`` reads a topic through Spark's Kafka connector (pass
    ``kafka.bootstrap.servers`` and ``subscribe`` in ``options``); its
    ``key``/``value``/``offset``/``timestamp`` columns are renamed to the
    message schema. Any file format reads a landing folder of message files.
    """
    options = dict(options or {})
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.selectExpr(
            "offset AS msg_offset", "topic",
            "CAST(key AS STRING) AS msg_key", "CAST(value AS STRING) AS msg_value",
            "timestamp AS publish_time")
    reader = spark.readStream.schema(schema or TABLES["drive_msgs"]).format(fmt)
    return reader.options(**options).load(path)
