"""Starting, draining and reading back streaming queries.

Every query writes to durable files and keeps its own checkpoint, so a
stopped or failed run resumes from the last committed micro-batch with no
lost or repeated output. File sinks commit through their metadata log
(exactly once); ``foreachBatch`` sinks here write each micro-batch into its
own ``_batch=<id>`` folder with overwrite, so a replayed batch replaces its
earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "_batch"


def start_file_sink(stream: DataFrame, path: str, checkpoint: str, name: str,
                    partition_by: Sequence[str] = (), available_now: bool = True,
                    trigger_interval: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files at ``path`` (exactly once via the sink log)."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .queryName(name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, trigger_interval).start()


def start_batch_sink(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                     checkpoint: str, name: str, output_mode: str = "append",
                     available_now: bool = True,
                     trigger_interval: str | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch."""
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).queryName(name))
    return _trigger(writer, available_now, trigger_interval).start()


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def drain(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish, re-raising any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def batch_writer(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler storing each micro-batch under ``path/_batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/{BATCH_COL}={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``batch_writer`` (with their ``_batch`` id), or an empty table."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def read_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows committed by a file sink (its metadata log filters out partial writes)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
