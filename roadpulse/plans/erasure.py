"""Erasing everything stored about given vehicles, as their owners may demand.

Rows are removed from the files themselves, and only folders that hold such rows are written again.
What stays of them is first copied aside, under the table's own hidden ``_erasure`` folder, and then
put in their place. A run that stopped halfway is finished by the next one, without losing a row.

Stop the loads and streams that write to a table before erasing from it. A stream's state may still
know the vehicle: erase once more when its last open windows have been written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.plans.keyed_table import KeyedTable
from roadpulse.schemas import columns
from roadpulse.streaming.runner import read_files

PLANNED = columns(step=T.LongType(), folders=T.ArrayType(T.StringType()))
REMOVED = columns(table_name=T.StringType(), stored_date=T.DateType(), n_before=T.LongType(), n_erased=T.LongType())


def rows_of(vehicle_ids: Sequence[str]) -> Column:
    """Rows that carry one of the ids as their vehicle."""
    return F.col("vehicle_id").isin(*vehicle_ids)


def messages_of(vehicle_ids: Sequence[str]) -> Column:
    """Feed messages keyed by one of the ids, or with it as a field, quoted or not.

    Fields are split at every comma, so that broken messages are found as well.
    """
    named = F.exists(F.split("msg_value", ","), lambda field: F.btrim(field, F.lit('"')).isin(*vehicle_ids))
    return F.coalesce(F.col("msg_key").isin(*vehicle_ids), F.lit(False)) | F.coalesce(named, F.lit(False))


@dataclass(frozen=True)
class Store:
    """Parquet files under ``path``, in folders by the columns ``partitions``, the outermost first.

    ``schema`` names all columns, ``about`` tells the rows of given vehicles, and ``order`` is how
    rows are sorted within a file.
    """
    path: str
    schema: T.StructType
    partitions: Sequence[str]
    about: Callable[[Sequence[str]], Column] = rows_of
    order: Sequence[str] = ()

    def rows(self, spark: SparkSession) -> DataFrame:
        return read_files(spark, self.path, self.schema)

    def folder(self, row: Row) -> str:
        """The folder of a row, below ``path``."""
        return "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if row[c] is None else row[c]}" for c in self.partitions)

    def folders(self, rows: DataFrame) -> list[str]:
        return sorted(self.folder(row) for row in rows.select(*self.partitions).distinct().collect())

    def in_order(self, rows: DataFrame) -> DataFrame:
        """Rows as they are written. They come from files of useful size in such folders: no shuffle."""
        return rows.sortWithinPartitions(*self.partitions, *self.order)

    def write(self, rows: DataFrame, path: str, mode: str) -> None:
        """Write rows in folders: over all that ``path`` holds (static) or only over their own (dynamic)."""
        (self.in_order(rows).write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy(*self.partitions).parquet(path))


def runs_of(table: KeyedTable) -> Store:
    """All runs of a keyed table, those merged into later ones included."""
    schema = T.StructType([*table.schema.fields, *columns(level=T.IntegerType(), run=T.LongType()).fields])
    return Store(table.path, schema, ["level", "run", *([table.day] if table.day else [])], order=table.key)


def finish_stopped(spark: SparkSession, store: Store) -> None:
    """Put the rows set aside by an erasure in place, if there are any, and empty their copy."""
    planned, copy = f"{store.path}/_erasure/planned", f"{store.path}/_erasure/kept"
    last = read_files(spark, planned, PLANNED).agg(F.max(F.struct("step", "folders"))).first()[0]
    if last is None:
        return
    if last.folders:
        kept = spark.read.schema(store.schema).parquet(copy)
        store.write(kept, store.path, "dynamic")
        stored = T.StructType([f for f in store.schema.fields if f.name not in store.partitions])
        for folder in set(last.folders) - set(store.folders(kept)):
            spark.createDataFrame([], stored).write.mode("overwrite").parquet(f"{store.path}/{folder}")
        _plan(spark, planned, last.step + 1, [])
    # The copy holds rows of other vehicles, which a later erasure must not miss.
    store.write(spark.createDataFrame([], store.schema), copy, "static")


def _plan(spark: SparkSession, path: str, step: int, folders: list[str]) -> None:
    # One row in one file, which is there as a whole or not at all.
    (spark.createDataFrame([(step, folders)], PLANNED).coalesce(1).write.mode("append").parquet(path))


def erase(spark: SparkSession, store: Store, vehicle_ids: Sequence[str]) -> None:
    """Remove the rows of the vehicles from a store. Erasing again changes nothing."""
    finish_stopped(spark, store)
    gone = F.coalesce(store.about(vehicle_ids), F.lit(False))
    folders = store.folders(store.rows(spark).where(gone))
    if not folders:
        return
    touched = (spark.read.schema(store.schema).option("basePath", store.path)
               .parquet(*[f"{store.path}/{folder}" for folder in folders]))
    store.write(touched.where(~gone), f"{store.path}/_erasure/kept", "static")
    planned = f"{store.path}/_erasure/planned"
    step = read_files(spark, planned, PLANNED).agg(F.max("step")).first()[0] or 0
    _plan(spark, planned, step + 1, folders)
    finish_stopped(spark, store)


def erase_all(spark: SparkSession, stores: Iterable[Store], vehicle_ids: Sequence[str]) -> None:
    """Erase from several stores at once: the short jobs of one fill the gaps that others leave."""
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda store: erase(spark, store, vehicle_ids), stores))


def erase_with_report(spark: SparkSession, tables: Mapping[str, Store], vehicle_ids: Sequence[str],
                      report: str) -> DataFrame:
    """Erase vehicles from day-partitioned tables; per table and day: rows before, erased and left.

    What is to go is counted first and stored in the folder ``report``, without naming a vehicle.
    What is left is read back from the tables.
    """
    for store in tables.values():
        finish_stopped(spark, store)

    def by_day(*counts: Column) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            store.rows(spark).withColumn("gone", F.coalesce(store.about(vehicle_ids), F.lit(False)))
            .groupBy(F.lit(name).alias("table_name"), F.col(store.partitions[-1]).alias("stored_date")).agg(*counts)
            for name, store in tables.items()])

    by_day(F.count("*").alias("n_before"), F.count_if("gone").alias("n_erased")).write.parquet(report)
    erase_all(spark, tables.values(), vehicle_ids)
    left = by_day(F.count("*").alias("n_left"))
    return (spark.read.schema(REMOVED).parquet(report).join(left, ["table_name", "stored_date"], "left")
            .select(*REMOVED.names, F.coalesce("n_left", F.lit(0)).alias("n_left")))


ERASED_VEHICLE_SQL = """
WITH stored AS (
  SELECT 'driving' AS table_name, event_time AS t, vehicle_id = 'SC00000000' AS gone FROM drive_log
  UNION ALL SELECT 'status', event_time, vehicle_id = 'SC00000000' FROM status_log
  UNION ALL SELECT 'feed', publish_time, COALESCE(msg_key = 'SC00000000', FALSE)
    OR COALESCE(list_contains(list_transform(string_split(msg_value, ','), lambda f: trim(f, '"')), 'SC00000000'), FALSE)
  FROM drive_msgs
)
SELECT table_name, CAST(timezone('UTC', t) AS DATE) AS stored_date, COUNT(*) AS n_before,
       COUNT(*) FILTER (gone) AS n_erased, COUNT(*) FILTER (NOT gone) AS n_left
FROM stored GROUP BY ALL
"""
