"""Keyed tables fed in batches, whose reading cost does not grow with the number of batches.

Each batch is stored as a run: one row per key, sorted by key. As soon as ``fan_in`` runs of one
level are there, they are merged into one run of the next level. A table fed by n batches is
thus read from a few runs per level, of which there are log(n).

Batches are numbered from 0. Which runs make up the table after a batch follows from its number,
so there is no list of runs to keep, an earlier state can be read as long as its runs exist, and
a batch that is sent again is recognised and changes nothing. Runs that were merged stay in
place, since readers may still use them; a retention policy can expire them. Tables that only
their own writer reads can be ``recycled``: new runs then take the place of merged ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.keys import latest_by


@dataclass(frozen=True)
class KeyedTable:
    """One row per ``key``: the one with the greatest ``order``.

    ``day`` may name a date column that follows from the key. Runs are then partitioned by it,
    and reads of some days leave the files of others alone.
    """
    path: str
    schema: T.StructType
    key: Sequence[str]
    order: Sequence[str]
    day: str | None = None
    fan_in: int = 8
    recycled: bool = False

    def count(self, spark: SparkSession) -> int:
        """How many batches the table holds."""
        try:
            held = (spark.read.schema("batches long, slot int").option("ignoreMissingFiles", "true")
                    .parquet(f"{self.path}/_batches"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        return held.agg(F.max("batches")).first()[0] or 0

    def runs(self, batches: int) -> list[str]:
        """Folders of the runs that make up the table after so many batches."""
        found, level = [], 0
        while batches:
            found += [self._run(level, k) for k in range(batches - batches % self.fan_in, batches)]
            batches, level = batches // self.fan_in, level + 1
        return found

    def add(self, batch: DataFrame, number: int, needed: Column | None = None) -> None:
        """Store batch ``number``; one that is held already is left as it is.

        Rows that are not ``needed`` any more are dropped when their runs are merged.
        """
        spark = batch.sparkSession
        if number < self.count(spark):
            return
        newest = self._newest(batch.select(*self.schema.names)).hint("rebalance", *([self.day] if self.day else []))
        self._write(newest, self._run(0, number))
        batches, level = number + 1, 0
        while batches % self.fan_in == 0:
            held = self._read(spark, [self._run(level, k) for k in range(batches - self.fan_in, batches)])
            merged = self._newest(held if needed is None else held.where(needed))
            batches, level = batches // self.fan_in, level + 1
            self._write(merged.repartitionByRange(*self._sorting), self._run(level, batches - 1))
        # Two slots in turn: one of them is whole at any time.
        (spark.range(1).select(F.lit(number + 1).cast("long").alias("batches")).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/_batches/slot={number % 2}"))

    def append(self, batch: DataFrame) -> None:
        """Store a batch under the next number, for loads that nobody numbers."""
        self.add(batch, self.count(batch.sparkSession))

    def batch(self, spark: SparkSession, number: int) -> DataFrame:
        """The rows of one batch, as stored."""
        return self._read(spark, [self._run(0, number)])

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows of all runs, in which a key may still occur once per run."""
        return self._read(spark, self.runs(self.count(spark) if before is None else before))

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table, or its state before batch number ``before``.

        Filters on key columns and on the day reach the files.
        """
        return self._newest(self.rows(spark, before))

    def _run(self, level: int, number: int) -> str:
        # The runs before these have been merged, also for a batch that is sent again.
        number = number % (2 * self.fan_in) if self.recycled else number
        return f"{self.path}/level={level}/run={number}"

    @property
    def _sorting(self) -> list[str]:
        return [*([self.day] if self.day else []), *self.key]

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_by(rows, list(dict.fromkeys(self._sorting)), self.order)

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Each run has a folder of its own, which only its own batch writes.
        writer = (rows.sortWithinPartitions(*self._sorting).write.mode("overwrite")
                  .option("partitionOverwriteMode", "static"))
        (writer.partitionBy(self.day) if self.day else writer).parquet(folder)

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return (spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
                .select(*self.schema.names))


def merged(spark: SparkSession, *tables: KeyedTable) -> DataFrame:
    """One table over several with the same columns, each fed by a source of its own."""
    rows = tables[0].rows(spark)
    for table in tables[1:]:
        rows = rows.unionByName(table.rows(spark))
    return tables[0]._newest(rows)


def signed_changes(spark: SparkSession, table: KeyedTable, number: int) -> DataFrame:
    """What batch ``number`` changed in the table: rows it brought (sign 1) and replaced (-1).

    Whatever is summed over the table can be kept current by adding these rows with their sign.
    Only the days that the batch touches are read.
    """
    new = table.batch(spark, number)
    held = table.current(spark, before=number)
    if table.day:
        days = [row[0] for row in new.select(table.day).distinct().collect()]
        held = held.where(F.col(table.day).isin(days))
    keys = [new[c] == held[c] for c in table.key]
    row = lambda df: F.struct(*[df[c] for c in table.schema.names])
    rank = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in table.order])
    both = new.join(held, keys, "left").select(
        row(new).alias("new"), F.when(held[table.key[0]].isNotNull(), row(held)).alias("old"))
    return (both.where(F.col("old").isNull() | (rank("new") > rank("old")))
            .select(F.inline(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")),
                                     F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))))
            .where("row is not null").select("sign", "row.*"))
