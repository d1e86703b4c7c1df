"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import run_folder


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus: documents, labels, benchmark or pages."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    This cuts the lineage: what follows survives lost executors without recomputing
    ``df``, and several plans can read it for the price of one computation.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
