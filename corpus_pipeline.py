"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes (spark, documents, tables_dir) and returns the documents it keeps, with the
columns of the documents table. The last returns the packing plan. Between stages the result is
written to the shared storage, so a failure costs one stage at most.

Null and empty texts pass all filters. Rows without a doc_id are compared, searched and cleaned
like others, but lines are not counted in them. Of a repeated row one copy is left after the near
duplicates. An empty table gives an empty plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm import contamination, line_dedup, near_duplicates, packing, toxicity
from roadpulse.llm.tables import read_corpus, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity models, learned from the labels table, reject."""
    model = toxicity.fit(docs, read_corpus(spark, sf_dir, "labels"), ~toxicity.held_out())
    return toxicity.kept(docs, model).select(COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that stand on many sites; n_chars follows the new text."""
    return line_dedup.remove_boilerplate(docs).selectExpr(
        "doc_id", "text", "lang", "source",
        "if(n_removed > 0, cast(length(text) as bigint), n_chars) as n_chars")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    return near_duplicates.without_near_duplicates(docs).select(COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    return contamination.without_passages(docs, read_corpus(spark, sf_dir, "benchmark")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign what is left to training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
