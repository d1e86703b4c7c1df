"""Find license names and notices in texts by diagonal voting.

Every pair of neighbouring words in a text is hashed and joined to the pairs of known license
wordings. Each hit votes for a diagonal: the word at which that wording would have to start.
Neighbouring diagonals are merged, so inserted or missing words do not hide a notice, and the
text found there is compared with the wording. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_corpus

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: License names that count wherever their words follow each other exactly.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further wordings; those of four words or more may differ a little from the text.
NOTICES = {
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under the apache license version 2 0": "apache",
    "creative commons attribution license": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Pairs made of these words alone cast no votes: they are in every English text.
COMMON = {"a", "and", "any", "are", "by", "for", "in", "is", "of", "or", "the", "this", "to", "with"}

#: Diagonals at most this many words apart belong to one place.
MERGE_WITHIN = 3
#: A notice is found if the text differs from it in at most this share of its characters.
MOST_DIFFERENT = 0.2


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters and digits and of non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _wordings(spark: SparkSession) -> DataFrame:
    """One row per voting word pair of each wording: its hash and its place."""
    rows = []
    for is_name, wordings in ((True, NAMES), (False, NOTICES)):
        for wording, label in wordings.items():
            words = wording.split()
            rows += [F.struct(F.lit(wording).alias("wording"), F.lit(label).alias("license"),
                              F.lit(is_name).alias("is_name"), F.lit(len(words)).alias("n"),
                              F.lit(at).alias("at"), F.xxhash64(F.lit(one), F.lit(two)).alias("pair"))
                     for at, (one, two) in enumerate(zip(words, words[1:])) if {one, two} - COMMON]
    return spark.range(1).select(F.inline(F.array(*rows)))


def license_places(documents: DataFrame) -> DataFrame:
    """Each place where a wording stands: doc_id, text_hash, license, is_name, start, likeness."""
    words = documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             words_of(F.col("text")).alias("words"))
    pairs = words.select("doc_id", "text_hash", "words", F.posexplode(
        F.arrays_zip(F.col("words").alias("one"), F.slice("words", 2, F.size("words")).alias("two"))))
    hits = (pairs.select("doc_id", "text_hash", "words", "pos",
                         F.xxhash64("col.one", "col.two").alias("pair"))
            .join(F.broadcast(_wordings(documents.sparkSession)), "pair")
            .withColumn("start", F.greatest(F.col("pos") - F.col("at"), F.lit(0))))
    diagonals = (hits.select("doc_id", "text_hash", "wording", "license", "is_name", "n", "start",
                             F.array_join(F.slice("words", F.col("start") + 1, F.col("n")), " ")
                             .alias("found"))
                 .groupBy("doc_id", "text_hash", "wording", "license", "is_name", "n", "start", "found")
                 .agg(F.count("*").alias("votes"))
                 .withColumn("likeness", 1 - F.levenshtein("found", "wording")
                             / F.greatest(F.length("found"), F.length("wording"))))
    exactly = F.col("is_name") | (F.col("n") < 4)
    in_order = Window.partitionBy("doc_id", "text_hash", "wording").orderBy("start")
    apart = F.col("start") - F.lag("start", 1, -100).over(in_order) > MERGE_WITHIN
    return (diagonals.withColumn("opens", (exactly | apart).cast("int"))
            .withColumn("place", F.sum("opens").over(in_order))
            .groupBy("doc_id", "text_hash", "wording", "license", "is_name", "n", "place")
            .agg(F.max_by("start", F.struct("likeness", "votes", -F.col("start"))).alias("start"),
                 F.max("likeness").alias("likeness"))
            .where(F.when(exactly, F.col("likeness") == 1)
                   .otherwise(F.col("likeness") >= 1 - MOST_DIFFERENT)))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document with its license labels.

    Columns: doc_id, n_words, n_base (places of the license names), first_word and last_word
    (their smallest and greatest start, from 0, else null), base_labels and labels (distinct,
    sorted, comma-joined), score (the best likeness found, 0 to 1). Null texts are empty,
    documents without a license have empty labels and score 0, repeated rows are labelled
    alike, and other columns are ignored.
    """
    name_start = F.when(F.col("is_name"), F.col("start")).cast("long")
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = (license_places(documents).groupBy("doc_id", "text_hash")
             .agg(F.count(name_start).alias("n_base"), F.min(name_start).alias("first_word"),
                  F.max(name_start).alias("last_word"),
                  joined(F.when(F.col("is_name"), F.col("license"))).alias("base_labels"),
                  joined(F.col("license")).alias("labels"), F.max("likeness").alias("score")))
    sizes = documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    same = sizes["doc_id"].eqNullSafe(found["doc_id"]) & (sizes["text_hash"] == found["text_hash"])
    return sizes.join(found, same, "left").select(
        sizes["doc_id"], "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word",
        "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of all documents."""
    return scan_licenses(read_corpus(spark, tables_dir, "documents"))
