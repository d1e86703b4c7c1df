"""Remove boilerplate lines: those that stand on many different sites.

A HyperLogLog sketch of its sites is kept for each distinct line and merged by aggregation.
Where the estimate is near the limit, the sites are counted exactly.

A text that was copied to many sites has no boilerplate on that account. Groups of near copies
therefore count as one document on one site, and keep their lines for document deduplication
to deal with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.near_duplicates import near_duplicate_components
from roadpulse.llm.tables import read_corpus, stored

#: Lines on at least this many sites are boilerplate.
MIN_SITES = 10
#: Relative standard error of the sketches; estimates within four of them are counted exactly.
ERROR = 0.1


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case and white space at its ends."""
    return F.xxhash64(F.lower(F.trim(line)))


def _lines(documents: DataFrame) -> DataFrame:
    """(doc_id, site, line): the hash of every line that isn't blank."""
    return (documents.select("doc_id", F.col("source").alias("site"), F.explode(F.split("text", "\n")).alias("line"))
            .where(F.trim("line") != "").select("doc_id", "site", line_key(F.col("line")).alias("line")))


def boilerplate_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that stand on ``min_sites`` different sites or more.

    Only the first of each group of near copies counts; rows without a doc_id or a source don't.
    """
    copies = near_duplicate_components(documents).where("not kept").select("doc_id")
    lines = _lines(documents.where("source is not null and doc_id is not null")).join(copies, "doc_id", "left_anti")
    lines = lines.select("site", "line")
    spread = stored(lines.groupBy("line").agg(F.approx_count_distinct("site", ERROR).alias("sites"))
                    .where(F.col("sites") >= min_sites * (1 - 4 * ERROR)), "line-dedup")
    clear = F.col("sites") > min_sites * (1 + 4 * ERROR)
    near = (lines.join(spread.where(~clear), "line", "left_semi").select("line", "site").distinct()
            .groupBy("line").count().where(F.col("count") >= min_sites))
    return spread.where(clear).select("line").union(near.select("line"))


def remove_boilerplate(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Documents with their boilerplate lines taken out of ``text``; all columns stay.

    Adds n_lines (not blank) and n_removed. Needs doc_id, text and source. Null texts stay null,
    rows without a source count for no site, repeated rows are treated alike, and an empty table
    gives an empty one.
    """
    common = stored(boilerplate_lines(documents, min_sites), "line-dedup")
    own = (_lines(documents).select("doc_id", "line").join(common, "line").distinct()
           .groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("line").alias("common")))
    # As a struct, a row keeps its own columns apart from those used here.
    row = F.struct(*[c for c in documents.columns if c not in ("n_lines", "n_removed")])
    rows = documents.select(row.alias("row")).join(own, F.expr("row.doc_id <=> id"), "left")
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("common", line_key(x)) | (F.trim(x) == ""))
    filled = lambda x: F.size(F.filter(F.coalesce(x, F.array().cast("array<string>")), lambda line: F.trim(line) != ""))
    has_common = F.col("common").isNotNull()
    text = F.when(has_common, F.array_join(kept, "\n")).otherwise(F.col("row.text"))
    n_removed = F.when(has_common, filled(lines) - filled(kept)).otherwise(0)
    return rows.select(F.col("row").withField("text", text).alias("row"),
                       F.struct(filled(lines).alias("n_lines"), n_removed.alias("n_removed")).alias("counts")).select(
        "row.*", "counts.*")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines that many sources share: doc_id, n_lines, n_removed, text."""
    return (remove_boilerplate(read_corpus(spark, tables_dir, "documents"))
            .select("doc_id", "n_lines", "n_removed", "text"))
