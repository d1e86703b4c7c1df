"""Near-duplicate documents by SetSketch.

A document is the set of its five-word shingles. Each set is sketched by registers holding
truncated, exponentially spaced minima; sketches merge by the greater register and similar sets
agree in many of them. Bands of registers give the groups in which sketches are compared: the
likelihood of their registers, taken jointly, says which sets may be similar enough. Those are
joined up and confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.groups import Compare, components, dealt_in_blocks, linked_within
from roadpulse.llm.tables import read_corpus, stored
from roadpulse.llm.words import NON_SPACE, hash_words, mixed, shingles, slices

SHINGLE = 5
#: Two sets are linked if 100 * intersection >= 75 * union.
LINKED_PERCENT = 75
REGISTERS, BAND = 128, 4
#: Base, rate and greatest register value of the sketch.
BASE, RATE, GREATEST = 1.001, 20.0, (1 << 15) - 2
#: Sketches are followed up if the likeliest similarity is at least this: six standard errors less.
FOLLOW_UP = 0.5
#: Sketches, and full sets, compared in one task at most.
SKETCHES_AT_ONCE, SETS_AT_ONCE = 4096, 1024
#: Size of the table of marks that picks the texts to look at again (8 MB of bits).
MARKS = 1 << 26

_FACTORS = (mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mixed(np.arange(1001, REGISTERS + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct shingles of a document's word hashes; a shorter text is one shingle."""
    if not len(hashes):
        return hashes
    return np.unique(shingles(hashes, min(SHINGLE, len(hashes))))


def sketch(elements: np.ndarray) -> np.ndarray:
    """The registers of a set: each holds the truncated logarithm of its smallest hash value."""
    least = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    short = (elements >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        values = short[at:at + 1024, None] * _FACTORS + _SHIFTS
        np.minimum(least, (values ^ (values >> np.uint32(15))).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, GREATEST).astype(np.int16)


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sketched sets."""
    return np.maximum(one, other)


def may_be_similar(greater: np.ndarray, smaller: np.ndarray, size: np.ndarray,
                   other_size: np.ndarray, at: float = FOLLOW_UP) -> np.ndarray:
    """Whether the joint likelihood of the registers rises at similarity ``at``.

    ``greater`` and ``smaller`` count the registers in which the first sketch is above or below
    the second. The likelihood has one peak, so it rises where the best estimate is higher.
    """
    share = size / (size + other_size)

    def log_likelihood(similarity: float) -> np.ndarray:
        above, below = (-np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
                        for x in (share - (1 - share) * similarity, (1 - share) - share * similarity))
        return (greater * np.log(above) + smaller * np.log(below)
                + (REGISTERS - greater - smaller) * np.log(np.maximum(1 - above - below, 1e-12)))

    return log_likelihood(at + 1e-3) > log_likelihood(at - 1e-3)


def _sketched(texts: DataFrame) -> DataFrame:
    """id, n_shingles, set_hash and sketch of each row of (id, text)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                hashes, firsts = hash_words(batch.column("text"), NON_SPACE)
                sizes, names, sketches = [], [], []
                for first, last in zip(firsts[:-1], firsts[1:]):
                    elements = shingle_set(hashes[first:last])
                    sizes.append(len(elements))
                    order = np.arange(1, len(elements) + 1, dtype=np.uint64)
                    names.append(int(mixed(elements * (order * np.uint64(2) + np.uint64(1))).sum(dtype=np.uint64)
                                     .astype(np.int64)) if len(elements) else 0)
                    sketches.append(sketch(elements).tobytes() if len(elements) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                     pa.array(sketches, pa.binary())], ["id", "n_shingles", "set_hash", "sketch"])

    return texts.mapInArrow(rows, "id long, n_shingles long, set_hash long, sketch binary")


def _bands(sketches: DataFrame) -> DataFrame:
    """One row for each band of a sketch: the group it falls in."""
    width = 2 * BAND
    keys = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
                       lambda k: F.xxhash64(k, F.substring(F.col("sketch"), k * width + 1, width)))
    return sketches.select("id", F.explode(keys).alias("band"))


def _compare_sketches(table: pa.Table) -> Compare:
    registers = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.int16).reshape(-1, REGISTERS)
    sizes = table["n_shingles"].to_numpy()

    def linked(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        found = 100 * np.minimum(sizes[one], sizes[other]) >= LINKED_PERCENT * np.maximum(sizes[one], sizes[other])
        for at in range(0, len(one), 1 << 15):
            a, b = one[at:at + (1 << 15)], other[at:at + (1 << 15)]
            found[at:at + len(a)] &= may_be_similar((registers[a] > registers[b]).sum(axis=1),
                                                    (registers[a] < registers[b]).sum(axis=1), sizes[a], sizes[b])
        return found
    return linked


def _compare_sets(table: pa.Table) -> Compare:
    """Exact comparison of full sets: 100 * intersection >= 75 * union."""
    sets = [np.frombuffer(x, np.uint64) for x in table["elements"].to_pylist()]
    sizes = np.array([len(x) for x in sets])

    def linked(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        found = 100 * np.minimum(sizes[one], sizes[other]) >= LINKED_PERCENT * np.maximum(sizes[one], sizes[other])
        for k in np.flatnonzero(found):
            mine, theirs = sets[one[k]], sets[other[k]]
            at = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
            common = int((mine[at] == theirs).sum())
            found[k] = 100 * common >= LINKED_PERCENT * (len(mine) + len(theirs) - common)
        return found
    return linked


def _marks(ids: DataFrame) -> np.ndarray:
    """A set of marks of fixed size in which each of ``ids`` has one, as 64-bit words."""
    words = (ids.select(_mark(F.col("id")).alias("mark"))
             .groupBy(F.shiftright("mark", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(MARKS // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def _mark(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(MARKS))


def _full_sets(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, group, elements): the full sets of the grouped documents.

    Most texts belong to no group. Their missing marks keep them out of the shuffle; the join
    settles the few that share another's mark.
    """
    marked = texts.sparkSession.sparkContext.broadcast(_marks(groups))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            mark = whole.column("mark").to_numpy().view(np.uint64)
            known = marked.value[mark >> np.uint64(6)] >> (mark & np.uint64(63)) & np.uint64(1)
            for batch in slices(whole.filter(pa.array(known.astype(bool))), "text"):
                hashes, firsts = hash_words(batch.column("text"), NON_SPACE)
                sets = [shingle_set(hashes[a:b]).tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())],
                                                 ["id", "elements"])

    return (texts.select("id", _mark(F.col("id")).alias("mark"), "text")
            .mapInArrow(rows, "id long, elements binary").join(groups, "id"))


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept (doc_id = component_id) of every document.

    Documents are linked if they share three quarters of their shingles; a component is all
    that links reach and is named by its smallest doc_id. Null and empty texts have no shingles
    and are linked with nothing. Rows with a null doc_id are left out, repeated rows give one
    row, and other columns are ignored.
    """
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = stored(_sketched(texts), "near-duplicates")
    classes = (sketches.where("n_shingles > 0").groupBy("set_hash", "n_shingles")
               .agg(F.min("id").alias("class_id"), F.first("sketch").alias("sketch")))
    classes = stored(classes, "near-duplicates")
    kinds = classes.select(F.col("class_id").alias("id"), "n_shingles", "sketch")
    together = dealt_in_blocks(_bands(kinds), "band", SKETCHES_AT_ONCE).select("id", "block")
    groups = components(linked_within(together.join(kinds, "id"), _compare_sketches), "near-duplicates")
    groups = groups.union(groups.select("component", "component").distinct())
    full = _full_sets(texts, groups.select("id", F.col("component").alias("group")))
    confirmed = components(linked_within(dealt_in_blocks(
        stored(full.dropDuplicates(["id"]), "near-duplicates"), "group", SETS_AT_ONCE), _compare_sets),
        "near-duplicates")
    members = sketches.where("n_shingles > 0").join(
        classes.select("set_hash", "n_shingles", "class_id"), ["set_hash", "n_shingles"])
    linked = members.join(confirmed.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    alone = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return (linked.union(alone).groupBy(F.col("id").alias("doc_id"))
            .agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all its columns.

    Rows without a doc_id take part and give way to those with one. Of repeated rows one is left.
    """
    by_content = F.shiftrightunsigned(F.xxhash64(F.struct(*documents.columns)), 2) + F.lit(1 << 62)
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), by_content).alias("key"),
                            F.struct(*documents.columns).alias("row"))
    copies = (near_duplicate_components(rows.select(F.col("key").alias("doc_id"), "row.text"))
              .where("not kept").select(F.col("doc_id").alias("key")))
    left = rows.join(copies, "key", "left_anti")
    repeated = stored(rows.groupBy("key").count().where("count > 1").select("key"), "near-duplicates")
    return (left.join(repeated, "key", "left_anti")
            .union(left.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select("row.*"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicate_components(read_corpus(spark, tables_dir, "documents"))
