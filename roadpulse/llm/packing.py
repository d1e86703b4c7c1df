"""Pack documents into training sequences of fixed size by conflict-constrained best fit.

A sequence never holds two documents of one source or of one group of near duplicates. Open
sequences are kept in order of the space they have left, each with bitmaps of its sources and
groups; the search starts at the tightest one that a document fits and goes on until one is
compatible. Only ids, sizes and keys are dealt out, to many independent shares of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.near_duplicates import near_duplicate_components
from roadpulse.llm.tables import read_corpus, stored

#: Bytes of a sequence: about 2,048 tokens.
CAPACITY = 8192
#: Pieces packed together in one share, on average.
SHARE = 8192


class _Sequences:
    """Open sequences by space left, with the sources and groups each one holds."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.count = capacity, 0
        self.by_space: dict[int, dict[tuple[int, int], list[int]]] = {}
        self.spaces = 0

    def _put(self, space: int, held: tuple[int, int], sequence: int) -> None:
        if space:
            self.by_space.setdefault(space, {}).setdefault(held, []).append(sequence)
            self.spaces |= 1 << space

    def place(self, size: int, source: int, group: int) -> int:
        """Put a piece into the tightest compatible sequence, or a new one; returns its number."""
        left = self.spaces >> size
        space = size
        while left:
            step = (left & -left).bit_length() - 1
            space += step
            here = self.by_space[space]
            for held in here:
                if not held[0] & source and not held[1] & group:
                    sequence = here[held].pop()
                    if not here[held]:
                        del here[held]
                    if not here:
                        self.spaces ^= 1 << space
                    self._put(space - size, (held[0] | source, held[1] | group), sequence)
                    return sequence
            left >>= step + 1
            space += 1
        self.count += 1
        self._put(self.capacity - size, (source, group), self.count - 1)
        return self.count - 1


def _packed(sizes: np.ndarray, sources: list, groups: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence numbers of one share's pieces, largest pieces first."""
    sequences = _Sequences(capacity)
    bits = {source: 1 << k for k, source in enumerate(dict.fromkeys(x for x in sources if x is not None))}
    _, index, count = np.unique(groups, return_inverse=True, return_counts=True)
    shared = {k: 1 << n for n, k in enumerate(np.flatnonzero(count > 1).tolist())}
    out = np.zeros(len(sizes), np.int64)
    for k in np.argsort(-sizes, kind="stable").tolist():
        out[k] = sequences.place(int(sizes[k]), bits.get(sources[k], 0), shared.get(int(index[k]), 0))
    return out


def pack(documents: DataFrame, size: Column, group: Column, capacity: int = CAPACITY) -> DataFrame:
    """Assign every document to sequences: doc_id, piece, at, size and sequence.

    ``size`` is a document's length in the unit of ``capacity`` and ``group`` the key of
    documents that must not meet. Longer documents are cut: all pieces but the last fill a
    sequence of their own. Empty documents (null or zero size) take no space and appear in no
    sequence. Null sources and groups conflict with nothing; repeated rows are packed each on
    their own, in different sequences if they share a group. ``at`` is a piece's first position
    in its document.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                            size.cast("long").alias("whole"), group.cast("long").alias("group")).where("whole > 0")
    pieces = F.sequence(F.lit(0).cast("long"), F.floor((F.col("whole") - 1) / capacity).cast("long"))
    pieces = rows.withColumn("piece", F.explode(pieces)).withColumn("at", F.col("piece") * capacity) \
        .withColumn("size", F.least(F.lit(capacity), F.col("whole") - F.col("at")))
    full = pieces.where(F.col("size") == capacity).select(
        "doc_id", "piece", "at", "size",
        F.concat_ws("-", F.lit("full"), F.col("doc_id").cast("string"), F.hex(F.xxhash64("source", "whole", "group")),
                    F.col("piece").cast("string")).alias("sequence"))
    rest = pieces.where(F.col("size") < capacity)
    shares = max(1, -(-documents.count() // SHARE))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None and len(held) else table
            keys = held["share"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield from _sequences_of(held.slice(0, last), capacity)
            held = held.slice(last)
        if held is not None:
            yield from _sequences_of(held, capacity)

    dealt = (rest.withColumn("share", F.pmod(F.xxhash64("doc_id", "group", "size"), F.lit(shares)).cast("int"))
             .repartition(min(shares, partitions), "share").sortWithinPartitions("share", F.desc("size"), "doc_id"))
    return dealt.select("doc_id", "piece", "at", "size", "source", "group", "share").mapInArrow(
        packed, "doc_id long, piece long, at long, size long, sequence string").union(full)


def _sequences_of(table: pa.Table, capacity: int) -> Iterator[pa.RecordBatch]:
    shares = table["share"].to_numpy()
    borders = np.flatnonzero(np.diff(shares, prepend=-1, append=-1)) if len(shares) else []
    for first, last in zip(borders[:-1], borders[1:]):
        part = table.slice(first, last - first).combine_chunks()
        own = _own_groups(part["group"])
        numbers = _packed(part["size"].to_numpy(), part["source"].to_pylist(), own, capacity)
        names = pa.array([f"{shares[first]}-{number}" for number in numbers.tolist()], pa.string())
        yield from pa.table({**{c: part[c] for c in ("doc_id", "piece", "at", "size")},
                             "sequence": names}).to_batches()


def _own_groups(groups: pa.ChunkedArray) -> np.ndarray:
    """Group keys with a different one for each null."""
    known = np.array(groups.is_valid().to_pylist(), bool)
    values = groups.fill_null(0).to_numpy().copy()
    _, values = np.unique(values, return_inverse=True)
    values[~known] = len(values) + np.arange((~known).sum())
    return values


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack texts by their UTF-8 length; near duplicates must not meet.

    Texts without words and rows without a doc_id belong to no group of near duplicates; of
    those, texts equal but for case and white space must not meet.
    """
    lowered = documents.select("doc_id", F.lower("text").alias("text"))
    groups = near_duplicate_components(lowered).where("n_shingles > 0").select(
        F.col("doc_id").alias("_id"), "component_id")
    same = F.xxhash64(F.lower(F.regexp_replace("text", r"\s+", " ")))
    sized = documents.select(F.col("doc_id").cast("long"), "source", F.octet_length("text").alias("size"),
                             F.when(F.col("text").isNotNull(), same).alias("same"))
    keyed = stored(sized.join(groups, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "source", "size", F.coalesce("component_id", "same").alias("group")), "packing")
    return pack(keyed, F.col("size"), F.col("group"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence of every piece of every document."""
    return pack_documents(read_corpus(spark, tables_dir, "documents"))
