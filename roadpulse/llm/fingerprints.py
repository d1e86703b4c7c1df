"""Homomorphic fingerprints of documents.

Each paragraph (line) is hashed to a wide vector and a document's fingerprint is the sum of its
paragraphs' vectors modulo 2**32. Paragraph order does not matter, and paragraphs can be added
to or taken from a fingerprint without the text.

The first lanes are a cryptographic hash of each paragraph: equal fingerprints mean equal
paragraphs. The others add 1 or -1 for each run of eight bytes inside a paragraph, so the angle
between two documents' lanes estimates how much text they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_corpus
from roadpulse.llm.words import letter_values, mixed

EXACT_LANES, LIKENESS_LANES, GRAM = 16, 128, 8
BLOCK = 1 << 18
_LINE_END = 10


def fingerprint(text: str) -> np.ndarray:
    """The fingerprint of a text: unsigned 32-bit lanes, all zero for an empty text."""
    data = text.encode("utf-8", "surrogatepass")
    digests = b"".join(blake2b(line, digest_size=4 * EXACT_LANES).digest()
                       for line in data.split(b"\n") if line)
    exact = np.frombuffer(digests, "<u4").reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint64)
    likeness = np.zeros(LIKENESS_LANES, np.int64)
    raw, letters = np.frombuffer(data, np.uint8), letter_values()
    for at in range(0, len(raw), BLOCK):
        count = min(BLOCK, len(raw) - at)
        block = np.full(count + GRAM - 1, _LINE_END, np.uint8)
        part = raw[at:at + len(block)]
        block[:len(part)] = part
        values = np.where(block == _LINE_END, np.uint64(0), letters[block])
        total, inside = values[:count].copy(), block[:count] != _LINE_END
        starts = inside.copy()
        for k in range(1, GRAM):
            inside = inside & (block[k:k + count] != _LINE_END)
            total *= np.uint64(0x9E3779B97F4A7C15)
            total += values[k:k + count] * inside
        hashes = mixed(total[starts])
        lanes = (hashes & np.uint64(2 * LIKENESS_LANES - 1)).astype(np.int64)
        counts = np.bincount(lanes, minlength=2 * LIKENESS_LANES)
        likeness += counts[:LIKENESS_LANES] - counts[LIKENESS_LANES:]
    return np.concatenate([exact, likeness.astype(np.uint64)]).astype(np.uint32)


def added(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The fingerprint of two texts' paragraphs together."""
    return one + other


def removed(whole: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The fingerprint of what is left when ``part``'s paragraphs are deleted."""
    return whole - part


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """How much text two fingerprints share: 1 for equal ones, about 0 for unrelated ones."""
    if np.array_equal(one, other):
        return 1.0
    a, b = (x[EXACT_LANES:].astype(np.int32).astype(np.float64) for x in (one, other))
    size = a @ a + b @ b
    return float(np.clip(2 * (a @ b) / size, 0, 1)) if size else 0.0


def as_text(lanes: np.ndarray) -> str:
    return lanes.astype("<u4").tobytes().hex()


def _with_successors(documents: DataFrame) -> DataFrame:
    """Documents dealt out by id range, each range followed by the next one's first document.

    The ranges' first ids are the only thing sent to the driver. In the result, the rows of a
    range are neighbours in ascending order and ``guest`` marks the copy that closes it.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col("doc_id"), F.lit(-2**63)).cast("long")
    ids = documents.select(order.alias("at")).repartitionByRange(4 * partitions, "at")
    firsts = sorted(row["at"] for row in ids.groupBy(F.spark_partition_id().alias("part"))
                    .agg(F.min("at").alias("at")).collect())
    starts = np.array(firsts or [0], np.int64)

    @F.pandas_udf("int")
    def range_of(at):
        import pandas as pd
        return pd.Series(np.searchsorted(starts, at.to_numpy(), side="right") - 1)

    count = len(starts)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                            order.alias("at")).withColumn("part", range_of("at"))
    opens = F.col("at").isin([int(x) for x in starts]) if count <= 1000 else \
        F.array_contains(F.lit([int(x) for x in starts]), F.col("at"))
    before = F.pmod(F.col("part") - 1, F.lit(count))
    places = F.when(opens, F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("guest")),
                                   F.struct(before.alias("part"), F.lit(True).alias("guest")))) \
        .otherwise(F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))))
    return (rows.select("doc_id", "text", "at", F.explode(places).alias("place"))
            .select("place.part", "place.guest", "at", "doc_id", "text")
            .repartition(partitions, "part").sortWithinPartitions("part", "guest", "at", "text"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, its successor by id, and a version edited with its text.

    The edited text replaces the last quarter of the code points by as many from the start of
    the next document (after the last comes the first). Null texts are empty, null ids come
    first, and rows with the same id follow each other by text. An empty table gives no rows.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for part, guest, doc_id, text in zip(*(batch.column(c).to_pylist() for c in
                                                   ("part", "guest", "doc_id", "text"))):
                own = fingerprint(text)
                if held and held[0] == part and not held[1]:
                    out.append(_row(*held[2:], text, own))
                held = part, guest, doc_id, text, own
            yield pa.RecordBatch.from_pylist(out, _RESULT)

    ordered = _with_successors(documents).select("part", "guest", "doc_id", "text")
    return ordered.mapInArrow(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _row(doc_id: int | None, text: str, own: np.ndarray, following: str, next_one: np.ndarray) -> dict:
    cut = len(text) // 4
    edited = text[:len(text) - cut] + following[:cut]
    changed = fingerprint(edited)
    return {"doc_id": doc_id, "n_chars": len(text),
            "edited_sha256": sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": as_text(own), "edited_fingerprint": as_text(changed),
            "near_edited": likeness(own, changed), "near_next": likeness(own, next_one)}


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with both likenesses."""
    return compare_with_edits(read_corpus(spark, tables_dir, "documents"))
