"""Toxicity scores from expressions that toxic documents hold more often than ordinary ones.

Expressions are five-byte runs of lower-cased text, so that inflected or compounded insults are
caught by the parts they share. For each one the labelled documents of either class that hold it
are counted. What its toxic count exceeds the expected one by, after a discount, gives its weight;
rare and ordinary expressions weigh nothing. A document's evidence is the sum of its weights per
unit of length, so a long text needs as dense a run of insults as a short one. Several discounts
are tried, and the one that separates the labelled rows best is kept.

Every expression is counted under its own five bytes, in a table that grows with the corpus. Only
those with a weight are handed to the tasks that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_corpus, stored
from roadpulse.llm.words import slices, utf8

GRAM = 5
#: Bytes of text looked at together, and distinct expressions a task holds before it hands them on.
BLOCK, HELD = 1 << 20, 1 << 21
#: Added to every length, so that a single hit in a very short text isn't a high rate.
LEAST_LENGTH = 300
#: Labelled rows used for fitting; a larger table is sampled evenly by hash to about this many.
MAX_LABELLED = 1_000_000
THRESHOLD = 0.7
#: Discounts tried, as multiples of the shared count; on a tie the first is kept.
DISCOUNTS = (4.0, 3.0, 2.0, 1.5)
#: Bins of the evidence from which the cut is chosen.
BINS_PER_UNIT, MOST_EVIDENCE = 200, 10.0


_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_MARK_BITS = 22


def _expressions(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, text of each expression from there on, expressions) for ~1 MB of whole texts at a time."""
    at = 0
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", BLOCK):
        offsets, data = utf8(part.column(0))
        letters = _LOWER[data]
        found = np.zeros(max(0, len(data) - GRAM + 1), np.uint64)
        for k in range(GRAM):
            found <<= np.uint64(8)
            found |= letters[k:k + len(found)]
        owner = np.repeat(np.arange(len(part)), np.diff(offsets))
        inside = owner[:len(found)] == owner[GRAM - 1:]
        yield at, owner[:len(found)][inside], found[inside]
        at += len(part)


def _marks(expressions: np.ndarray) -> np.ndarray:
    return (expressions * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _MARK_BITS)


def _evidence(texts: pa.Array, expressions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logarithm of one plus the summed weights per thousand bytes, for each text.

    ``expressions`` are sorted; ``weights`` are those of one model, or a row for each of several.
    """
    models = np.atleast_2d(weights)
    sums = np.zeros((len(models), len(texts)))
    known = np.zeros(1 << _MARK_BITS, bool)
    known[_marks(expressions)] = True
    for first, owner, found in _expressions(texts) if len(expressions) else ():
        likely = np.flatnonzero(known[_marks(found)])
        at = np.minimum(np.searchsorted(expressions, found[likely]), len(expressions) - 1)
        same = expressions[at] == found[likely]
        rows = owner[likely[same]]
        for own, weight in zip(sums, models):
            added = np.bincount(rows, weights=weight[at[same]])
            own[first:first + len(added)] += added
    rate = 1000 * sums / (np.diff(utf8(texts)[0]) + LEAST_LENGTH)
    return np.log1p(np.maximum(rate, 0)).reshape(*weights.shape[:-1], len(texts))


def _training_labels(labels: DataFrame, trains: F.Column) -> tuple[np.ndarray, np.ndarray]:
    """Ids and toxic flags of the labelled rows to learn from, sorted by id."""
    rows = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & trains)
            .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, MAX_LABELLED / max(1, labels.count()))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    table = rows.orderBy("doc_id").toArrow()
    return (table["doc_id"].to_numpy().astype(np.int64),
            table["toxic"].to_numpy().astype(np.int64) == 1)


def _labelled(batch: pa.RecordBatch, ids: np.ndarray,
              toxic: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts of a batch that have a training label, and whether each is toxic."""
    own = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
    at = np.minimum(np.searchsorted(ids, own), max(0, len(ids) - 1))
    known = (ids[at] == own) & batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False) \
        if len(ids) else np.zeros(len(own), bool)
    return batch.column("text").filter(pa.array(known)), toxic[at[known]] if len(ids) else known[:0]


def fit(documents: DataFrame, labels: DataFrame,
        trains: F.Column | None = None) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn the telling expressions, their weights and the evidence that separates the classes.

    ``labels`` has doc_id and toxic (1 or 0; null rows are ignored); ``trains`` selects the
    labelled rows to learn from. Without toxic or without ordinary rows nothing has a weight.
    """
    spark = documents.sparkSession
    trains = F.lit(True) if trains is None else trains
    known = spark.sparkContext.broadcast(_training_labels(labels, trains))
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every, index = np.unique(np.concatenate([keys, *waiting]), return_inverse=True)
            added = np.concatenate([counts, np.ones(len(index) - len(counts), np.int64)])
            return every, np.bincount(index, weights=added, minlength=len(every)).astype(np.int64)

        def rows() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(keys), 100_000):
                part = keys[at:at + 100_000]
                yield pa.RecordBatch.from_pydict({
                    "expression": (part >> np.uint64(1)).astype(np.int64),
                    "is_toxic": (part & np.uint64(1)).astype(bool), "n": counts[at:at + 100_000]})

        for batch in batches:
            chosen, toxic = _labelled(batch, *known.value)
            for first, owner, found in _expressions(chosen):
                once = np.unique(owner.astype(np.uint64) << np.uint64(8 * GRAM) | found)
                kind = toxic[first + (once >> np.uint64(8 * GRAM)).astype(np.int64)]
                waiting.append((once & np.uint64((1 << 8 * GRAM) - 1)) << np.uint64(1) | kind.astype(np.uint64))
                if sum(map(len, waiting)) > HELD:
                    (keys, counts), waiting = merged(), []
                    if len(keys) > HELD:
                        yield from rows()
                        keys, counts = keys[:0], counts[:0]
        keys, counts = merged()
        yield from rows()

    counts = stored(texts.mapInArrow(count, "expression long, is_toxic boolean, n long").groupBy("expression")
                    .agg(F.sum(F.when(F.col("is_toxic"), F.col("n")).otherwise(0)).alias("toxic"),
                         F.sum(F.when(F.col("is_toxic"), 0).otherwise(F.col("n"))).alias("ordinary")), "toxicity")
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).first()
    share = (total.toxic or 0) / max(1, (total.toxic or 0) + (total.ordinary or 0))
    least = 3 + min(DISCOUNTS) * share * (F.col("toxic") + F.col("ordinary"))
    telling = counts.where((F.col("toxic") > least) | (F.col("ordinary") * share > least * (1 - share))) \
        .where(F.lit(0 < share < 1)).orderBy("expression").toArrow()
    expressions = telling["expression"].to_numpy().astype(np.uint64)
    models = np.stack([_ratios(telling["toxic"].to_numpy(), telling["ordinary"].to_numpy(), share, discount)
                       for discount in DISCOUNTS])
    tried = spark.sparkContext.broadcast((expressions, models))

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, is_toxic = _labelled(batch, *known.value)
            for model, evidence in enumerate(_evidence(chosen, *tried.value)):
                found = np.clip(evidence, 0, MOST_EVIDENCE)
                yield pa.RecordBatch.from_pydict({
                    "model": np.full(len(found), model, np.int32),
                    "bin": np.floor(found * BINS_PER_UNIT).astype(np.int32), "toxic": is_toxic})

    histogram = (texts.mapInArrow(bins, "model int, bin int, toxic boolean")
                 .groupBy("model", "bin", "toxic").count())
    found = np.zeros((len(models), 2, int(MOST_EVIDENCE * BINS_PER_UNIT) + 1))
    for row in histogram.collect():
        found[row["model"], int(row["toxic"]), row["bin"]] = row["count"]
    cuts = [_cut(toxic_rows, ordinary_rows) for ordinary_rows, toxic_rows in found]
    best = int(np.argmax([quality for _, quality in cuts]))
    return expressions, models[best], cuts[best][0]


def _ratios(toxic: np.ndarray, ordinary: np.ndarray, share: float, multiple: float) -> np.ndarray:
    """Weights of expressions: by how much their counts exceed those expected at the toxic ``share``."""
    if not len(toxic):
        return np.zeros(0)
    shared = (toxic + ordinary) * share
    discount = 3 + multiple * shared
    kept = np.maximum(toxic - discount, 0)
    kept_ordinary = np.maximum(ordinary * share / (1 - share) - discount, 0)
    return np.log((kept + shared + 1) / (kept_ordinary + shared + 1))


def _cut(toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """The evidence at which toxic and ordinary training rows separate best, and the F1 there."""
    if not toxic.any():
        return MOST_EVIDENCE, 0.0
    caught, wrong = np.cumsum(toxic[::-1])[::-1], np.cumsum(ordinary[::-1])[::-1]
    quality = 2 * caught / (caught + wrong + toxic.sum())
    quality[0] = 0
    best = np.flatnonzero(quality == quality.max())
    return float((best[0] + best[-1]) / 2 + 0.5) / BINS_PER_UNIT, float(quality.max())


def score(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 if score >= 0.7, else 0) of every document.

    Null, empty and very short texts carry no evidence and score near 0. Repeated rows are
    scored alike; an empty table gives no rows; other columns are ignored.
    """
    *weights, cut = model
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    logit = np.log(THRESHOLD / (1 - THRESHOLD))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _evidence(batch.column("text"), *shared.value)
            steep = 4 * (found / cut - 1)
            value = 1 / (1 + np.exp(-np.clip(steep + logit, -30, 30)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "score": value,
                "predicted": (found >= cut).astype(np.int32)})

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(scored, "doc_id long, score double, predicted int")
            .withColumn("score", F.when(F.col("predicted") == 1, F.greatest("score", F.lit(THRESHOLD)))
                        .otherwise(F.least("score", F.lit(np.nextafter(THRESHOLD, 0).item())))))


def kept(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """The documents whose evidence stays below the model's cut, with all their columns."""
    *weights, cut = model
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_evidence(batch.column("text"), *shared.value) < cut))

    return documents.mapInArrow(clean, documents.schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The third of all ids that is never learned from: crc32 of the id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with models learned from the labelled rows that are not held out."""
    documents = read_corpus(spark, tables_dir, "documents")
    model = fit(documents, read_corpus(spark, tables_dir, "labels"), ~held_out())
    return (score(documents, model)
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))
