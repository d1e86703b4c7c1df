"""Remove every stretch of text that also stands somewhere else, to the byte.

A byte goes if a string of 200 bytes around it starts anywhere else in the corpus. To find these
strings without comparing everything with everything:

1. Each 200-byte window is filed under its anchor, the 40-byte run in it with the smallest hash.
   Equal windows have equal anchors, and neighbouring windows mostly share one.
2. Runs of windows whose anchor is unique can't be repeated. If the whole stretch that a run
   covers stands elsewhere too, all its windows are repeated. Both take only counts of hashes.
3. What is left is where copies begin and end. There (and in one example of each repeated
   stretch with the same anchor) windows are compared in sixteens, which
   share a core: its hash brings equal cores together, and sorting the suffixes of the few bytes
   around it shows which windows agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.groups import dealt_in_blocks
from roadpulse.llm.suffixes import suffix_array
from roadpulse.llm.tables import read_corpus, stored
from roadpulse.llm.words import mixed, powers, slices, utf8

WINDOW, ANCHOR, TOGETHER = 200, 40, 16
#: Bytes around one core are sorted together for at most about so many texts.
AT_ONCE = 4096
BLOCK = 1 << 18
_CORE = WINDOW - TOGETHER + 1
_BYTES = mixed(np.arange(5001, 5257, dtype=np.uint64))


class _Hashed:
    """Hashes of any stretch of a byte string, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mixed((self.sums[last] - self.sums[first]) * self.down[first])


def _anchors(hashes: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` windows the first place of the smallest hash in it."""
    width = WINDOW - ANCHOR + 1
    best, reach = np.arange(len(hashes)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:len(best) - step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        reach += step
    return best[:count]


def _runs(offsets: np.ndarray, data: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """Runs of windows with one anchor: text number, first and last window, anchor, both hashes."""
    for at in range(0, max(0, len(data) - WINDOW + 1), BLOCK):
        block = data[at:at + BLOCK + WINDOW - 1]
        count = len(block) - WINDOW + 1
        hashed = _Hashed(block)
        starts = np.arange(len(block) - ANCHOR + 1)
        anchors = _anchors(hashed.of(starts, starts + ANCHOR), count)
        text = np.searchsorted(offsets, at + np.arange(count), side="right") - 1
        inside = at + np.arange(count) + WINDOW <= offsets[text + 1]
        begins = np.ones(count, bool)
        begins[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(begins)
        last = np.append(first[1:], count) - 1
        first, last = first[inside[first]], last[inside[first]]
        anchor, own = anchors[first], text[first]
        place = (anchor - first).astype(np.uint64)
        yield {"text": own, "first": at + first - offsets[own], "last": at + last - offsets[own],
               "at": at + anchor - offsets[own], "anchor": hashed.of(anchor, anchor + ANCHOR),
               "stretch": mixed(hashed.of(first, last + WINDOW) + place * np.uint64(1 << 32)
                                + (last - first).astype(np.uint64))}


def _window_runs(texts: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 22):
                ids = batch.column("id").to_numpy()
                for run in _runs(*utf8(batch.column("text"))):
                    yield pa.RecordBatch.from_pydict({
                        "id": ids[run["text"]], "first": run["first"], "last": run["last"], "at": run["at"],
                        "anchor": run["anchor"].view(np.int64), "stretch": run["stretch"].view(np.int64)})

    return texts.mapInArrow(rows, "id long, first long, last long, at long, anchor long, stretch long")


def _repeated(hashes: DataFrame, column: str) -> DataFrame:
    return hashes.groupBy(column).agg(F.count("*").alias("_n")).where("_n > 1").select(column)


def _borders(texts: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Sixteens of windows with their core's hash and the bytes around it, for unsettled runs."""
    own = unsettled.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "last", "at"))).alias("runs"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                out: dict[str, list] = {"id": [], "start": [], "core": [], "left": [], "right": []}
                for doc_id, text, runs in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "runs"))):
                    _sixteens(doc_id, text.encode("utf-8", "surrogatepass"), runs, out)
                yield pa.RecordBatch.from_pydict(
                    {"id": pa.array(out["id"], pa.int64()), "start": pa.array(out["start"], pa.int64()),
                     "core": pa.array(out["core"], pa.int64()), "left": pa.array(out["left"], pa.binary()),
                     "right": pa.array(out["right"], pa.binary())})

    return texts.join(own, "id").mapInArrow(
        rows, "id long, start long, core long, left binary, right binary")


def _sixteens(doc_id: int, data: bytes, runs: list[dict], out: dict[str, list]) -> None:
    """A sixteen's windows start up to 15 bytes before its core; ``start`` is where the core starts."""
    cores, sides = [], []
    for run in runs:
        nearest, farthest = run["at"] - run["last"], run["at"] - run["first"]
        for part in range(nearest // TOGETHER, farthest // TOGETHER + 1):
            core = run["at"] - part * TOGETHER
            low = max(nearest - part * TOGETHER, 0)
            high = min(farthest - part * TOGETHER, TOGETHER - 1)
            cores.append(core)
            sides.append((data[core - high:core], data[core + _CORE:core + _CORE + TOGETHER - 1 - low]))
    if not cores:
        return
    # Only the bytes that the cores cover are hashed, block by block, so long texts cost no more.
    starts = np.array(cores)
    order = np.argsort(starts, kind="stable")
    hashes = np.zeros(len(starts), np.uint64)
    raw = np.frombuffer(data, np.uint8)
    at = 0
    while at < len(order):
        base = starts[order[at]]
        end = int(np.searchsorted(starts[order], base + BLOCK))
        here = order[at:end]
        hashed = _Hashed(raw[base:starts[here[-1]] + _CORE])
        hashes[here] = hashed.of(starts[here] - base, starts[here] - base + _CORE)
        at = end
    out["id"] += [doc_id] * len(cores)
    out["start"] += cores
    out["core"] += hashes.view(np.int64).tolist()
    out["left"] += [left for left, _ in sides]
    out["right"] += [right for _, right in sides]


def repeated_windows(cores: list[int], lefts: list[bytes], rights: list[bytes]) -> np.ndarray:
    """For each row the windows found twice, as a matrix: column k starts k bytes before the core.

    A window is sixteen symbols of left bytes, core and right bytes. Sorted suffixes that agree
    in sixteen symbols stand next to each other.
    """
    found = np.zeros((len(cores), TOGETHER), bool)
    if len(cores) < 2:
        return found
    _, names = np.unique(np.array(cores), return_inverse=True)
    symbols, row, before = [], [], []
    for k, (left, right) in enumerate(zip(lefts, rights)):
        symbols += [*(b + 2 for b in left), int(names[k]) + 258, *(b + 2 for b in right), 1]
        row += [k] * (len(left) + len(right) + 2)
        before += range(len(left), -len(right) - 2, -1)
    text = np.array([*symbols, 0])
    order = suffix_array(text)
    padded = np.concatenate([text, np.zeros(TOGETHER, np.int64)])
    same, whole = np.ones(len(order) - 1, bool), np.ones(len(order), bool)
    for k in range(TOGETHER):
        symbol = padded[order + k]
        same &= symbol[1:] == symbol[:-1]
        whole &= symbol > 1
    same &= whole[1:]
    agree = np.zeros(len(order), bool)
    agree[1:] |= same
    agree[:-1] |= same
    starts = order[agree]
    before = np.array([*before, -1])[starts]
    own = np.array([*row, 0])[starts]
    at_core = (before >= 0) & (before < TOGETHER)
    found[own[at_core], before[at_core]] = True
    return found


def _agreeing(borders: DataFrame) -> DataFrame:
    """(id, first, last): runs of repeated windows among unsettled ones."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None and len(held) else table
            keys = held["block"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if last >= AT_ONCE:
                yield _found(held.slice(0, last))
                held = held.slice(last)
        if held is not None and len(held):
            yield _found(held)

    dealt = dealt_in_blocks(borders, "core", AT_ONCE)
    return (dealt.select("block", "id", "start", "left", "right").repartition("block")
            .sortWithinPartitions("block", "left", "right")
            .mapInArrow(rows, "id long, first long, last long"))


def _found(table: pa.Table) -> pa.RecordBatch:
    """Settle equal surroundings at once; sort the suffixes of the others, in parts of whole cores."""
    keys = table["block"].to_pylist()
    lefts, rights = table["left"].to_pylist(), table["right"].to_pylist()
    surroundings = list(zip(keys, lefts, rights))
    new = np.array([k == 0 or surroundings[k] != surroundings[k - 1] for k in range(len(keys))])
    distinct = np.cumsum(new) - 1
    firsts = np.flatnonzero(new)
    copies = np.bincount(distinct)
    of_key = np.array(keys)[firsts]
    found = np.zeros((len(firsts), TOGETHER), bool)
    for k in np.flatnonzero(copies > 1):
        left, right = lefts[firsts[k]], rights[firsts[k]]
        found[k, TOGETHER - 1 - len(right):len(left) + 1] = True
    alone = np.searchsorted(of_key, of_key, side="right") - np.searchsorted(of_key, of_key) == 1
    unsettled = np.flatnonzero(~alone)
    at = 0
    while at < len(unsettled):
        end = min(at + AT_ONCE, len(unsettled))
        while end < len(unsettled) and of_key[unsettled[end]] == of_key[unsettled[end - 1]]:
            end += 1
        part = unsettled[at:end]
        found[part] |= repeated_windows(of_key[part].tolist(), [lefts[firsts[k]] for k in part],
                                        [rights[firsts[k]] for k in part])
        at = end
    row, before = np.nonzero(found[distinct])
    starts = table["start"].to_numpy()[row] - before
    return pa.RecordBatch.from_pydict({"id": table["id"].to_numpy()[row], "first": starts, "last": starts})


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(id, first, last): runs of windows that stand more than once in (id, text)."""
    runs = _window_runs(texts)
    anchors = stored(_repeated(runs, "anchor"), "repeated-text")
    shared = stored(runs.join(anchors, "anchor"), "repeated-text")
    stretches = stored(_repeated(shared, "stretch").withColumn("settled", F.lit(True)), "repeated-text")
    shared = stored(shared.join(stretches, "stretch", "left"), "repeated-text")
    unsettled = shared.where("settled is null").select("id", "first", "last", "at", "anchor")
    # Windows of unsettled runs may also stand inside settled ones: one of each kind is enough.
    examples = (shared.where("settled").groupBy("stretch")
                .agg(F.min(F.struct("id", "first", "last", "at", "anchor")).alias("one")).select("one.*")
                .join(unsettled.select("anchor").distinct(), "anchor", "left_semi")
                .select("id", "first", "last", "at", "anchor"))
    borders = stored(_borders(texts, unsettled.union(examples)), "repeated-text")
    return shared.where("settled").select("id", "first", "last").union(_agreeing(borders))


def remove_repeated(documents: DataFrame) -> DataFrame:
    """doc_id, text without repeated stretches (as bytes), n_bytes, n_removed and n_spans.

    Null texts are empty; texts under 200 bytes lose nothing. Rows with a null doc_id are left
    out, and a doc_id must not stand in two rows with different texts. Other columns are ignored.
    """
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_runs(texts).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 22):
                out = [_cut(doc_id, text.encode("utf-8", "surrogatepass"), own or [])
                       for doc_id, text, own in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "runs")))]
                yield pa.RecordBatch.from_pylist(out, _CUT)

    return texts.join(runs, "id", "left").mapInArrow(
        rows, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


_CUT = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()),
                  ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def _cut(doc_id: int, data: bytes, runs: list[dict]) -> dict:
    kept, at, spans = [], 0, 0
    for first, last in sorted((run["first"], run["last"] + WINDOW) for run in runs):
        if first > at or not spans:
            kept.append(data[at:first])
            spans += 1
        at = max(at, last)
    kept.append(data[at:])
    left = b"".join(kept)
    return {"doc_id": doc_id, "kept": left, "n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": spans}


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without repeated text: sizes and the SHA-256 of the rest."""
    return (remove_repeated(read_corpus(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
