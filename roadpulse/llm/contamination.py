"""Find passages of benchmark items in documents, also where some words were changed.

Random walks embed a text so that edit distance becomes Hamming distance: at each step the walk
notes the word it stands on and moves on or stays, as a random bit of that word says. After an
inserted or missing word two walks soon meet again. Hashes of a few sampled steps then agree for
similar texts. They are taken at every word of every document and looked up among those of the
items; several walks and samples make a miss unlikely. Each hit is confirmed by the exact edit
distance over the whole item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_corpus
from roadpulse.llm.words import ALPHANUMERIC, hash_words, mixed, shingles, slices

STEPS = 24
#: Items of at least so many words are looked up by longer samples, which fewer other texts share.
LONG = 15
#: The last words of an item from which no walk starts.
LEAST_LEFT = 5
#: Shorter items count where they stand word for word, and are too common to reject a document for.
MIN_WORDS = 8
#: Greatest edit distance in words, as a share of the item's words.
MOST_EDITED = 0.25
#: Of the item's next twelve words after a hit, this share must stand within two words of its place.
LEAST_COMMON = 7 / 12
#: Items looked up in one pass over the documents; more items take more passes.
ITEMS_AT_ONCE = 20_000
_TABLE_BITS = 20
#: Words embedded at a time: few enough for a processor's cache.
BLOCK = 1 << 13


def _steps(walks: int, sampled: int, reach: tuple[int, ...]) -> np.ndarray:
    """The steps that each hash samples: for each walk, once within each number of steps in ``reach``.

    They are three apart at least, since a walk that stays would repeat a word.
    """
    random = np.random.default_rng(7)
    apart = 3 * np.arange(sampled)
    return np.array([[np.sort(random.choice(most - apart[-1], sampled, replace=most - apart[-1] < sampled)) + apart
                      for most in reach] for _ in range(walks)])


LONG_SAMPLES, SHORT_SAMPLES = _steps(3, 4, (14, 17, 20, 24)), _steps(4, 3, (8, 10, 14, 20))


def embedded(words: np.ndarray, starts: np.ndarray, samples: np.ndarray) -> Iterator[np.ndarray]:
    """For each walk and sample, a hash of the sampled words for the text from each start on."""
    ended = np.concatenate([words, np.zeros(STEPS + 1, np.uint64)])
    for walk, own in enumerate(samples):
        bits = mixed(ended + np.uint64((walk + 1) * 0x9E3779B97F4A7C15 % 2**64))
        at = starts.copy()
        hashes = [np.full(len(starts), walk * len(own) + k + 1, np.uint64) for k in range(len(own))]
        for step in range(int(own.max()) + 1):
            sampling = [k for k in range(len(own)) if step in own[k]]
            word = ended[at] if sampling else None
            for k in sampling:
                hashes[k] ^= word
                hashes[k] *= np.uint64(0xD6E8FEB86659FD93)
                hashes[k] ^= hashes[k] >> np.uint64(32)
            at += ((bits[at] >> np.uint64(step)) & np.uint64(1)).view(np.int64)
        yield from hashes


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edits (in words) that turn ``item`` into some part of ``text``, and where it ends."""
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        best = np.concatenate([[k], best])
        row = np.minimum.accumulate(best - columns) + columns
    end = int(row.argmin())
    return int(row[end]), end


class _Items:
    """Embedded benchmark items: hash, item and the word of the item at which it was taken."""

    def __init__(self, ids: np.ndarray, words: list[np.ndarray], samples: np.ndarray) -> None:
        self.ids, self.words, self.samples = ids, words, samples
        keys, items, places = [], [], []
        for item, own in enumerate(words):
            starts = np.arange(max(1, len(own) - LEAST_LEFT))
            for hashes in embedded(own, starts, samples):
                keys.append(hashes)
                items.append(np.full(len(starts), item))
                places.append(starts)
        keys = np.concatenate(keys or [np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.items = np.concatenate(items or [np.zeros(0, np.int64)])[order]
        self.places = np.concatenate(places or [np.zeros(0, np.int64)])[order]
        self.begins = np.cumsum([0, *(len(own) + STEPS for own in words)])
        self.flat = np.concatenate([np.append(own, np.ones(STEPS, np.uint64)) for own in words]
                                   or [np.zeros(0, np.uint64)])
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[self.keys >> np.uint64(64 - _TABLE_BITS)] = True

    def near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, word of the item, word of the text) wherever hashes agree and most words near do."""
        text = np.concatenate([np.zeros(2, np.uint64), words, np.zeros(STEPS, np.uint64)])
        found = [np.zeros((3, 0), np.int64)]
        for begin in range(0, len(words), BLOCK):
            starts = np.arange(min(BLOCK, len(words) - begin))
            for hashes in embedded(words[begin:begin + BLOCK + STEPS], starts, self.samples):
                at = np.flatnonzero(self.known[hashes >> np.uint64(64 - _TABLE_BITS)])
                first = np.searchsorted(self.keys, hashes[at])
                count = np.searchsorted(self.keys, hashes[at], side="right") - first
                which = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                if len(which):
                    hits = np.stack([self.items[which], self.places[which], begin + np.repeat(at, count)])
                    found.append(hits[:, self._likely(text, *hits)])
        return tuple(np.concatenate(found, axis=1))

    def _likely(self, text: np.ndarray, item: np.ndarray, place: np.ndarray, at: np.ndarray) -> np.ndarray:
        common = np.zeros(len(item), np.int64)
        for k in range(STEPS // 2):
            word = self.flat[self.begins[item] + place + k]
            common += np.any([text[at + k + shift] == word for shift in range(5)], axis=0)
        left = np.diff(self.begins)[item] - STEPS - place
        return common >= np.ceil(LEAST_COMMON * np.minimum(left, STEPS // 2))


def _passages(items: _Items, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, first word, end, edits) of the confirmed passages in a batch of texts."""
    item, place, at = items.near(words)
    text = np.searchsorted(firsts, at, side="right") - 1
    ended: dict[tuple[int, int], int] = {}
    for owner, which, begin in np.unique(np.stack([text, item, (at - place) // 4 * 4]), axis=1).T.tolist():
        own = items.words[which]
        allowed = int(len(own) * MOST_EDITED)
        first = max(int(firsts[owner]), begin - allowed - 4)
        last = min(int(firsts[owner + 1]), begin + len(own) + allowed + 4)
        if begin + len(own) // 2 < ended.get((owner, which), 0):
            continue
        part = words[first:last]
        edits, end = edit_distance(own, part)
        if edits <= allowed:
            ended[owner, which] = first + end
            start = end - edit_distance(own[::-1], part[:end][::-1])[1]
            yield owner, which, int(first + start - firsts[owner]), int(first + end - firsts[owner]), edits


def _verbatim(short: dict[int, tuple[np.ndarray, np.ndarray]], words: np.ndarray,
              firsts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """The places of short items, given by length as sorted hashes with their items."""
    for size, (keys, items) in short.items():
        hashes = shingles(words, size)
        at = np.flatnonzero(np.isin(hashes, keys))
        text = np.searchsorted(firsts, at, side="right") - 1
        inside = at + size <= firsts[text + 1]
        for owner, begin in zip(text[inside].tolist(), at[inside].tolist()):
            start = begin - int(firsts[owner])
            for k in range(np.searchsorted(keys, hashes[begin]), np.searchsorted(keys, hashes[begin], side="right")):
                yield owner, int(items[k]), start, start + size, 0


Passage = tuple[int, int, int, int, int]


def _searches(benchmark: DataFrame) -> Iterator[Callable[[], Callable[[pa.Array], list[Passage]]]]:
    """Searches for all items, as many at a time as one pass over the documents takes.

    A search is made ready inside a task and then maps texts to their passages: the number of the
    text, item_id, first word, end word and edits.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for number in range(passes):
        table = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
                 .orderBy("item_id", "text").toArrow())
        hashes, firsts = hash_words(pc.utf8_lower(table["text"].combine_chunks()), ALPHANUMERIC)
        shared = benchmark.sparkSession.sparkContext.broadcast((table["item_id"].to_pylist(), hashes, firsts))

        def ready(shared=shared) -> Callable[[pa.Array], list[Passage]]:
            ids, hashes, firsts = shared.value
            sizes = np.diff(firsts)
            kinds = [(np.flatnonzero(sizes >= LONG), LONG_SAMPLES),
                     (np.flatnonzero((sizes >= MIN_WORDS) & (sizes < LONG)), SHORT_SAMPLES)]
            embedded_items = [_Items(own, [hashes[firsts[k]:firsts[k + 1]] for k in own], samples)
                              for own, samples in kinds if len(own)]
            short = {}
            for size in np.unique(sizes[(sizes > 0) & (sizes < MIN_WORDS)]).tolist():
                own = np.flatnonzero(sizes == size)
                keys = np.array([shingles(hashes[firsts[k]:firsts[k + 1]], size)[0] for k in own])
                order = np.argsort(keys, kind="stable")
                short[size] = keys[order], own[order]

            def search(texts: pa.Array) -> list[Passage]:
                words, begins = hash_words(pc.utf8_lower(texts), ALPHANUMERIC)
                if not len(words):
                    return []
                near = [(text, items.ids[item], *rest) for items in embedded_items
                        for text, item, *rest in _passages(items, words, begins)]
                return [(text, ids[item], *rest) for text, item, *rest in [*near, *_verbatim(short, words, begins)]]
            return search
        yield ready


_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
                    ("end_word", pa.int64()), ("edits", pa.int32())])


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages within a quarter of an item's words of it: doc_id, item_id, first_word, end_word, edits.

    Words are runs of letters and digits, counted from 0 in each document. Items of fewer than
    eight words must stand there word for word; those without words are never found. Null and
    empty documents have no passages, repeated rows have the same ones, other columns are
    ignored, and an empty table on either side gives an empty one.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = []
    for ready in _searches(benchmark):
        def rows(batches: Iterator[pa.RecordBatch], ready=ready) -> Iterator[pa.RecordBatch]:
            search = ready()
            for whole in batches:
                for batch in slices(whole, "text", 1 << 22):
                    passages = search(batch.column("text"))
                    own = batch.column("doc_id").to_pylist() if passages else []
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(_FOUND.names, (own[text], *rest))) for text, *rest in passages], _FOUND)

        found.append(texts.mapInArrow(rows, "doc_id long, item_id long, first_word long, end_word long, edits int"))
    return reduce(DataFrame.union, found)


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns.

    Items of fewer than eight words don't count, since they also occur by chance. Rows without a
    doc_id are searched like all others.
    """
    words = F.regexp_count(F.lower("text"), F.lit(r"[0-9a-z\x{80}-\x{10FFFF}]+"))
    for ready in _searches(benchmark.where(words >= MIN_WORDS)):
        def clean(batches: Iterator[pa.RecordBatch], ready=ready) -> Iterator[pa.RecordBatch]:
            search = ready()
            for whole in batches:
                for batch in slices(whole, "text", 1 << 22):
                    keep = np.ones(len(batch), bool)
                    keep[[text for text, *_ in search(batch.column("text"))]] = False
                    yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of benchmark items in all documents."""
    return find_passages(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
