"""Comparing all members of groups of any size in tasks of bounded size.

Similar rows are first given common group keys. Here the members of each group are compared
inside tasks, and only the links that join them up are handed on: one per row at most. Groups
above a bound are cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored

LINKS = "one long, other long"
#: Blocks of up to so many rows are compared pair by pair, many blocks at once.
SMALL = 16

Compare = Callable[[np.ndarray, np.ndarray], np.ndarray]


def joined_up(count: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows the smallest row it is linked with, directly or through others."""
    label = np.arange(count)
    while len(one):
        low = np.minimum(label[one], label[other])
        before = label.copy()
        np.minimum.at(label, label[one], low)
        np.minimum.at(label, label[other], low)
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def dealt_in_blocks(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Rows whose ``key`` occurs more than once, each with the ``block`` keys it is compared under.

    ``rows`` has a column ``id``. Groups of up to ``most`` rows are one block. Larger ones are cut
    into parts by id, and there is a block for each two parts. Keys that occur once are dropped
    before anything else is shuffled, so it pays to join wide columns to the result.
    """
    sizes = stored(rows.groupBy(key).agg(F.count("*").alias("size")).where("size > 1").select(
        key, F.when(F.col("size") > most, F.ceil(F.col("size") / most * 1.2)).otherwise(1)
        .cast("int").alias("parts")), "group-sizes")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda k: F.struct(F.least(k, own).alias("low"), F.greatest(k, own).alias("high")))
    return (rows.join(sizes, key).withColumn("pair", F.explode(pairs))
            .withColumn("block", F.xxhash64(key, "pair.low", "pair.high")).drop("pair", "parts"))


def linked_within(rows: DataFrame, comparer: Callable[[pa.Table], Compare],
                  pairs_at_once: int = 1 << 18) -> DataFrame:
    """Star-shaped links (one, other) between the rows of each ``block`` that belong together.

    ``comparer`` gets a table of rows and returns a function of two arrays of row numbers, which
    says for each pair whether it is linked. Pairs are made and judged inside the task; each row
    yields one link at most.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None and len(held) else table
            keys = held["block"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if last:
                yield from _links_of(held.slice(0, last).combine_chunks(), comparer, pairs_at_once)
                held = held.slice(last)
        if held is not None and len(held):
            yield from _links_of(held.combine_chunks(), comparer, pairs_at_once)

    return (rows.repartition("block").sortWithinPartitions("block", "id")
            .mapInArrow(links, LINKS))


def _links_of(table: pa.Table, comparer: Callable[[pa.Table], Compare], pairs_at_once: int) -> Iterator[pa.RecordBatch]:
    keys, ids, linked = table["block"].to_numpy(), table["id"].to_numpy(), comparer(table)
    ends = np.searchsorted(keys, keys, side="right")
    sizes = ends - np.searchsorted(keys, keys)
    partners = np.where(sizes <= SMALL, ends - np.arange(len(keys)) - 1, 0)
    done = np.concatenate([[0], np.cumsum(partners)])
    ones, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(keys):
        end = max(at + 1, int(np.searchsorted(done, done[at] + pairs_at_once, side="right")) - 1)
        one = np.repeat(np.arange(at, end), partners[at:end])
        other = one + 1 + np.arange(len(one)) - (done[one] - done[at])
        if len(one):
            found = linked(one, other)
            ones.append(one[found])
            others.append(other[found])
        at = end
    root = joined_up(len(keys), np.concatenate(ones), np.concatenate(others))
    for start in np.flatnonzero((sizes > SMALL) & (np.diff(keys, prepend=~keys[:1]) != 0)):
        _join_large(root, np.arange(start, ends[start]), linked, pairs_at_once)
    member = np.flatnonzero(root != np.arange(len(keys)))
    if len(member):
        yield pa.RecordBatch.from_pydict({"one": ids[root[member]], "other": ids[member]})


def _join_large(root: np.ndarray, left: np.ndarray, linked: Compare, pairs_at_once: int) -> None:
    """Set the ``root`` of all rows of one block by reaching out from one row at a time.

    Rows that are joined already are not compared with each other. A family of copies thus takes
    about as many comparisons as it has members, since its first ones reach nearly all others.
    """
    while len(left) > 1:
        first, reached, left, step = left[0], left[:1], left[1:], 1
        while len(reached) and len(left):
            step = min(2 * step, max(1, pairs_at_once // len(left)))
            now, reached = reached[:step], reached[step:]
            found = linked(np.repeat(now, len(left)), np.tile(left, len(now))).reshape(len(now), -1).any(axis=0)
            root[left[found]] = first
            reached, left = np.concatenate([reached, left[found]]), left[~found]


def components(links: DataFrame, job: str) -> DataFrame:
    """(id, component) of all linked ids; a component is named by its smallest id.

    Each round links every id's neighbours to the smallest of them, first those above it, then
    those below, until all point at the smallest. Each round is stored, so lost executors cost
    one round at most.
    """
    both = lambda df: df.select("one", "other").union(df.select(F.col("other"), F.col("one")))
    current = stored(links.where("one != other").select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).distinct(), job)
    while True:
        # Stored, so that the join below can split the rows of an id with very many links.
        lowest = stored(both(current).groupBy("one").agg(F.min("other").alias("low"))
                        .select("one", F.least("one", "low").alias("low")), job)
        wide = both(current).join(lowest, "one").where("other > one").select(
            F.col("low").alias("one"), "other").where("one != other").distinct()
        lower = wide.groupBy("other").agg(F.min("one").alias("low"))
        narrow = wide.join(lower, "other").select(
            F.col("low").alias("one"), F.when(F.col("one") == F.col("low"), F.col("other"))
            .otherwise(F.col("one")).alias("other")).where("one != other").distinct()
        following = stored(narrow, job)
        sums = [df.agg(F.count("*"), F.sum(F.xxhash64("one", "other").cast("decimal(20,0)"))).first()
                for df in (current, following)]
        current = following
        if sums[0] == sums[1]:
            return current.select(F.col("other").alias("id"), F.col("one").alias("component"))
