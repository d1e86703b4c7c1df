"""The prefix trie of conversations whose openings were replaced by those of others.

A rebuilt conversation is the head of one conversation followed by the rest of another. Its
prefixes are told apart by fingerprints that can be composed: that of two joined sequences
follows from those of the parts. Heads and rests are thus joined as fingerprints, and no rebuilt
text is ever made. A node of the trie is a group of equal fingerprints; that the last turns of
its members are equal is checked on stored references to their content.

What lies below a node is summed without walking the trie: every conversation in a node carries
what it adds further down, as the difference of two sums along itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_corpus, stored

#: Conversations are rebuilt on the head of the first of each run of so many ids.
FAMILY = 20
#: A head has fewer turns than this.
MOST_HEAD = 4
#: Fingerprints are polynomials in BASE modulo the prime PRIME.
PRIME = (1 << 127) - 1
BASE = int.from_bytes(hashlib.sha256(b"conversation turns").digest()) % PRIME
_UNBASE = pow(BASE, -1, PRIME)
_WIDTH = 16
#: Ids hashed as one piece.
_PIECE = 4096


def joined(first: int, second: int, length: int) -> int:
    """The fingerprint of a sequence followed by another of ``length`` turns."""
    return (first * pow(BASE, length, PRIME) + second) % PRIME


def _packed(value: int) -> bytes:
    return value.to_bytes(_WIDTH)


def _turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, ref (what the turn says, as a digest) and its words."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.unhex(F.sha2(content, 256)).alias("ref"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))


PLACED = "part int, conv_id long, ref binary, words long, place long, print binary, sum_words long, last boolean"
MEMBER = ("conv_id long, depth long, print binary, parent binary, ref binary, words long, before long, "
          "ends boolean")


def _rows_of(schema: str, make):
    """A function for ``mapInArrow`` that turns the rows of each batch, as tuples, into others."""
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    kinds = [types[field.split()[1]] for field in schema.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in make(list(zip(*(c.to_pylist() for c in batch.columns))) for batch in batches):
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
    return rows


def _summed_up(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
    """Turns in order, with the sums over those of their conversation in this task."""
    current, place, value, total, held = None, 0, 0, 0, None
    for batch in batches:
        out = []
        for part, conv, ref, words in batch:
            if conv != current:
                current, place, value, total = conv, 0, 0, 0
            place, total = place + 1, total + words
            value = (value * BASE + int.from_bytes(ref)) % PRIME
            if held:
                out.append((*held, False))
            held = (part, conv, ref, words, place, _packed(value), total)
        yield out
    if held:
        yield [(*held, True)]


def _placed(turns: DataFrame) -> DataFrame:
    """Each turn with its ``place``, and the fingerprint and the words of all up to it.

    Turns are dealt out in order, so a conversation of any length is spread over as many tasks
    as it takes. Each task adds up its own turns. What went before a task's first turn is
    composed from the last rows of the tasks before it, one of each.
    """
    order = ["conv_id", "turn", "ref"]
    counted = stored(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                     .select(F.spark_partition_id().alias("part"), "conv_id", "ref", "words")
                     .mapInArrow(_rows_of(PLACED, _summed_up), PLACED), "conversation-trie")
    carried, conv, place, value, total = {}, None, 0, 0, 0
    for row in counted.where("last").orderBy("part").collect():
        if conv is not None:
            carried[row.part] = conv, place, value, total
        own = row.place, int.from_bytes(row.print), row.sum_words
        if row.conv_id == conv:
            own = place + own[0], joined(value, own[1], own[0]), total + own[2]
        conv, (place, value, total) = row.conv_id, own

    def continued(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for batch in batches:
            out = []
            for part, conv, ref, words, place, value, total, last in batch:
                before = carried.get(part)
                if before and before[0] == conv:
                    value = _packed(joined(before[2], int.from_bytes(value), place))
                    place, total = place + before[1], total + before[3]
                out.append((part, conv, ref, words, place, value, total, last))
            yield out

    return stored(counted.mapInArrow(_rows_of(PLACED, continued), PLACED).drop("part", "last"), "conversation-trie")


def _members(placed: DataFrame) -> DataFrame:
    """One row for each rebuilt conversation and depth: the node it is in.

    ``before`` are the conversation's words above the node, ``ends`` says that it ends there.
    """
    head = F.when(F.col("place") < MOST_HEAD, F.struct("place", "print", "ref", "words", "sum_words"))
    own = placed.groupBy("conv_id").agg(F.max("place").alias("turns"), F.sort_array(F.collect_list(head)).alias("head"))
    size = F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(MOST_HEAD)).cast("int")
    bases = own.select(F.col("conv_id").alias("base"), F.col("head").alias("base_head"))
    last = lambda turns, name: F.element_at(turns, -1)[name]
    rebuilt = (own.withColumn("size", size).withColumn("base", F.col("conv_id") - F.col("conv_id") % FAMILY)
               .join(bases, "base", "left")
               .withColumn("taken", F.slice(F.coalesce("base_head", F.array().cast(own.schema["head"].dataType)),
                                            1, F.col("size")))
               .withColumn("left", F.slice("head", 1, F.col("size")))
               .select("conv_id", "size", "taken", F.size("taken").cast("long").alias("n_taken"),
                       F.when(F.size("taken") > 0, last("taken", "print")).alias("above"),
                       F.when(F.size("left") > 0, last("left", "print")).alias("dropped"),
                       (F.when(F.size("taken") > 0, last("taken", "sum_words")).otherwise(0)
                        - F.when(F.size("left") > 0, last("left", "sum_words")).otherwise(0)).alias("more_words"),
                       (F.size("taken") + F.greatest(F.col("turns") - F.col("size"), F.lit(0)))
                       .cast("long").alias("length")))
    rebuilt = stored(rebuilt, "conversation-trie")
    heads = rebuilt.select("conv_id", "length", F.explode("taken").alias("turn")).select(
        "conv_id", "turn.place", "turn.print", "turn.ref", "turn.words",
        F.expr("turn.sum_words - turn.words").alias("before"), "length",
        *[F.lit(None).cast(t).alias(c) for c, t in (("above", "binary"), ("dropped", "binary"), ("rest", "long"))])
    rests = placed.join(rebuilt.drop("taken"), "conv_id").where("place > size").select(
        "conv_id", F.expr("place - size + n_taken").alias("place"), "print", "ref", "words",
        F.expr("sum_words - words + more_words").alias("before"), "length", "above", "dropped",
        F.expr("place - size").alias("rest"))

    def nodes(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for batch in batches:
            out = []
            for conv, depth, value, ref, words, before, length, above, dropped, rest in batch:
                value = int.from_bytes(value)
                if rest is not None:
                    value = joined(int.from_bytes(above or b"") - int.from_bytes(dropped or b""), value, rest)
                parent = (value - int.from_bytes(ref)) * _UNBASE % PRIME
                out.append((conv, depth, _packed(value), _packed(parent), ref, words, before, depth == length))
            yield out

    roots = rebuilt.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(bytes(_WIDTH)).alias("print"),
                           *[F.lit(None).cast("binary").alias(c) for c in ("parent", "ref")],
                           *[F.lit(0).cast("long").alias(c) for c in ("words", "before")],
                           (F.col("length") == 0).alias("ends"))
    return stored(heads.union(rests).mapInArrow(_rows_of(MEMBER, nodes), MEMBER).union(roots), "conversation-trie")


def _end_hashes(members: DataFrame) -> DataFrame:
    """depth, print and the hash of the ids that end in each node, in numeric order.

    Ids are joined in short pieces first. The pieces of a node pass through its hash one by one.
    """
    texts = F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string"))
    pieces = (members.where("ends").groupBy("depth", "print", F.floor(F.col("conv_id") / _PIECE).alias("piece"))
              .agg(F.array_join(texts, ",").alias("ids")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for depth, value, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "print", "ids"))):
                if (depth, value) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (depth, value), hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["depth", "print", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())],
                                             ["depth", "print", "ends_sha256"])

    return (pieces.repartition("depth", "print").sortWithinPartitions("depth", "print", "piece")
            .mapInArrow(hashed, "depth long, print binary, ends_sha256 string"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the prefix trie of all rebuilt conversations.

    Conversation c is rebuilt from the first h turns of conversation c - c % 20 and its own turns
    after the first h; h is crc32(c) % 4. Returns, for each distinct prefix, conv_id (its smallest
    member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (the words that
    sharing the turns from here on saves) and ends_sha256 (of the members that end here).

    Turns are ordered by ``turn``, null first, and equal ones by content. Null roles and texts
    count as empty. Repeated rows are turns of their own, rows without a conv_id are left out,
    other columns are ignored, and an empty table gives an empty one.
    """
    members = _members(_placed(_turns(conversations.where("conv_id is not null"))))
    node = ["depth", "print"]
    same = F.min("ref").eqNullSafe(F.max("ref")) & F.min("parent").eqNullSafe(F.max("parent"))
    nodes = members.groupBy(*node).agg(
        F.when(same, F.count("*")).otherwise(F.raise_error(F.lit("two prefixes share a fingerprint"))
                                             .cast("long")).alias("n_convs"),
        F.min(F.struct("conv_id", "before")).alias("smallest"), F.min("parent").alias("parent"))
    nodes = stored(nodes, "conversation-trie")
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print"))
                .agg(F.count("*").alias("n_children")))
    nodes = stored(nodes.join(children, node, "left").select(
        *node, "n_convs", "smallest.*", "parent", F.coalesce("n_children", F.lit(0)).alias("n_children")),
        "conversation-trie")

    # From the first node in which a conversation is the smallest it adds no saved words, and the
    # smallest member of a node without children stands for that leaf.
    firsts = nodes.groupBy("conv_id").agg(F.min("before").alias("shared"), F.max(F.expr("n_children = 0")).alias("leaf"))
    adds = members.where("ends").select("conv_id", (F.col("before") + F.col("words")).alias("all_words")).join(
        firsts, "conv_id", "left").select("conv_id", F.coalesce("shared", "all_words").alias("shared"),
                                          F.coalesce("leaf", F.lit(False)).cast("long").alias("leaf"))
    below = members.select("conv_id", *node, "before").join(adds, "conv_id").groupBy(*node).agg(
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, ["depth", "parent"], "left").join(below, node).join(_end_hashes(members), node, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of the conversations table."""
    return prefix_trie(read_corpus(spark, tables_dir, "conversations"))
