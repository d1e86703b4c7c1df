"""How the wording of each source departs from the rest of its language.

Terms are counted for each language and source. A term can only rank high in a source if few
others surpass it in all of three respects: more uses in the source, fewer in the language and
an earlier place in the alphabet. Each partition therefore keeps its skyband, the terms that
fewer than k others surpass, and the exact ranking looks at the merged skybands alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_corpus, stored
from roadpulse.llm.words import slices, utf8

#: A language keeps the terms that stand in at least this many of its documents.
MIN_DOCUMENTS = 30
#: Terms listed for each source.
MOST_TERMS = 50
#: Shares are whole billionths, and every count is raised by five.
UNIT, RAISED = 1_000_000_000, 5

#: Terms are runs of letters and non-ASCII characters: what stands for each byte in them.
_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                        for b in range(256)], np.uint8)


def _counted(batch: pa.RecordBatch) -> pa.RecordBatch:
    """lang, source, term, uses and documents of a batch of (lang, source, text)."""
    offsets, data = utf8(batch.column("text"))
    plain = pa.Array.from_buffers(pa.large_string(), len(batch), [
        None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_TERM_BYTES[data])])
    words = pc.ascii_split_whitespace(plain)
    ends = np.asarray(words.offsets)
    terms = words.flatten().dictionary_encode()
    of_row = np.repeat(np.arange(len(batch)), np.diff(ends))
    lang, source = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
    group = np.asarray(lang.indices).astype(np.int64) * len(source.dictionary) + np.asarray(source.indices)
    size = max(1, len(terms.dictionary))
    pairs, uses = np.unique(of_row * size + np.asarray(terms.indices), return_counts=True)
    keys = group[pairs // size] * size + pairs % size
    order = np.argsort(keys, kind="stable")
    keys, uses = keys[order], uses[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    group, term = np.divmod(keys[starts], size)
    out = pa.RecordBatch.from_arrays(
        [lang.dictionary.take(pa.array(group // len(source.dictionary) if len(batch) else group)),
         source.dictionary.take(pa.array(group % len(source.dictionary) if len(batch) else group)),
         terms.dictionary.take(pa.array(term)).cast(pa.string()),
         pa.array(np.add.reduceat(uses, starts) if len(starts) else starts, pa.int64()),
         pa.array(np.diff(starts, append=len(keys)), pa.int64())],
        ["lang", "source", "term", "n", "documents"])
    return out.filter(pc.not_equal(out.column("term"), ""))


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, its uses ``n`` and the ``documents`` it stands in."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                yield _counted(batch)

    return (documents.select("lang", "source", "text")
            .mapInArrow(rows, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def skyband(uses: np.ndarray, in_all: np.ndarray, most: int) -> np.ndarray:
    """Which rows, given in the order of their terms, fewer than ``most`` others surpass.

    One surpasses another if it has no fewer uses, no more in the whole language, and comes
    earlier. Rows are taken by falling uses, so only those already taken can surpass the next.
    """
    order = np.lexsort((in_all, -uses))
    others, place = in_all[order], order
    free = (len(order) - np.searchsorted(np.sort(others), others)) * (len(order) - place).astype(float)
    kept = np.zeros(0, np.int64)  # positions in ``order``, those that surpass most first
    for at in range(0, len(order), 1024):
        left = np.arange(at, min(at + 1024, len(order)))
        above = np.zeros(len(left), np.int64)
        first, size = 0, 64
        while first < len(kept) and len(left):
            by = kept[first:first + size, None]
            above += ((others[by] <= others[left]) & (place[by] < place[left])).sum(axis=0)
            left, above = left[above < most], above[above < most]
            first, size = first + size, size * 4
        within = (others[left][:, None] <= others[left]) & (place[left][:, None] < place[left])
        left = left[above + np.triu(within, 1).sum(axis=0) < most]
        kept = np.concatenate([kept, left])
        kept = kept[np.argsort(-free[kept], kind="stable")]
    out = np.zeros(len(order), bool)
    out[order[kept]] = True
    return out


def _group_starts(table: pa.Table) -> np.ndarray:
    """First rows of the groups of lang and source in a table sorted by them."""
    ends = [np.asarray(pc.run_end_encode(table[name].combine_chunks()).run_ends) for name in ("lang", "source")]
    starts = np.unique(np.concatenate([[0], *ends]))
    return starts[starts < len(table)]


def _candidates(kept: DataFrame, most: int) -> DataFrame:
    """The rows of ``kept`` in the skyband of their source, found within each partition."""
    def chosen(table: pa.Table) -> Iterator[pa.RecordBatch]:
        borders = [*_group_starts(table), len(table)]
        uses, in_all = table["n"].to_numpy(), table["n_lang"].to_numpy()
        for start, end in zip(borders[:-1], borders[1:]):
            found = skyband(uses[start:end], in_all[start:end], most)
            yield from table.slice(start, end - start).filter(pa.array(found)).to_batches()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            more = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, more]) if held is not None else more
            last = int(_group_starts(held)[-1]) if len(held) else 0
            if last:
                yield from chosen(held.slice(0, last))
                held = held.slice(last)
        if held is not None:
            yield from chosen(held)

    return kept.sortWithinPartitions("lang", "source", "term").mapInArrow(rows, kept.schema)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (n + 5) / (total + 5 * terms)), exactly."""
    wide = lambda x: x.cast("decimal(38,0)")
    above = wide((wide(n) + RAISED) * F.lit(UNIT).cast("decimal(10,0)"))
    below = wide(F.greatest(total + terms * RAISED, F.lit(1)))
    return F.call_function("div", above, below) + 1


def _distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, other and the sum over all kept terms of the distance of their shares.

    Each term is a row of shares, one for every source of its language. Tasks sum the distances
    of all columns over their own terms; only these sums are shuffled.
    """
    by_lang = (groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "unused"))).alias("all"))
               .select("lang", "all.source", "all.unused"))
    shares = (kept.join(groups.select("lang", "source", "total", "terms"), ["lang", "source"])
              .select("lang", "term", F.struct("source", _share(F.col("n"), F.col("total"), F.col("terms"))
                                               .alias("share")).alias("used"))
              .groupBy("lang", "term").agg(F.collect_list("used").alias("used"))
              .join(by_lang, "lang"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[list[str], np.ndarray]] = {}
        for batch in batches:
            for k, lang in enumerate(batch.column("lang").to_pylist()):
                if lang not in sums:
                    names = batch.column("source")[k].as_py()
                    sums[lang] = names, np.zeros((len(names), len(names)), np.int64)
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                names, total = sums[lang]
                part = batch.filter(pa.array(langs == lang))
                table = part.column("unused").flatten().to_numpy().reshape(len(part), len(names)).copy()
                used = part.column("used")
                row = np.repeat(np.arange(len(part)), np.diff(np.asarray(used.offsets)))
                source, share = used.flatten().flatten()
                table[row, np.asarray(pc.index_in(source, pa.array(names, pa.string())))] = share.to_numpy()
                for k in range(len(names)):
                    total[k] += np.abs(table - table[:, k:k + 1]).sum(axis=0)
        for lang, (names, total) in sums.items():
            for k, name in enumerate(names):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(names), "source": [name] * len(names),
                                                  "other": names, "value": total[k]})

    return (shares.mapInArrow(rows, "lang string, source string, other string, value long")
            .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      most_terms: int = MOST_TERMS) -> DataFrame:
    """For each language and source, its distance from other sources and its characteristic terms.

    Returns lang, source, part, item, value and rank. Part ``pair`` has a row for each other
    source of the language with the distance of their term shares, the greatest first. Part
    ``term`` has the ``most_terms`` terms whose share exceeds the language's most. Ties go by
    UTF-8 order. Null texts, langs and sources count as empty; a source without terms still has
    its pairs; every row is a document of its own, other columns are ignored, and an empty table
    gives an empty one.
    """
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                                   for c in ("lang", "source", "text")])
    in_lang = Window.partitionBy("lang", "term")
    kept = stored(term_counts(documents)
                  .select("lang", "source", "term", "n", F.sum("n").over(in_lang).alias("n_lang"),
                          F.sum("documents").over(in_lang).alias("in_documents"))
                  .where(F.col("in_documents") >= min_documents).drop("in_documents"), "source-divergence")
    langs = (kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang")
             .agg(F.count("*").alias("terms"), F.sum("n").alias("total_lang")))
    groups = (documents.select("lang", "source").distinct()
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["total", "terms", "total_lang"]))
    groups = stored(groups.withColumn("unused", _share(F.lit(0), F.col("total"), F.col("terms"))),
                    "source-divergence")

    pairs = (groups.select("lang", "source")
             .join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
             .join(_distances(kept, groups).withColumnRenamed("other", "item"), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    share = _share(F.col("n"), F.col("total"), F.col("terms"))
    in_all = _share(F.col("n_lang"), F.col("total_lang"), F.col("terms"))
    terms = (_candidates(kept, most_terms).join(groups, ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     (share - in_all).alias("value")).where("value > 0"))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    place = F.row_number().over(ranked).alias("rank")
    return (terms.select("*", place).where(F.col("rank") <= most_terms)
            .unionByName(pairs.select("*", place)))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances and characteristic terms of all sources of the documents table."""
    return source_divergence(read_corpus(spark, tables_dir, "documents"))
