"""Exact token counts of a sentencepiece vocabulary without encoding most of the text.

No piece of the vocabulary has a space after another character, so a text's count is the sum of
the counts of its pre-tokens (a run of spaces and the characters up to the next space). Counts
of frequent pre-tokens are broadcast in a compact table; each Python worker encodes the others
and remembers them. Pre-tokens are never shuffled: only short lists of each task's most frequent
ones are merged to build the table.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_corpus

#: Pre-tokens in the broadcast table, in each task's list, and in a worker's cache.
FREQUENT, PER_TASK, CACHED = 1 << 16, 1 << 12, 1 << 20
#: Pre-tokens longer than this are encoded anew each time, so that caches stay small.
LONGEST = 64
LIMIT = 4096

_encoders: dict[str, object] = {}


def _encoder(model: bytes):
    """The vocabulary, loaded once in each Python worker."""
    import sentencepiece

    if model not in _encoders:
        _encoders[model] = sentencepiece.SentencePieceProcessor(model_proto=model)
    return _encoders[model]


class _Lengths(dict):
    """Token counts by pre-token: a frequent table first, then what this worker has encoded."""

    def __init__(self, model: bytes, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self.encode, self.frequent = _encoder(model).encode, frequent

    def __missing__(self, word: str) -> int:
        count = len(self.encode(word)) if word else 1
        if len(word) <= LONGEST:
            if len(self) >= CACHED:
                self.clear()
                self.update(self.frequent)
            self[word] = count
        return count


def pre_tokens(text: str) -> list[str]:
    """Split before each space that follows another character; single leading spaces are implied.

    The encoder puts one space before what it encodes, so the space before each part is left
    out. Further spaces stay in the part they precede.
    """
    parts = text.replace("▁", " ").split(" ")
    if "" not in parts:
        return parts
    out, spaces = [], 0
    for part in parts[:-1]:
        if part:
            out.append(" " * spaces + part)
            spaces = 0
        else:
            spaces += 1
    last = " " * spaces + parts[-1]
    out.append(last)
    return out


def frequent_pre_tokens(documents: DataFrame) -> list[str]:
    """About the 65,536 most frequent pre-tokens of the whole table.

    Each task keeps a bounded counter and hands on its 4,096 most frequent entries. Which ones
    are found decides only how fast counting is, never a count.
    """
    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(pre_tokens(text) if text else ())
                if len(counts) > CACHED // 2:
                    counts = Counter(dict(counts.most_common(PER_TASK * 4)))
        best = [(w, n) for w, n in counts.most_common(PER_TASK) if len(w) <= LONGEST]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in best], pa.string()),
                                          "n": pa.array([n for _, n in best], pa.int64())})

    rows = (documents.select("text").mapInArrow(top, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(FREQUENT).collect())
    return [row["word"] for row in rows]


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than 4,096 tokens) per document.

    Counts are those of the sentencepiece library without begin or end tokens. Null and empty
    texts have none; repeated rows are counted alike; an empty table gives no rows; other
    columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    encode = _encoder(model).encode
    table = {word: len(encode(word)) if word else 1 for word in frequent_pre_tokens(documents)}
    shared = documents.sparkSession.sparkContext.broadcast((model, table))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _Lengths(*shared.value)
        for batch in batches:
            tokens = [sum(map(lengths.__getitem__, pre_tokens(text))) if text else 0
                      for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "n_bytes": batch.column("n_bytes"),
                                              "n_tokens": pa.array(tokens, pa.int64())})

    texts = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0))
                             .cast("long").alias("n_bytes"))
    return (texts.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > LIMIT))


def document_token_counts(spark: SparkSession, tables_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; the vocabulary's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_corpus(spark, tables_dir, "documents"),
                        os.path.join(folder, "piece_bpe_32k.model"))
