"""The corpus pipeline over the tables with nulls and repeated rows."""

import corpus_pipeline
from roadpulse.llm import contamination, near_duplicates
from roadpulse.llm.tables import read_corpus, stored


def test_each_stage_hands_on_documents_and_its_decisions_hold(spark, odd):
    docs = read_corpus(spark, odd, "documents")
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = stored(stage(spark, docs, odd), "pipeline-test")
    assert all(results[name].columns == columns for name, _ in corpus_pipeline.STAGES[:-1])
    counts = [results[name].count() for name, _ in corpus_pipeline.STAGES[:-1]]
    assert counts == sorted(counts, reverse=True) and counts[-1] > 700
    unique = near_duplicates.near_duplicate_components(results["near duplicates"])
    assert unique.where("not kept").isEmpty()
    clean = results["benchmark decontamination"]
    assert contamination.find_passages(clean, read_corpus(spark, odd, "benchmark")).isEmpty()
    assert docs.select("doc_id").distinct().count() == clean.where("text != ''").count()


def test_odd_rows_leave_one_copy_and_are_searched(spark):
    # Made-up texts: five copies of one, of which two are a repeated row and two have no id.
    text, item = " ".join(f"word{k}" for k in range(40)), " ".join(f"item{k}" for k in range(12))
    docs = spark.createDataFrame([(3, text, "en", "a", 1), (3, text, "en", "a", 1), (None, text, "en", "b", 1),
                                  (None, text, "en", "b", 1), (9, text, None, None, None), (None, None, "en", "a", 1),
                                  (None, f"before {item} after", "en", "c", 1), (10, "", "en", "c", 1)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = near_duplicates.without_near_duplicates(docs)
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [
        (0, ""), (0, f"before {item} after"), (3, text), (10, "")]
    items = spark.createDataFrame([(1, item), (2, "word1 word2")], "item_id long, text string")
    clean = contamination.without_passages(left, items)
    assert sorted((r.doc_id or 0, r.text or "") for r in clean.collect()) == [(0, ""), (3, text), (10, "")]
