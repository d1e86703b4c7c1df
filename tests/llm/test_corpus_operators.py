"""Corpus operators on small tables built here, with odd rows, against brute force.

All texts are made up for these tests.
"""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from roadpulse.llm import (
    contamination,
    fingerprints,
    license_scan,
    line_dedup,
    near_duplicates,
    packing,
    page_text,
    repeated_text,
    suffixes,
    token_counts,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, word string"


@pytest.fixture(scope="module")
def vocabulary():
    random = np.random.default_rng(5)
    return ["".join(random.choice(list("abcdefghiklmnoprstuvwé"), random.integers(2, 9))) for _ in range(900)]


def prose(vocabulary, seed, count):
    return " ".join(np.random.default_rng(seed).choice(vocabulary, count))


def table(spark, texts, sources=None):
    """Documents with ids from 0 and further columns whose names the operators use inside."""
    return spark.createDataFrame(
        [(k, text, None, sources[k] if sources else f"s{k % 3}", None, "x", 1, "y")
         for k, text in enumerate(texts)], SCHEMA)


ODD = [None, "", " ", "a", "\n\n", "É ß", "x" * 5000]


def test_every_operator_takes_an_empty_table(spark):
    empty = table(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, html string")
    for result in (license_scan.scan_licenses(empty), packing.pack_documents(empty),
                   toxicity.score(empty, toxicity.fit(empty, labels)), fingerprints.compare_with_edits(empty),
                   repeated_text.remove_repeated(empty), contamination.find_passages(empty, items),
                   near_duplicates.near_duplicate_components(empty), line_dedup.remove_boilerplate(empty),
                   page_text.extract_text(pages)):
        assert result.count() == 0


def test_licenses(spark):
    texts = [*ODD, "Under the MIT License. MIT license!", "cc-BY-sa 4.0", "GNU General Public\nLicense", "mit licenses",
             "Permission is hereby granted, free of charge, to any one person obtaining a copy of this software"]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    n = len(ODD)
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].labels, rows[0].score) == (0, 0, None, "", 0)
    assert (rows[n].n_base, rows[n].first_word, rows[n].last_word, rows[n].base_labels) == (2, 2, 4, "mit")
    assert rows[n + 1].labels == "cc-by,cc-by-sa"
    assert rows[n + 2].base_labels == "gpl" and rows[n + 3].labels == ""
    assert (rows[n + 4].base_labels, rows[n + 4].labels) == ("", "mit") and 0.8 <= rows[n + 4].score < 1


def test_packing_keeps_sources_and_copies_apart(spark, vocabulary):
    texts = [*ODD, *(prose(vocabulary, k % 90, 5 + k % 60) for k in range(300)), prose(vocabulary, 1, 4000)]
    frame = table(spark, texts, [None if k % 7 == 0 else f"s{k % 5}" for k in range(len(texts))])
    rows = packing.pack_documents(frame.union(frame.where("doc_id = 50"))).collect()
    sizes, held = Counter(), Counter()
    for r in rows:
        sizes[r.sequence] += r["size"]
        if r.doc_id % 7:
            held[r.sequence, f"s{r.doc_id % 5}"] += 1
        held[r.sequence, re.sub(r"\s+", " ", texts[r.doc_id]).lower()] += 1
    assert max(sizes.values()) <= packing.CAPACITY and max(held.values()) == 1
    assert sum(sizes.values()) == sum(len((t or "").encode()) for t in [*texts, texts[50]])


def test_packing_keeps_near_duplicates_apart(spark, vocabulary):
    words = prose(vocabulary, 3, 100).split()
    texts = [" ".join([*words[:k * 4], f"new{k}", *words[k * 4 + 1:]]) for k in range(20)]
    rows = packing.pack_documents(table(spark, texts, [f"s{k}" for k in range(20)])).collect()
    assert len({r.sequence for r in rows}) == len(rows) == 20


def test_toxicity_is_learned_and_held_out_rows_are_scored(spark, vocabulary):
    insults = ["zorgblat", "quexfump"]  # invented insults with changing endings
    texts, toxic = [None, ""], [0, 0]
    for k in range(400):
        words = prose(vocabulary, 1000 + k, 60).split()
        if k % 4 == 0:
            words[5], words[30], words[50] = (insults[(k // 4 + j) % 2] + "aeiou"[(k + j) % 5] for j in range(3))
        texts.append(" ".join(words))
        toxic.append(int(k % 4 == 0))
    frame = table(spark, texts)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    model = toxicity.fit(frame, labels, ~toxicity.held_out())
    rows = toxicity.score(frame, model).collect()
    right = [r.predicted == toxic[r.doc_id] for r in rows]
    assert len(rows) == len(texts) and np.mean(right) > 0.97
    assert all((r.score >= 0.7) == (r.predicted == 1) and 0 <= r.score <= 1 for r in rows)
    assert toxicity.kept(frame, model).count() == sum(r.predicted == 0 for r in rows)


def test_toxicity_of_long_clean_texts_and_of_single_expressions(spark, vocabulary):
    texts = [prose(vocabulary, 1000 + k, 60) + " zorgblat quexfump" * (k % 4 == 0) for k in range(200)]  # invented insults
    stray = " ".join(f"{prose(vocabulary, 5000 + k, 1000)} zorgblat" for k in range(120))
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    frame = table(spark, [*texts, stray])
    rows = {r.doc_id: r.predicted for r in toxicity.score(frame, toxicity.fit(frame, labels)).collect()}
    assert rows == {k: int(k % 4 == 0 and k < 200) for k in range(201)}
    # Made-up expressions whose 64-bit hashes end in the same 21 bits.
    frame = table(spark, [("pvnvw", "yfmmg")[k % 4 > 0] for k in range(200)])
    rows = {r.doc_id: r.predicted for r in toxicity.score(frame, toxicity.fit(frame, labels)).collect()}
    assert rows == {k: int(k % 4 == 0) for k in range(200)}


def test_token_counts_equal_the_library(spark, vocabulary):
    sentencepiece = pytest.importorskip("sentencepiece")
    import os
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode = sentencepiece.SentencePieceProcessor(model_file=model).encode
    texts = [*ODD, "  two  spaces ", "▁a▁ b", "<s> </s>\r\n\tx", "a\x00b", prose(vocabulary, 2, 6000)]
    for row in token_counts.count_tokens(table(spark, texts), model).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(encode(text)))
        assert row.over_limit == (row.n_tokens > 4096)


def test_fingerprints_add_up_and_follow_edits(spark, vocabulary):
    one, two, three = (prose(vocabulary, k, 50) for k in (1, 2, 3))
    make = fingerprints.fingerprint
    assert (make(f"{one}\n{two}") == make(f"{two}\n{one}")).all()
    assert (fingerprints.added(make(one), make(two)) == make(f"{one}\n{two}")).all()
    assert (fingerprints.removed(make(f"{one}\n{two}\n{three}"), make(two)) == make(f"{one}\n{three}")).all()
    texts = [*ODD, *(prose(vocabulary, k, 80) for k in range(60))]
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        text, following = text or "", texts[(k + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[k].n_chars == len(text)
        if k >= len(ODD):
            assert rows[k].near_edited > 0.5 > 0.4 > rows[k].near_next


def test_suffix_array_orders_all_suffixes():
    random = np.random.default_rng(1)
    for _ in range(300):
        text = np.append(random.integers(1, random.integers(2, 6), random.integers(0, 40)), 0)
        assert suffixes.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda k: text[k:].tolist())


def test_repeated_text_is_removed_to_the_byte(spark, vocabulary):
    passage = prose(vocabulary, 77, 60)
    texts = [*ODD[:-1], "y" * 700]
    for k in range(40):
        own = prose(vocabulary, 500 + k, 70)
        cut = k * 3
        texts.append(own[:cut * 2] + (passage[cut:cut + 190 + k] if k % 2 else "") + own[cut * 2:])
    texts += [texts[10], texts[10][5:300], texts[12]]
    data = [(t or "").encode() for t in texts]
    windows = Counter(t[k:k + 200] for t in data for k in range(len(t) - 199))
    rows = {r.doc_id: r for r in repeated_text.remove_repeated(table(spark, texts)).collect()}
    for k, text in enumerate(data):
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 199):
            if windows[text[at:at + 200]] > 1:
                gone[at:at + 200] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        assert bytes(rows[k].kept) == kept
        assert rows[k].n_spans == int((np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_benchmark_passages_are_found_despite_edits(spark, vocabulary):
    items = [prose(vocabulary, 900 + k, 30) for k in range(20)]
    texts = [*ODD]
    for k, item in enumerate(items):
        words = item.split()
        words[k % 30] = "changed"
        words.insert((k * 7) % 30, "inserted")
        texts.append(f"{prose(vocabulary, k, 90)} {' '.join(words).upper()} {prose(vocabulary, k + 50, 90)}")
    texts.append(prose(vocabulary, 5000, 300))
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    rows = contamination.find_passages(table(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(len(ODD) + k, k) for k in range(20)}
    assert all(r.edits <= 2 and 88 <= r.first_word <= 92 for r in rows)
    assert contamination.without_passages(table(spark, texts), bench).count() == len(ODD) + 1


def test_near_duplicates_equal_brute_force(spark, vocabulary):
    random = np.random.default_rng(9)
    texts = [*ODD, "one two", "ONE  two", *(prose(vocabulary, k, 60) for k in range(10))]
    for k in range(80):
        words = prose(vocabulary, k % 5, 60).split()
        for at in random.choice(60, random.integers(0, 5), replace=False):
            words[at] = f"new{k}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b in range(a):
                if one and sets[b] and 100 * len(one & sets[b]) >= 75 * len(one | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_duplicates.near_duplicate_components(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == \
        {k: (len(sets[k]), root[k], root[k] == k) for k in range(len(texts))}


def test_boilerplate_lines_go_and_copies_stay_whole(spark, vocabulary):
    footer, sites = "All rights reserved", [f"site{k}" for k in range(12)]
    texts = [f"{prose(vocabulary, k, 20)}\n{footer} \n{prose(vocabulary, 100 + k, 20)}" for k in range(12)]
    copy = prose(vocabulary, 500, 30)
    frame = table(spark, [*texts, *[copy] * 12, None, ""], [*sites, *sites, None, "site1"])
    rows = {r.doc_id: r for r in line_dedup.remove_boilerplate(frame).collect()}
    assert all(rows[k].text == texts[k].replace(f"\n{footer} ", "") and rows[k].n_removed == 1 for k in range(12))
    assert all(rows[k].text == copy and rows[k].n_removed == 0 for k in range(12, 24))
    assert (rows[24].text, rows[24].n_lines, rows[25].text) == (None, 0, "")


def test_page_text_is_laid_out_as_seen(spark):
    page = ("<head><title>no</title></head><p>One <b>two</b><p>Three<br>four &amp; five<ul><li>a<li>b<ol><li>c</ol></ul>"
            "<table><tr><th>Name<th>N<tr><td>Long name<td>1</table><div hidden>no</div><script>no</script>end")
    expected = "One two\n\nThree\nfour & five\n\n- a\n- b\n  1. c\n\nName       N\nLong name  1\n\nend"
    frame = spark.createDataFrame([(1, page, "x"), (2, None, "y"), (3, "<p", "z"), (1, page, "x")],
                                  "page_id long, html string, text string")
    rows = page_text.extract_text(frame).collect()
    assert [r.text for r in rows if r.page_id == 1] == [expected] * 2
    assert {r.page_id: r.n_chars for r in rows}[2] == 0


def test_only_attributes_that_hide_an_element_hide_it():
    shown = ["title='The hidden valley'", 'data-css="display:none"', 'alt="a type=hidden b"', "class=hidden", "href=/a/hidden"]
    gone = ["hidden", "HIDDEN=''", 'title="x" hidden', "style='color:red; Display : none'", "style=visibility:hidden"]
    for attributes in shown:
        assert page_text.render(f"a <b {attributes}>b</b> c") == "a b c"
    for attributes in gone:
        assert page_text.render(f"a <b {attributes}>b</b> c") == "a c"
    assert page_text.render("<ol title=' start=7' start=3><li>a</ol>") == "3. a"
