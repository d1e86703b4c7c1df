"""Recall of edited benchmark passages, large families of copies, and boilerplate by brute force.

All texts are made up for these tests.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm import contamination, fingerprints, groups, line_dedup, near_duplicates

DOCUMENTS = "doc_id long, text string, source string, common string, row int"


@pytest.mark.parametrize("size", [3, 7, 8, 10, 12, 15, 20, 40])
def test_passages_are_found_at_the_most_edits_allowed(spark, size):
    random = np.random.default_rng(size)
    word = lambda: f"w{random.integers(10**9)}"
    items = [[word() for _ in range(size)] for _ in range(150)]
    texts = []
    for item in items:
        text = list(item)
        for at in sorted(random.choice(size, int(size * 0.25) if size >= 8 else 0, replace=False))[::-1]:
            text[at:at + 1] = [[word()], [], [word(), text[at]]][random.integers(3)]
        texts.append(" ".join([*(word() for _ in range(20)), *text, *(word() for _ in range(20))]))
    found = contamination.find_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")).collect()
    assert all(row.doc_id == row.item_id for row in found)
    assert len({row.doc_id for row in found}) >= (0.9 if size >= 8 else 1) * len(items)


def test_large_blocks_are_joined_up_like_small_ones():
    random = np.random.default_rng(1)
    sizes = [200, 3, 60, 17, 1]
    block = np.repeat(np.arange(len(sizes)), sizes)
    pairs = {(int(a), int(b)) for a, b in random.integers(0, len(block), (260, 2)) if block[a] == block[b]}
    table = pa.table({"block": block, "id": np.arange(len(block)) * 10})
    compared = []

    def comparer(rows):
        def linked(one, other):
            compared.append(len(one))
            return np.array([(a, b) in pairs or (b, a) in pairs for a, b in zip(one.tolist(), other.tolist())], bool)
        return linked

    found = [(row["one"] // 10, row["other"] // 10) for batch in groups._links_of(table, comparer, 500) for row in batch.to_pylist()]
    label = lambda links: groups.joined_up(len(block), *np.array([*links, (0, 0)]).T)
    assert (label(found) == label(pairs)).all()


def test_a_family_takes_about_one_comparison_per_copy():
    table, compared = pa.table({"block": np.zeros(5000, int), "id": np.arange(5000)}), []

    def comparer(rows):
        return lambda one, other: compared.append(len(one)) or np.ones(len(one), bool)

    assert sum(map(len, groups._links_of(table, comparer, 1 << 18))) == 4999
    assert sum(compared) < 6000


def test_boilerplate_equals_counting_sites_of_distinct_texts(spark):
    random = np.random.default_rng(9)
    prose = lambda: " ".join(f"w{random.integers(10**6)}" for _ in range(30))
    lines = {f"Line {k}": k for k in range(6, 15)}  # each on as many sites as it says
    texts = [(f"s{site}", "\n".join([prose(), *(line for line, sites in lines.items() if site < sites), prose()]))
             for site in range(15) for _ in range(3)]
    copy = "\n".join([prose(), prose()])
    texts += [(f"s{site}", copy) for site in range(15)]
    texts += [("s1", "\n".join(["LINE 14 ", "Line 13", "Line 12", "Line 11", "tiny"])), (None, "Line 14"), ("s1", None)]
    frame = spark.createDataFrame([(k, text, source, "x", 1) for k, (source, text) in enumerate(texts)], DOCUMENTS)
    sites = defaultdict(set)
    for source, text in texts:
        for line in (text or "").split("\n"):
            if text != copy and source:
                sites[line.strip().lower()].add(source)
    for row in line_dedup.remove_boilerplate(frame).collect():
        source, text = texts[row.doc_id]
        kept = text and [line for line in text.split("\n") if len(sites[line.strip().lower()]) < 10]
        assert row.text == (text and "\n".join(kept)) and (row.source, row.common, row.row) == (source, "x", 1)
        assert row.n_removed == (len(text.split("\n")) - len(kept) if text else 0)


def test_long_repetitive_texts_keep_their_likeness():
    whole = "the same line again\n" * 40_000
    edited = whole[:-len(whole) // 4] + "something else was written here\n" * 6000
    same, other = (fingerprints.fingerprint(text) for text in (whole, edited))
    assert fingerprints.likeness(same, other) > 0.6
    assert fingerprints.likeness(same, fingerprints.fingerprint("\n".join(map(str, range(10**5, 2 * 10**5))))) < 0.3


def test_followed_up_sketches_leave_little_to_chance():
    random = np.random.default_rng(6)
    shared, own, other = (random.integers(0, 2**63, n).astype(np.uint64) for n in (600, 100, 100))
    one, two = (np.unique(np.concatenate([shared, part])) for part in (own, other))
    a, b = near_duplicates.sketch(one), near_duplicates.sketch(two)
    size = np.array([len(one)])
    assert near_duplicates.may_be_similar(np.array([(a > b).sum()]), np.array([(a < b).sum()]), size, size)[0]
