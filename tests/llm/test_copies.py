"""Near copies, exact copies and benchmark passages against brute-force comparisons."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riffle.llm import jaccard_join, words
from riffle.llm.components import connected_components
from riffle.llm.decontamination import benchmark_passages
from riffle.llm.exact_dedup import exact_copies
from riffle.llm.jaccard_join import similar_documents

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    found = WORD.findall((text or "").translate(LOWER))
    if len(found) < size:
        return {tuple(found)} if found else set()
    return set(zip(*[found[k:] for k in range(size)]))


def linked(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def brute_force(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    links = [[j for j in range(len(rows)) if j != i and linked(sets[i], sets[j], percent)] for i in range(len(rows))]
    smallest = [i for i, _ in rows]
    while True:
        new = [min([smallest[i], *[smallest[j] for j in links[i]]]) for i in range(len(rows))]
        if new == smallest:
            return Counter((rows[i][0], len(sets[i]), len(links[i]), smallest[i]) for i in range(len(rows)))
        smallest = new


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_copies_equal_brute_force(documents, rows, size, percent):
    found = similar_documents(documents, percent=percent, words=size)
    assert Counter(map(tuple, found.collect())) == brute_force(rows, size, percent)


def test_near_copies_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 4)
    rng = np.random.default_rng(0)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(40):
        text = list(base)
        for k in rng.integers(0, 60, size=i % 5):
            text[k] = f"new{rng.integers(1000)}"
        rows.append((i, " ".join(text)))
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent=80, words=3)
    assert Counter(map(tuple, found.collect())) == brute_force(rows, 3, 80)


def test_near_copies_of_nothing(no_documents):
    assert similar_documents(no_documents).collect() == []


def test_word_hashes_do_not_depend_on_pieces(monkeypatch):
    texts = ["a b  c", "", "long" * 30, "x y " + "z" * 64 + " w", "c"]
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    offsets = np.cumsum([0, *[len(t) for t in texts]])
    whole, bounds = words.word_hashes(data, offsets)
    assert np.diff(bounds).tolist() == [3, 0, 1, 4, 1] and whole[2] == whole[-1]
    assert len(set(whole.tolist())) == 8
    monkeypatch.setattr(words, "PIECE_BYTES", 40)
    pieces, again = words.word_hashes(data, offsets)
    short = [0, 1, 2, 4, 5, 7, 8]
    assert again.tolist() == bounds.tolist() and pieces[short].tolist() == whole[short].tolist()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 30)] + [(40, 40), (50, 51), (51, 50), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "u long, v long")).collect()))
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 30)}, 40: 40, 50: 50, 51: 50}
    assert connected_components(spark.createDataFrame([], "u long, v long")).collect() == []


@pytest.mark.parametrize("colliding", [False, True])
def test_exact_copies_equal_brute_force(documents, rows, colliding):
    # A hash of two values puts different texts into one group; bytes must tell them apart.
    options = {"hash_of": lambda text: F.length(text) % 2} if colliding else {}
    found = exact_copies(documents, keep=F.max, **options)
    folded = [(i, (t or "").translate(LOWER)) for i, t in rows]
    groups = {text: [i for i, other in folded if other == text] for _, text in folded}
    expected = Counter(
        (i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in folded
    )
    assert Counter(map(tuple, found.collect())) == expected


def test_exact_copies_of_nothing(no_documents):
    assert exact_copies(no_documents).collect() == []


def test_benchmark_passages(spark, documents, no_documents):
    from conftest import passage

    items = [(1, passage(11, 30)), (2, passage(12, 12)), (3, "too short to tell"), (4, None), (5, ""), (1, passage(11, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("words", F.lit(0))
    near = passage(11, 30).split()
    near[1] = "other"
    texts = [
        (1, passage(20, 300) + ", " + passage(11, 30).upper() + "! " + passage(21, 50)),
        (2, passage(12, 12)), (3, " ".join(near)), (4, passage(22, 500)), (5, " ".join(passage(11, 30).split()[:15])),
        (6, None), (7, ""), (8, "too short to tell"), (2, passage(12, 12)), (None, passage(12, 12)),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    found = {(r.doc_id, r.item_id): r for r in benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 2), (3, 1)}
    assert found[1, 1].start_word == 300 and found[1, 1].similarity == 1.0
    assert 0.8 <= found[3, 1].similarity < 1
    assert benchmark_passages(no_documents, benchmark).collect() == []
    assert benchmark_passages(documents, benchmark.limit(0)).collect() == []


def test_changed_passages_of_repeated_items(spark):
    from conftest import passage

    def with_word(seed, word):
        words = passage(seed, 54).split()
        words[20] = word
        return " ".join(words)

    items = [(i, passage(31, 54)) for i in range(10)] + [(10 + i, with_word(32, f"choice{i}")) for i in range(10)]
    texts = [(1, with_word(31, "other")), (2, passage(33, 90) + " " + with_word(32, "other")), (3, passage(34, 90))]
    found = benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, i) for i in range(10)} | {(2, i) for i in range(10, 20)}
    assert all(0.8 <= r.similarity < 1 for r in found)
