"""Collocations against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riffle.llm import phrases as P


def brute_force(rows: list[tuple[str | None, str | None]], least: int, percent: int) -> set[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    often = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    found = set()
    for (lang, *words), a in often.items():
        longer = [n for (other, *held), n in often.items() if other == lang and len(held) > len(words)
                  and any(held[i: i + len(words)] == words for i in range(len(held)))]
        if any(100 * n >= percent * a for n in longer):
            continue
        parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
        found.add((lang, " ".join(words), a, left, right, totals[lang], score))
    return found


@pytest.mark.parametrize("percent", [100, 60])
def test_collocations_equal_brute_force(spark, documents, no_documents, monkeypatch, percent):
    for name, value in [("HELD_PHRASES", 40), ("HELD_WORDS", 9 if percent == 60 else 500), ("BURST_PHRASES", 3)]:
        monkeypatch.setattr(P, name, value)
    monkeypatch.setattr(P.PhraseTrie.__init__, "__defaults__", (3,))
    rng = random.Random(5)
    texts = [
        (rng.choice(["en", "en", "de", None, "und"]),
         "".join(rng.choice(["New", "york", "city ", "é", "in", "the", "a", "Ünder", "x-y"]) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " "])
                 for _ in range(60)))
        for _ in range(80)
    ]
    texts += [("en", None), ("en", ""), ("de", " ,. "), ("en", "new york city hall " * 30)]
    frame = spark.createDataFrame(texts, "lang string, text string").withColumn("n", F.lit(1)).repartition(3)
    found = [tuple(row) for row in P.collocations(frame, 12, percent).collect()]
    assert len(found) == len(set(found)) > 50 and set(found) == brute_force(texts, 12, percent)
    assert P.collocations(no_documents).collect() == []
    assert P.collocations(documents, 2).count() > 0


def test_scores_are_exact_beyond_64_bits(spark):
    rng = random.Random(1)
    rows = [(a, rng.randint(a, 10**14), rng.randint(a, 10**14), 10**15 + i) for i in range(300) for a in [rng.randint(10**3, 10**14)]]
    frame = spark.createDataFrame([*rows, (7, 7, 7, 7)], "a long, l long, r long, n long")
    for row in frame.withColumn("score", P.score("a", "l", "r", "n")).collect():
        assert row.score == 1000 * row.a * row.n // (row.l * row.r)


def test_trie_counts_and_gives_up_its_largest_subtrees():
    rng = random.Random(2)
    trie, expected, found = P.PhraseTrie(burst=4), Counter(), Counter()
    for _ in range(3000):
        phrase = tuple(min(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(rng.randint(2, 5)))
        trie.add(phrase)
        expected.update(phrase[:k] for k in range(2, len(phrase) + 1))
        if trie.size > 200:
            for run in trie.take(100):
                found.update(run)
            assert trie.size <= 100
    for run in trie.take(0):
        found.update(run)
    assert found == expected and trie.size == 0
