"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from riffle.llm import spelling_variants as S


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=7), unique=True, max_size=40), st.text("abé", max_size=9))
def test_index_finds_what_is_one_edit_away(words, word):
    assert [words[i] for i in S.PositionIndex(words).near(word)] == [w for w in words if one_edit(w, word)]


def made_up_words(n: int) -> Counter:
    rng = random.Random(3)
    counts = Counter({"".join(rng.choices("abcé", k=rng.randint(1, 8))): rng.randint(1, 40) for _ in range(n)})
    return counts + Counter({"longword" + "x" * 300: 4, "longword" + "x" * 301: 9})


def test_near_words_equal_brute_force_also_where_groups_are_cut_finer(spark, monkeypatch):
    words = made_up_words(700)
    expected = {(a, b, n) for a in words for b, n in words.items() if one_edit(a, b)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    for most in (S.GROUP_WORDS, 3):
        monkeypatch.setattr(S, "GROUP_WORDS", most)
        found = [tuple(row) for row in S.near_words(table).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_forms_and_roots(spark, documents, no_documents):
    words = made_up_words(300)
    text = " ".join(w.upper() if w.isascii() else w for w in words.elements())
    docs = spark.createDataFrame([(1, text), (1, text), (None, None), (3, "7 -- é")], "doc_id long, text string")
    kept = {w: 2 * n for w, n in words.items() if len(w) >= 5 and 2 * n >= 3}
    near = {w: sorted((-n, v) for v, n in kept.items() if one_edit(v, w)) for w in kept}
    form = {w: found[0][1] if found and -found[0][0] >= 2 * kept[w] else None for w, found in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert len({r for _, _, r, *_ in expected}) < len(expected)
    assert {tuple(row) for row in S.spelling_variants(docs).collect()} == expected
    assert S.spelling_variants(no_documents).collect() == []
    runs = Counter(run for row in documents.select("text").collect()
                   for run in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")))
    assert {r.word: r.n for r in S.word_counts(documents).collect()} == runs
