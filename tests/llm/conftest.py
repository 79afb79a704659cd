"""Documents for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def passage(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéostrn", k=rng.randint(2, 8))) for _ in range(n_words))


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near copies, empty and null texts, a long text, repeated rows and null columns;
    column names that operators use themselves, and a null doc_id."""
    base = passage(1, 80)
    near = base.replace(base.split()[40], "changed", 1)
    texts = [base, base.upper().replace("É", "é"), near, near + " tail", passage(2, 30), "", None, " \n\t ", "one", "one two",
             "one two three", "One  TWO\nthree", passage(3, 30_000), "x" * 3_000_000, passage(4, 200), base + " " + passage(5, 90)]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)]
    rows += [rows[4], rows[6], (None, "no id", None, None, 1)]
    frame = spark.createDataFrame(rows, DOCUMENT)
    return frame.selectExpr("*", "'x' AS node", "1 AS hash", "2 AS size", "3 AS copies", "'b' AS blob", "0 AS good").repartition(3)


@pytest.fixture(scope="session")
def rows(documents):
    """(doc_id, text) of the documents with an id."""
    return [(r["doc_id"], r["text"]) for r in documents.select("doc_id", "text").collect() if r["doc_id"] is not None]


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)
