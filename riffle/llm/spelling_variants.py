"""Grouping the spellings of a word: words one letter apart, and the usual form among them.

Two words with one edit between them agree on all their letters before it and behind it. So the
shorter word's letters are cut into three runs, and words meet in groups that agree on all but
one run, from the left or from the right. A group that is still large is cut finer in the same way,
until its words differ in one or two letters; no group is ever paired with itself word by word.

Inside a group, a set of words is one integer with a bit per word, and an index keeps one set for each
place and letter. Reading a word letter by letter, a few operations on whole sets keep track of the
words that agree so far, and of those that agree but for one replaced, missing or extra letter, which
are found at the next place or the one before.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.operators.aliases import alias_chain_closure
from riffle.operators.joins import join_small
from riffle.session import cut_lineage, run_folder, write_table

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
# Different words that a task counts before it hands them on.
COUNTED_WORDS = 300_000
# Words of a group above which it is cut finer.
GROUP_WORDS = 2000
_AGREED = ["length", "low", "high", "before", "behind"]


class PositionIndex:
    """Sets of words by place and letter, as integers with a bit for each word."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        self.of_length: dict[int, int] = {}
        self.letters: list[dict[str, int]] = [{} for _ in range(max(map(len, words), default=0) + 2)]
        for i, word in enumerate(words):
            bit = 1 << i
            self.of_length[len(word)] = self.of_length.get(len(word), 0) | bit
            for there, letter in zip(self.letters, word):
                there[letter] = there.get(letter, 0) | bit

    def near(self, word: str) -> Iterator[int]:
        """The places in the list of all words that are one edit away from ``word``."""
        exact, replaced, missing, extra = self.all, 0, 0, self.all
        last, here = {}, self.letters[0]
        for letter, after in zip(word, self.letters[1:]):
            agree = exact & here.get(letter, 0)
            replaced = replaced & here.get(letter, 0) | exact ^ agree
            missing = missing & last.get(letter, 0) | exact
            extra = extra & after.get(letter, 0) | agree
            exact, last, here = agree, here, after
        if len(word) >= len(self.letters):  # longer than any word of the index by two letters or more
            return
        size = self.of_length.get
        found = replaced & size(len(word), 0) | missing & size(len(word) - 1, 0) | extra & size(len(word) + 1, 0)
        while found:
            lowest = found & -found
            yield lowest.bit_length() - 1
            found ^= lowest


def near_in_group(words: list[str], length: int, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Pairs of places in ``words`` with one edit between them, in both orders, if the shorter word
    has ``length`` letters and the edit is at one of the places from ``low`` to ``high`` of it. All
    words agree on the letters outside of these."""
    middles = [word[low: len(word) - (length - high)] for word in words]
    index = PositionIndex(middles)
    for i, word in enumerate(words):
        for j in index.near(middles[i]):
            # An edit can often be read at several places: the last one counts.
            place = len(commonprefix((word, words[j])))
            if min(len(word), len(words[j])) == length and (low <= place < high or place == high == length):
                yield i, j


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): how often each run of Latin letters, with A-Z in lower case, occurs in all texts.
    Empty and null texts have none, repeated rows count again, and other columns are not used."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for text in batch.column("text"):
                # Lower-casing bytes changes A-Z alone.
                counts.update(_RUN.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _runs(word: Column, length: Column, low: Column, high: Column) -> Column:
    """What a word agrees on with others whose one edit is in the first, second or third run of the
    places from ``low`` to ``high``; runs can be empty."""
    third = F.ceil((high - low) / 3).cast("int")
    cuts = [low, F.least(low + third, high), F.least(low + 2 * third, high), high]
    return F.filter(F.array(*[
        F.struct(
            length.alias("length"), a.alias("low"), b.alias("high"), F.substring(word, F.lit(1), a).alias("before"),
            F.substring(word, F.length(word) - (length - b) + 1, length - b).alias("behind"),
        )
        for a, b in zip(cuts, cuts[1:])
    ]), lambda run: run["low"] < run["high"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of different ``words`` (word, n) with one inserted, deleted
    or replaced code point between them, in both orders. Words must be unique, with a letter at least."""
    size = F.length("word")
    lengths = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
    open_groups = lengths.select(
        "word", "n", F.explode(_runs(F.col("word"), F.col("length"), F.lit(0), F.col("length"))).alias("run")
    ).select("word", "n", "run.*")
    done = []
    while True:
        large = cut_lineage(
            open_groups.where("high - low > 1").groupBy(*_AGREED).count().where(F.col("count") > GROUP_WORDS).drop("count")
        )
        if large.isEmpty():
            done.append(open_groups)
            break
        done.append(join_small(open_groups, large, _AGREED, "left_anti"))
        open_groups = cut_lineage(join_small(open_groups, large, _AGREED, "left_semi").select(
            "word", "n", F.explode(_runs(F.col("word"), F.col("length"), F.col("low"), F.col("high"))).alias("run")
        ).select("word", "n", "run.*"))
    groups = done[0]
    for more in done[1:]:
        groups = groups.unionByName(more.select(*groups.columns))
    members = groups.groupBy(*_AGREED).agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"))

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                rows = batch.slice(start, 4096).to_pydict()
                found = [
                    (words[i], words[j], counts[j])
                    for words, counts, length, low, high in zip(*[rows[c] for c in ("words", "counts", "length", "low", "high")])
                    for i, j in near_in_group(words, length, low, high)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([pair[k] for pair in found], kind) for k, kind in enumerate((pa.string(), pa.string(), pa.int64()))],
                    names=["word", "near", "near_n"],
                )

    return members.where(F.size("words") > 1).select("length", "low", "high", "words", "counts").mapInArrow(
        pairs, "word string, near string, near_n long"
    )


def spelling_variants(documents: DataFrame, least_letters: int = 5, least_count: int = 3, dominance: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``documents`` that has at least
    ``least_letters`` letters and occurs ``least_count`` times.

    ``n_near`` is the number of words one edit away. The most frequent of them (the first in code-point
    order where several are) is the word's ``form`` if it occurs ``dominance`` times as often, else
    ``form`` and ``form_n`` are null. ``root`` is where following forms ends: the word itself if it has
    none. No documents, or none with text, give no rows.
    """
    out = run_folder(documents.sparkSession, "spelling_variants")
    counts = word_counts(documents).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words = write_table(counts, f"{out}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = F.coalesce(-F.col("best.less") >= dominance * F.col("n"), F.lit(False))
    formed = write_table(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    ), f"{out}/forms")
    # Each form is more frequent than the one before it, so following them ends.
    steps = formed.where("form IS NOT NULL").select(F.col("word").alias("bad_id"), F.col("form").alias("good_id"))
    roots = alias_chain_closure(steps).select(F.col("bad_id").alias("word"), F.col("final_id").alias("root"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
