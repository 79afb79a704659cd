"""Phrases whose words occur together far more often than apart.

All phrases of two to five words that occur often enough are counted exactly, with memory that does
not grow with the text. A phrase can only be frequent if every shorter run of words in it is, so three
passes read the texts: the first counts words, the second runs of two and three frequent words by
their hashes, and the third counts what is left. Which of them are frequent travels to the tasks as sets
of bits of bounded size: where two share a bit, more is counted than needed, and nothing is missed.

The third pass counts in a trie of word ids. Below each first word lies a hash table of what follows
it; a table that grows too large bursts into one for each next word. When a task holds too
much, its largest subtrees leave as sorted runs of phrases. Spark brings the runs together by how
the phrases begin and adds them up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle.llm.words import mix, placed_word_hashes, text_slices
from riffle.session import cut_lineage, run_folder, write_table
from riffle.sources.tables import read_table

MOST_WORDS = 5
# Different words, and phrases, that a task holds before some of them leave.
HELD_WORDS, HELD_PHRASES = 300_000, 400_000
# Phrases below one word of the trie before their table bursts.
BURST_PHRASES = 2_000
# A set of bits has about 64 for each member, but never more than this (128 MB).
MOST_BITS = 1 << 30
# Bits of the keys that runs of words are counted by: shorter ones take less room on their way.
KEY_BITS = 40
UNKNOWN_LANGUAGE = "und"

_MARKS = np.zeros(256, dtype=np.uint8)
_MARKS[[*b".,;:!?\n\v\f\r"]] = 1
_WORDS = 1 - _MARKS
_WORDS[[*b" \t"]] = 0
# Upper case A-Z becomes lower case; marks become spaces.
_PLAIN = bytes(32 if _MARKS[b] else b + 32 if 65 <= b <= 90 else b for b in range(256))
_KEY = np.uint64((1 << KEY_BITS) - 1)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


class Branch(dict):
    """A node of the trie: from the next word's id to a node or a table below it."""


class PhraseTrie:
    """Counts phrases given as tuples of word ids."""

    def __init__(self, burst: int = BURST_PHRASES):
        self.first, self.burst, self.size = Branch(), burst, 0

    def add(self, phrase: tuple[int, ...]) -> None:
        node, depth = self.first, 0
        while type(node) is Branch:
            above, word = node, phrase[depth] if depth < len(phrase) else None
            node = above.get(word)
            if node is None:
                node = above[word] = {}
            depth += 1
        rest = phrase[depth:]
        if rest in node:
            node[rest] += 1
            return
        node[rest] = 1
        self.size += 1
        if len(node) > self.burst:
            above[word] = branch = Branch()
            for rest, n in node.items():
                branch.setdefault(rest[0] if rest else None, {})[rest[1:]] = n

    def _below(self, node: dict, start: tuple[int, ...]) -> Iterator[tuple[tuple[int, ...], int]]:
        for key, value in node.items():
            if type(node) is Branch:
                yield from self._below(value, start if key is None else (*start, key))
            else:
                yield (*start, *key), value

    def take(self, keep: int) -> Iterator[Counter]:
        """Remove whole subtrees, the largest first, until at most ``keep`` phrases stay. Each gives
        the counts of all its phrases and of their beginnings of two words or more."""
        sizes = Counter({word: sum(1 for _ in self._below(node, ())) for word, node in self.first.items()})
        for word, size in sizes.most_common():
            if self.size <= keep:
                break
            counts: Counter[tuple[int, ...]] = Counter()
            for phrase, n in self._below(self.first.pop(word), (word,)):
                for k in range(2, len(phrase) + 1):
                    counts[phrase[:k]] += n
            self.size -= size
            yield counts


def _languages(column: pa.Array) -> list[str]:
    return pc.fill_null(column, UNKNOWN_LANGUAGE).to_pylist()


def _word_keys(data: np.ndarray, offsets: np.ndarray, langs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for each word and its language, and where the word starts."""
    hashes, starts = placed_word_hashes(data, offsets, _WORDS)
    named = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
    names = [lang.encode() for lang in named]
    seeds = np.array([int.from_bytes(name[:8], "little") ^ len(name) for name in names], dtype=np.uint64)
    per_text = np.diff(np.searchsorted(starts, offsets, "left"))
    return mix(hashes ^ np.repeat(seeds[[named[lang] for lang in langs]], per_text)), starts


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _neighbours(keys: np.ndarray, starts: np.ndarray, data: np.ndarray, offsets: np.ndarray,
                words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words are followed by another in the same piece of text, both frequent, with keys for
    these pairs, and for each pair and the next one, where they overlap, a key for the three words (else 0)."""
    if len(keys) < 2:
        return np.zeros(0, dtype=np.int64), keys[:0], keys[:0]
    marks = np.cumsum(_MARKS[data], dtype=np.int32)[starts]
    text = np.searchsorted(offsets, starts, "right")
    known = _holds(words, keys)
    first = np.flatnonzero((marks[1:] == marks[:-1]) & (text[1:] == text[:-1]) & known[1:] & known[:-1])
    pairs = mix(keys[first] * _PAIR + keys[first + 1])
    return first, pairs, np.where(np.diff(first) == 1, mix(pairs[:-1] + pairs[1:] * _PAIR), 0).astype(np.uint64)


def _bits(keys: DataFrame) -> np.ndarray:
    """A set of bits with one for each ``key`` (a long) of ``keys``, at its value modulo their number,
    which is a power of two. No more than ``MOST_BITS`` reach the driver, however many keys there are."""
    size = max(1 << 15, min(MOST_BITS, 1 << (64 * keys.count()).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(size - 1)) + 1  # Spark's bitmaps number values from 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = np.zeros(size // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        own = np.frombuffer(row["bits"], dtype=np.uint8)
        out[(row["part"] - 1) * len(own): row["part"] * len(own)] = own
    return out


def _batch(columns: dict[str, tuple[Iterable, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns.values()], names=list(columns))


def word_counts(documents: DataFrame) -> DataFrame:
    """(lang, word, n) over all texts; the empty word stands for all words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, own in counts.items():
                own[b""] = own.total()
                words = [word.decode() for word in own]
                yield _batch({"lang": ([lang] * len(own), pa.string()), "word": (words, pa.string()), "n": (own.values(), pa.int64())})
            counts.clear()

        for batch in batches:
            for lang, text in zip(_languages(batch.column("lang")), batch.column("text")):
                counts.setdefault(lang, Counter()).update((text.as_py() or "").encode().translate(_PLAIN).split())
                if sum(map(len, counts.values())) >= HELD_WORDS:
                    yield from counted()
        yield from counted()

    return documents.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _word_bits(words: DataFrame) -> np.ndarray:
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _languages(batch.column("lang"))
            for rows, data, offsets in text_slices(batch, "word"):
                yield _batch({"key": (_word_keys(data, offsets, langs[rows])[0].view(np.int64), pa.int64())})

    return _bits(words.mapInArrow(key, "key long"))


def _neighbour_bits(documents: DataFrame, words, least: int) -> np.ndarray:
    """The runs of two and of three frequent words that occur ``least`` times or more."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _languages(batch.column("lang"))
            for rows, data, offsets in text_slices(batch, "text"):
                keys, starts = _word_keys(data, offsets, langs[rows])
                _, pairs, triples = _neighbours(keys, starts, data, offsets, words.value)
                found, n = np.unique(np.concatenate([pairs, triples[triples > 0]]) & _KEY, return_counts=True)
                yield _batch({"key": (found.view(np.int64), pa.int64()), "n": (n, pa.int64())})

    counts = documents.mapInArrow(runs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return _bits(cut_lineage(counts.where(F.col("n") >= least).select("key")))


def phrase_counts(documents: DataFrame, words, neighbours) -> DataFrame:
    """(lang, phrase, n) for all phrases of two to ``MOST_WORDS`` words of which all words, and all
    runs of two and three, are in the broadcast sets ``words`` and ``neighbours``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        ids: dict[tuple[str, bytes], int] = {}

        def runs(keep: int) -> Iterator[pa.RecordBatch]:
            names = list(ids)
            for counts in trie.take(keep):
                run = sorted((names[p[0]][0], b" ".join([names[i][1] for i in p]).decode(), n) for p, n in counts.items())
                yield _batch({name: ([row[k] for row in run], kind) for k, (name, kind) in enumerate(
                    [("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])})
            if not keep:
                ids.clear()

        for batch in batches:
            langs = _languages(batch.column("lang"))
            for rows, data, offsets in text_slices(batch, "text"):
                keys, starts = _word_keys(data, offsets, langs[rows])
                first, pairs, triples = _neighbours(keys, starts, data, offsets, words.value)
                frequent = _holds(neighbours.value, pairs)
                first, on = first[frequent], frequent[1:] & frequent[:-1] & (triples > 0) & _holds(neighbours.value, triples)
                if not len(first):
                    continue
                # Overlapping runs form stretches of words; each is read from the text once.
                goes_on = np.append(on, False)[frequent][:-1]
                breaks = np.flatnonzero(~goes_on)
                low, high = first[np.concatenate([[0], breaks + 1])], first[np.concatenate([breaks, [len(first) - 1]])] + 2
                ends = np.append(starts, len(data))[high]
                text, plain = np.searchsorted(offsets, starts[low], "right") - 1, data.tobytes().translate(_PLAIN)
                for a, b, n, t in zip(starts[low].tolist(), ends.tolist(), (high - low).tolist(), text.tolist()):
                    lang = langs[rows.start + t]
                    stretch = tuple([ids.setdefault((lang, word), len(ids)) for word in plain[a:b].split()[:n]])
                    for i in range(n - 1):
                        trie.add(stretch[i: i + MOST_WORDS])
                    if trie.size > HELD_PHRASES:
                        yield from runs(HELD_PHRASES // 2)
                    if len(ids) > HELD_WORDS:
                        yield from runs(0)
        yield from runs(0)

    runs = documents.mapInArrow(count, "lang string, phrase string, n long")
    start = F.substring_index("phrase", " ", 3).alias("start")
    merged = runs.select("lang", start, "phrase", "n").repartition("lang", "start").groupBy("lang", "start", "phrase")
    return merged.agg(F.sum("n").alias("n")).drop("start")


def _wide(name: str) -> Column:
    return F.col(name).cast("decimal(18,0)")


def score(a: str, left: str, right: str, total: str) -> Column:
    """floor(1000 * a * total / (left * right)), exact beyond 64 bits."""
    above, below = F.lit(1000).cast("decimal(4,0)") * F.col(a).cast("decimal(15,0)") * _wide(total), _wide(left) * _wide(right)
    return F.call_function("div", above, below)


def collocations(documents: DataFrame, least: int = 100, contained_percent: int = 100) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for phrases of two to five words that occur ``least`` times.

    Texts are compared in lower case (A-Z alone). Words are split at spaces and tabs, and phrases do
    not reach across punctuation marks or line breaks. All counts are per language, null being
    ``und``: ``n`` of all words, ``a`` of the phrase, ``l`` and ``r`` of its two parts where it is cut.
    The score says how many thousandths as often the parts meet as they would by chance, for the cut that
    makes it lowest, the first of equal ones. Phrases are left out if a longer one that holds them
    occurs ``contained_percent`` as often or more. Null and empty texts have no words; repeated
    rows count again, and other columns are not used.
    """
    spark = documents.sparkSession
    texts = documents.select("lang", "text")
    words = cut_lineage(word_counts(texts).where((F.col("n") >= least) | (F.col("word") == "")))
    totals = words.where("word = ''").select("lang", F.col("n").alias("total"))
    frequent = words.where((F.col("word") != "") & (F.col("n") >= least))
    shared_words = spark.sparkContext.broadcast(_word_bits(frequent.select("lang", "word")))
    shared_runs = spark.sparkContext.broadcast(_neighbour_bits(texts, shared_words, least))
    longer = phrase_counts(texts, shared_words, shared_runs).where(F.col("n") >= least)
    counts = write_table(
        frequent.withColumnRenamed("word", "phrase").unionByName(longer), f"{run_folder(spark, 'collocations')}/counts"
    )

    size = F.size("words")

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    phrases = counts.withColumn("words", F.split("phrase", " ")).where(size > 1).withColumnRenamed("n", "a")
    both = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("k"), part(1, k).alias("left"), part(k + 1, size - k).alias("right")))
    cuts = phrases.select("lang", "phrase", "a", F.explode(both).alias("cut")).select("lang", "phrase", "a", "cut.*")
    parts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]
    ).join(totals, "lang")
    lowest = F.min(F.struct(score("a", "l", "r", "total").alias("score"), "k", "l", "r", "total")).alias("low")
    scored = parts.groupBy("lang", "phrase", "a").agg(lowest)
    # What holds a phrase and is as frequent also holds one that is a word longer.
    ends = F.array(part(1, size - 1), part(2, size - 1))
    holders = phrases.where(size > 2).select("lang", F.explode(ends).alias("phrase"), F.col("a").alias("held")).groupBy(
        "lang", "phrase").agg(F.max("held").alias("held"))
    kept = scored.join(holders, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("held") < contained_percent * F.col("a"), F.lit(True))
    )
    return kept.select("lang", "phrase", "a", "low.l", "low.r", F.col("low.total").alias("n"), "low.score")


def best_collocations(spark: SparkSession, data_dir: str, most: int = 2000) -> DataFrame:
    """The ``most`` phrases with the highest scores in each language of the documents of ``data_dir``."""
    found = collocations(read_table(spark, data_dir, "documents"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
