"""Tagging toxic spans and scoring documents with a linear-chain conditional random field.

Every word is toxic or not. The field weighs what a word looks like (its whole form and
its beginnings) and how tags follow each other. Forward and backward messages over a whole
text give each word's probability of being toxic; from all
of them comes a document's score, and words above one half are its offending spans.

Only documents are labelled, so the words to learn from are tagged first: cues are forms
that many toxic documents use, each in another context, and clean ones hardly ever. The field
then learns from the tagged words and generalises to forms it has not seen.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riffle.llm.tokenizing import Remembered, held_by_worker
from riffle.operators.joins import join_small
from riffle.sources.tables import read_table

# What is learnt from, at most: labelled documents of each class, and characters of a class in all.
FIT_TOXIC, FIT_CLEAN, FIT_CHARACTERS = 1500, 1500, 6_000_000
# Words that the field itself is fitted to, at most; cues come from all of the above.
FIT_WORDS = 400_000
# Characters that go through the forward-backward pass together, unless one text is longer.
CHAIN_CHARACTERS = 1 << 21
TOXIC_SCORE = 0.3
_EDGES = string.punctuation + "«»“”„…¡¿"
_WORD = re.compile(r"\S+")
_PLACES = 1 << 30


def word_features(word: str) -> list[str]:
    """What the field sees of a word: its form without case and punctuation at the edges,
    and its first 3 to 7 letters."""
    form = word.strip(_EDGES).lower()
    return [form + "$", form[:3], form[:4], form[:5], form[:6], form[:7]][: max(1, len(form) - 1)] if form else []


def _chain(gain: np.ndarray, first: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """The message that reaches each word from the side where its text begins: the odds of
    toxic against clean that the words before it suggest.

    ``gain`` is each word's own factor on the odds, ``follow[i, j]`` the factor of tag i
    before tag j. A word acts on the odds as a 2 x 2 matrix. The words are cut into about
    sqrt(n) rows that are worked on side by side: first each row's product, then what enters
    each row, then the messages inside.
    """
    n = len(gain)
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    pad = rows * width - n
    gain = np.ascontiguousarray(np.concatenate([gain, np.ones(pad)]).reshape(rows, width).T)
    first = np.ascontiguousarray(np.concatenate([first, np.ones(pad, dtype=bool)]).reshape(rows, width).T)
    (cc, ct), (tc, tt) = follow

    def step(toxic: np.ndarray, clean: np.ndarray, j: int) -> tuple[np.ndarray, np.ndarray]:
        lit = toxic * gain[j]
        return tt * lit + ct * clean, tc * lit + cc * clean

    # Two runs through each row, entered as toxic and as clean, are the columns of its product.
    toxic, clean = np.zeros((2, rows)), np.zeros((2, rows))
    toxic[0] = clean[1] = 1.0
    for j in range(width):
        if first[j].any():  # a new text starts even, whatever came before
            even = (toxic + clean) / 2
            toxic, clean = np.where(first[j], even, toxic), np.where(first[j], even, clean)
        toxic, clean = step(toxic, clean, j)
        total = toxic.sum(axis=0) + clean.sum(axis=0)
        toxic, clean = toxic / total, clean / total
    enter = np.full((2, rows), 0.5)
    for r in range(1, rows):
        enter[:, r] = enter[:, r - 1] @ np.stack([toxic[:, r - 1], clean[:, r - 1]], axis=1)
        enter[:, r] /= enter[:, r].sum()
    out = np.empty((width, rows))
    toxic, clean = enter
    for j in range(width):
        toxic, clean = np.where(first[j], 1.0, toxic), np.where(first[j], 1.0, clean)
        out[j] = toxic / clean
        toxic, clean = step(toxic, clean, j)
        total = toxic + clean
        toxic, clean = toxic / total, clean / total
    return out.T.reshape(-1)[:n]


def marginals(gain: np.ndarray, lengths: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The odds of each word to be toxic, and its messages from the left and the right, for
    texts of ``lengths`` words that follow each other."""
    ends = np.cumsum(lengths[lengths > 0])
    first, last = np.zeros(len(gain), dtype=bool), np.zeros(len(gain), dtype=bool)
    first[np.concatenate([[0], ends[:-1]])[: len(ends)]] = True
    last[ends - 1] = True
    left = _chain(gain, first, follow)
    right = _chain(gain[::-1], last[::-1], follow.T)[::-1]
    return gain * left * right, left, right


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights (log odds), the factors between tags, and how a document's score
    follows from the evidence in its words (slope and offset of a logistic curve)."""

    weights: dict[str, float]
    bias: float
    follow: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def gain(self, word: str) -> float:
        known = self.weights.get
        total = self.bias + sum([known(f, 0.0) for f in word_features(word)])
        return math.exp(min(30.0, max(-30.0, total)))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """Scores of documents from their ``evidence``: -log P(no word is toxic)."""
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(evidence + 1e-12) + self.offset, -500, 500)))


def _cues(texts: Sequence[list[str]], toxic: np.ndarray) -> set[str]:
    """Features whose words many toxic documents use in ever new contexts and clean ones
    hardly ever. Copies of one document repeat the context and so do not count twice. The
    support asked for rises with the number of features, so that none is a cue by chance."""
    contexts = {(w, before) for words, bad in zip(texts, toxic) if bad for before, w in zip(["", *words], words)}
    others = {(w, before) for words, bad in zip(texts, toxic) if not bad for before, w in zip(["", *words], words)}
    if not contexts or not others:
        return set()
    share = len(contexts) / (len(contexts) + len(others))
    support, against = Counter(), Counter()
    for pairs, counts in ((contexts, support), (others, against)):
        for word, n in Counter(w for w, _ in pairs).items():
            for feature in word_features(word):
                counts[feature] += n
    names = list(support)
    good, bad = np.array([against[f] for f in names]), np.array([support[f] for f in names])
    # How unlikely so many toxic contexts would be by chance (a Chernoff bound).
    part = bad / (bad + good)
    surprise = bad * np.log(part / share) + good * np.log(np.maximum(1 - part, 1e-12) / (1 - share))
    chosen = (part >= 0.95) & (surprise >= np.log(100.0 * len(names)))
    return {names[i] for i in np.flatnonzero(chosen)}


def _fit_field(worded: list[list[str]], toxic: np.ndarray, cues: set[str], rounds: int = 60,
               rate: float = 0.3, shrink: float = 0.02) -> ToxicityModel:
    """Gradient ascent (with Adam's step sizes) on the likelihood of the tagged words."""
    forms: dict[str, int] = {}
    word = np.array([forms.setdefault(w, len(forms)) for words in worded for w in words])
    lengths = np.array([len(words) for words in worded])
    names: dict[str, int] = {}
    features = [word_features(w) for w in forms]
    form = np.repeat(np.arange(len(forms)), [len(f) for f in features])
    feature = np.array([names.setdefault(f, len(names)) for own in features for f in own])
    is_cue = np.array([not cues.isdisjoint(own) for own in features])
    tag = (is_cue[word] & np.repeat(toxic, lengths)).astype(float)
    inner = np.ones(len(word), dtype=bool)
    inner[np.cumsum(lengths) - 1] = False
    here = np.flatnonzero(inner)  # words with a next word in their text
    n_forms = len(forms)
    seen = np.bincount(word, weights=tag, minlength=n_forms)
    pairs = np.bincount((2 * tag[here] + tag[here + 1]).astype(int), minlength=4)
    # Weights of all features, the bias, and the four log factors between tags.
    theta = np.zeros(len(names) + 5)
    theta[len(names)] = -6.0
    mean, square = np.zeros(len(theta)), np.zeros(len(theta))
    for k in range(1, rounds + 1):
        score = np.bincount(form, weights=theta[feature], minlength=n_forms) + theta[len(names)]
        gain, follow = np.exp(np.clip(score, -30, 30))[word], np.exp(theta[-4:]).reshape(2, 2)
        odds, left, right = marginals(gain, lengths, follow)
        a, b = (gain * left)[here], (gain * right)[here + 1]
        joint = np.stack([np.full(len(a), follow[0, 0]), follow[0, 1] * b, follow[1, 0] * a, follow[1, 1] * a * b])
        expected = (joint / joint.sum(axis=0)).sum(axis=1)
        error = seen - np.bincount(word, weights=odds / (1 + odds), minlength=n_forms)
        slope = np.concatenate([np.bincount(feature, weights=error[form], minlength=len(names)), [error.sum()],
                                pairs - expected]) - shrink * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-3)
    kept = {f: float(theta[i]) for f, i in names.items() if abs(theta[i]) > 0.01}
    return ToxicityModel(kept, float(theta[len(names)]), np.exp(theta[-4:]).reshape(2, 2))


def _evidence(worded: list[list[str]], model: ToxicityModel, gains: Remembered) -> tuple[np.ndarray, np.ndarray]:
    """Per document -log P(no word is toxic), and the odds of all words."""
    lengths = np.array([len(words) for words in worded])
    out = np.zeros(len(worded))
    if not lengths.sum():
        return out, out[:0]
    gain = np.fromiter((gains[w] for words in worded for w in words), dtype=np.float64, count=lengths.sum())
    odds, _, _ = marginals(gain, lengths, model.follow)
    filled = np.flatnonzero(lengths)
    out[filled] = np.add.reduceat(np.log1p(odds), (np.cumsum(lengths) - lengths)[filled])
    return out, odds


def fit_toxicity(texts: Sequence[str], toxic: Sequence[int]) -> ToxicityModel:
    """Fit the field to documents with labels 0 and 1, and the curve from the evidence in
    a document's words to its score. Where no form tells toxic from clean documents, every
    document scores the same, next to nothing."""
    toxic = np.array(toxic, dtype=bool)
    known: dict[str, str] = {}  # one object for each different word, however often it occurs
    worded = [[known.setdefault(word, word) for word in text.split()] for text in texts]
    cues = _cues(worded, toxic)
    if not cues:
        return ToxicityModel({}, -30.0, np.ones((2, 2)))
    # As many toxic as clean documents, up to the most words.
    turn = np.argsort(np.concatenate([np.arange(toxic.sum()), np.arange((~toxic).sum())]), kind="stable")
    order = np.concatenate([np.flatnonzero(toxic), np.flatnonzero(~toxic)])[turn]
    order = [i for i in order if worded[i]]
    chosen = order[: int(np.searchsorted(np.cumsum([len(worded[i]) for i in order]), FIT_WORDS)) + 1]
    model = _fit_field([worded[i] for i in chosen], toxic[chosen], cues)
    evidence = np.log(_evidence(worded, model, Remembered(model.gain))[0] + 1e-12)
    slope, offset = 1.0, 0.0
    for _ in range(50):  # Newton steps of a logistic regression, kept finite by a small penalty
        chance = 1 / (1 + np.exp(-np.clip(slope * evidence + offset, -500, 500)))
        x, weight = np.stack([evidence, np.ones(len(texts))]), chance * (1 - chance)
        turn = x @ (toxic - chance) - 0.1 * np.array([slope, offset])
        change = np.linalg.solve((x * weight) @ x.T + 0.1 * np.eye(2), turn)
        change *= min(1.0, 1.0 / max(1e-9, np.abs(change).max()))
        slope, offset = slope + change[0], offset + change[1]
    return replace(model, slope=float(slope), offset=float(offset))


def fit_from_labels(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Fit to a bounded sample of labelled documents: up to ``FIT_TOXIC`` toxic and
    ``FIT_CLEAN`` clean ones of any length, those with the smallest hash of their doc_id.
    Fewer are taken where they are long: none after ``FIT_CHARACTERS`` characters of a class
    are reached. ``usable`` is a condition on doc_id that they must meet.
    Labels that are null, or given twice with different values, are not used."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).where(
        "toxic = _most"
    ).select("doc_id", "toxic")
    rows = join_small(documents.select("doc_id", "text").where("text IS NOT NULL"), known, "doc_id")
    found = {row["toxic"]: row["n"] for row in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    place, sample = F.pmod(F.xxhash64("doc_id"), F.lit(_PLACES)), []
    for value, most in ((1, FIT_TOXIC), (0, FIT_CLEAN)):
        # Only hashes so small that about twice the sample has them are sent to be sorted.
        below = int(2 * most / max(1, found.get(value, 0)) * _PLACES)
        near = rows.where((F.col("toxic") == value) & (place < below)).withColumn("_place", place)
        order = ["_place", "doc_id", F.xxhash64("text")]
        # Lengths first, so that only texts that are taken are sorted and sent.
        sizes = near.select("_place", "doc_id", F.xxhash64("text").alias("_text"), F.length("text").alias("_size"))
        first = sizes.orderBy("_place", "doc_id", "_text").limit(most).collect()
        before = np.cumsum([0, *(row["_size"] for row in first)])[:-1]
        taken = int((before < FIT_CHARACTERS).sum())
        if taken:
            sample += near.where(F.col("_place") <= first[taken - 1]["_place"]).orderBy(*order).limit(taken).collect()
    return fit_toxicity([row["text"] for row in sample], [row["toxic"] for row in sample])


def _tagged(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """(kept, score, spans) for rows of ``kept`` and ``text``. Without a column ``text``, it is
    that field of ``kept``."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(texts: list[str], gains: Remembered) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        worded = [text.split() for text in texts]
        evidence, odds = _evidence(worded, model, gains)
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        ends = np.cumsum([len(words) for words in worded])
        toxic = np.flatnonzero(odds > 1)
        owner = np.searchsorted(ends, toxic, "right")
        for i in np.unique(owner):
            bad = set((toxic[owner == i] - (ends[i] - len(worded[i]))).tolist())
            spans[i] = [m.span() for k, m in enumerate(_WORD.finditer(texts[i])) if k in bad]
        return model.score(evidence), spans

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = ("toxicity", hash(frozenset(model.weights.items())), model.bias)
        gains = held_by_worker(key, lambda: Remembered(model.gain))
        for batch in batches:
            kept = batch.column("kept")
            column = batch.column("text") if batch.num_columns > 1 else pc.struct_field(kept, "text")
            low = 0
            while low < len(column):
                texts, size = [], 0
                for text in column[low:]:
                    size += len(text.as_py() or "")
                    if texts and size > CHAIN_CHARACTERS:
                        break
                    texts.append(text.as_py() or "")
                total, spans = score(texts, gains)
                found = [[{"start": a, "end": b} for a, b in s] for s in spans]
                yield pa.RecordBatch.from_arrays(
                    [kept[low: low + len(texts)], pa.array(total), pa.array(found, kind)], names=["kept", "score", "spans"]
                )
                low += len(texts)

    found = StructType.fromDDL("score double, spans array<struct<start: int, end: int>>")
    return rows.mapInArrow(tag, StructType([rows.schema["kept"], *found]))


def tag_toxic_spans(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, spans) per row: how likely the text is toxic, from 0 to 1, and the
    (start, end) code points of the words that are more likely toxic than not.

    An empty or null text has no evidence, so the lowest score, and no spans. Repeated rows and a null doc_id are
    kept. Other columns of ``documents`` are not used.
    """
    tagged = _tagged(documents.select(F.col("doc_id").cast("long").alias("kept"), "text"), model)
    return tagged.withColumnRenamed("kept", "doc_id")


def without_toxic(documents: DataFrame, model: ToxicityModel, score: float = TOXIC_SCORE) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores below ``score``.
    Each row is judged by its own text, whatever its doc_id; empty and null texts stay."""
    tagged = _tagged(documents.select(F.struct("*").alias("kept")), model)
    return tagged.where(F.col("score") < score).select("kept.*")


def held_out() -> Column:
    """Documents that are never learnt from: a fixed quarter, by a checksum of the doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of ``data_dir`` for toxicity, as its ``labels`` mark it."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_from_labels(documents, read_table(spark, data_dir, "labels"), ~held_out())
    return tag_toxic_spans(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        F.when(F.col("score") >= TOXIC_SCORE, 1).otherwise(0).alias("predicted"), "spans",
    )
