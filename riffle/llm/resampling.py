"""Choosing training documents by importance resampling.

Two generative models of text are fitted: one to documents known to be good (the target) and
one to everything (the raw corpus). Each is a distribution over hashed word n-grams. How much
likelier a document is under the first says how much a sample of it is worth, and adding
Gumbel noise to that log ratio before taking the k largest draws a sample of k without
replacement with exactly those weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.words import WORDS_AND_MARKS, mix, text_slices, word_hashes
from riffle.operators.joins import join_small
from riffle.operators.ordering import dense_index
from riffle.session import cut_lineage
from riffle.sources.tables import read_table

BUCKETS = 10_000
_SAID_TWICE = np.uint64(0x5BD1E9955BD1E995)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of some texts, and the text each belongs to.

    Runs of punctuation are words. A word said twice in a row is the same pair whatever the
    word, as no model could learn every stutter by itself.
    """
    words, bounds = word_hashes(data, offsets, WORDS_AND_MARKS)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    inside = owner[1:] == owner[:-1]
    pairs = np.where(words[1:] == words[:-1], _SAID_TWICE, mix(words[:-1]) + words[1:])[inside]
    grams = np.concatenate([words, mix(pairs)])
    return (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[1:][inside]])


def _ngram_counts(documents: DataFrame) -> np.ndarray:
    """Counts per bucket in all documents, and in those with ``good``: two rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            good = batch.column("good").to_numpy(zero_copy_only=False)
            for rows, data, offsets in text_slices(batch, "text"):
                bucket, owner = _grams(data, offsets)
                total[0] += np.bincount(bucket, minlength=BUCKETS)
                total[1] += np.bincount(bucket[good[rows][owner]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS)), *map(pa.array, total)], names=["bucket", "raw", "target"]
        )

    summed = documents.select("text", "good").mapInArrow(count, "bucket long, raw long, target long").groupBy(
        "bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    out = np.zeros((2, BUCKETS))
    for row in summed.collect():  # one row per bucket, however large the corpus
        out[:, row["bucket"]] = row["raw"], row["target"]
    return out


def resample(documents: DataFrame, good_ids: DataFrame, share: float = 0.8, seed: int = 11) -> DataFrame:
    """One row per document: (doc_id, log_weight, kept).

    ``good_ids`` names the doc_ids of target documents. ``log_weight`` is the log of how much
    likelier the document's words and word pairs are in the target than in the corpus;
    ``kept`` marks the drawn sample of ``share`` of the documents, rounded down. The draw
    depends on the doc_id and ``seed`` alone. An empty or null text weighs 0, as does every
    text where no target document is known. Rows that repeat a doc_id get the same noise. Rows
    with a null doc_id are left out, and other columns are not used.
    """
    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    good = good_ids.select("doc_id").distinct().withColumn("good", F.lit(True))
    raw, target = _ngram_counts(
        join_small(rows, good, "doc_id", "left").withColumn("good", F.coalesce("good", F.lit(False)))
    )
    ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))
    if not target.any():
        ratio = np.zeros(BUCKETS)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                bucket, owner = _grams(data, offsets)
                weight = np.bincount(owner, weights=ratio[bucket], minlength=len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part], pa.array(weight)], names=["doc_id", "log_weight"]
                )

    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    weighed = cut_lineage(rows.mapInArrow(weigh, "doc_id long, log_weight double"))
    keyed = weighed.withColumn("_order", F.struct((F.log(-F.log(u)) - F.col("log_weight")).alias("key"), "doc_id"))
    most = int(share * weighed.count())
    return dense_index(keyed, "_order", "_place").select("doc_id", "log_weight", (F.col("_place") < most).alias("kept"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the documents of ``data_dir`` that are most like those labelled as good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return resample(read_table(spark, data_dir, "documents"), good)
