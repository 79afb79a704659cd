"""Removing exact copies of documents.

Documents are grouped by a 128-bit hash of their content, and the bytes inside each group
are compared, so that a hash collision never merges different texts.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.session import cut_lineage
from riffle.sources.tables import read_table


def fold_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and everything else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_hash(text: Column) -> Column:
    """128 bits of the SHA-256 of the UTF-8 text."""
    return F.unhex(F.substring(F.sha2(text.cast("binary"), 256), 1, 32))


def exact_copies(documents: DataFrame, keep: Callable[[Column], Column] = F.min,
                 hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical after lower-casing A-Z; a null text counts as
    empty. Of equal texts the row with the smallest doc_id stays, or the largest with
    ``keep=F.max``. ``text_sha256`` is the lowercase hex digest of the compared text. Rows
    with a null doc_id are left out. Rows that repeat a doc_id each get a row; where such a
    row stays, all rows of that doc_id and text are marked as kept. Other columns of
    ``documents`` are not used.

    Only the smallest and largest text of each hash are compared: they are equal exactly when
    all texts of the group are. Both are combined before the shuffle, so a text that a third
    of all documents repeat is sent once per task and not once per document. Where they
    differ, the group is split by the texts themselves.
    """
    rows = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), fold_ascii(F.coalesce("text", F.lit(""))).alias("text")
    ).withColumn("hash", hash_of(F.col("text")))
    groups = cut_lineage(rows.groupBy("hash").agg(
        F.min("text").alias("low"), F.max("text").alias("high"),
        keep("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
    ).select("hash", (F.col("low") != F.col("high")).alias("collides"), "keep_id", "group_size"))
    sha = F.sha2(F.col("text").cast("binary"), 256)
    found = rows.select("doc_id", "hash", sha.alias("text_sha256")).join(groups, "hash")
    answer = found.where(~F.col("collides")).select("doc_id", "keep_id", "group_size", "text_sha256")
    if not groups.where("collides").isEmpty():
        collided = rows.join(groups.where("collides").select("hash"), "hash", "left_semi")
        by_text = collided.groupBy("text").agg(keep("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        answer = answer.unionByName(
            collided.join(by_text, "text").select("doc_id", "keep_id", "group_size", sha.alias("text_sha256"))
        )
    return answer.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the exact copies among the documents of ``data_dir``; the newest of each stays."""
    return exact_copies(read_table(spark, data_dir, "documents"), keep=F.max)
