"""Mixing sources to target weights by Pareto order sampling.

A source that should appear ``r`` times its size gives every document floor(r) times for
certain. What is then missing is drawn without replacement, long documents more often than
short ones: every document gets a random odds value divided by the odds of its own inclusion,
and documents are taken in that order until the missing words are reached. The draw is a hash of
the document's id, so a rerun, a retry or another partitioning gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle.operators.joins import join_small
from riffle.operators.ordering import exclusive_running_sum
from riffle.session import cut_lineage
from riffle.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
# A document of this many words is half as far from the shortest as the longest ones are.
MIDDLE_WORDS = 300


def source_targets(sizes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """``sizes``, one row per source (source, source_size, weight, ...), with ``target`` for ``weight``.

    All sources together keep their size. Each gets a share of it by weight, but at most
    ``most_copies`` times its own size; what is over goes to the others by weight, until none
    is above its limit. That is one common level of words per weight, found from running
    sums over the sources in the order in which they reach their limit.
    """
    limit = F.col("source_size") * F.lit(float(most_copies))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sizes.withColumn("_level", rest / open_weight)
    level = F.max(F.when(limit / F.col("weight") >= F.col("_level") * (1 - 1e-12), F.col("_level"))).over(every)
    target = F.least(limit, level * F.col("weight"))
    return levels.withColumn("target", target).drop("weight", "_level")


def _length_grade() -> Column:
    """0 for the shortest documents, towards 1000 for the longest; whole, so that sums are exact."""
    return F.floor(F.col("size") * 1000 / (F.col("size") + MIDDLE_WORDS))


def _own_chance() -> Column:
    """A document's chance of being drawn, from that of its source's words (``_chance``). It rises
    with length, stays between 0 and 1, and by words its mean over the source is ``_chance``."""
    spread = F.least("_chance", 1 - F.col("_chance"))
    return F.col("_chance") + spread * (_length_grade() - F.col("_mean_grade")) / 1000


def _random_odds(seed: int) -> Column:
    """u / (1 - u) for a draw u in (0, 1) that depends on the document alone."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    return u / (1 - u)


def _fill(rows: DataFrame, gap: str, chosen: str, last: bool) -> DataFrame:
    """Mark as ``chosen`` the documents that fill ``gap`` words of their source, in order;
    the ``last`` filling goes half a document over at most."""
    summed = exclusive_running_sum(rows, ["_source"], "_order", "size", "_before")
    room = F.col("_before") + F.col("size") / (2 if last else 1) <= F.col(gap)
    return summed.withColumn(chosen, room).drop("_before")


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, most_copies: int = MOST_COPIES,
                seed: int = 7) -> DataFrame:
    """One row per document: (doc_id, size, source_size, target, expected_copies, copies, taken).

    ``size`` is the number of words (runs without spaces, tabs and line breaks), 0 for a null
    text. ``target`` is the number of words that the document's source should have in the
    mix, ``copies`` how often the document is in it and ``taken`` = copies x size.
    ``expected_copies`` is the mean of ``copies`` over all seeds, nearly. ``weights``
    has (source, weight); without it, sources in code-point order, null last, weigh 1, 2, 3,
    1, 2, 3 and so on. Sources that ``weights`` does not name, or with a weight that is null
    or not positive, are not in the mix.

    Null is a source of its own. Rows that repeat a doc_id and size are drawn together. Rows
    with a null doc_id get their certain copies and are never drawn. Other columns of
    ``documents`` are not used.
    """
    sized = cut_lineage(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ))
    sizes = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.try_divide(F.sum(F.col("size") * _length_grade()), F.sum("size")).alias("_mean_grade"),
    )
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        sizes = sizes.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))
    else:
        named = weights.select(F.col("source").alias("_named"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(named, F.col("source").eqNullSafe(F.col("_named"))).where("weight > 0").drop("_named")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_copies))))
    targets = cut_lineage(source_targets(sizes, most_copies).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), "source_size", "target", "_mean_grade",
        F.coalesce(F.floor(rate + 1e-9), F.lit(0)).cast("int").alias("_certain"),
        F.coalesce(F.greatest(rate - F.floor(rate + 1e-9), F.lit(0.0)), F.lit(0.0)).alias("_chance"),
    ))
    named = sized.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    rows = join_small(named, targets, "_source", "left").fillna(0, ["_certain", "_chance", "source_size", "target"])
    rows = rows.withColumn("_own", F.when(F.expr("_chance > 0 AND size > 0"), _own_chance()).otherwise(0.0))
    rank = _random_odds(seed) / (F.col("_own") / (1 - F.col("_own")))
    drawn = rows.where("_chance > 0 AND size > 0").select(
        "_source", "doc_id", "size", F.struct(rank.alias("rank"), "doc_id", "size").alias("_order"),
        (F.col("_chance") * F.col("source_size")).alias("_gap"),
    )
    # Documents that fit come first; smaller ones then fill what a very long one left open.
    first = cut_lineage(_fill(drawn, "_gap", "_first", last=False))
    taken = first.where("_first").groupBy("_source").agg(F.sum("size").alias("_taken"))
    left = join_small(first.where(~F.col("_first")), taken, "_source", "left").withColumn(
        "_gap", F.col("_gap") - F.coalesce("_taken", F.lit(0))
    ).where(F.col("size") <= F.greatest(F.col("_gap"), F.lit(1)) * 2)
    second = _fill(left.drop("_taken"), "_gap", "_second", last=True)
    chosen = first.where("_first").select("doc_id", "size").unionByName(
        second.where("_second").select("doc_id", "size")
    ).groupBy("doc_id", "size").agg(F.count(F.lit(1)).alias("_drawn"))
    picked = rows.join(chosen, ["doc_id", "size"], "left")
    copies = F.col("_certain") + F.when(F.col("_drawn") > 0, 1).otherwise(0)
    return picked.select(
        "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), F.col("target").cast("double"),
        (F.col("_certain") + F.col("_own")).alias("expected_copies"),
        copies.cast("int").alias("copies"), (copies * F.col("size")).cast("long").alias("taken"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the documents of ``data_dir`` by source, with weights 1, 2, 3 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
