"""Canonical plays: parsed play lines with misspelt artist ids mapped to their alias target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.hashing import seeded_bucket, seeded_unit
from riffle.operators.aliases import latest_alias_map, resolve_artists
from riffle.sources.lines import valid_plays


def canonical_plays(play_lines: DataFrame, alias_lines: DataFrame, strict: bool = False,
                    alias_map: DataFrame | None = None) -> DataFrame:
    """(line_id, user_id, artist_id, play_count): one row per valid play line.

    The artist is replaced once by its alias target (the latest valid alias line per bad
    id); chains are not followed. Repeated lines and repeated (user, artist) pairs stay
    separate rows, and zero or negative counts stay. ``alias_map`` overrides the map built
    from ``alias_lines``, for example with resolved chains.
    """
    amap = latest_alias_map(alias_lines) if alias_map is None else alias_map
    return resolve_artists(valid_plays(play_lines, strict), amap)


def merge_pairs(plays: DataFrame) -> DataFrame:
    """(user_id, artist_id, play_count, n_lines): plays summed per user and artist.

    Partial aggregation sums each pair on the map side first, so even a user holding a large
    share of all lines ships at most one row per artist and partition.
    """
    return plays.groupBy("user_id", "artist_id").agg(
        F.sum("play_count").alias("play_count"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def pair_split(plays: DataFrame, seed: int, test_share: float = 0.1) -> DataFrame:
    """``plays`` with ``side`` 'train' or 'test', decided per (user, artist) pair.

    The side is a seeded hash of the pair alone, so all rows of a pair share a side and the
    split does not change with row order, partitioning or the rest of the data.
    """
    draw = seeded_unit(seed, F.col("user_id"), F.col("artist_id"))
    return plays.withColumn("side", F.when(draw < F.lit(test_share), "test").otherwise("train"))


def pair_folds(plays: DataFrame, seed: int, k: int) -> DataFrame:
    """``plays`` with ``fold`` in [0, k), a seeded hash of the (user, artist) pair."""
    return plays.withColumn("fold", seeded_bucket(seed, k, F.col("user_id"), F.col("artist_id")).cast("int"))
