"""Laws of the seeded pair split and fold assignment, at the scale where they are stated."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riffle.operators.plays import pair_folds, pair_split
from riffle.plans import catalogue


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_pair_split_laws(spark, sf01):
    split = catalogue.train_test_split_plays(spark, sf01, seed=7)
    per_pair = split.groupBy("user_id", "artist_id").agg(F.count_distinct("side").alias("sides"), F.first("side").alias("side"))
    assert per_pair.where("sides > 1").count() == 0
    n_pairs = per_pair.count()
    assert n_pairs >= 10_000
    share = per_pair.where("side = 'test'").count() / n_pairs
    assert abs(share - 0.1) <= 0.01
    plays = catalogue.load_plays(spark, sf01)
    assert split.count() == plays.count()
    again = pair_split(plays.repartition(5), 7).select("line_id", "side")
    assert again.exceptAll(split.select("line_id", "side")).count() == 0
    other = pair_split(plays, 8).select("line_id", "side")
    assert other.exceptAll(split.select("line_id", "side")).count() > 0


def test_folds_hold_equal_shares(spark, sf01):
    pairs = catalogue.load_plays(spark, sf01).select("user_id", "artist_id").distinct()
    folds = pair_folds(pairs, 3, 5).groupBy("fold").count().collect()
    total = sum(r["count"] for r in folds)
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert all(abs(r["count"] / total - 0.2) <= 0.01 for r in folds)
