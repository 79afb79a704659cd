"""The forest jobs: validation by area, the bound on fitted rows, and held-out accuracy."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riffle.plans import classifier as C
from riffle.sources import terrain as T


@pytest.fixture
def small_forest(monkeypatch):
    monkeypatch.setattr(C, "forest_classifier", lambda seed: C.RandomForestClassifier(numTrees=5, maxDepth=8, seed=seed))


def test_blocks_stay_whole_and_are_dealt_evenly(spark):
    cells = spark.range(5000).select(
        F.col("id").alias("cell_id"), F.when(F.col("id") % 50 > 0, F.col("id") * 37 % 30_000).cast("int").alias("easting"),
        (F.col("id") * 101 % 20_000 - 5000).cast("int").alias("northing"),
    )
    folds = defaultdict(set)
    dealt = {r.cell_id: r for r in C.deal_blocks(cells.repartition(7), 5, seed=1).collect()}
    for r in dealt.values():
        folds[r.fold].add((r.easting // 5000, r.northing // 5000))
    sizes = [len(blocks) for blocks in folds.values()]
    assert len(dealt) == 4900 and len(folds) == 5 and max(sizes) - min(sizes) <= 1
    assert sum(sizes) == len(set().union(*folds.values()))
    assert {i: r.fold for i, r in dealt.items()} == {r.cell_id: r.fold for r in C.deal_blocks(cells.coalesce(1), 5, seed=1).collect()}


def test_spatial_validation_counts_every_located_cell(spark, sf0001, small_forest):
    rows = C.spatial_block_validation(spark, sf0001, folds=3).collect()
    located = T.observations(C.terrain_cells(spark, sf0001)).join(
        spark.read.parquet(f"{sf0001}/cell_locations.parquet").where("easting IS NOT NULL"), "cell_id")
    blocks = located.select(F.floor(F.col("easting") / 5000), F.floor(F.col("northing") / 5000)).distinct()
    assert [r.fold for r in rows] == [0, 1, 2]
    assert sum(r.n_cells for r in rows) == located.count() and sum(r.n_blocks for r in rows) == blocks.count()
    assert all(0 < r.accuracy <= 1 and 0 <= r.majority_accuracy <= 1 for r in rows)


def test_fitted_rows_have_a_bound(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "cell_id")
    assert C.fit_sample(rows).count() == 20_000
    assert C.fit_sample(rows, 2000).count() == pytest.approx(2000, rel=0.1)


def test_forest_beats_chance_on_held_out_cells(spark, sf001, small_forest, monkeypatch):
    monkeypatch.setattr(C, "FIT_ROWS", 2500)
    row = C.fit_random_forest(spark, sf001).first()
    chance = C.random_guess_accuracy(spark, sf001).first()
    assert row.n_trees == 5 and row.test_accuracy > chance.majority_accuracy + 0.05
    importances = C.forest_feature_importances(spark, sf001).collect()
    assert len(importances) == 54 and sum(r.importance for r in importances) == pytest.approx(1)
    assert importances[0].feature == "elevation"
