"""Corrected probabilities and shuffled features of the terrain forest."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riffle.plans import forest_checks
from riffle.sources import terrain as T


def test_corrected_probabilities(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    rows = forest_checks.calibrated_probabilities(spark, os.path.join(data_root, "sf0.01"), output_dir=out).collect()
    assert len(os.listdir(f"{out}/correction")) == len(T.CLASSES) and os.path.exists(f"{out}/forest")
    error = {"probability": 0.0, "calibrated": 0.0}
    for row in rows:
        for name in error:
            assert len(row[name]) == 8 and row[name][0] == 0 and sum(row[name]) == pytest.approx(1)
            error[name] += sum((p - (c == row.label)) ** 2 for c, p in enumerate(row[name]))
    assert len(rows) > 300 and error["calibrated"] < error["probability"]


def test_correction_mends_overconfidence(spark):
    # Class 1 is given 90% but comes true in 60% of the cases; class 2 the other way round.
    cells = [(i, 1.0 if i % 5 < 3 else 2.0, [0.0, 0.9, 0.1] + [0.0] * 5) for i in range(500)]
    scored = spark.createDataFrame(cells, "cell_id long, label double, probability array<double>")
    found = forest_checks.corrected(scored, forest_checks.fit_correction(scored)).first()["calibrated"]
    assert found == pytest.approx([0.0, 0.6, 0.4] + [0.0] * 5)
    assert forest_checks.fit_correction(scored.limit(0)) == {}
    assert forest_checks.corrected(scored, {}).where("calibrated <> probability").count() == 0


class ByElevation:
    """Stands for a model that looks at one feature only."""

    def transform(self, rows):
        return rows.withColumn("prediction", F.when(F.col("elevation") > 50, 1.0).otherwise(2.0))


def test_only_used_features_lose_accuracy(spark):
    cells = spark.range(400).selectExpr("id AS cell_id", "CAST(id % 100 AS int) AS elevation", "id AS slope",
                                        f"IF(id % 100 > 50, 1.0D, 2.0D) AS {T.LABEL}")
    groups = {"elevation": ["elevation"], "slope": ["slope"]}
    accuracy, found = forest_checks.shuffled_accuracy(ByElevation(), cells, groups, 3)
    assert accuracy == found["slope"] == 1.0 and 0.3 < found["elevation"] < 0.7
    assert forest_checks.shuffled_accuracy(ByElevation(), cells.repartition(7), groups, 3) == (accuracy, found)
    assert forest_checks.shuffled_accuracy(ByElevation(), cells.limit(0), groups, 3)[0] is None
