"""Classifier jobs: laws on fitted trees and forests, and the chance baseline."""

from __future__ import annotations

import pytest

from riffle.plans import classifier as C


def test_default_tree_beats_chance(spark, sf001):
    row = C.train_default_tree(spark, sf001).first()
    assert 0 <= row.test_accuracy <= 1 and 0 <= row.train_accuracy <= 1
    assert row.test_accuracy > row.random_guess
    assert row.test_accuracy > 0.8
    obs = C.observation_table(spark, sf001).count()
    assert row.n_train + row.n_test == obs
    assert abs(row.n_test / obs - 0.1) < 0.02


def test_predict_classes_probabilities(spark, sf001):
    rows = C.predict_classes(spark, sf001).collect()
    for r in rows:
        p = r.probability
        assert len(p) == 8 and p[0] == 0.0
        assert sum(p) == pytest.approx(1.0, abs=1e-6)
        assert r.prediction == float(max(range(8), key=lambda i: (p[i], -i)))
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    assert acc == pytest.approx(C.train_default_tree(spark, sf001).first().test_accuracy)


def test_feature_importances(spark, sf001):
    rows = C.feature_importances(spark, sf001).collect()
    assert len(rows) == 54
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert sorted(r.rank for r in rows) == list(range(1, 55))
    assert all(r.importance >= 0 for r in rows)


def test_tune_decision_tree_one_best(spark, sf0001):
    rows = C.tune_decision_tree(spark, sf0001).collect()
    assert len(rows) == 16
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    assert best[0].validation_accuracy == max(r.validation_accuracy for r in rows)
    assert best[0].test_accuracy is not None
    assert all(r.test_accuracy is None for r in rows if not r.is_best)


def test_tune_categorical_tree_skips_small_bins(spark, sf0001):
    rows = C.tune_categorical_tree(spark, sf0001).collect()
    assert len(rows) == 16
    assert all(r.status == "skipped" for r in rows if r.max_bins == 30)
    fitted = [r for r in rows if r.status == "fitted"]
    assert fitted and sum(r.is_best for r in rows) == 1


def test_unlabelled_predictions(spark, sf0001):
    pred = C.predict_unlabeled_cells(spark, sf0001)
    rows = pred.collect()
    cells = C.terrain_cells(spark, sf0001)
    from riffle.sources import terrain as T

    expected = {r.cell_id for r in T.unlabelled(T.with_reason(cells)).collect()}
    assert {r.cell_id for r in rows} == expected and len(rows) == len(expected)
    for r in rows:
        assert sum(r.probability) == pytest.approx(1.0, abs=1e-6)
        assert r.probability[int(r.prediction)] == max(r.probability)


def test_end_to_end_counts_add_up(spark, sf0001):
    row = C.classify_cover_end_to_end(spark, sf0001).first()
    distinct = C.terrain_cells(spark, sf0001).select("cell_id").distinct().count()
    assert row.n_observations + row.n_quarantined + row.n_unlabelled == distinct
    for v in [row.random_guess, row.best_test_accuracy, row.forest_test_accuracy, row.forest_train_accuracy]:
        assert 0 <= v <= 1


def test_saved_tuned_tree_scores_raw_rows(spark, sf0001, scratch_dir):
    from pyspark.ml import PipelineModel

    from riffle.sources import terrain as T

    C.tune_decision_tree(spark, sf0001, output_dir=scratch_dir)
    model = PipelineModel.load(f"{scratch_dir}/best_tree")
    raw = T.observations(C.terrain_cells(spark, sf0001))
    scored = model.transform(raw).select("cell_id", "prediction")
    assert scored.count() == raw.count()
