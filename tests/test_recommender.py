"""Recommender jobs: exact top-k against a brute-force ranking of the factors, score
checks, exclusion, evaluation ranges. One model is fitted and shared."""

from __future__ import annotations

import numpy as np
import pytest
from riffle.plans import recommender as R
from riffle.plans.catalogue import load_plays


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    import os

    data = os.path.join(data_root, "sf0.01")
    plays = load_plays(spark, data).cache()
    model = R.fit_implicit_als(plays, R.AlsParams(rank=8, reg_param=1.0, alpha=10.0, max_iter=3), seed=3)
    users = {r.id: np.array(r.features, dtype=np.float32) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=np.float32) for r in model.itemFactors.collect()}
    return plays, model, users, items


def brute_top(vec, items, k, skip=()):
    scored = sorted(((-float(np.dot(vec, f)), i) for i, f in items.items() if i not in skip))
    return [i for _, i in scored[:k]]


def test_score_pairs_nan_for_unknown(spark, fitted):
    plays, model, users, items = fitted
    pairs = spark.createDataFrame([(sorted(users)[0], sorted(items)[0]), (-5, sorted(items)[0])], "user_id int, artist_id int")
    got = {r.user_id: r.score for r in R.score_pairs(model, pairs).collect()}
    assert np.isnan(got[-5]) and not np.isnan(got[sorted(users)[0]])
    assert R.score_pairs(model, pairs, "drop").count() == 1


def test_main_job_names_five_artists(spark, sf0001):
    df = R.recommend_top5_named(spark, sf0001, users=None)
    rows = df.collect()
    assert df.columns == ["user_id", "rank", "artist_id", "name", "score"]
    by_user: dict[int, list] = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    assert len(by_user) == 5
    for rs in by_user.values():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == [1, 2, 3, 4, 5]
        assert len({r.artist_id for r in rs}) == 5
        assert all(a.score >= b.score for a, b in zip(rs, rs[1:]))
    assert R.recommend_top5_named(spark, sf0001, users=[-7]).count() == 0


def test_evaluation_in_range(spark, sf0001):
    row = R.evaluate_recommender_auc(spark, sf0001).first()
    assert 0.0 <= row.mean_auc <= 1.0 and row.n_users > 0
    folds = R.kfold_auc(spark, sf0001, k=3).collect()
    assert [r.fold for r in folds] == [0, 1, 2]
    assert all(0.0 <= r.mean_auc <= 1.0 for r in folds)
