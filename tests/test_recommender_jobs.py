"""Laws of the registered recommender jobs on the smallest tables."""

from __future__ import annotations

import math
from threading import Barrier

from pyspark.sql import functions as F

from riffle.plans import catalogue
from riffle.plans import recommender as R


def test_history_beside_recommendations(spark, sf0001):
    rows = R.history_vs_recommendations(spark, sf0001).collect()
    users = {r.user_id for r in rows}
    assert len(users) == 5
    for u in users:
        mine = [r for r in rows if r.user_id == u]
        assert sorted(r.rec_rank for r in mine if r.rec_rank is not None) == [1, 2, 3, 4, 5]
        assert all(r.score is not None and not math.isnan(r.score) for r in mine)
    busiest = catalogue.user_listening_history(spark, sf0001).collect()
    top_user = catalogue.most_active_users(catalogue.load_plays(spark, sf0001), 1).first().user_id
    played = {r.artist_id: r.played_total for r in rows if r.user_id == top_user and r.played_total != 0}
    assert played == {r.artist_id: r.total_plays for r in busiest if r.total_plays != 0}


def test_exported_factors_cover_every_id(spark, sf0001):
    factors = R.export_latent_factors(spark, sf0001, params=R.AlsParams(rank=6, max_iter=2))
    plays = catalogue.load_plays(spark, sf0001)
    got = {(r.side, r.id): r.features for r in factors.collect()}
    users = {r.user_id for r in plays.select("user_id").distinct().collect()}
    artists = {r.artist_id for r in plays.select("artist_id").distinct().collect()}
    assert {i for s, i in got if s == "user"} == users
    assert {i for s, i in got if s == "artist"} == artists
    assert len(got) == len(users) + len(artists)
    assert all(len(v) == 6 and all(math.isfinite(x) for x in v) for v in got.values())


def test_unscorable_pairs_are_nan_or_dropped(spark, sf0001):
    kept = R.score_user_artist_pairs(spark, sf0001)
    drop = R.score_user_artist_pairs(spark, sf0001, cold_start="drop")
    n_nan = kept.where(F.isnan("score")).count()
    assert drop.where(F.isnan("score")).count() == 0
    assert drop.count() + n_nan == kept.count()


def test_grid_positions_follow_auc(spark, sf0001):
    rows = sorted(R.tune_als_grid(spark, sf0001).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, 9))
    aucs = [r.mean_auc for r in rows]
    assert aucs == sorted(aucs, reverse=True)
    assert {(r.rank, r.reg_param, r.alpha) for r in rows} == {
        (a, b, c) for a in (30, 40) for b in (4.0, 5.0) for c in (40.0, 50.0)
    }
    assert all(r.max_iter == 20 and 0 <= r.mean_auc <= 1 for r in rows)


def test_trials_of_the_grid_are_fitted_side_by_side(spark, sf0001, monkeypatch):
    both, fit = Barrier(R.FITS_AT_ONCE, timeout=60), R.fit_implicit_als

    def fit_with_others(*args, **kwargs):
        both.wait()  # fails if no other fit begins
        return fit(*args, **kwargs)

    monkeypatch.setattr(R, "fit_implicit_als", fit_with_others)
    monkeypatch.setattr(R, "GRID_MAX_ITER", 1)
    trials = [(p.rank, p.reg_param, p.alpha, model.rank) for p, model, _ in R.grid_trials(spark, sf0001, 42)]
    assert trials == [(a, b, c, a) for a in (30, 40) for b in (4.0, 5.0) for c in (40.0, 50.0)]


def test_a_fit_sums_the_plays_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(n: int) -> int:
        read.add(1)
        return n

    rows = [(u, a, 1 + (u * a) % 5) for u in range(10) for a in range(8)]
    plays = spark.createDataFrame(rows, "user_id int, artist_id int, play_count long")
    plays = plays.withColumn("play_count", F.udf(seen, "long")("play_count"))
    model = R.fit_implicit_als(plays, R.AlsParams(rank=2, max_iter=1))
    assert model.userFactors.count() == 10
    assert read.value == len(rows)
