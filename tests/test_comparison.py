"""The recommender against popularity, and serving from a saved model."""

from __future__ import annotations

import shutil
from collections import defaultdict

import pytest

from riffle.operators.plays import canonical_plays
from riffle.plans import comparison as C
from riffle.plans import recommender as R
from riffle.sources.tables import read_table


@pytest.fixture(scope="module")
def taste_pairs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    plays = canonical_plays(read_table(spark, data_dir, "taste_lines"), read_table(spark, data_dir, "alias_lines"))
    return [(r.user_id, r.artist_id, r.play_count) for r in plays.collect()]


def test_model_beats_popularity_where_tastes_differ(spark, sf001, taste_pairs):
    rows = {r.user_group: r for r in C.taste_recommender_quality(spark, sf001).collect()}
    listeners = {u for u, a, _ in taste_pairs if (u * 31 + a) % 10}
    each, over = divmod(len(listeners), 3)
    assert [rows[g].n_listeners for g in C.GROUPS] == [each + (i < over) for i in range(3)]
    for row in rows.values():
        assert row.n_users <= row.n_listeners
        if row.n_users >= 100:
            assert row.als_auc > max(0.5, row.popularity_auc)


def test_hit_rates(spark, sf001, taste_pairs):
    rows = {r.scorer: r for r in C.top_k_hit_rate(spark, sf001).collect()}
    total, played, wanted = defaultdict(int), defaultdict(set), defaultdict(set)
    for u, a, n in taste_pairs:
        if (u * 31 + a) % 10:
            total[a] += n
            played[u].add(a)
        else:
            wanted[u].add(a)
    best = sorted(total, key=lambda a: (-total[a], a))
    users = [u for u in wanted if u in played]
    hits = {u: len(wanted[u].intersection([a for a in best if a not in played[u]][:5])) for u in users}
    got = rows["popularity"]
    assert rows["als"].n_users == got.n_users == len(users)
    assert got.hit_rate == pytest.approx(sum(h > 0 for h in hits.values()) / len(users), abs=1e-9)
    assert got.precision == pytest.approx(sum(hits.values()) / 5 / len(users), abs=1e-9)
    assert got.recall == pytest.approx(sum(h / len(wanted[u]) for u, h in hits.items()) / len(users), abs=1e-9)
    assert got.recall <= got.hit_rate and rows["als"].hit_rate > got.hit_rate


def test_saved_model_serves_what_it_was_fitted_to(spark, sf0001, tmp_path):
    R.export_latent_factors(spark, sf0001, params=R.AlsParams(rank=5, max_iter=2), output_dir=str(tmp_path))
    factors = {s: {r.id: r.features for r in spark.read.parquet(f"{tmp_path}/{s}_factors").collect()} for s in ("user", "artist")}
    asked = sorted(factors["user"])[:3]
    rows = R.recommend_from_model(spark, f"{tmp_path}/model", [*asked, asked[0], -5, None], k=4).collect()
    assert sorted((r.user_id, r.rank) for r in rows) == [(u, k) for u in asked for k in range(1, 5)]
    for u in asked:
        scores = {a: sum(x * y for x, y in zip(factors["user"][u], f)) for a, f in factors["artist"].items()}
        mine = sorted((r for r in rows if r.user_id == u), key=lambda r: r.rank)
        assert [r.score for r in mine] == pytest.approx(sorted(scores.values(), reverse=True)[:4], rel=1e-4)
        assert [scores[r.artist_id] for r in mine] == pytest.approx([r.score for r in mine], rel=1e-4)
    every = R.recommend_from_model(spark, f"{tmp_path}/model", k=1)
    assert every.count() == len(factors["user"])
    shutil.copytree(tmp_path / "model", tmp_path / "cut", ignore=shutil.ignore_patterns("itemFactors"))
    for missing in ("cut", "none"):
        with pytest.raises(FileNotFoundError, match="no complete recommender model"):
            R.recommend_from_model(spark, f"{tmp_path}/{missing}")
