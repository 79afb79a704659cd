"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from riffle.plans import catalogue
from riffle.plans.catalogue import load_plays


def _within(estimate, truth, share, floor=2):
    return abs(estimate - truth) <= max(share * truth, floor)


def test_approx_distinct_listeners(spark, sf001):
    est = {r.artist_id: r.listeners for r in catalogue.approx_distinct_listeners(spark, sf001).collect()}
    exact = {
        r.artist_id: r.n
        for r in load_plays(spark, sf001).groupBy("artist_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    close = sum(_within(est[a], exact[a], 0.05) for a in exact)
    assert close >= 0.99 * len(exact)
    assert all(_within(est[a], exact[a], 0.15) for a in exact)


def test_approx_play_count_quantiles(spark, sf001):
    got = {r.q: r.play_count for r in catalogue.approx_play_count_quantiles(spark, sf001).collect()}
    values = sorted(r.play_count for r in load_plays(spark, sf001).select("play_count").collect())
    n = len(values)
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert v in values
        assert below <= (q + 0.001) * n and at_or_below >= (q - 0.001) * n
