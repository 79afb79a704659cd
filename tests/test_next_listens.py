"""Holding out the latest listens, and the recommender's score on them."""

from __future__ import annotations

import random
from collections import defaultdict

from riffle.plans.next_listens import latest_held_out, next_listens_auc


def test_latest_listens_are_held_out(spark):
    rng = random.Random(5)
    # User 1 has most of the rows, and many listens at the same moment.
    rows = [(1 if rng.random() < 0.7 else rng.randint(2, 30), rng.randint(0, 50), i) for i in range(3000)]
    listens = spark.createDataFrame(rows, "user_id int, s int, scrobble_id long").selectExpr(
        "user_id", "timestamp_seconds(s) AS played_at", "scrobble_id", "s")
    found = latest_held_out(listens.repartition(6)).collect()
    assert len(found) == len(rows)
    of_user = defaultdict(list)
    for user, s, i in rows:
        of_user[user].append((s, i))
    held = {i for own in of_user.values() for _, i in sorted(own)[len(own) - len(own) // 10:]}
    assert {r.scrobble_id for r in found if r.side == "test"} == held


def test_next_listens_of_a_small_table(spark, sf001):
    every, new = next_listens_auc(spark, sf001).collect()
    assert (every.positives, new.positives) == ("all", "new")
    assert (every.n_train, every.n_test) == (new.n_train, new.n_test) and every.n_test < every.n_train / 8
    assert 0 < new.n_users <= every.n_users and every.mean_auc > 0.5
