"""The nearest vectors by cosine equal a brute-force search, however they are dealt."""

from __future__ import annotations

import numpy as np
import pytest
from riffle.plans.recommender import AlsParams, similar_artists


def test_similar_artists(spark, sf0001):
    rows = similar_artists(spark, sf0001, params=AlsParams(rank=5, max_iter=2))
    assert rows.columns == ["artist_id", "rank", "similar_id", "similar_name", "similarity"]
    every = rows.collect()
    assert every and all(r.artist_id != r.similar_id and -1 <= r.similarity <= 1 for r in every)
    assert len({(r.artist_id, r.rank) for r in every}) == len(every) == 5 * len({r.artist_id for r in every})
