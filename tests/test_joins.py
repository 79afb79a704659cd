"""A side is broadcast only while both its rows and its bytes are few."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riffle.operators.joins import fits_broadcast


@pytest.mark.parametrize("wide", ["array_repeat(1.0D, 1000)", "repeat('a', 8000)"])
def test_few_wide_rows_are_not_broadcast(spark, wide):
    rows = spark.range(10_000)
    assert fits_broadcast(rows) and not fits_broadcast(rows, 9_999)
    assert not fits_broadcast(rows.withColumn("wide", F.expr(wide)))
    assert fits_broadcast(rows.limit(0)) and fits_broadcast(rows.select(F.lit(None).cast("array<int>").alias("none")))
