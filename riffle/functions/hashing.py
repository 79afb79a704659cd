"""Seeded, partition-independent randomness.

A row's draw is a hash of a seed and the row's key columns, so it does not depend on row
order, partitioning, retries or which executor computes it, unlike ``rand()`` or
``randomSplit``. ``xxhash64`` runs in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resolution of the uniform draw: shares are exact to one part in a million.
_UNIT_STEPS = 1_000_000


def seeded_bucket(seed: int, n: Column | int, *keys: Column | str) -> Column:
    """An integer in [0, n) that is a uniform, seeded function of ``keys``."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(F.xxhash64(F.lit(seed), *keys), n_col.cast("long"))


def seeded_unit(seed: int, *keys: Column | str) -> Column:
    """A double in [0, 1) that is a uniform, seeded function of ``keys``."""
    return seeded_bucket(seed, _UNIT_STEPS, *keys) / F.lit(float(_UNIT_STEPS))
