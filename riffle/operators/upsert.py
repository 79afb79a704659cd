"""Keyed upserts into Parquet tables kept as immutable snapshots.

Without a transactional table format, an upsert reads the current snapshot, merges the
batch in one shuffle on the key and writes a new snapshot folder; readers switch to the new
folder only once it is complete, and the old one stays readable until the caller drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_latest(current: DataFrame | None, batch: DataFrame, key: list[str], order: str) -> DataFrame:
    """``current`` with ``batch`` merged in: per key, the row with the highest ``order`` wins.

    Re-applying a batch changes nothing, and applying batches in any split of the same rows
    gives the same table, because the winner depends only on ``order``.
    """
    both = batch if current is None else current.unionByName(batch)
    rest = [c for c in both.columns if c not in key]
    latest = both.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest])


def add_deltas(current: DataFrame, delta: DataFrame, key: list[str], measures: list[str],
               drop_when_zero: str) -> DataFrame:
    """Add ``delta`` measures into ``current`` by key; keys whose ``drop_when_zero`` measure
    ends at 0 are deleted, new keys are inserted, untouched keys keep their values."""
    d = delta.select(*key, *[F.col(m).alias(f"_d_{m}") for m in measures])
    merged = current.join(d, key, "full").select(
        *key,
        *[(F.coalesce(F.col(m), F.lit(0)) + F.coalesce(F.col(f"_d_{m}"), F.lit(0))).cast("long").alias(m)
          for m in measures],
    )
    return merged.where(F.col(drop_when_zero) != 0)
