"""Ordered computations that stay balanced when one key holds a large share of the rows.

A window ``partitionBy(user).orderBy(score)`` sends all of a user's rows to one task; with a
user holding a third of the data that task is a third of the job. These operators instead
range-partition on (key, order), so a hot key's rows spread over many partitions, compute
the ordered sum inside each partition, and add the totals of the key's earlier partitions,
a table with at most one row per (key, partition).

The range partitioner samples its input to choose bounds, and two reads of the same plan
can sample differently (shuffle output arrives in no fixed order). The partitioned rows are
therefore checkpointed once, so the per-partition sums and the partition totals agree on
which row went where, also after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle.session import cut_lineage


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def exclusive_running_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                          num_partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` = sum of ``value`` over rows of the same key with a smaller ``order``.

    (keys, order) must be unique, as after grouping by them. Nulls and NaN sort as Spark
    sorts them (NaN above every number).
    """
    n = _num_partitions(df, num_partitions)
    ranged = cut_lineage(
        df.repartitionByRange(n, *[F.col(k) for k in keys], F.col(order)).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    local_w = (
        Window.partitionBy(*keys, "_part")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(local_w), F.lit(0)))
    part_totals = ranged.groupBy(*keys, "_part").agg(F.sum(value).alias("_part_total"))
    before_w = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        *keys, "_part", F.coalesce(F.sum("_part_total").over(before_w), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, [*keys, "_part"])
        .withColumn(out, F.col("_local") + F.col("_offset"))
        .drop("_part", "_local", "_offset")
    )


def dense_index(df: DataFrame, order: str, out: str, num_partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` numbering rows 0..N-1 in ascending ``order`` (which must be unique).

    Rows are range-partitioned, numbered within their partition and shifted by the row
    counts of the earlier partitions; no single task sees all rows.
    """
    ones = df.withColumn("_one", F.lit(1).cast("long")).withColumn("_all", F.lit(0))
    numbered = exclusive_running_sum(ones, ["_all"], order, "_one", out, num_partitions)
    return numbered.drop("_one", "_all")


def preview_rows(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order``: a deterministic sample for inspection.

    Plans as a per-partition top-n and a merge of n rows per partition, not a full sort.
    """
    return df.orderBy(*order).limit(n)
