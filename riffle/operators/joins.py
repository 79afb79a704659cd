"""Joins against a side that is usually small, with its size checked before broadcasting.

A dimension such as the alias map is tiny next to the play dump today, but it grows with the
data. Broadcasting it unchecked would one day ship gigabytes to every executor. Instead the
small side's rows and bytes are measured first (one cheap job over an already-small table) and the
broadcast hint is given only under both limits; above them the join stays a shuffle join, where
adaptive execution still splits skewed partitions. Bytes matter because a broadcast passes through
the driver, where a million rows of factors take far more room than a million ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

# Rows above which a side is never broadcast. Override with the session setting
# ``riffle.broadcast.maxRows``.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Bytes above which a side is never broadcast. Override with ``riffle.broadcast.maxBytes``.
DEFAULT_BROADCAST_BYTES = 64 << 20
# What a row takes besides its values.
ROW_BYTES = 16


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("riffle.broadcast.maxRows", str(DEFAULT_BROADCAST_ROWS)))


def _value_bytes(field: StructField) -> Column | int:
    """About how many bytes a value of ``field`` takes in a row."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(field.dataType, ArrayType):
        return 8 + 8 * F.coalesce(F.array_size(value), F.lit(0))
    return 8


def fits_broadcast(small: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``small`` has at most ``max_rows`` rows and is not too large in bytes."""
    spark = small.sparkSession
    limit = broadcast_row_limit(spark) if max_rows is None else max_rows
    width = sum((_value_bytes(field) for field in small.schema), F.lit(ROW_BYTES))
    rows, size = small.agg(F.count(F.lit(1)), F.sum(width)).first()
    return rows <= limit and (size or 0) <= int(spark.conf.get("riffle.broadcast.maxBytes", str(DEFAULT_BROADCAST_BYTES)))


def checked_broadcast(small: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``small`` with a broadcast hint if its size is under the limit, else unchanged."""
    return F.broadcast(small) if fits_broadcast(small, max_rows) else small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int | None = None) -> DataFrame:
    """``big.join(small, on, how)`` broadcasting ``small`` only when it is proven small."""
    return big.join(checked_broadcast(small, max_rows), on, how)
