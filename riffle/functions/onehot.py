"""Decoding one-hot flag groups into a single 0-based code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_hot(flags: list[str]) -> Column:
    """0-based position of the first flag equal to 1, or -1 when none is; a null flag is not 1.

    A built-in expression, so decoding stays in generated code.
    """
    hot = F.array(*[F.coalesce(F.col(c) == 1, F.lit(False)) for c in flags])
    return (F.array_position(hot, True) - 1).cast("double")
