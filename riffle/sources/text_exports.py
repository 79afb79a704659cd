"""Reading folders of text files into line tables that keep the order of the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators.joins import join_small
from riffle.operators.ordering import exclusive_running_sum
from riffle.session import write_table


def read_export(spark: SparkSession, folder: str, staging: str) -> DataFrame:
    """(src_file, line_id, value) for every line of the text files in ``folder``.

    ``line_id`` numbers the lines from 0 by file name, then by position in the file. A line
    ends at a newline, a carriage return or both; nothing else is changed.

    Spark reads a file in pieces, each from front to back. The lines are written to the new
    folder ``staging`` as they come, with their piece and their place in the task. The line
    counts of the pieces, in order, then say where each piece starts, so lines are never
    sorted or moved between machines.
    """
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("src_file"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_place"), "value",
    )
    staged = write_table(lines, staging)
    pieces = staged.groupBy("src_file", "_path", "_start").agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines")
    ).withColumn("_order", F.struct("src_file", "_path", "_start")).withColumn("_all", F.lit(0))
    before = exclusive_running_sum(pieces, ["_all"], "_order", "_lines", "_before")
    return join_small(staged, before.select("_path", "_start", "_first", "_before"), ["_path", "_start"]).select(
        "src_file", (F.col("_before") + F.col("_place") - F.col("_first")).alias("line_id"), "value"
    )
