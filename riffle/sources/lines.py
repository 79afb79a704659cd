"""Parsers for the three text exports: play counts, artist names and artist aliases.

Each export arrives as a table of lines (``line_id``, ``value``; the play dump also has
``src_file`` and ``line_no``). Parsing is a narrow projection with built-in expressions, so it
runs in the scan's code-generated stage and Catalyst can still prune columns under it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.text import PLAY_LINE, alias_line_fields, name_line_fields, play_line_fields


def parse_play_lines(play_lines: DataFrame) -> DataFrame:
    """Every play line with its parsed fields and ``is_valid``.

    Valid: three fields separated by single spaces (trailing spaces ignored), each an
    optional sign and ASCII digits within 32-bit range. Invalid lines keep null fields.
    """
    user_id, artist_id, play_count = play_line_fields(F.col("value"))
    parsed = play_lines.select(
        "line_id",
        "value",
        user_id.alias("user_id"),
        artist_id.alias("artist_id"),
        play_count.alias("play_count"),
    )
    ok = F.col("user_id").isNotNull() & F.col("artist_id").isNotNull() & F.col("play_count").isNotNull()
    return parsed.withColumn("is_valid", F.coalesce(ok, F.lit(False)))


def valid_plays(play_lines: DataFrame, strict: bool = False) -> DataFrame:
    """(line_id, user_id, artist_id, play_count) of the valid play lines.

    The line's shape is tested by one regular expression first; only lines that pass are
    split and range-checked, so the expression is not repeated per field. With ``strict``
    the job fails on the first invalid line instead of skipping it.
    """
    if strict:
        parsed = parse_play_lines(play_lines).withColumn(
            "is_valid",
            F.when(F.col("is_valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid play line "), F.col("line_id").cast("string")))
            ),
        )
        return parsed.where("is_valid").select("line_id", "user_id", "artist_id", "play_count")
    parts = F.split(F.col("value"), " ")
    shaped = play_lines.where(F.col("value").rlike(PLAY_LINE)).select(
        "line_id",
        F.get(parts, 0).try_cast("int").alias("user_id"),
        F.get(parts, 1).try_cast("int").alias("artist_id"),
        F.get(parts, 2).try_cast("int").alias("play_count"),
    )
    return shaped.where(
        F.col("user_id").isNotNull() & F.col("artist_id").isNotNull() & F.col("play_count").isNotNull()
    )


def invalid_play_lines(play_lines: DataFrame) -> DataFrame:
    """(line_id, value) of every play line that does not parse: the quarantine."""
    return parse_play_lines(play_lines).where(~F.col("is_valid")).select("line_id", "value")


def parse_alias_lines(alias_lines: DataFrame) -> DataFrame:
    """(line_id, bad_id, good_id) of the valid alias lines.

    Valid: two fields separated by one tab (trailing tabs ignored), both 32-bit integers.
    Lines with an empty or non-integer id, one field or three fields are dropped.
    """
    bad_id, good_id = alias_line_fields(F.col("value"))
    return (
        alias_lines.select("line_id", bad_id.alias("bad_id"), good_id.alias("good_id"))
        .where(F.col("bad_id").isNotNull() & F.col("good_id").isNotNull())
    )


def parse_name_lines(artist_lines: DataFrame) -> DataFrame:
    """(line_id, artist_id, name) of the valid artist name lines.

    Valid: a tab, and a 32-bit integer with no padding before the first tab. The name is the
    rest of the line trimmed of U+0000..U+0020; an empty name stays an empty string.
    """
    artist_id, name = name_line_fields(F.col("value"))
    return (
        artist_lines.select("line_id", artist_id.alias("artist_id"), name.alias("name"))
        .where(F.col("artist_id").isNotNull())
    )


def line_counts(lines: DataFrame, is_valid) -> DataFrame:
    """One row: ``n_lines`` read, ``n_kept`` valid and ``n_dropped`` invalid, in one pass."""
    return lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_valid).alias("n_kept"),
    ).withColumn("n_dropped", F.col("n_lines") - F.col("n_kept"))


def alias_line_counts(alias_lines: DataFrame) -> DataFrame:
    """Read, kept and dropped counts of the alias export."""
    bad_id, good_id = alias_line_fields(F.col("value"))
    return line_counts(alias_lines, bad_id.isNotNull() & good_id.isNotNull())


def name_line_counts(artist_lines: DataFrame) -> DataFrame:
    """Read, kept and dropped counts of the artist name export."""
    artist_id, _ = name_line_fields(F.col("value"))
    return line_counts(artist_lines, artist_id.isNotNull())
