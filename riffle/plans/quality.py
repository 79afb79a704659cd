"""Data-quality reports over the exports: per-delivery line counts, alias conflicts and
chains, cold-start exposure of a split, and pair leakage of a row-level split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.functions.text import play_line_fields
from riffle.operators import aliases as A
from riffle.operators.plays import canonical_plays, merge_pairs
from riffle.plans.catalogue import load_plays
from riffle.session import cut_lineage, run_folder, write_table
from riffle.sources.tables import read_table


def play_line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: lines, valid, invalid, repeated and non-positive lines.

    A repeated line is one whose exact value occurred on a line with a lower line_id anywhere
    in the dump. Lines are first counted per (value, file), so a value repeated millions of
    times (an empty line, a comment) is pre-aggregated on the map side instead of gathered
    into one task; only its earliest line id is then compared across files.
    """
    lines = read_table(spark, data_dir, "play_lines")
    per_value_file = lines.groupBy("value", "src_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_here")
    )
    first_anywhere = per_value_file.groupBy("value").agg(F.min("first_here").alias("first_line"))
    user_id, artist_id, play_count = play_line_fields(F.col("value"))
    valid = user_id.isNotNull() & artist_id.isNotNull() & play_count.isNotNull()
    tagged = per_value_file.join(first_anywhere, "value").select(
        "src_file",
        "n",
        (F.col("n") - F.when(F.col("first_here") == F.col("first_line"), 1).otherwise(0)).alias("repeated"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.coalesce(valid & (play_count <= 0), F.lit(False)).alias("nonpositive"),
    )
    return tagged.groupBy("src_file").agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.when(F.col("valid"), F.col("n")).otherwise(0)).alias("n_valid"),
        F.sum(F.when(~F.col("valid"), F.col("n")).otherwise(0)).alias("n_invalid"),
        F.sum("repeated").alias("n_repeated"),
        F.sum(F.when(F.col("nonpositive"), F.col("n")).otherwise(0)).alias("n_nonpositive"),
    ).select(
        "src_file",
        *[F.col(c).cast("long").alias(c) for c in ["n_lines", "n_valid", "n_invalid", "n_repeated", "n_nonpositive"]],
    )


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misspelt ids whose alias lines disagree: line and target counts, winner, all targets."""
    return A.alias_conflicts(read_table(spark, data_dir, "alias_lines"))


def alias_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad id followed through the alias map to its final id, cycles flagged."""
    return A.alias_chain_closure(A.latest_alias_map(read_table(spark, data_dir, "alias_lines")))


def merge_plays_with_resolved_aliases(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write merged plays where each artist is replaced by the end of its alias chain."""
    out = output_dir or run_folder(spark, "merge_plays_with_resolved_aliases")
    closure = A.alias_chain_closure(A.latest_alias_map(read_table(spark, data_dir, "alias_lines")))
    plays = canonical_plays(
        read_table(spark, data_dir, "play_lines"),
        read_table(spark, data_dir, "alias_lines"),
        alias_map=closure.select("bad_id", F.col("final_id").alias("good_id")),
    )
    return write_table(merge_pairs(plays), f"{out}/merged_plays")


def _modulo_sides(plays: DataFrame) -> DataFrame:
    """Test when (user_id*31 + artist_id) mod 10 = 0: a fixed, key-only rule for reports."""
    key = F.col("user_id").cast("long") * 31 + F.col("artist_id").cast("long")
    return plays.withColumn("is_test", (key % 10) == 0)


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out rows a factor model cannot score: users or artists unseen in training."""
    plays = _modulo_sides(load_plays(spark, data_dir))
    # One pass over the plays: test and training rows per (user, artist) pair.
    pairs = cut_lineage(
        plays.groupBy("user_id", "artist_id").agg(
            F.count_if("is_test").alias("_test"), F.count_if(~F.col("is_test")).alias("_train")
        )
    )
    train_users = pairs.groupBy("user_id").agg((F.sum("_train") > 0).alias("_user_seen"))
    train_artists = pairs.groupBy("artist_id").agg((F.sum("_train") > 0).alias("_artist_seen"))
    flagged = (
        pairs.where(F.col("_test") > 0)
        .join(train_users, "user_id")
        .join(train_artists, "artist_id")
        .select(
            "user_id",
            "_test",
            (~F.col("_user_seen")).alias("cold_user"),
            (~F.col("_artist_seen")).alias("cold_artist"),
        )
        .withColumn("cold_any", F.col("cold_user") | F.col("cold_artist"))
    )
    per_user = flagged.groupBy("user_id").agg(
        F.sum("_test").alias("n"),
        F.sum(F.when(F.col("cold_user"), F.col("_test")).otherwise(0)).alias("cu"),
        F.sum(F.when(F.col("cold_artist"), F.col("_test")).otherwise(0)).alias("ca"),
        F.sum(F.when(F.col("cold_any"), F.col("_test")).otherwise(0)).alias("cany"),
    )
    return per_user.agg(
        F.sum("n").cast("long").alias("n_test"),
        F.coalesce(F.sum("cu"), F.lit(0)).cast("long").alias("n_cold_user"),
        F.coalesce(F.sum("ca"), F.lit(0)).cast("long").alias("n_cold_artist"),
        F.coalesce(F.sum("cany"), F.lit(0)).cast("long").alias("n_cold_any"),
        F.count(F.lit(1)).alias("n_test_users"),
        F.count_if(F.col("cany") == F.col("n")).alias("n_cold_users_all"),
    ).select(
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        "n_cold_user", "n_cold_artist", "n_cold_any", "n_test_users", "n_cold_users_all",
    )


def row_split_pair_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs a row-level split (line_id mod 10 = 0 to test) puts on both sides."""
    plays = load_plays(spark, data_dir).withColumn("is_test", (F.col("line_id") % 10) == 0)
    per_pair = plays.groupBy("user_id", "artist_id").agg(
        F.count_if(~F.col("is_test")).alias("n_train_rows"),
        F.count_if("is_test").alias("n_test_rows"),
        F.sum(F.when(~F.col("is_test"), F.col("play_count"))).alias("train_plays"),
        F.sum(F.when(F.col("is_test"), F.col("play_count"))).alias("test_plays"),
    )
    return per_pair.where((F.col("n_train_rows") > 0) & (F.col("n_test_rows") > 0))
