"""Ingestion and catalogue jobs over the play dump, the artist names and the alias file.

Every job starts from the same canonical plays: valid play lines with misspelt artist ids
replaced once by their alias target (see :func:`riffle.operators.plays.canonical_plays`).
Jobs that "write" a table take an output folder; by default a fresh run folder under the
session's checkpoint directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle.operators.aliases import latest_alias_map
from riffle.operators.joins import join_small
from riffle.operators.ordering import dense_index, exclusive_running_sum
from riffle.operators.plays import canonical_plays, merge_pairs, pair_split
from riffle.session import cut_lineage, run_folder, write_table
from riffle.sources.lines import (
    alias_line_counts,
    invalid_play_lines,
    name_line_counts,
    parse_name_lines,
)
from riffle.sources.tables import read_table
from riffle.sources.text_exports import read_export

# Size of the HyperLogLog sketches for listener estimates: 2^14 registers, a relative
# standard error near 0.8%.
SKETCH_LG_K = 14
# Quantile levels reported for per-line play counts.
PLAY_COUNT_LEVELS = [0.5, 0.9, 0.99, 0.999]


def load_plays(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Canonical plays of the dump in ``data_dir``."""
    return canonical_plays(read_table(spark, data_dir, "play_lines"), read_table(spark, data_dir, "alias_lines"), strict)


def latest_names(artist_lines: DataFrame) -> DataFrame:
    """(artist_id, name): the name on each artist's valid line with the highest line_id."""
    return parse_name_lines(artist_lines).groupBy("artist_id").agg(F.max_by("name", "line_id").alias("name"))


def _with_names(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    return df.join(latest_names(read_table(spark, data_dir, "artist_lines")), "artist_id", "left")


def most_active_users(plays: DataFrame, n: int) -> DataFrame:
    """(user_id): the ``n`` users with the most canonical lines, ties to the smaller id."""
    return (
        plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), "user_id").limit(n).select("user_id")
    )


# ---------------------------------------------------------------- ingestion


def ingest_text_exports(spark: SparkSession, folders: dict[str, str], output_dir: str | None = None) -> DataFrame:
    """Read raw exports, each a folder of text files, and write one line table per export.

    ``folders`` maps the name of an export to its folder. Returns the lines of all of them:
    (export, src_file, line_id, value), where line_id ascends in file order.
    """
    out = output_dir or run_folder(spark, "ingest_text_exports")
    tables = [
        write_table(read_export(spark, folder, f"{out}/staging/{name}"), f"{out}/{name}").select(
            F.lit(name).alias("export"), "src_file", "line_id", "value"
        )
        for name, folder in folders.items()
    ]
    return reduce(DataFrame.unionByName, tables)


def ingest_play_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       strict: bool = False) -> DataFrame:
    """Parse the play dump, quarantine invalid lines and write the canonical plays table.

    Writes ``plays`` (line_id, user_id, artist_id, play_count) and ``quarantine``
    (line_id, value); together they hold every line once. In strict mode the job fails on
    the first invalid line instead.
    """
    out = output_dir or run_folder(spark, "ingest_play_counts")
    play_lines = read_table(spark, data_dir, "play_lines")
    if not strict:
        invalid_play_lines(play_lines).write.parquet(f"{out}/quarantine")
    plays = canonical_plays(play_lines, read_table(spark, data_dir, "alias_lines"), strict)
    return write_table(plays, f"{out}/plays")


def ingest_artist_names(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse artist name lines into (line_id, artist_id, name); count the dropped lines.

    Writes ``names`` and ``line_counts`` (n_lines, n_kept, n_dropped).
    """
    out = output_dir or run_folder(spark, "ingest_artist_names")
    artist_lines = read_table(spark, data_dir, "artist_lines")
    name_line_counts(artist_lines).write.parquet(f"{out}/line_counts")
    return write_table(parse_name_lines(artist_lines), f"{out}/names")


def ingest_artist_aliases(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse alias lines into one target per bad id, the latest line winning.

    Writes ``aliases`` (bad_id, good_id, line_id, n_lines) and ``line_counts``.
    """
    out = output_dir or run_folder(spark, "ingest_artist_aliases")
    alias_lines = read_table(spark, data_dir, "alias_lines")
    alias_line_counts(alias_lines).write.parquet(f"{out}/line_counts")
    return write_table(latest_alias_map(alias_lines), f"{out}/aliases")


def merge_repeated_plays(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the merged plays table: one row per (user_id, artist_id) with summed counts."""
    out = output_dir or run_folder(spark, "merge_repeated_plays")
    return write_table(merge_pairs(load_plays(spark, data_dir)), f"{out}/merged_plays")


# ---------------------------------------------------------------- catalogue reports


def _artist_totals(plays: DataFrame) -> DataFrame:
    return plays.groupBy("artist_id").agg(
        F.sum("play_count").alias("total_plays"),
        F.count_distinct("user_id").alias("n_listeners"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def competition_rank(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """``df`` with ``out`` = 1 + the number of rows with a strictly larger ``value``.

    Counts per distinct value, then a skew-safe running sum in descending order: no global
    window, so no single task sees every row.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_desc", -F.col(value))
    counts = counts.withColumn("_k", F.lit(0))
    above = exclusive_running_sum(counts, ["_k"], "_desc", "_n", "_above")
    ranks = above.select(value, (F.col("_above") + 1).alias(out))
    return join_small(df, ranks, value, "inner")


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical artists ranked by total plays, with listener and line counts and names.

    Ties share a rank (1 + the number of artists with more plays). ``name`` is the latest
    valid name line's name, null when the artist has none.
    """
    totals = cut_lineage(_artist_totals(load_plays(spark, data_dir)))
    ranked = competition_rank(totals, "total_plays")
    return _with_names(ranked, spark, data_dir).select(
        "artist_id", "name", "total_plays", "n_listeners", "n_lines", F.col("rank").cast("long").alias("rank")
    )


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: total plays, distinct artists, lines, favourite artist and its share.

    The favourite is the artist with the largest summed count, ties to the smaller id;
    ``top_share`` is null when the user's total is 0 or less.
    """
    pairs = merge_pairs(load_plays(spark, data_dir))
    per_user = pairs.groupBy("user_id").agg(
        F.sum("play_count").alias("total_plays"),
        F.count(F.lit(1)).alias("n_artists"),
        F.sum("n_lines").alias("n_lines"),
        F.max(F.struct(F.col("play_count").alias("c"), (-F.col("artist_id").cast("long")).alias("neg"))).alias("_top"),
    )
    top_artist = (-F.col("_top.neg")).cast("int")
    top_share = F.when(F.col("total_plays") > 0, F.col("_top.c") / F.col("total_plays"))
    return per_user.select(
        "user_id", "total_plays", "n_artists", "n_lines",
        top_artist.alias("top_artist"), top_share.cast("double").alias("top_share"),
    )


def top_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most played canonical artists with names, ties broken by artist id.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of k rows
    per partition, never a full sort.
    """
    totals = load_plays(spark, data_dir).groupBy("artist_id").agg(F.sum("play_count").alias("total_plays"))
    top = totals.orderBy(F.desc("total_plays"), "artist_id").limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total_plays"), "artist_id")).cast("int")
    )
    return _with_names(ranked, spark, data_dir).select("rank", "artist_id", "name", "total_plays")


def user_listening_history(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """The artists one user has played, with names, summed counts and line counts.

    With no ``user_id`` the most active user is shown. An unknown user gives no rows.
    """
    plays = load_plays(spark, data_dir)
    users = most_active_users(plays, 1) if user_id is None else spark.range(1).select(
        F.lit(user_id).cast("int").alias("user_id")
    )
    mine = plays.join(F.broadcast(users), "user_id", "left_semi")
    history = mine.groupBy("artist_id").agg(
        F.sum("play_count").alias("total_plays"), F.count(F.lit(1)).alias("n_lines")
    )
    return _with_names(history, spark, data_dir).select("artist_id", "name", "total_plays", "n_lines")


def artist_catalogue(plays: DataFrame) -> DataFrame:
    """(artist_id, artist_idx, n_users): distinct canonical artists numbered 0..N-1 by id."""
    artists = plays.groupBy("artist_id").agg(F.count_distinct("user_id").alias("n_users"))
    return dense_index(artists, "artist_id", "artist_idx").select("artist_id", "artist_idx", "n_users")


def artist_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue: every canonical artist, densely numbered in id order, with its user count."""
    return artist_catalogue(load_plays(spark, data_dir))


def listener_estimate(user: str = "user_id", lg_k: int = SKETCH_LG_K):
    """Estimated distinct ``user`` values of a group, from a DataSketches HLL sketch.

    A sketch starts as a short list of hashed values and grows into a 2^lg_k register array
    only for groups with many distinct users, so millions of small groups stay small; the
    sketches are also mergeable across partitions, days or files.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_k)).cast("long")


def approx_distinct_listeners(spark: SparkSession, data_dir: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct listeners per canonical artist (the set of artists is exact)."""
    return load_plays(spark, data_dir).groupBy("artist_id").agg(listener_estimate("user_id", lg_k).alias("listeners"))


def approx_play_count_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 20000) -> DataFrame:
    """Approximate quantiles of per-line play counts at 0.5, 0.9, 0.99 and 0.999.

    ``percentile_approx`` keeps a mergeable sketch per partition; with ``accuracy`` 20000 the
    rank error is at most 1/20000 of the rows.
    """
    levels = F.array(*[F.lit(q) for q in PLAY_COUNT_LEVELS])
    values = load_plays(spark, data_dir).agg(
        F.percentile_approx("play_count", levels, accuracy).alias("_v")
    )
    return values.select(F.posexplode("_v").alias("_i", "_value")).select(
        F.element_at(levels, F.col("_i") + 1).alias("q"), F.col("_value").cast("long").alias("play_count")
    )


def train_test_split_plays(spark: SparkSession, data_dir: str, seed: int = 42, test_share: float = 0.1) -> DataFrame:
    """Every canonical row with ``side``: a seeded 90/10 split by (user, artist) pair."""
    return pair_split(load_plays(spark, data_dir), seed, test_share).select(
        "line_id", "user_id", "artist_id", "play_count", "side"
    )


def orphan_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical artists that are played but have no valid name line, with their volume."""
    named = parse_name_lines(read_table(spark, data_dir, "artist_lines")).select("artist_id").distinct()
    totals = _artist_totals(load_plays(spark, data_dir))
    return totals.join(named, "artist_id", "left_anti").select(
        "artist_id", "total_plays", "n_listeners", "n_lines"
    )
