"""Table maintenance: the artist dimension, merged plays under alias updates, and
candidate aliases from colliding artist names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riffle.operators.aliases import latest_alias_map
from riffle.operators.joins import join_small
from riffle.operators.ordering import dense_index
from riffle.operators.upsert import add_deltas, upsert_latest
from riffle.session import cut_lineage, run_folder, write_table
from riffle.sources.lines import parse_name_lines, valid_plays
from riffle.sources.tables import read_table

# Names of up to this many characters are compared by what is left after deleting letters: about
# 200 strings a name for two edits. Longer ones are compared by their parts.
SHORT_NAME = 20
_SPACE_RUN = re.compile(r"\s+")


def name_key(name: str | None) -> str | None:
    """Unicode NFKC, full case folding, white-space runs as one space, trimmed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return _SPACE_RUN.sub(" ", folded).strip()


@F.pandas_udf(StringType())
def name_keys(names: pd.Series) -> pd.Series:
    return names.map(name_key)


def upsert_artist_names(spark: SparkSession, data_dir: str, n_batches: int = 2,
                        output_dir: str | None = None) -> DataFrame:
    """Maintain the artist dimension (artist_id, name, line_id): the latest valid name line
    per id wins. Lines are applied as ``n_batches`` successive upserts in line_id order, each
    written as a new snapshot; the result equals applying them all at once."""
    out = output_dir or run_folder(spark, "upsert_artist_names")
    names = parse_name_lines(read_table(spark, data_dir, "artist_lines")).select("artist_id", "name", "line_id")
    bounds = names.approxQuantile("line_id", [i / n_batches for i in range(1, n_batches)], 0.01) if n_batches > 1 else []
    edges = [None, *bounds, None]
    current = None
    for i in range(n_batches):
        lo, hi = edges[i], edges[i + 1]
        batch = names
        if lo is not None:
            batch = batch.where(F.col("line_id") > lo)
        if hi is not None:
            batch = batch.where(F.col("line_id") <= hi)
        current = write_table(upsert_latest(current, batch, ["artist_id"], "line_id"), f"{out}/v{i + 1}")
    return current


def _targets(alias_map: DataFrame) -> DataFrame:
    return alias_map.select(F.col("bad_id").alias("artist_id"), F.col("good_id").alias("target"))


def apply_alias_update(stored: DataFrame, play_lines: DataFrame, old_alias_lines: DataFrame,
                       new_alias_lines: DataFrame) -> DataFrame:
    """The merged plays table (user_id, artist_id, play_count, n_lines) after the alias file
    changes from ``old_alias_lines`` to ``new_alias_lines``.

    Only play lines whose parsed artist changes target are re-read: their old contribution
    is subtracted and the new one added, so the result equals a rebuild with the new file
    while the untouched keys are never recomputed.
    """
    old, new = _targets(latest_alias_map(old_alias_lines)), _targets(latest_alias_map(new_alias_lines))
    both = old.withColumnRenamed("target", "old").join(new.withColumnRenamed("target", "new"), "artist_id", "full")
    moved = both.select(
        "artist_id",
        F.coalesce("old", "artist_id").alias("old_target"),
        F.coalesce("new", "artist_id").alias("new_target"),
    ).where(F.col("old_target") != F.col("new_target"))
    affected = join_small(valid_plays(play_lines), moved, "artist_id")
    removed = affected.select(
        "user_id", F.col("old_target").alias("artist_id"), (-F.col("play_count").cast("long")).alias("play_count"),
        F.lit(-1).alias("n_lines"),
    )
    added = affected.select(
        "user_id", F.col("new_target").alias("artist_id"), F.col("play_count").cast("long"), F.lit(1).alias("n_lines"),
    )
    delta = removed.unionByName(added).groupBy("user_id", "artist_id").agg(
        F.sum("play_count").alias("play_count"), F.sum("n_lines").alias("n_lines")
    )
    return add_deltas(stored, delta, ["user_id", "artist_id"], ["play_count", "n_lines"], "n_lines").select(
        F.col("user_id").cast("int"), F.col("artist_id").cast("int"), "play_count", "n_lines"
    )


def keyed_names(artist_lines: DataFrame) -> DataFrame:
    """Distinct (norm_name, artist_id) of the valid name lines, without empty keys."""
    names = parse_name_lines(artist_lines)
    return names.select(name_keys("name").alias("norm_name"), "artist_id").where(F.col("norm_name") != "").distinct()


def artist_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of artist ids whose names share a normalised key: candidate new aliases.

    Case, spacing and compatibility forms are folded away; accents, punctuation and words
    such as "The" are kept. Distinct (key, id) pairs are formed before grouping, so each
    group holds one row per id however many lines repeat it.
    """
    keyed = keyed_names(read_table(spark, data_dir, "artist_lines"))
    groups = keyed.groupBy("norm_name").agg(F.sort_array(F.collect_list("artist_id")).alias("artist_ids"))
    return groups.withColumn("n_ids", F.size("artist_ids")).where(F.col("n_ids") >= 2)


def alias_candidates(plays: DataFrame, names: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """(rank, artist_a, artist_b, n_shared, overlap) for pairs of artists that share a name and at
    least ``min_overlap`` of the listeners of the one with fewer. ``plays`` has (user_id, artist_id),
    ``names`` (norm_name, artist_id).

    Artists meet by name and listener together: a name that very many artists share is spread over its
    listeners, and artists without a common listener never meet. Listeners count once per artist.
    """
    if min_overlap <= 0:
        raise ValueError("min_overlap must be above 0: artists without a common listener are never compared")
    pairs = cut_lineage(plays.select("user_id", "artist_id").distinct())
    shared = names.groupBy("norm_name").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("norm_name")
    named = cut_lineage(names.join(shared, "norm_name", "left_semi"))
    listens = join_small(pairs, named, "artist_id")
    both = listens.withColumnRenamed("artist_id", "artist_a").join(
        listens.withColumnRenamed("artist_id", "artist_b"), ["norm_name", "user_id"]
    ).where("artist_a < artist_b")
    # Two artists can share more than one name; each name finds the same listeners.
    met = both.groupBy("artist_a", "artist_b", "norm_name").agg(F.count(F.lit(1)).alias("n_shared")).groupBy(
        "artist_a", "artist_b").agg(F.max("n_shared").alias("n_shared"))
    sizes = join_small(pairs, named.select("artist_id").distinct(), "artist_id", "left_semi").groupBy("artist_id").count()
    for side in ("a", "b"):
        met = met.join(sizes.withColumnsRenamed({"artist_id": f"artist_{side}", "count": f"_{side}"}), f"artist_{side}")
    found = met.withColumn("overlap", F.col("n_shared") / F.least("_a", "_b")).where(F.col("overlap") >= min_overlap)
    order = F.struct((-F.col("n_shared")).alias("n"), (-F.col("overlap")).alias("o"), "artist_a", "artist_b")
    ranked = dense_index(found.drop("_a", "_b").withColumn("_order", order), "_order", "_before")
    return ranked.select((F.col("_before") + 1).alias("rank"), "artist_a", "artist_b", "n_shared", "overlap")


def alias_candidates_from_plays(spark: SparkSession, data_dir: str, min_overlap: float = 0.5) -> DataFrame:
    """Pairs of artist ids that are probably one artist: their names match and so do their
    listeners in ``taste_lines``. Aliases already known are not applied."""
    plays = valid_plays(read_table(spark, data_dir, "taste_lines"))
    return alias_candidates(plays, keyed_names(read_table(spark, data_dir, "artist_lines")), min_overlap)


def _with_letters_deleted(name: Column, most: int) -> Column:
    """Hashes of ``name`` and of all that is left of it after deleting up to ``most`` characters."""
    left = F.array(name)
    for _ in range(most):
        fewer = F.transform(left, lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
            lambda i: F.concat(F.left(text, i - 1), F.substr(text, i + 1)),
        ))
        left = F.array_union(left, F.flatten(fewer))
    return F.transform(left, lambda text: F.xxhash64(text))


def _parts(name: Column, length: Column, max_edits: int, shifts: range) -> Column:
    """Hashes of the parts of ``name`` that stand where a name of ``length`` characters, cut into
    ``max_edits`` + 1 parts, has its own, each moved by every one of ``shifts``."""
    found = []
    for part in range(max_edits + 1):
        start, end = (F.floor(length * p / (max_edits + 1)).cast("int") for p in (part, part + 1))
        for shift in shifts:
            inside = (start + shift >= 0) & (end + shift <= F.char_length(name))
            text = F.substr(name, start + shift + 1, end - start)
            found.append(F.when(inside, F.xxhash64(length, F.lit(part), text)))
    return F.array_compact(F.array(*found))


def names_within_edits(names: DataFrame, max_edits: int = 2) -> DataFrame:
    """(name_a, name_b, edits) for every two different names of ``names`` (norm_name) that at most
    ``max_edits`` inserted, deleted or replaced characters tell apart.

    Two such names become equal by deleting up to ``max_edits`` characters from each, so short names
    meet over what deletions leave. For long ones that would be too many strings. Of a long name cut
    into one part more than there are edits, one part is untouched and has moved by ``max_edits``
    places at most, so they meet over parts. The distance itself decides about all that meet.
    """
    keys = cut_lineage(names.select("norm_name").distinct())
    length = F.char_length("norm_name")
    short = keys.where(length <= SHORT_NAME).select(
        "norm_name", F.explode(_with_letters_deleted(F.col("norm_name"), max_edits)).alias("_sign"))
    own = keys.where(length > SHORT_NAME - max_edits).select(
        "norm_name", F.explode(_parts(F.col("norm_name"), length, max_edits, range(1))).alias("_sign"))
    # The longer name of a pair, or either of equal length, looks for the parts of the other.
    lengths = keys.where(length > SHORT_NAME).withColumn("_length", F.explode(F.sequence(length - max_edits, length)))
    sought = lengths.select("norm_name", F.explode(
        _parts(F.col("norm_name"), F.col("_length"), max_edits, range(-max_edits, max_edits + 1))).alias("_sign"))

    def near(left: DataFrame, right: DataFrame, before: str) -> DataFrame:
        both = left.withColumnRenamed("norm_name", "_a").join(right.withColumnRenamed("norm_name", "_b"), "_sign")
        edits = F.levenshtein("_a", "_b", max_edits)
        return both.where(before).withColumn("edits", edits).where("edits >= 0").select(
            F.least("_a", "_b").alias("name_a"), F.greatest("_a", "_b").alias("name_b"), "edits")

    return near(short, short, "_a < _b").unionByName(near(own, sought, "_a <> _b")).distinct()


def misspelt_name_candidates(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Artist names that differ by a typing error or two, with the ids that have them: candidates for
    new aliases. Case, spacing and compatibility forms make no difference."""
    keyed = cut_lineage(keyed_names(read_table(spark, data_dir, "artist_lines")))
    pairs = names_within_edits(keyed, max_edits)
    ids = keyed.groupBy("norm_name").agg(F.sort_array(F.collect_list("artist_id")).alias("_ids"))
    for side in ("a", "b"):
        pairs = pairs.join(ids.withColumnsRenamed({"norm_name": f"name_{side}", "_ids": f"ids_{side}"}), f"name_{side}")
    return pairs.select("name_a", "name_b", "edits", "ids_a", "ids_b")
