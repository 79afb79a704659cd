"""Ranking evaluation jobs that need no fitted model: per-user AUC of a given score,
negative sampling, and the popularity baseline a recommender must beat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators.auc import mean_auc_modes, per_user_auc
from riffle.operators.joins import join_small
from riffle.operators.ordering import exclusive_running_sum
from riffle.operators.plays import pair_split
from riffle.operators.sampling import sample_negatives as draw_negatives
from riffle.plans.catalogue import artist_catalogue, load_plays
from riffle.session import cut_lineage

# Plays above this count mark a positive row in the model-free scoring.
POSITIVE_PLAYS = 25


def rule_scores(plays: DataFrame) -> DataFrame:
    """A fixed, model-free scoring of canonical plays, with ties and unscorable rows.

    Positive when play_count > 25. Score ((user*7 + artist*13) mod 20), plus 5 for
    positives, as a double; NaN for artists with id mod 50 = 7, standing in for ids a
    model has never seen.
    """
    positive = F.col("play_count") > POSITIVE_PLAYS
    base = (F.col("user_id").cast("long") * 7 + F.col("artist_id").cast("long") * 13) % 20
    score = (base + F.when(positive, 5).otherwise(0)).cast("double")
    nan_score: Column = F.when((F.col("artist_id") % 50) == 7, F.lit(float("nan"))).otherwise(score)
    return plays.select("user_id", "artist_id", positive.alias("is_positive"), nan_score.alias("score"))


def per_user_auc_given_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user AUC of the rule scoring over canonical plays (ties earn nothing)."""
    return per_user_auc(rule_scores(load_plays(spark, data_dir)))


def mean_auc_given_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-user AUC of the rule scoring, keeping ('nan') or dropping ('drop') NaN rows."""
    return mean_auc_modes(rule_scores(load_plays(spark, data_dir)))


def sample_negatives(spark: SparkSession, data_dir: str, seed: int = 42, split_seed: int = 42,
                     test_share: float = 0.1) -> DataFrame:
    """Per user, as many unplayed catalogue artists as the user has distinct held-out artists.

    Positives are the test side of the seeded pair split; the catalogue is every canonical
    artist. Training artists may be drawn.
    """
    # The distinct pairs carry everything needed: the split is by pair and the catalogue is
    # the set of artists. One pass over the plays builds them.
    pairs = cut_lineage(load_plays(spark, data_dir).select("user_id", "artist_id").distinct())
    positives = pair_split(pairs, split_seed, test_share).where(F.col("side") == "test")
    catalogue = artist_catalogue(pairs).select("artist_id", "artist_idx")
    n_catalogue = catalogue.count()
    return draw_negatives(positives, catalogue, n_catalogue, seed)


def _modulo_test() -> Column:
    """Test when (user_id*31 + artist_id) mod 10 = 0: a fixed, key-only rule for reports."""
    return ((F.col("user_id").cast("long") * 31 + F.col("artist_id").cast("long")) % 10) == 0


def popularity_baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-catalogue per-user AUC of the popularity score (training plays per artist).

    For a user with positives P (distinct held-out artists), every other catalogue artist is
    a negative. The correct pairs of a positive with score s are the catalogue artists below
    s minus the user's own positives below s; both counts come from running sums over
    distinct scores, so no user x catalogue product is formed.
    """
    plays = load_plays(spark, data_dir).withColumn("is_test", _modulo_test())
    # One pass over the plays: per pair, its training plays and whether it has a test row.
    pairs = cut_lineage(
        plays.groupBy("user_id", "artist_id").agg(
            F.sum(F.when(~F.col("is_test"), F.col("play_count"))).alias("_train_plays"),
            F.max(F.col("is_test")).alias("_has_test"),
        )
    )
    scores = cut_lineage(
        pairs.groupBy("artist_id").agg(F.coalesce(F.sum("_train_plays"), F.lit(0)).cast("long").alias("score"))
    )
    n_catalogue = F.lit(scores.count())
    per_score = scores.groupBy("score").agg(F.count(F.lit(1)).alias("_c")).withColumn("_k", F.lit(0))
    catalogue_below = exclusive_running_sum(per_score, ["_k"], "score", "_c", "_global_below").select(
        "score", "_global_below"
    )
    positives = pairs.where("_has_test").select("user_id", "artist_id")
    scored = join_small(positives, scores, "artist_id", "inner")
    by_score = scored.groupBy("user_id", "score").agg(F.count(F.lit(1)).alias("_c"))
    own_below = exclusive_running_sum(by_score, ["user_id"], "score", "_c", "_own_below")
    pieces = join_small(own_below, catalogue_below, "score", "inner")
    per_user = pieces.groupBy("user_id").agg(
        F.sum("_c").alias("n_pos"),
        F.sum(F.col("_c") * (F.col("_global_below") - F.col("_own_below"))).alias("_correct"),
    ).withColumn("n_neg", n_catalogue - F.col("n_pos"))
    return per_user.where(F.col("n_neg") > 0).select(
        "user_id",
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        (F.col("_correct") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )
