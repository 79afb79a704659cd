"""Is the fitted recommender better than plain popularity? Both are judged on the same
held-out plays of listeners who keep to their tastes (``taste_lines``).

The popularity of an artist is its summed play count in training. A (user, artist) pair is
held out as a whole, by a fixed rule on the two ids, so reports of different days compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle.operators.auc import per_user_auc
from riffle.operators.joins import join_small
from riffle.operators.ordering import dense_index
from riffle.operators.plays import canonical_plays
from riffle.operators.topk import exact_top_k
from riffle.plans.recommender import TUNED, AlsParams, fit_implicit_als, negatives_for, score_pairs
from riffle.session import cut_lineage, run_folder, write_table
from riffle.sources.tables import read_table

GROUPS = ["heavy", "medium", "light"]


def split_taste_plays(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Training and held-out plays (user_id, artist_id, play_count), from one written table."""
    plays = canonical_plays(read_table(spark, data_dir, "taste_lines"), read_table(spark, data_dir, "alias_lines"))
    held_out = (F.col("user_id").cast("long") * 31 + F.col("artist_id")) % 10 == 0
    split = plays.select("user_id", "artist_id", "play_count", F.when(held_out, "test").otherwise("train").alias("side"))
    table = write_table(split, f"{run_folder(spark, job)}/plays", partition_by=["side"])
    return table.where("side = 'train'").drop("side"), table.where("side = 'test'").drop("side")


def listener_groups(train: DataFrame) -> DataFrame:
    """(user_id, user_group): users by summed training plays, most first, in three groups of
    equal size; the earlier groups take what is left over."""
    totals = train.groupBy("user_id").agg(F.sum("play_count").alias("_total"))
    placed = cut_lineage(dense_index(totals.select("user_id", F.struct(-F.col("_total"), "user_id").alias("_order")), "_order", "_at"))
    each, over = divmod(placed.count(), len(GROUPS))
    ends = [(i + 1) * each + min(i + 1, over) for i in range(len(GROUPS))]
    group = F.when(F.col("_at") < ends[0], GROUPS[0]).when(F.col("_at") < ends[1], GROUPS[1]).otherwise(GROUPS[2])
    return placed.select("user_id", group.alias("user_group"))


def artist_plays(train: DataFrame) -> DataFrame:
    return train.groupBy("artist_id").agg(F.sum("play_count").alias("popularity"))


def taste_recommender_quality(spark: SparkSession, data_dir: str, seed: int = 42,
                              params: AlsParams = TUNED) -> DataFrame:
    """Mean per-user AUC of the recommender and of popularity, per group of listeners.

    Returns (user_group, n_listeners, n_users, als_auc, popularity_auc). Both scores order
    the same held-out rows against the same sampled negatives; rows whose user or artist has
    no training play are left out for both.
    """
    train, test = split_taste_plays(spark, data_dir, "taste_recommender_quality")
    model = fit_implicit_als(train, params, seed)
    negatives = negatives_for(train.unionByName(test), test, seed)
    rows = test.select("user_id", "artist_id", F.lit(True).alias("is_positive")).unionByName(
        negatives.select("user_id", "artist_id", F.lit(False).alias("is_positive"))
    )
    groups = cut_lineage(listener_groups(train))
    known = join_small(join_small(rows, artist_plays(train), "artist_id"), groups, "user_id")
    scored = cut_lineage(score_pairs(model, known).select("user_id", "is_positive", "score", "popularity"))
    als = per_user_auc(scored).select("user_id", F.col("auc").alias("als"))
    popular = per_user_auc(scored, score="popularity").select("user_id", F.col("auc").alias("popular"))
    return groups.join(als.join(popular, "user_id"), "user_id", "left").groupBy("user_group").agg(
        F.count(F.lit(1)).alias("n_listeners"), F.count("als").alias("n_users"),
        F.avg("als").alias("als_auc"), F.avg("popular").alias("popularity_auc"),
    )


def most_popular_unplayed(users: DataFrame, train: DataFrame, k: int) -> DataFrame:
    """(user_id, artist_id): the ``k`` most played artists that each user has not played.

    A user with n artists finds them among the first n + k, so no user meets the catalogue.
    """
    order = F.struct(-F.col("popularity"), "artist_id")
    ranked = cut_lineage(dense_index(artist_plays(train).select("artist_id", order.alias("_order")), "_order", "_at")
                         .select("artist_id", "_at"))
    played = train.select("user_id", "artist_id").distinct()
    reach = join_small(played, users, "user_id").groupBy("user_id").agg((F.count(F.lit(1)) + k - 1).alias("_to"))
    places = reach.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), "_to")).alias("_at"))
    unplayed = join_small(places, ranked, "_at").join(played, ["user_id", "artist_id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("_at"))
    return unplayed.withColumn("_place", place).where(F.col("_place") <= k).select("user_id", "artist_id")


def top_k_hit_rate(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                   params: AlsParams = TUNED) -> DataFrame:
    """How often the ``k`` recommended artists are ones that the user played in held-out data.

    Returns (scorer, n_users, hit_rate, precision, recall) for ``als`` and ``popularity``,
    over users with training and held-out plays. Artists played in training are not
    recommended.
    """
    train, test = split_taste_plays(spark, data_dir, "top_k_hit_rate")
    model = fit_implicit_als(train, params, seed)
    wanted = cut_lineage(test.select("user_id", "artist_id").distinct())
    users = cut_lineage(wanted.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_wanted")).join(
        train.select("user_id").distinct(), "user_id"
    ))
    played = train.select(F.col("user_id").alias("id"), F.col("artist_id").alias("other")).distinct()
    by_model = exact_top_k(model, users.select("user_id"), k, model.itemFactors.count(), exclude=played)
    recommended = by_model.select(F.lit("als").alias("scorer"), F.col("id").alias("user_id"), F.col("other").alias("artist_id"))
    recommended = recommended.unionByName(
        most_popular_unplayed(users.select("user_id"), train, k).select(F.lit("popularity").alias("scorer"), "*")
    )
    hits = recommended.join(wanted, ["user_id", "artist_id"]).groupBy("scorer", "user_id").agg(
        F.count(F.lit(1)).alias("hits")
    )
    judged = users.withColumn("scorer", F.explode(F.array(F.lit("als"), F.lit("popularity"))))
    n_hits = F.coalesce("hits", F.lit(0))
    return judged.join(hits, ["scorer", "user_id"], "left").groupBy("scorer").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg((n_hits > 0).cast("double")).alias("hit_rate"),
        F.avg(n_hits / k).alias("precision"), F.avg(n_hits / F.col("n_wanted")).alias("recall"),
    )
