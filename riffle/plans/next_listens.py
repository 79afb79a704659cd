"""How well the recommender foretells what people play next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators.auc import mean_auc
from riffle.operators.ordering import exclusive_running_sum
from riffle.operators.sampling import sample_negatives
from riffle.plans.catalogue import artist_catalogue
from riffle.plans.recommender import TUNED, AlsParams, fit_implicit_als, held_out_auc
from riffle.plans.scrobbles import canonical_listens
from riffle.session import cut_lineage, run_folder, write_table
from riffle.sources.tables import read_table


def latest_held_out(listens: DataFrame, one_in: int = 10) -> DataFrame:
    """``listens`` (user_id, played_at, scrobble_id, ...) with ``side``: 'test' for the latest n / ``one_in``
    of a user's n listens, rounded down, and 'train' for the others. Later listens are counted by running sums
    over ranges of them, so no task orders all of a very active user's."""
    latest_first = F.struct((-F.unix_micros("played_at")).alias("t"), (-F.col("scrobble_id")).alias("id"))
    numbered = exclusive_running_sum(
        listens.withColumn("_order", latest_first).withColumn("_one", F.lit(1).cast("long")),
        ["user_id"], "_order", "_one", "_later")
    sizes = listens.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    side = F.when(F.col("_later") < F.floor(F.col("_n") / one_in), "test").otherwise("train")
    return numbered.join(sizes, "user_id").withColumn("side", side).select(*listens.columns, "side")


def next_listens_auc(spark: SparkSession, data_dir: str, seed: int = 42, params: AlsParams = TUNED,
                     output_dir: str | None = None) -> DataFrame:
    """Train on each user's earlier submissions and test on the latest tenth: mean AUC over all artists played
    there ('all'), and over those that the user had not played before ('new')."""
    out = output_dir or run_folder(spark, "next_listens_auc")
    listens = canonical_listens(read_table(spark, data_dir, "scrobbles"), read_table(spark, data_dir, "alias_lines"))
    # The split reads its input twice, and the model and the test read the result.
    rows = cut_lineage(listens.select(F.col("user_id").cast("int"), F.col("artist_id").cast("int"), "played_at", "scrobble_id"))
    split = write_table(latest_held_out(rows), f"{out}/listens", ["side"])
    train, test = (split.where(F.col("side") == side) for side in ("train", "test"))
    counted = cut_lineage(train.groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).alias("play_count")))
    model = fit_implicit_als(counted, params, seed, merge=False)
    catalogue = cut_lineage(artist_catalogue(counted).select("artist_id", "artist_idx"))
    played = cut_lineage(test.select("user_id", "artist_id").distinct().join(catalogue, "artist_id", "left_semi"))
    negatives = cut_lineage(sample_negatives(played, catalogue, catalogue.count(), seed))
    n_train, n_test = train.count(), test.count()
    found = []
    for name, positives in (("all", played), ("new", played.join(counted, ["user_id", "artist_id"], "left_anti"))):
        auc = mean_auc(held_out_auc(model, positives, negatives, "nan")).first()
        found.append((name, n_train, n_test, auc["n_users"], auc["mean_auc"]))
    return spark.createDataFrame(found, "positives string, n_train bigint, n_test bigint, n_users bigint, mean_auc double")
