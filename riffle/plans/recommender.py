"""Implicit-feedback ALS jobs: fitting, factor export, scoring, recommendation, evaluation
and tuning.

The model is Hu, Koren and Volinsky's implicit-feedback matrix factorisation as MLlib fits
it: a play count r > 0 means preference 1 with confidence 1 + alpha * r, and a score is the
dot product of a user factor and an artist factor. Scores are preferences, not counts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators.auc import mean_auc, per_user_auc
from riffle.operators.joins import join_small
from riffle.operators.neighbours import nearest_by_cosine
from riffle.operators.plays import canonical_plays, merge_pairs, pair_folds, pair_split
from riffle.operators.sampling import sample_negatives
from riffle.operators.topk import exact_top_k
from riffle.plans.catalogue import artist_catalogue, latest_names, load_plays, most_active_users
from riffle.session import cut_lineage, free_unused, path_exists, run_folder, write_table
from riffle.sources.tables import read_table


@dataclass(frozen=True)
class AlsParams:
    rank: int = 40
    reg_param: float = 5.0
    alpha: float = 50.0
    max_iter: int = 5


# The tuned setting used for recommendations and evaluation.
TUNED = AlsParams()
# The grid searched by tune_als_grid: rank x regularisation x alpha, 20 iterations each.
GRID_RANKS = [30, 40]
GRID_REG_PARAMS = [4.0, 5.0]
GRID_ALPHAS = [40.0, 50.0]
GRID_MAX_ITER = 20
# Trials of the grid that are fitted at once. A fit is a chain of some hundred short stages, and a second one uses
# the cores that stand idle between them. Each keeps its own shuffle files until it ends.
FITS_AT_ONCE = 2
# Number of requested users when the caller names none.
DEFAULT_USERS = 5


def als_blocks(spark: SparkSession) -> int:
    """User and item block counts: one per task slot, at least MLlib's default of 10.

    Each block is one task per half-iteration, so a fixed 10 would leave a large cluster
    idle while ten tasks carry every rating.
    """
    return max(10, spark.sparkContext.defaultParallelism)


def implicit_als(params: AlsParams, seed: int, cold_start: str = "nan", blocks: int = 10) -> ALS:
    return ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        implicitPrefs=True,
        rank=params.rank,
        regParam=params.reg_param,
        alpha=params.alpha,
        maxIter=params.max_iter,
        seed=seed,
        userCol="user_id",
        itemCol="artist_id",
        ratingCol="play_count",
        coldStartStrategy=cold_start,
    )


def fit_implicit_als(plays: DataFrame, params: AlsParams = TUNED, seed: int = 42,
                     cold_start: str = "nan", merge: bool = True) -> ALSModel:
    """Fit implicit ALS on (user_id, artist_id, play_count) plays.

    With ``merge`` (the default) repeated (user, artist) rows are summed first, so a pair's
    count r is its total plays. MLlib keeps all ratings of one user in one block and one
    task; summing caps a user who holds a large share of all lines at one rating per
    artist. ``merge=False`` fits on the rows as they are, repeated rows counting separately.
    """
    rows = merge_pairs(plays) if merge else plays
    ratings = rows.select("user_id", "artist_id", F.col("play_count").cast("float").alias("play_count"))
    als = implicit_als(params, seed, cold_start, als_blocks(plays.sparkSession))
    if not merge:
        return als.fit(ratings)
    # MLlib reads its input twice, to see whether there is any and to block it: sum the plays once.
    ratings.persist()
    try:
        return als.fit(ratings)
    finally:
        ratings.unpersist()


def score_pairs(model: ALSModel, pairs: DataFrame, cold_start: str = "nan") -> DataFrame:
    """``pairs`` with ``score``: the factor dot product, NaN (or dropped) for unknown ids."""
    model.setColdStartStrategy(cold_start)
    return model.transform(pairs).withColumnRenamed("prediction", "score")


def _requested(spark: SparkSession, plays: DataFrame, users: list[int] | None) -> DataFrame:
    if users is None:
        return most_active_users(plays, DEFAULT_USERS)
    return spark.createDataFrame([(int(u),) for u in users], "user_id int")


def _n_items(model: ALSModel) -> int:
    return model.itemFactors.count()


# ---------------------------------------------------------------- recommendations


def recommend_top5_named(spark: SparkSession, data_dir: str, users: list[int] | None = None,
                         seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """The main job: fit the tuned ALS on all canonical plays and name each requested
    user's five best artists, played artists included, ties to the smaller artist id.

    With no ``users`` the five most active users are served. Unknown users give no rows.
    Writes the named recommendations table.
    """
    out = output_dir or run_folder(spark, "recommend_top5_named")
    # Read by the fit and again by the user lookups: parse the dump once.
    plays = cut_lineage(load_plays(spark, data_dir))
    model = fit_implicit_als(plays, TUNED, seed)
    top = exact_top_k(model, _requested(spark, plays, users), 5, _n_items(model))
    named = top.select(
        F.col("id").alias("user_id"), "rank", F.col("other").alias("artist_id"), "score"
    ).join(latest_names(read_table(spark, data_dir, "artist_lines")), "artist_id", "left")
    return write_table(named.select("user_id", "rank", "artist_id", "name", "score"), f"{out}/recommendations")


def recommend_for_all_users(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                            output_dir: str | None = None) -> DataFrame:
    """Top-k artists for every user in one blocked job, written as a serving table."""
    out = output_dir or run_folder(spark, "recommend_for_all_users")
    plays = load_plays(spark, data_dir)
    model = fit_implicit_als(plays, TUNED, seed)
    users = model.userFactors.select(F.col("id").alias("user_id"))
    top = exact_top_k(model, users, k, _n_items(model))
    table = top.select(F.col("id").alias("user_id"), "rank", F.col("other").alias("artist_id"), "score")
    return write_table(table, f"{out}/recommendations")


def recommend_excluding_played(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                               output_dir: str | None = None) -> DataFrame:
    """Top-k artists per user among artists the user has never played."""
    out = output_dir or run_folder(spark, "recommend_excluding_played")
    # Read by the fit and again by the user lookups: parse the dump once.
    plays = cut_lineage(load_plays(spark, data_dir))
    model = fit_implicit_als(plays, TUNED, seed)
    played = plays.select(F.col("user_id").alias("id"), F.col("artist_id").alias("other")).distinct()
    users = model.userFactors.select(F.col("id").alias("user_id"))
    top = exact_top_k(model, users, k, _n_items(model), exclude=played)
    table = top.select(F.col("id").alias("user_id"), "rank", F.col("other").alias("artist_id"), "score")
    return write_table(table, f"{out}/recommendations")


def recommend_users_for_artists(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                                output_dir: str | None = None) -> DataFrame:
    """The reverse direction: the k users with the highest score for each artist."""
    out = output_dir or run_folder(spark, "recommend_users_for_artists")
    model = fit_implicit_als(load_plays(spark, data_dir), TUNED, seed)
    artists = model.itemFactors.select(F.col("id").alias("artist_id"))
    n_users = model.userFactors.count()
    top = exact_top_k(model, artists, k, n_users, by_user=False)
    table = top.select(F.col("id").alias("artist_id"), "rank", F.col("other").alias("user_id"), "score")
    return write_table(table, f"{out}/audience")


def recommend_for_one_user(spark: SparkSession, data_dir: str, user_id: int | None = None, k: int = 5,
                           seed: int = 42) -> DataFrame:
    """Top-k artists for one user, played artists included; the most active user by default."""
    # Read by the fit and again by the user lookups: parse the dump once.
    plays = cut_lineage(load_plays(spark, data_dir))
    model = fit_implicit_als(plays, TUNED, seed)
    users = _requested(spark, plays, None if user_id is None else [user_id]).limit(1)
    top = exact_top_k(model, users, k, _n_items(model))
    return top.select("rank", F.col("other").alias("artist_id"), "score")


def load_model(spark: SparkSession, model_dir: str) -> ALSModel:
    """The model that :func:`export_latent_factors` saved; an error if any part is missing."""
    for part in ("metadata", "userFactors", "itemFactors"):
        if not path_exists(spark, f"{model_dir}/{part}/_SUCCESS"):
            raise FileNotFoundError(f"no complete recommender model at {model_dir}: {part} is missing or unfinished")
    return ALSModel.load(model_dir)


def recommend_from_model(spark: SparkSession, model_dir: str, users: list[int] | None = None, k: int = 5) -> DataFrame:
    """Top-k artists (user_id, rank, artist_id, score) from a saved model, without a fit.

    ``users`` names the users to serve, all of the model by default; unknown ones and None
    give no rows.
    """
    model = load_model(spark, model_dir)
    if users is None:
        wanted = model.userFactors.select(F.col("id").alias("user_id"))
    else:
        wanted = spark.createDataFrame([(int(u),) for u in users if u is not None], "user_id int")
    top = exact_top_k(model, wanted, k, _n_items(model))
    return top.select(F.col("id").alias("user_id"), "rank", F.col("other").alias("artist_id"), "score")


def recommend_from_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                               users: list[int] | None = None, k: int = 5) -> DataFrame:
    """Serve recommendations from the model at ``model_dir``. Without one, the model of
    ``data_dir`` is fitted and saved first, then loaded from where it was saved."""
    if model_dir is None:
        out = run_folder(spark, "recommend_from_saved_model")
        export_latent_factors(spark, data_dir, output_dir=out)
        model_dir = f"{out}/model"
    return recommend_from_model(spark, model_dir, users, k)


def similar_artists(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42, params: AlsParams = TUNED,
                    output_dir: str | None = None) -> DataFrame:
    """Write the ``k`` artists most alike to each artist, by the cosine of their factors,
    with names. The model is fitted on ``taste_lines``, whose listeners keep to their tastes."""
    out = output_dir or run_folder(spark, "similar_artists")
    plays = canonical_plays(read_table(spark, data_dir, "taste_lines"), read_table(spark, data_dir, "alias_lines"))
    model = fit_implicit_als(plays, params, seed)
    near = nearest_by_cosine(model.itemFactors, k).withColumnRenamed("other", "similar_id")
    names = latest_names(read_table(spark, data_dir, "artist_lines")).withColumnsRenamed(
        {"artist_id": "similar_id", "name": "similar_name"}
    )
    return write_table(
        near.join(names, "similar_id", "left").select(
            F.col("id").alias("artist_id"), "rank", "similar_id", "similar_name", "similarity"
        ),
        f"{out}/similar_artists",
    )


def history_vs_recommendations(spark: SparkSession, data_dir: str, users: list[int] | None = None,
                               seed: int = 42) -> DataFrame:
    """Each requested user's played artists beside the user's top-5 recommendations.

    One row per artist that the user played or that is among the user's five best:
    played_total (0 if unplayed), rec_rank (null if not recommended), model score, name.
    """
    # Read by the fit and again by the user lookups: parse the dump once.
    plays = cut_lineage(load_plays(spark, data_dir))
    model = fit_implicit_als(plays, TUNED, seed)
    requested = _requested(spark, plays, users)
    known = requested.join(model.userFactors.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    top = exact_top_k(model, known, 5, _n_items(model)).select(
        F.col("id").alias("user_id"), F.col("other").alias("artist_id"), F.col("rank").alias("rec_rank"), "score"
    )
    history = join_small(plays, known, "user_id", "left_semi").groupBy("user_id", "artist_id").agg(
        F.sum("play_count").alias("played_total")
    )
    both = history.join(top, ["user_id", "artist_id"], "full")
    need_score = both.where(F.col("score").isNull()).select("user_id", "artist_id")
    scored = score_pairs(model, need_score).select("user_id", "artist_id", F.col("score").alias("_s"))
    rows = both.join(scored, ["user_id", "artist_id"], "left").select(
        "user_id",
        "artist_id",
        F.coalesce("played_total", F.lit(0)).cast("long").alias("played_total"),
        F.col("rec_rank").cast("int").alias("rec_rank"),
        F.coalesce("score", "_s").cast("float").alias("score"),
    )
    names = latest_names(read_table(spark, data_dir, "artist_lines"))
    return rows.join(names, "artist_id", "left").select(
        "user_id", "artist_id", "name", "played_total", "rec_rank", "score"
    )


# ---------------------------------------------------------------- factors and scoring


def export_latent_factors(spark: SparkSession, data_dir: str, params: AlsParams = TUNED, seed: int = 42,
                          output_dir: str | None = None) -> DataFrame:
    """Fit ALS on all canonical plays; write user and artist factor tables and the model.

    Returns (side, id, features) over both tables.
    """
    out = output_dir or run_folder(spark, "export_latent_factors")
    model = fit_implicit_als(load_plays(spark, data_dir), params, seed)
    model.write().save(f"{out}/model")
    users = write_table(model.userFactors, f"{out}/user_factors")
    artists = write_table(model.itemFactors, f"{out}/artist_factors")
    return users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        artists.select(F.lit("artist").alias("side"), "id", "features")
    )


def score_user_artist_pairs(spark: SparkSession, data_dir: str, cold_start: str = "nan", seed: int = 42,
                            split_seed: int = 42) -> DataFrame:
    """Score every held-out row with a model fitted on the training side.

    Pairs whose user or artist the model never saw score NaN ('nan') or are left out
    ('drop'). Repeated rows stay.
    """
    split = cut_lineage(pair_split(load_plays(spark, data_dir), split_seed))
    model = fit_implicit_als(split.where(F.col("side") == "train"), TUNED, seed)
    test = split.where(F.col("side") == "test").select("line_id", "user_id", "artist_id")
    return score_pairs(model, test, cold_start).select("line_id", "user_id", "artist_id", "score")


# ---------------------------------------------------------------- evaluation


def held_out_auc(model: ALSModel, positives: DataFrame, negatives: DataFrame, cold_start: str) -> DataFrame:
    """Per-user AUC of the model on held-out rows against sampled negative artists."""
    pos = positives.select("user_id", "artist_id", F.lit(True).alias("is_positive"))
    neg = negatives.select("user_id", "artist_id", F.lit(False).alias("is_positive"))
    scored = score_pairs(model, pos.unionByName(neg), cold_start)
    return per_user_auc(scored.select("user_id", F.col("score").cast("double").alias("score"), "is_positive"))


def negatives_for(plays: DataFrame, positives: DataFrame, seed: int) -> DataFrame:
    catalogue = cut_lineage(artist_catalogue(plays).select("artist_id", "artist_idx"))
    return sample_negatives(positives, catalogue, catalogue.count(), seed)


def evaluate_recommender_auc(spark: SparkSession, data_dir: str, seed: int = 42, cold_start: str = "nan",
                             params: AlsParams = TUNED) -> DataFrame:
    """Split plays 90/10 by pair, fit ALS on training rows, report mean AUC on held-out rows
    against as many sampled negatives per user as the user has held-out artists."""
    split = cut_lineage(pair_split(load_plays(spark, data_dir), seed))
    model = fit_implicit_als(split.where(F.col("side") == "train"), params, seed)
    test = split.where(F.col("side") == "test")
    negatives = negatives_for(split, test, seed)
    result = mean_auc(held_out_auc(model, test, negatives, cold_start))
    return result.select(F.lit(cold_start).alias("cold_start"), "mean_auc", "n_users")


def kfold_auc(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
              params: AlsParams = TUNED) -> DataFrame:
    """K-fold cross-validated mean AUC: each (user, artist) pair is held out exactly once."""
    folded = cut_lineage(pair_folds(load_plays(spark, data_dir), seed, k))
    catalogue = cut_lineage(artist_catalogue(folded).select("artist_id", "artist_idx"))
    n_catalogue = catalogue.count()
    rows = []
    for fold in range(k):
        held = folded.where(F.col("fold") == fold)
        model = fit_implicit_als(folded.where(F.col("fold") != fold), params, seed)
        negatives = sample_negatives(held, catalogue, n_catalogue, seed + fold)
        summary = mean_auc(held_out_auc(model, held, negatives, "drop")).first()
        rows.append((fold, summary["n_users"], summary["mean_auc"]))
        del model, negatives
        free_unused(spark)
    return spark.createDataFrame(rows, "fold int, n_users bigint, mean_auc double")


def grid_trials(spark: SparkSession, data_dir: str, seed: int) -> Iterator[tuple[AlsParams, ALSModel, DataFrame]]:
    """Every trial of the 8-point grid (rank x regularisation x alpha, 20 iterations) with its model, fitted on
    the training side, and per-user AUC on the same held-out rows against shared negatives.

    Trials come in the order of the grid. The next ones are fitted meanwhile, ``FITS_AT_ONCE`` at a time."""
    split = cut_lineage(pair_split(load_plays(spark, data_dir), seed))
    train = write_table(merge_pairs(split.where(F.col("side") == "train")), f"{run_folder(spark, 'grid_trials')}/train")
    test = split.where(F.col("side") == "test")
    negatives = cut_lineage(negatives_for(split, test, seed))
    grid = [AlsParams(*point, GRID_MAX_ITER) for point in product(GRID_RANKS, GRID_REG_PARAMS, GRID_ALPHAS)]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        fits = deque(pool.submit(fit_implicit_als, train, params, seed, merge=False) for params in grid[:FITS_AT_ONCE])
        for params, later in zip(grid, [*grid[FITS_AT_ONCE:], *[None] * FITS_AT_ONCE]):
            model = fits.popleft().result()
            if later is not None:
                fits.append(pool.submit(fit_implicit_als, train, later, seed, merge=False))
            yield params, model, held_out_auc(model, test, negatives, "drop")
            del model
            free_unused(spark)


def best_first(trial: tuple) -> tuple:
    """Order of trials (rank, reg_param, alpha, max_iter, mean_auc): the highest AUC first, none last."""
    return -(trial[4] if trial[4] is not None else -1.0), *trial[:3]


def tune_als_grid(spark: SparkSession, data_dir: str, seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """Fit the grid, score each trial by held-out mean AUC, and keep the best model."""
    out = output_dir or run_folder(spark, "tune_als_grid")
    trials = []
    best: tuple[float, ALSModel] | None = None
    for params, model, per_user in grid_trials(spark, data_dir, seed):
        auc = mean_auc(per_user).first()["mean_auc"]
        trials.append((params.rank, params.reg_param, params.alpha, params.max_iter, auc))
        if auc is not None and (best is None or auc > best[0]):
            best = (auc, model)
    if best is not None:
        best[1].write().save(f"{out}/best_model")
    rows = [(*t, i + 1) for i, t in enumerate(sorted(trials, key=best_first))]
    return spark.createDataFrame(
        rows, "rank int, reg_param double, alpha double, max_iter int, mean_auc double, position int"
    )
