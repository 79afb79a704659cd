"""What the terrain forest's answers are worth: probabilities corrected on cells set apart for it,
and the accuracy that each feature accounts for."""

from __future__ import annotations

import random

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.functions.hashing import seeded_unit
from riffle.operators.ordering import dense_index
from riffle.plans.classifier import (
    SPLIT_SEED,
    fit_cell_model,
    observation_table,
    with_side,
)
from riffle.session import run_folder, write_table
from riffle.sources import terrain as T

# Share of the training side that the correction is learnt from.
CALIBRATION_SHARE = 0.1
PROBABILITY_BINS = 1000
# What is shuffled together: every measure by itself, and the flags of a group as one.
FEATURE_GROUPS = {**{name: [name] for name in T.MEASURES}, "wilderness": T.WILDERNESS, "soil": T.SOIL}


def fit_correction(scored: DataFrame) -> dict[int, IsotonicRegressionModel]:
    """Per class, the non-decreasing function of the given probability that comes closest to how often
    a cell is of that class. ``scored`` has (label, probability), with slot c for class c. Cells are first
    counted in bins of probability, so the fit itself is small whatever their number."""
    slots = scored.select("label", F.posexplode("probability").alias("slot", "p")).where("slot > 0")
    bins = slots.groupBy("slot", F.floor(F.col("p") * PROBABILITY_BINS).alias("_bin")).agg(
        F.avg("p").alias("p"), F.avg((F.col("label") == F.col("slot")).cast("double")).alias("share"),
        F.count(F.lit(1)).cast("double").alias("n"),
    ).persist()
    regression = IsotonicRegression(featuresCol="p", labelCol="share", weightCol="n")
    found = {row["slot"]: None for row in bins.select("slot").distinct().collect()}
    models = {slot: regression.fit(bins.where(F.col("slot") == slot)) for slot in sorted(found)}
    bins.unpersist()
    return models


def corrected(scored: DataFrame, correction: dict[int, IsotonicRegressionModel]) -> DataFrame:
    """``scored`` with ``calibrated``: the corrected probabilities, scaled to a sum of 1. Where all are 0,
    and with an empty ``correction``, they are the given ones."""
    rows = scored
    for slot, model in correction.items():
        rows = model.setFeaturesCol(f"_p{slot}").setPredictionCol(f"_c{slot}").transform(
            rows.withColumn(f"_p{slot}", F.col("probability")[slot]))
    values = F.array(*[F.col(f"_c{c}") if c in correction else F.lit(0.0) for c in range(T.NUM_CLASS_SLOTS)])
    total = F.aggregate("_all", F.lit(0.0), lambda a, b: a + b)
    scaled = F.when(F.col("_total") > 0, F.transform("_all", lambda x: x / F.col("_total"))).otherwise(F.col("probability"))
    return rows.withColumn("_all", values).withColumn("_total", total).select(*scored.columns, scaled.alias("calibrated"))


def calibrated_probabilities(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED,
                             output_dir: str | None = None) -> DataFrame:
    """Class probabilities of each held-out cell as the forest gives them and corrected so that they can be
    taken at their word. The correction is saved beside the forest, one model per class."""
    out = output_dir or run_folder(spark, "calibrated_probabilities")
    cells = with_side(observation_table(spark, data_dir), seed)
    apart = seeded_unit(seed + 3, F.col("cell_id")) < F.lit(CALIBRATION_SHARE)
    train = cells.where(~F.col("is_test"))
    forest = fit_cell_model(train.where(~apart), seed, f"{out}/forest")

    def scored(rows: DataFrame) -> DataFrame:
        return forest.transform(rows).select("cell_id", F.col(T.LABEL).alias("label"), "probability")

    correction = fit_correction(scored(train.where(apart)))
    for slot, model in correction.items():
        model.write().save(f"{out}/correction/class-{slot}")
    return write_table(corrected(scored(cells.where("is_test")), correction), f"{out}/probabilities")


def shuffled_accuracy(model, cells: DataFrame, groups: dict[str, list[str]], seed: int) -> tuple[float | None, dict[str, float | None]]:
    """The accuracy of ``model`` on ``cells``, and that with each of ``groups`` of columns dealt anew.

    Cells are numbered once in a random order that follows from ``seed`` and cell_id. Each group then moves
    on by its own number of places in that order, so every value stays as frequent as it was."""
    order = F.struct(F.xxhash64(F.lit(seed), "cell_id"), "cell_id")
    placed = dense_index(cells.withColumn("_order", order), "_order", "_place").drop("_order")
    placed = write_table(placed, f"{run_folder(cells.sparkSession, 'shuffled_accuracy')}/cells")
    n = placed.count()

    def accuracy(rows: DataFrame) -> float | None:
        right = model.transform(rows).where(F.col("prediction") == F.col(T.LABEL)).count()
        return right / n if n else None

    found = {}
    for name, columns in groups.items():
        by = random.Random(f"{seed} {name}").randrange(1, n) if n > 1 else 0
        dealt = placed.select(((F.col("_place") + by) % max(n, 1)).alias("_place"), *columns)
        found[name] = accuracy(placed.drop(*columns).join(dealt, "_place"))
    return accuracy(placed), found


def permutation_importances(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED,
                            output_dir: str | None = None) -> DataFrame:
    """How much held-out accuracy the forest loses when one feature is shuffled over all held-out cells."""
    out = output_dir or run_folder(spark, "permutation_importances")
    cells = with_side(observation_table(spark, data_dir), seed)
    forest = fit_cell_model(cells.where(~F.col("is_test")), seed, f"{out}/forest")
    accuracy, shuffled = shuffled_accuracy(forest, cells.where("is_test"), FEATURE_GROUPS, seed)
    lost = {name: None if accuracy is None else accuracy - value for name, value in shuffled.items()}
    ranked = sorted(lost, key=lambda name: -(lost[name] or 0.0))  # ties stay in table order
    rows = [(name, lost[name], accuracy, place) for place, name in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "feature string, importance double, accuracy double, rank int")
