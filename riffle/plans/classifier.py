"""Terrain cover classification jobs: validation, feature preparation, class metrics,
decision trees, their tuning, the random forest and prediction of unlabelled cells.

Observations are the valid, labelled terrain cells, one per cell_id. Held-out rows are
chosen by a seeded hash of cell_id, so a split never changes with partitioning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.functions.hashing import seeded_unit
from riffle.functions.onehot import first_hot
from riffle.operators import metrics as M
from riffle.operators.forest import Forest, fit_forest
from riffle.operators.joins import join_small
from riffle.operators.ordering import dense_index
from riffle.session import cut_lineage, run_folder, write_table
from riffle.sources import terrain as T
from riffle.sources.tables import read_table

SPLIT_SEED = 42
TEST_SHARE = 0.1
# Share of the training side held out to compare tuning trials.
INNER_SHARE = 0.1
# Features with at most this many distinct values are treated as categories.
MAX_CATEGORIES = 40
DECODED_FEATURES = T.MEASURES + ["wilderness", "soil"]


@dataclass(frozen=True)
class TreeParams:
    impurity: str = "gini"
    max_depth: int = 5
    max_bins: int = 32
    min_info_gain: float = 0.0


DEFAULT_TREE = TreeParams()
# The tuning grid, in the order trials are listed (and ties are settled).
TREE_GRID = [
    TreeParams(impurity, depth, bins, gain)
    for impurity in ["gini", "entropy"]
    for depth in [20, 30]
    for bins in [30, 40]
    for gain in [0.0, 0.025]
]
# The forest: 25 trees with the best tree settings found by the search.
FOREST_TREES = 25
FOREST_TREE = TreeParams("entropy", 30, 40, 0.0)
# Memory for the split statistics of one pass over the data; more lets a pass grow more
# nodes of a deep tree at once.
TREE_PASS_MEMORY_MB = 512
# Rows that a deep single tree is fitted to, at most. Its split statistics pass through the
# driver once per level and grow with the tree, and so with these rows. Forests are fitted to
# every row, and evaluation and prediction always use every row.
FIT_ROWS = 2_000_000
# Side of the squares of land that are held out together, in metres.
BLOCK_METRES = 5000
# Rule-based predictions used to check the metric jobs: elevation thresholds per class.
RULE_THRESHOLDS = [(3320, 7.0), (3050, 1.0), (2450, 2.0)]
RULE_DEFAULT = 3.0


# ---------------------------------------------------------------- data preparation


def terrain_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "terrain_cells")


def fit_ready(df: DataFrame) -> DataFrame:
    """``df`` checkpointed: tree fits pass over their input once per tree level.

    The partitioning is kept as it is. Every partition sends the split statistics of the
    nodes being grown on each pass, so for a small table more partitions cost more in
    statistics traffic than they gain in parallel scanning.
    """
    return cut_lineage(df)


def fit_sample(rows: DataFrame, most: int | None = None) -> DataFrame:
    """``rows``, or about ``most`` of them (``FIT_ROWS`` by default) chosen by a seeded hash of cell_id."""
    most = FIT_ROWS if most is None else most
    n = rows.count()
    return rows if n <= most else rows.where(seeded_unit(SPLIT_SEED + 2, F.col("cell_id")) < F.lit(most / n))


def observation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labelled observations, checkpointed: every model fit reads them many times."""
    return fit_ready(T.observations(terrain_cells(spark, data_dir)))


def with_side(obs: DataFrame, seed: int = SPLIT_SEED, share: float = TEST_SHARE) -> DataFrame:
    """``obs`` with ``is_test``: a seeded hash of cell_id sends ``share`` of cells to test."""
    return obs.withColumn("is_test", seeded_unit(seed, F.col("cell_id")) < F.lit(share))


def labelled_for_ml(df: DataFrame, features: list[str] = T.FEATURES) -> DataFrame:
    """Assemble ``features`` into a vector and attach the label with 8 class slots.

    The label's metadata fixes the number of classes at 8, so probability vectors always
    have one slot per class 1..7 plus an unused slot 0, even if a class is absent.
    """
    assembled = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error").transform(df)
    meta = {"ml_attr": {"type": "nominal", "num_vals": T.NUM_CLASS_SLOTS, "name": "label"}}
    return assembled.withColumn("label", F.col(T.LABEL).alias("label", metadata=meta))


def decode_cells(cells: DataFrame) -> DataFrame:
    """Collapse the wilderness and soil flag groups into 0-based codes (-1 when no flag)."""
    return cells.select(
        "cell_id",
        *T.MEASURES,
        first_hot(T.WILDERNESS).alias("wilderness"),
        first_hot(T.SOIL).alias("soil"),
        F.col(T.LABEL).cast("double").alias(T.LABEL),
    )


def rule_predictions(obs: DataFrame) -> DataFrame:
    """(cell_id, label, prediction) from elevation thresholds: a fixed, model-free classifier."""
    pred = F.lit(RULE_DEFAULT)
    for threshold, cls in reversed(RULE_THRESHOLDS):
        pred = F.when(F.col("elevation") > threshold, F.lit(cls)).otherwise(pred)
    return obs.select("cell_id", F.col(T.LABEL).alias("label"), pred.alias("prediction"))


# ---------------------------------------------------------------- ingestion and features


def load_terrain_observations(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the export and write three tables: labelled ``observations``, valid
    ``unlabelled`` cells, and the ``quarantine`` of invalid cells with a reason."""
    out = output_dir or run_folder(spark, "load_terrain_observations")
    checked = cut_lineage(T.with_reason(terrain_cells(spark, data_dir)))
    T.quarantined(checked).write.parquet(f"{out}/quarantine")
    T.unlabelled(checked).write.parquet(f"{out}/unlabelled")
    return write_table(T.labelled(checked), f"{out}/observations")


def ingest_terrain_csv(spark: SparkSession, paths: list[str] | str, output_dir: str | None = None) -> DataFrame:
    """Read headerless terrain exports, and write the lines that are not 55 integers or empty
    fields to a ``quarantine`` table with their text."""
    out = output_dir or run_folder(spark, "ingest_terrain_csv")
    rows, malformed = T.read_terrain_csv(spark, paths)
    malformed.write.parquet(f"{out}/quarantine")
    return rows


def decode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every terrain row with its 44 flags replaced by two codes: 54 features become 12."""
    return decode_cells(terrain_cells(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cell_id, cover_type, features): the 54 features of each observation, in table order."""
    obs = T.observations(terrain_cells(spark, data_dir))
    assembled = VectorAssembler(inputCols=T.FEATURES, outputCol="_v", handleInvalid="error").transform(obs)
    return assembled.select("cell_id", T.LABEL, vector_to_array("_v").alias("features"))


def _category_rows(spark: SparkSession, indexer_model, names: list[str]) -> DataFrame:
    rows = []
    for position, mapping in sorted(indexer_model.categoryMaps.items()):
        for value, index in mapping.items():
            rows.append((names[position], position, float(value), int(index), len(mapping)))
    return spark.createDataFrame(
        rows, "feature string, position int, value double, category_index int, n_values int"
    )


def index_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, position, value, category_index, n_values) for every decoded feature with at
    most 40 distinct values; unseen values later map to an extra index."""
    decoded = decode_cells(T.observations(terrain_cells(spark, data_dir)))
    assembled = VectorAssembler(inputCols=DECODED_FEATURES, outputCol="_v").transform(decoded)
    model = VectorIndexer(
        inputCol="_v", outputCol="_indexed", maxCategories=MAX_CATEGORIES, handleInvalid="keep"
    ).fit(assembled)
    return _category_rows(spark, model, DECODED_FEATURES)


# ---------------------------------------------------------------- metrics over given predictions


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cover_type, n, prior) over the observations, ordered by class."""
    return M.class_priors(T.observations(terrain_cells(spark, data_dir)), T.LABEL).orderBy(T.LABEL)


def random_guess_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance baselines on the cell_id mod 10 split: frequency guessing and majority class."""
    obs = T.observations(terrain_cells(spark, data_dir)).withColumn("is_test", (F.col("cell_id") % 10) == 0)
    return M.chance_baselines(obs, T.LABEL)


def _rule_pred(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_predictions(T.observations(terrain_cells(spark, data_dir)))


def accuracy_given_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy(_rule_pred(spark, data_dir))


def weighted_f1_given_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.weighted_f1(_rule_pred(spark, data_dir))


def confusion_matrix_given_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_long(_rule_pred(spark, data_dir))


def confusion_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_wide(_rule_pred(spark, data_dir), T.CLASSES)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.per_class(_rule_pred(spark, data_dir)).withColumnRenamed("class", T.LABEL)


# ---------------------------------------------------------------- models


def tree_classifier(params: TreeParams, seed: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="features",
        labelCol="label",
        impurity=params.impurity,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        minInfoGain=params.min_info_gain,
        seed=seed,
        cacheNodeIds=params.max_depth > 10,
        maxMemoryInMB=TREE_PASS_MEMORY_MB,
    )


def forest_classifier(seed: int, n_trees: int = FOREST_TREES, params: TreeParams = FOREST_TREE) -> RandomForestClassifier:
    """The settings of the forest, which ``fit_cell_model`` fits."""
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=n_trees,
        impurity=params.impurity,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        minInfoGain=params.min_info_gain,
        seed=seed,
        maxMemoryInMB=TREE_PASS_MEMORY_MB,
    )


def _split_for_ml(spark: SparkSession, data_dir: str, seed: int) -> tuple[DataFrame, DataFrame]:
    obs = with_side(observation_table(spark, data_dir), seed)
    data = labelled_for_ml(obs)
    return data.where(~F.col("is_test")), data.where("is_test")


def _accuracy(model, rows: DataFrame) -> float:
    return M.accuracy(model.transform(rows)).first()["accuracy"]


def _importances(spark: SparkSession, values, names: list[str]) -> DataFrame:
    order = sorted(range(len(names)), key=lambda i: (-values[i], i))
    rows = [(names[i], float(values[i]), pos + 1) for pos, i in enumerate(order)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def _with_probabilities(pred: DataFrame) -> DataFrame:
    return pred.withColumn("probability", vector_to_array("probability"))


def train_default_tree(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Split 90/10, fit the default tree (gini, depth 5, 32 bins) on all 54 features, and
    report train and test accuracy, test weighted F1 and the chance baseline."""
    train, test = _split_for_ml(spark, data_dir, seed)
    model = tree_classifier(DEFAULT_TREE, seed).fit(train)
    test_pred = model.transform(test)
    chance = M.chance_baselines(train.unionByName(test), T.LABEL).first()
    return spark.createDataFrame(
        [(
            _accuracy(model, train),
            M.accuracy(test_pred).first()["accuracy"],
            M.weighted_f1(test_pred).first()["weighted_f1"],
            chance["random_guess"],
            chance["n_train"],
            chance["n_test"],
        )],
        "train_accuracy double, test_accuracy double, test_weighted_f1 double, random_guess double, "
        "n_train bigint, n_test bigint",
    )


def feature_importances(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Importance of each of the 54 features in the default tree, highest first."""
    train, _ = _split_for_ml(spark, data_dir, seed)
    return _importances(spark, tree_classifier(DEFAULT_TREE, seed).fit(train).featureImportances.toArray(), T.FEATURES)


def predict_classes(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Label, prediction and 8-slot class probabilities for each held-out observation."""
    train, test = _split_for_ml(spark, data_dir, seed)
    model = tree_classifier(DEFAULT_TREE, seed).fit(train)
    return _with_probabilities(model.transform(test)).select("cell_id", "label", "prediction", "probability")


def _search(train: DataFrame, grid: list[TreeParams], seed: int, parallelism: int,
            admissible=lambda p: True) -> list[float | None]:
    """Validation accuracy of each admissible trial, fitted on a seeded 90% of ``train``."""
    inner = train.withColumn("_val", seeded_unit(seed + 1, F.col("cell_id")) < F.lit(INNER_SHARE))
    fit_rows, val_rows = fit_sample(inner.where(~F.col("_val"))), inner.where("_val")

    def run(params: TreeParams) -> float | None:
        if not admissible(params):
            return None
        return _accuracy(tree_classifier(params, seed).fit(fit_rows), val_rows)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(run, grid))


def _best(scores: list[float | None]) -> int:
    best = None
    for i, s in enumerate(scores):
        if s is not None and (best is None or s > scores[best]):
            best = i
    return best


def _trial_rows(grid, scores, best, test_accuracy, status=None):
    rows = []
    for i, (p, s) in enumerate(zip(grid, scores)):
        row = [p.impurity, p.max_depth, p.max_bins, p.min_info_gain]
        if status is not None:
            row.append("fitted" if s is not None else "skipped")
        row += [s, i == best, test_accuracy if i == best else None]
        rows.append(tuple(row))
    return rows


def tune_decision_tree(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED, parallelism: int = 4,
                       output_dir: str | None = None) -> DataFrame:
    """Search 16 tree settings by accuracy on an inner hold-out, refit the best on the whole
    training side, save it and report validation and test accuracy per trial."""
    out = output_dir or run_folder(spark, "tune_decision_tree")
    train, test = _split_for_ml(spark, data_dir, seed)
    scores = _search(train, TREE_GRID, seed, parallelism)
    best = _best(scores)
    model = tree_classifier(TREE_GRID[best], seed).fit(fit_sample(train))
    with_assembly(model).write().save(f"{out}/best_tree")
    test_accuracy = _accuracy(model, test)
    return spark.createDataFrame(
        _trial_rows(TREE_GRID, scores, best, test_accuracy),
        "impurity string, max_depth int, max_bins int, min_info_gain double, validation_accuracy double, "
        "is_best boolean, test_accuracy double",
    )


def tune_categorical_tree(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED, parallelism: int = 4) -> DataFrame:
    """The 16-trial search on the decoded 12 features, wilderness and soil as categories.

    Trials with fewer bins than the largest category count cannot be fitted and are
    reported as skipped.
    """
    obs = with_side(decode_cells(observation_table(spark, data_dir)), seed)
    assembled = VectorAssembler(inputCols=DECODED_FEATURES, outputCol="_raw").transform(obs)
    meta = {"ml_attr": {"type": "nominal", "num_vals": T.NUM_CLASS_SLOTS, "name": "label"}}
    assembled = assembled.withColumn("label", F.col(T.LABEL).alias("label", metadata=meta))
    train_raw = assembled.where(~F.col("is_test"))
    indexer = VectorIndexer(
        inputCol="_raw", outputCol="features", maxCategories=MAX_CATEGORIES, handleInvalid="keep"
    ).fit(train_raw)
    largest = max((len(m) for m in indexer.categoryMaps.values()), default=0)
    train = indexer.transform(train_raw)
    test = indexer.transform(assembled.where("is_test"))
    scores = _search(train, TREE_GRID, seed, parallelism, admissible=lambda p: p.max_bins >= largest)
    best = _best(scores)
    test_accuracy = None
    if best is not None:
        test_accuracy = _accuracy(tree_classifier(TREE_GRID[best], seed).fit(fit_sample(train)), test)
    return spark.createDataFrame(
        _trial_rows(TREE_GRID, scores, best, test_accuracy, status=True),
        "impurity string, max_depth int, max_bins int, min_info_gain double, status string, "
        "validation_accuracy double, is_best boolean, test_accuracy double",
    )


def fit_random_forest(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED,
                      output_dir: str | None = None) -> DataFrame:
    """Fit the 25-tree forest on the training side, save it, and report training and held-out
    accuracy and held-out weighted F1."""
    out = output_dir or run_folder(spark, "fit_random_forest")
    obs = with_side(observation_table(spark, data_dir), seed)
    train, test = obs.where(~F.col("is_test")), obs.where("is_test")
    model = fit_cell_model(train, seed, f"{out}/forest")
    test_pred = cut_lineage(model.transform(test).select(T.LABEL, "prediction"))
    return spark.createDataFrame(
        [(
            M.accuracy(model.transform(train), T.LABEL).first()["accuracy"],
            M.accuracy(test_pred, T.LABEL).first()["accuracy"],
            M.weighted_f1(test_pred, T.LABEL).first()["weighted_f1"],
            model.shape.trees,
        )],
        "train_accuracy double, test_accuracy double, test_weighted_f1 double, n_trees int",
    )


def deal_blocks(cells: DataFrame, folds: int, seed: int, metres: int = BLOCK_METRES) -> DataFrame:
    """``cells`` (easting, northing, ...) with ``fold`` and the ``block`` of land they lie in, without
    cells that lack a coordinate. Whole blocks are dealt in a seeded order, so that the folds' numbers of blocks
    differ by one at most, whatever the partitioning."""
    block = F.struct(*[F.floor(F.col(c) / metres).alias(c[0]) for c in ("easting", "northing")])
    placed = cells.where("easting IS NOT NULL AND northing IS NOT NULL").withColumn("block", block)
    order = F.struct(F.xxhash64(F.lit(seed), "block.e", "block.n"), "block.e", "block.n")
    blocks = dense_index(placed.select("block").distinct().withColumn("_order", order), "_order", "_place")
    fold = (F.col("_place") % folds).cast("int")
    return join_small(placed, blocks.select("block", fold.alias("fold")), "block")


def spatial_block_validation(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SPLIT_SEED,
                             metres: int = BLOCK_METRES) -> DataFrame:
    """Cross-validate the forest by area: each fold holds whole blocks of land, and the forest fitted on the
    others predicts it, beside always guessing their commonest class."""
    located = T.observations(terrain_cells(spark, data_dir)).join(read_table(spark, data_dir, "cell_locations"), "cell_id")
    out = run_folder(spark, "spatial_block_validation")
    cells = write_table(deal_blocks(located, folds, seed, metres), f"{out}/cells")
    sizes = {r["fold"]: r for r in cells.groupBy("fold").agg(
        F.count_distinct("block").alias("n_blocks"), F.count(F.lit(1)).alias("n_cells")).collect()}
    classes = [(r["fold"], r[T.LABEL], r["count"]) for r in cells.groupBy("fold", T.LABEL).count().collect()]
    rows = []
    for fold in sorted(sizes):
        others: dict[float, int] = {}
        for other, label, n in classes:
            if other != fold:
                others[label] = others.get(label, 0) + n
        accuracy = majority = None
        if others:
            model = fit_cell_model(cells.where(F.col("fold") != fold), seed, f"{out}/forest-{fold}")
            accuracy = M.accuracy(model.transform(cells.where(F.col("fold") == fold)), T.LABEL).first()["accuracy"]
            commonest = min(others, key=lambda label: (-others[label], label))
            majority = sum(n for other, label, n in classes if (other, label) == (fold, commonest)) / sizes[fold]["n_cells"]
        rows.append((fold, sizes[fold]["n_blocks"], sizes[fold]["n_cells"], accuracy, majority))
    return spark.createDataFrame(rows, "fold int, n_blocks bigint, n_cells bigint, accuracy double, majority_accuracy double")


def forest_feature_importances(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Importance of each of the 54 features in the 25-tree forest, highest first."""
    train = with_side(observation_table(spark, data_dir), seed).where(~F.col("is_test"))
    model = fit_cell_model(train, seed, f"{run_folder(spark, 'forest_feature_importances')}/forest")
    return _importances(spark, model.importances(spark), T.FEATURES)


def with_assembly(model, features: list[str] = T.FEATURES) -> PipelineModel:
    """A fitted tree together with its feature assembly, so the saved model
    scores raw terrain rows directly."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    return PipelineModel(stages=[assembler, model])


def fit_cell_model(observations: DataFrame, seed: int, path: str) -> Forest:
    """Fit the forest to all labelled observations, from their raw columns, and save it at ``path``."""
    return fit_forest(observations, T.FEATURES, "cell_id", T.LABEL, T.NUM_CLASS_SLOTS, forest_classifier(seed), path)


def predict_cells(model: Forest, cells: DataFrame) -> DataFrame:
    """(cell_id, prediction, probability) for valid cells, from their raw columns."""
    return model.transform(cells).select("cell_id", "prediction", "probability")


def predict_unlabeled_cells(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED,
                            output_dir: str | None = None) -> DataFrame:
    """Fit the forest pipeline on every labelled observation, save it, and write a prediction
    for every valid unlabelled cell."""
    out = output_dir or run_folder(spark, "predict_unlabeled_cells")
    checked = cut_lineage(T.with_reason(terrain_cells(spark, data_dir)))
    model = fit_cell_model(fit_ready(T.labelled(checked)), seed, f"{out}/model")
    return write_table(predict_cells(model, T.unlabelled(checked)), f"{out}/predictions")


def classify_cover_end_to_end(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED, parallelism: int = 4,
                              output_dir: str | None = None) -> DataFrame:
    """The whole classifier run on one split, reported in one row."""
    out = output_dir or run_folder(spark, "classify_cover_end_to_end")
    checked = cut_lineage(T.with_reason(terrain_cells(spark, data_dir)))
    T.quarantined(checked).write.parquet(f"{out}/quarantine")
    obs = fit_ready(write_table(T.labelled(checked), f"{out}/observations"))
    counts = checked.agg(
        F.count_if(F.col("reason").isNotNull()).alias("q"),
        F.count_if(F.col("reason").isNull() & F.col(T.LABEL).isNull()).alias("u"),
    ).first()
    data = labelled_for_ml(with_side(obs, seed))
    train, test = data.where(~F.col("is_test")), data.where("is_test")
    chance = M.chance_baselines(train.unionByName(test), T.LABEL).first()
    scores = _search(train, TREE_GRID, seed, parallelism)
    best = _best(scores)
    tree = tree_classifier(TREE_GRID[best], seed).fit(fit_sample(train))
    with_assembly(tree).write().save(f"{out}/best_tree")
    forest = fit_cell_model(train, seed, f"{out}/forest")
    cell_model = fit_cell_model(obs, seed, f"{out}/cell_model")
    predict_cells(cell_model, T.unlabelled(checked)).write.parquet(f"{out}/predictions")
    row = (
        chance["n_train"] + chance["n_test"],
        counts["q"],
        counts["u"],
        chance["random_guess"],
        chance["majority_accuracy"],
        scores[best],
        _accuracy(tree, test),
        M.accuracy(forest.transform(train), T.LABEL).first()["accuracy"],
        M.accuracy(forest.transform(test), T.LABEL).first()["accuracy"],
    )
    return spark.createDataFrame(
        [row],
        "n_observations bigint, n_quarantined bigint, n_unlabelled bigint, random_guess double, "
        "majority_accuracy double, best_validation_accuracy double, best_test_accuracy double, "
        "forest_train_accuracy double, forest_test_accuracy double",
    )
