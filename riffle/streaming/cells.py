"""Scoring terrain cells as they arrive with a saved forest pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riffle.operators.forest import Forest
from riffle.plans.classifier import SPLIT_SEED, fit_cell_model, predict_cells
from riffle.session import cut_lineage, path_exists, run_folder
from riffle.sources import terrain as T
from riffle.sources.tables import read_table
from riffle.streaming.plays import table_stream
from riffle.streaming.sinks import prefer_rocksdb_state


def write_new_predictions(model: Forest, predictions_dir: str):
    """A batch writer that appends the predictions of a batch once. Only the first batch after a start can
    have been written before, wholly or in part; of that one, cells that have a prediction are left out."""
    started = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if not started and path_exists(batch.sparkSession, f"{predictions_dir}/*.parquet"):
            done = batch.sparkSession.read.parquet(predictions_dir).select("cell_id")
            batch = cut_lineage(batch.join(done, "cell_id", "left_anti"))
        predict_cells(model, batch).write.mode("append").parquet(predictions_dir)
        started.append(batch_id)

    return write


def start_cell_scoring(cells: DataFrame, model: Forest, predictions_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start scoring a stream of terrain cells.

    Invalid cells go to the quarantine with a reason. Valid unlabelled cells are
    deduplicated on cell_id (the ids seen are kept in checkpointed state, so a repeated
    delivery, even after a restart, is scored once) and their predictions appended exactly once.
    """
    prefer_rocksdb_state(cells.sparkSession)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    checked = cells.withColumn("reason", T.invalid_reason(cells))
    to_score = checked.where(F.col("reason").isNull() & F.col(T.LABEL).isNull()).dropDuplicates(["cell_id"])
    q_pred = (
        to_score.writeStream.foreachBatch(write_new_predictions(model, predictions_dir))
        .option("checkpointLocation", f"{checkpoint_dir}/predictions")
        .trigger(**trigger)
        .start()
    )
    q_bad = (
        checked.where(F.col("reason").isNotNull()).writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(**trigger)
        .start()
    )
    return [q_pred, q_bad]


def stream_predict_cells(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED,
                         output_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Fit and save the cell model on the labelled observations of ``data_dir``, then score
    its terrain cells as a stream and return the predictions."""
    out = output_dir or run_folder(spark, "stream_predict_cells")
    observations = cut_lineage(T.observations(read_table(spark, data_dir, "terrain_cells")))
    fit_cell_model(observations, seed, f"{out}/model")
    model = Forest.load(spark, f"{out}/model")
    cells = table_stream(spark, data_dir, "terrain_cells", files_per_trigger)
    queries = start_cell_scoring(cells, model, f"{out}/predictions", f"{out}/quarantine", f"{out}/checkpoints")
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{out}/predictions")
