"""Running play totals per user and canonical artist from arriving play-dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from riffle.operators.aliases import latest_alias_map, resolve_artists
from riffle.session import run_folder
from riffle.sources.lines import parse_play_lines
from riffle.sources.tables import read_table, table_path
from riffle.streaming.sinks import KeyedChangeLog, prefer_rocksdb_state

TOTALS_KEY = ["user_id", "artist_id"]
TOTALS_SCHEMA = StructType([
    StructField("user_id", IntegerType()),
    StructField("artist_id", IntegerType()),
    StructField("play_count", LongType()),
    StructField("n_lines", LongType()),
])


def start_play_counts(spark: SparkSession, lines: DataFrame, alias_lines: DataFrame, table_dir: str,
                      quarantine_dir: str, checkpoint_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the two queries over a stream of play lines (line_id, value, ...).

    Totals: valid lines, artist resolved once through the alias map (held fixed for the
    run), summed per (user, artist) in Spark's checkpointed state and upserted into the
    table at ``table_dir``. Quarantine: invalid lines appended to ``quarantine_dir`` by an
    exactly-once file sink.
    """
    prefer_rocksdb_state(lines.sparkSession)
    parsed = parse_play_lines(lines)
    valid = parsed.where("is_valid").select("line_id", "user_id", "artist_id", "play_count")
    canon = resolve_artists(valid, latest_alias_map(alias_lines))
    totals = canon.groupBy(*TOTALS_KEY).agg(
        F.sum("play_count").alias("play_count"), F.count(F.lit(1)).alias("n_lines")
    )
    log = KeyedChangeLog(table_dir, TOTALS_KEY)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    q_totals = (
        totals.writeStream.outputMode("update")
        .foreachBatch(log.write_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/totals")
        .trigger(**trigger)
        .start()
    )
    q_quarantine = (
        parsed.where(~F.col("is_valid")).select("line_id", "value")
        .writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(**trigger)
        .start()
    )
    return [q_totals, q_quarantine]


def read_play_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return KeyedChangeLog(table_dir, TOTALS_KEY).read(spark, TOTALS_SCHEMA)


def line_stream(spark: SparkSession, source_dir: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of ``source_dir`` as a stream, all that have arrived per batch or at
    most ``files_per_trigger``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``data_dir`` as a stream, whether it is one file or a folder of
    part files."""
    # A stream takes a single file only by a pattern; this one matches that name alone.
    path = table_path(data_dir, name)
    return line_stream(spark, f"{path[:-1]}[{path[-1]}]", read_table(spark, data_dir, name).schema, files_per_trigger)


def stream_play_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Stream the play dump of ``data_dir`` to completion and return the running totals."""
    out = output_dir or run_folder(spark, "stream_play_counts")
    lines = table_stream(spark, data_dir, "play_lines", files_per_trigger)
    queries = start_play_counts(
        spark, lines, read_table(spark, data_dir, "alias_lines"),
        f"{out}/totals", f"{out}/quarantine", f"{out}/checkpoints",
    )
    for q in queries:
        q.awaitTermination()
    return read_play_totals(spark, f"{out}/totals")
