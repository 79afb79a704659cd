"""Streaming jobs over song submissions: listen counts per user and artist, and listens per
artist per hour of play time with a 24-hour lateness allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from riffle.operators.aliases import latest_alias_map, resolve_artists
from riffle.plans.scrobbles import LISTEN_KEY
from riffle.session import run_folder
from riffle.sources.tables import read_table
from riffle.streaming.plays import table_stream
from riffle.streaming.sinks import KeyedChangeLog, prefer_rocksdb_state

COUNTS_KEY = ["user_id", "artist_id"]
COUNTS_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("artist_id", LongType()),
    StructField("listens", LongType()),
    StructField("last_played", TimestampType()),
])
HOURLY_KEY = ["window_start", "artist_id"]
HOURLY_SCHEMA = StructType([
    StructField("window_start", TimestampType()),
    StructField("artist_id", LongType()),
    StructField("listens", LongType()),
    StructField("late_dropped", LongType()),
])
# A listen counts for its hour when its first delivery arrives within this long after the
# hour ends.
LATENESS = "24 hours"


def _alias_map(alias_lines: DataFrame) -> DataFrame:
    return latest_alias_map(alias_lines).select(
        F.col("bad_id").cast("long").alias("bad_id"), F.col("good_id").cast("long").alias("good_id")
    )


def _run(query_builder, log: KeyedChangeLog, checkpoint: str, available_now: bool) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (
        query_builder.writeStream.outputMode("update")
        .foreachBatch(log.write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_listen_counts(scrobbles: DataFrame, alias_lines: DataFrame, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Listens per (user, canonical artist) from a submission stream, upserted into a table.

    Repeated and re-sent submissions are dropped by streaming deduplication on the listen
    key (its state is checkpointed, so a redelivery days later is still recognised); the
    count and the latest play time per pair are kept in aggregation state.
    """
    prefer_rocksdb_state(scrobbles.sparkSession)
    listens = scrobbles.where(F.col("artist_id").isNotNull()).dropDuplicates(LISTEN_KEY)
    canon = resolve_artists(listens.select("user_id", "artist_id", "played_at"), _alias_map(alias_lines))
    counts = canon.groupBy(*COUNTS_KEY).agg(
        F.count(F.lit(1)).alias("listens"), F.max("played_at").alias("last_played")
    )
    return _run(counts, KeyedChangeLog(table_dir, COUNTS_KEY), checkpoint_dir, available_now)


def start_hourly_listens(scrobbles: DataFrame, alias_lines: DataFrame, table_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Listens per canonical artist per UTC hour of play time, and listens left out as late.

    A listen is on time when its first delivery arrives at most 24 hours after its hour
    ends. Copies of a listen never arrive before its first delivery, so a listen is on time
    exactly when some copy is. Each row is therefore tagged 'all' and, when on time, also
    'on_time'; deduplicating on (tag, listen) and counting gives the on-time listens and,
    by difference, the late ones, whichever copy the stream sees first. The hour's
    ``listens`` stop changing once the arrival clock passes its close.
    """
    prefer_rocksdb_state(scrobbles.sparkSession)
    rows = scrobbles.where(F.col("artist_id").isNotNull()).withColumn("_hour", F.window("played_at", "1 hour"))
    close = F.col("_hour.end") + F.expr(f"INTERVAL {LATENESS}")
    tagged = rows.select(*LISTEN_KEY, "_hour", F.lit("all").alias("_tag")).unionByName(
        rows.where(F.col("received_at") <= close).select(*LISTEN_KEY, "_hour", F.lit("on_time").alias("_tag"))
    )
    distinct = tagged.dropDuplicates([*LISTEN_KEY, "_tag"])
    canon = resolve_artists(
        distinct.select(F.col("_hour.start").alias("window_start"), "artist_id", "_tag"), _alias_map(alias_lines)
    )
    hourly = canon.groupBy(*HOURLY_KEY).agg(
        F.count_if(F.col("_tag") == "on_time").alias("listens"),
        (F.count_if(F.col("_tag") == "all") - F.count_if(F.col("_tag") == "on_time")).alias("late_dropped"),
    )
    return _run(hourly, KeyedChangeLog(table_dir, HOURLY_KEY), checkpoint_dir, available_now)


def stream_scrobble_play_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                files_per_trigger: int | None = None) -> DataFrame:
    """Stream the submissions of ``data_dir`` to completion and return the listen counts."""
    out = output_dir or run_folder(spark, "stream_scrobble_play_counts")
    q = start_listen_counts(
        table_stream(spark, data_dir, "scrobbles", files_per_trigger), read_table(spark, data_dir, "alias_lines"),
        f"{out}/counts", f"{out}/checkpoint",
    )
    q.awaitTermination()
    return KeyedChangeLog(f"{out}/counts", COUNTS_KEY).read(spark, COUNTS_SCHEMA)


def hourly_artist_listens_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream the submissions of ``data_dir`` to completion and return the hourly table."""
    out = output_dir or run_folder(spark, "hourly_artist_listens_stream")
    q = start_hourly_listens(
        table_stream(spark, data_dir, "scrobbles", files_per_trigger), read_table(spark, data_dir, "alias_lines"),
        f"{out}/hourly", f"{out}/checkpoint",
    )
    q.awaitTermination()
    return KeyedChangeLog(f"{out}/hourly", HOURLY_KEY).read(spark, HOURLY_SCHEMA)
