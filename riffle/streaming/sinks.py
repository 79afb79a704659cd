"""A keyed table fed by a streaming aggregation in update mode.

Each micro-batch carries the new values of the keys it changed. ``foreachBatch`` writes them
to a folder named by the batch id, overwriting it, so a batch replayed after a failure
writes the same folder again and nothing is counted twice. Reading the table takes, per
key, the row of the latest batch. Every ``COMPACT_EVERY`` batches the whole table is written
once as a snapshot, and reads start from the latest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riffle.session import existing_paths

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COMPACT_EVERY = 50


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    Deduplication and aggregation state grows with the number of distinct keys; RocksDB
    keeps it on local disk with checkpointed snapshots instead of on the JVM heap.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


class KeyedChangeLog:
    def __init__(self, path: str, key: list[str], compact_every: int = COMPACT_EVERY):
        self.path = path.rstrip("/")
        self.key = key
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/changes/batch_id={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            table = self._read(batch.sparkSession, batch.schema, batch_id)
            table.write.mode("overwrite").parquet(f"{self.path}/snapshots/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The table: for every key, its values from the latest batch that changed it. A log
        that no batch has written yet is an empty table; any other failure raises."""
        return self._read(spark, schema, None)

    def _read(self, spark: SparkSession, schema: StructType, compacting: int | None) -> DataFrame:
        # The marker file says that a snapshot is complete. One that a replayed batch is about
        # to write again is not read.
        done = [int(p.split("batch_id=")[1].split("/")[0])
                for p in existing_paths(spark, f"{self.path}/snapshots/batch_id=*/_SUCCESS")]
        start = max([i for i in done if compacting is None or i < compacting], default=-1)
        full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
        log = None
        if existing_paths(spark, f"{self.path}/changes"):
            log = spark.read.schema(full).parquet(f"{self.path}/changes").where(F.col("batch_id") > start)
            if compacting is not None:
                log = log.where(F.col("batch_id") <= compacting)
        if start >= 0:
            snapshot = spark.read.schema(schema).parquet(f"{self.path}/snapshots/batch_id={start}")
            log = log.unionByName(snapshot.withColumn("batch_id", F.lit(start).cast("long")))
        if log is None:
            return spark.createDataFrame([], schema)
        rest = [f.name for f in schema.fields if f.name not in self.key]
        latest = log.groupBy(*self.key).agg(F.max_by(F.struct(*rest), "batch_id").alias("_row"))
        return latest.select(*self.key, *[F.col(f"_row.{c}").alias(c) for c in rest])
