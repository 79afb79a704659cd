"""Where jobs keep what they write: output tables, lineage checkpoints and saved models.

Every job that writes takes an explicit output folder. When the caller gives none, the job
takes a fresh run folder under the session's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster is shared storage every executor can reach. Only a local-mode session
without that setting gets a private temporary folder, so tests and one-machine runs work
out of the box; a cluster session without it is refused rather than silently writing to a
machine-local disk.
"""

from __future__ import annotations

import gc
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up for reliable ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...) "
                "so checkpoints and job outputs survive the loss of an executor"
            )
        root = tempfile.mkdtemp(prefix="riffle-local-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run of ``job``, under the checkpoint root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/riffle-runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def existing_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern`` (``*`` and the like) in whatever file system it names.
    A failure to look, such as no access or an unknown file system, raises."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(hadoop_path)
    return [status.getPath().toString() for status in found or []]


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(existing_paths(spark, path))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: the plan restarts from files in the checkpoint directory."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def free_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and cached blocks of tables and models that are no longer referenced.

    It does so when the driver's garbage collector finds them, which can take half an hour by itself. Jobs that
    fit one model after the other would keep the files of all fits until then."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
