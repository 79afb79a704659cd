"""What a job no longer uses is given back while the job still runs."""

from __future__ import annotations

import time

from riffle.session import free_unused


def test_unused_shuffle_files_are_deleted(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files() -> set[str]:
        return set(disk.getAllFiles().mkString("\n").split("\n")) - {""}

    before = files()
    rows = spark.range(1000).repartition(4, "id")
    assert rows.rdd.count() == 1000
    made = files() - before
    assert made
    del rows
    for _ in range(40):
        free_unused(spark)
        if not made & files():
            return
        time.sleep(0.25)
    raise AssertionError(f"still there: {sorted(made & files())}")
