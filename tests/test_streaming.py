"""Streaming jobs: the final tables equal the batch answers, and a stop and restart from the
checkpoint with more files arriving neither loses nor double counts anything."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riffle.operators.plays import canonical_plays, merge_pairs
from riffle.sources.tables import read_table
from riffle.streaming import plays as SP
from riffle.streaming.cells import start_cell_scoring


def _land(df, folder, n_parts, order):
    """Write ``df`` as ``n_parts`` Parquet files in arrival order, one folder each."""
    paths = []
    bounded = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy(order)))
    for i in range(1, n_parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        bounded.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move(src, dst_dir):
    os.makedirs(dst_dir, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.replace(os.path.join(src, name), os.path.join(dst_dir, os.path.basename(src) + "-" + name))


def test_play_counts_survive_restart(spark, sf0001, scratch_dir):
    lines = read_table(spark, sf0001, "play_lines")
    aliases = read_table(spark, sf0001, "alias_lines")
    staged = _land(lines, os.path.join(scratch_dir, "staged"), 4, "line_id")
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    for path in staged[:2]:
        _move(path, landing)
    stream = SP.line_stream(spark, landing, lines.schema)
    for q in SP.start_play_counts(spark, stream, aliases, f"{out}/t", f"{out}/q", f"{out}/c"):
        q.awaitTermination()
    for path in staged[2:]:
        _move(path, landing)
    stream = SP.line_stream(spark, landing, lines.schema)
    for q in SP.start_play_counts(spark, stream, aliases, f"{out}/t", f"{out}/q", f"{out}/c"):
        q.awaitTermination()
    log = SP.KeyedChangeLog(f"{out}/t", SP.TOTALS_KEY)
    first = spark.read.parquet(f"{out}/t/changes/batch_id=0")
    log.write_batch(spark.createDataFrame(first.collect(), first.schema), 0)  # a replay changes nothing
    got = SP.read_play_totals(spark, f"{out}/t")
    expected = merge_pairs(canonical_plays(lines, aliases))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    quarantine = spark.read.parquet(f"{out}/q")
    assert quarantine.count() + canonical_plays(lines, aliases).count() == lines.count()


def test_cell_scoring_once_per_cell(spark, sf0001, scratch_dir):
    from riffle.plans.classifier import fit_cell_model, predict_cells
    from riffle.sources import terrain as T

    cells = read_table(spark, sf0001, "terrain_cells")
    model = fit_cell_model(T.observations(cells), 1, os.path.join(scratch_dir, "model"))
    # Deliver every cell twice, in two arrivals, with a restart in between.
    staged = _land(cells.unionByName(cells), os.path.join(scratch_dir, "staged"), 2, "cell_id")
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    for path in staged:
        _move(path, landing)
        stream = SP.line_stream(spark, landing, cells.schema)
        for q in start_cell_scoring(stream, model, f"{out}/p", f"{out}/q", f"{out}/c"):
            q.awaitTermination()
    got = spark.read.parquet(f"{out}/p")
    batch = predict_cells(model, T.unlabelled(T.with_reason(cells)))
    assert got.count() == got.select("cell_id").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_streams_read_tables_of_part_files(spark, sf0001, scratch_dir):
    for name in ("play_lines", "alias_lines"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    read_table(spark, sf0001, "play_lines").limit(5).write.parquet(f"{scratch_dir}/play_lines.parquet.bak")
    expected = sorted(map(tuple, merge_pairs(canonical_plays(
        read_table(spark, sf0001, "play_lines"), read_table(spark, sf0001, "alias_lines"))).collect()))
    parts = SP.stream_play_counts(spark, scratch_dir, f"{scratch_dir}/out", files_per_trigger=1)
    assert sorted(map(tuple, parts.collect())) == expected
    assert sorted(map(tuple, SP.stream_play_counts(spark, sf0001, f"{scratch_dir}/single").collect())) == expected


def test_change_log_compaction_and_failures(spark, scratch_dir):
    log = SP.KeyedChangeLog(f"{scratch_dir}/log", ["k"], compact_every=2)
    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    assert log.read(spark, schema).count() == 0
    for batch_id, rows in enumerate([[(1, 10)], [(1, 11), (2, 20)], [(2, 21)]]):
        log.write_batch(spark.createDataFrame(rows, schema), batch_id)
    assert os.path.exists(f"{scratch_dir}/log/snapshots/batch_id=1/_SUCCESS")
    assert sorted(map(tuple, log.read(spark, schema).collect())) == [(1, 11), (2, 21)]
    log.write_batch(spark.createDataFrame([(1, 11), (2, 20)], schema), 1)
    assert sorted(map(tuple, log.read(spark, schema).collect())) == [(1, 11), (2, 21)]
    with pytest.raises(Exception, match="nosuchfs"):
        SP.KeyedChangeLog("nosuchfs://store/log", ["k"]).read(spark, schema)
