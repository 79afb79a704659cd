"""Ingestion jobs account for every line and stop in strict mode."""

from __future__ import annotations

import pytest

from riffle.plans import catalogue, classifier
from riffle.sources.tables import read_table


def test_plays_and_quarantine_hold_every_line(spark, sf0001, scratch_dir):
    plays = catalogue.ingest_play_counts(spark, sf0001, output_dir=scratch_dir)
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    lines = read_table(spark, sf0001, "play_lines")
    assert plays.count() + quarantine.count() == lines.count()
    kept = plays.select("line_id").union(quarantine.select("line_id"))
    assert kept.distinct().count() == lines.count()


def test_strict_mode_fails_on_the_dirty_dump(spark, sf0001, scratch_dir):
    with pytest.raises(Exception, match="invalid play line"):
        catalogue.ingest_play_counts(spark, sf0001, output_dir=scratch_dir, strict=True).count()


def test_name_and_alias_line_counts(spark, sf0001, scratch_dir):
    names = catalogue.ingest_artist_names(spark, sf0001, output_dir=f"{scratch_dir}/n")
    counts = spark.read.parquet(f"{scratch_dir}/n/line_counts").first()
    assert counts.n_kept == names.count() and counts.n_lines == counts.n_kept + counts.n_dropped
    aliases = catalogue.ingest_artist_aliases(spark, sf0001, output_dir=f"{scratch_dir}/a")
    counts = spark.read.parquet(f"{scratch_dir}/a/line_counts").first()
    assert counts.n_lines == read_table(spark, sf0001, "alias_lines").count()
    assert aliases.agg({"n_lines": "sum"}).first()[0] == counts.n_kept


def test_malformed_terrain_lines_are_quarantined(spark, scratch_dir):
    # Lines made up for the test: a good one, one with empty fields, and three malformed ones.
    good, sparse = ",".join(["7"] * 55), "7" + "," * 54
    bad = [",".join(["7"] * 54), ",".join(["7"] * 54 + ["7.5"]), ",".join(["99999999999"] + ["7"] * 54)]
    spark.createDataFrame([(x,) for x in [good, sparse, *bad]], "value string").write.text(f"{scratch_dir}/export")
    rows = classifier.ingest_terrain_csv(spark, f"{scratch_dir}/export", f"{scratch_dir}/out").collect()
    assert sorted((r.elevation, r.cover_type) for r in rows if r.cover_type) == [(7, 7.0)]
    assert [r.elevation for r in rows if r.cover_type is None] == [7]
    quarantine = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    assert sorted(r.value for r in quarantine.collect()) == sorted(bad)
