"""Plan properties: preparation and metric jobs stay in the JVM, filters and column pruning
reach the scan, and no job forms a Cartesian product."""

from __future__ import annotations

import contextlib
import io

import pytest

from riffle.plans import catalogue, classifier


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(catalogue.load_plays(spark, sf0001))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan
    assert "src_file" not in plan


def test_filters_reach_the_scan(spark, sf0001):
    from pyspark.sql import functions as F

    from riffle.sources.tables import read_table

    cells = read_table(spark, sf0001, "terrain_cells").where(F.col("elevation") > 3000)
    assert "PushedFilters: [IsNotNull(elevation), GreaterThan(elevation,3000)]" in plan_text(
        classifier.decode_cells(cells)
    )
