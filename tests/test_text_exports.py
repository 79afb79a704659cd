"""Reading text exports keeps the order of lines, whatever the sizes of files and pieces."""

from __future__ import annotations

import re

import pytest

from riffle.plans.catalogue import ingest_text_exports


@pytest.mark.parametrize("piece", ["64", "128m"])
def test_lines_keep_file_order(spark, tmp_path, piece):
    # Made-up lines: empty ones, outer spaces, all three line ends, a file without a last one.
    texts = {
        "a.txt": "".join(f"1 {i} {i % 7}\n" for i in range(300)),
        "b.txt": "\n  two words \r\nold\rstyle\n\x01\n\n",
        "c.txt": "",
        "d.txt": "1 299 4\nlast",
    }
    (tmp_path / "in").mkdir()
    for name, text in texts.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, piece)
        rows = ingest_text_exports(spark, {"plays": str(tmp_path / "in")}, str(tmp_path / "out")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    rows.sort(key=lambda r: r.line_id)
    expected = []
    for name, text in texts.items():
        lines = re.split("\r\n|\r|\n", text)
        expected += [("plays", name, line) for line in (lines if lines[-1] else lines[:-1])]
    assert [(r.export, r.src_file, r.value) for r in rows] == expected
    assert len({r.line_id for r in rows}) == len(rows)
    assert spark.read.parquet(str(tmp_path / "out" / "plays")).count() == len(rows)
