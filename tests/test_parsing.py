"""Hand-worked parsing, alias and decoding cases, including malformed lines."""

from __future__ import annotations

import pytest

from riffle.functions.onehot import first_hot
from riffle.operators.aliases import alias_chain_closure, latest_alias_map, resolve_artists
from riffle.sources.lines import parse_alias_lines, parse_name_lines, parse_play_lines, valid_plays


def lines(spark, values, with_file=False):
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, value string")


def test_play_lines(spark):
    values = [
        "1 2 3", "1 2 3 ", "1 2 3   ", "+4 -5 0", "007 8 9",
        "1 2", "1  2 3", "1 2 x", " 1 2 3", "1\t2 3", "1 2 3\r", "1 2 3.0", "1 2 3 4",
        "2147483648 1 1", "1 2 -2147483649", "", "# comment 1 2", "1 2 3\n",
    ]
    got = {r.line_id: (r.user_id, r.artist_id, r.play_count, r.is_valid)
           for r in parse_play_lines(lines(spark, values)).collect()}
    assert got[0] == (1, 2, 3, True)
    assert got[1] == (1, 2, 3, True)
    assert got[2] == (1, 2, 3, True)
    assert got[3] == (4, -5, 0, True)
    assert got[4] == (7, 8, 9, True)
    for i in range(5, len(values)):
        assert got[i][3] is False, values[i]


def test_strict_mode_fails_on_invalid_line(spark):
    with pytest.raises(Exception):
        valid_plays(lines(spark, ["1 2 3", "1 2"]), strict=True).collect()


def test_name_lines(spark):
    values = ["7\t Blue Fox ", "7\ta\tb", "7\t", "7", "x\ta", " 7\ta", "2147483648\ta",
              "8\t\x01Name\x1f", "9\t Nbsp ", "+10\tPlus", "7.0\tx"]
    got = {r.line_id: (r.artist_id, r.name) for r in parse_name_lines(lines(spark, values)).collect()}
    assert got == {
        0: (7, "Blue Fox"),
        1: (7, "a\tb"),
        2: (7, ""),
        7: (8, "Name"),
        8: (9, " Nbsp "),
        9: (10, "Plus"),
    }


def test_alias_lines(spark):
    values = ["1\t2", "1\t2\t", "\t2", "1\tx", "1", "1\t", "1\t2\t3", "3\t3", "4\t\t5"]
    got = sorted((r.line_id, r.bad_id, r.good_id) for r in parse_alias_lines(lines(spark, values)).collect())
    assert got == [(0, 1, 2), (1, 1, 2), (7, 3, 3)]


def test_latest_alias_wins_and_one_hop(spark):
    aliases = lines(spark, ["1\t9", "1\t2", "2\t3"])
    amap = latest_alias_map(aliases)
    assert sorted((r.bad_id, r.good_id, r.n_lines) for r in amap.collect()) == [(1, 2, 2), (2, 3, 1)]
    plays = spark.createDataFrame([(1,), (2,), (4,)], "artist_id int")
    assert sorted(r.artist_id for r in resolve_artists(plays, amap).collect()) == [2, 3, 4]


def test_alias_chain_closure_with_cycles(spark):
    # 1 -> 2 -> 3; 4 -> 5 -> 6 -> 4 (a cycle); 7 -> 5 runs into it; 8 -> 8 is ignored.
    pairs = [(1, 2), (2, 3), (4, 5), (5, 6), (6, 4), (7, 5), (8, 8)]
    amap = spark.createDataFrame(pairs, "bad_id int, good_id int")
    got = {r.bad_id: (r.final_id, r.hops, r.in_cycle) for r in alias_chain_closure(amap).collect()}
    assert got == {
        1: (3, 2, False),
        2: (3, 1, False),
        4: (4, None, True),
        5: (4, None, True),
        6: (4, None, True),
        7: (4, None, True),
    }


def test_long_chain_closure(spark):
    pairs = [(i, i + 1) for i in range(100)]
    amap = spark.createDataFrame(pairs, "bad_id int, good_id int")
    got = {r.bad_id: (r.final_id, r.hops) for r in alias_chain_closure(amap).collect()}
    assert all(got[i] == (100, 100 - i) for i in range(100))


def test_decode_one_hot(spark):
    df = spark.createDataFrame([(0, 0, 1, 0), (0, 0, 0, 0), (0, 1, 1, 0), (None, 1, 0, 0)], "a int, b int, c int, d int")
    got = [r[0] for r in df.select(first_hot(["a", "b", "c", "d"])).collect()]
    assert got == [2.0, -1.0, 1.0, 1.0]


def test_positional_names_and_preview(spark):
    from riffle.operators.ordering import preview_rows
    from riffle.sources import terrain as T

    # A made-up positional export: 55 integer columns, as a headerless reader returns them.
    row = tuple(range(54)) + (3,)
    df = spark.createDataFrame([row, row], [f"_c{i}" for i in range(55)])
    named = T.name_by_position(df)
    assert named.columns == T.EXPORT_COLUMNS
    assert named.first().soil_type_39 == 53
    ids = spark.range(100).withColumnRenamed("id", "k")
    assert [r.k for r in preview_rows(ids, ["k"], 3).collect()] == [0, 1, 2]
