"""Upserts, alias updates and name collisions: laws and brute-force checks."""

from __future__ import annotations

import random
import unicodedata

from riffle.operators.plays import canonical_plays, merge_pairs
from riffle.operators.upsert import upsert_latest
from riffle.plans import maintenance
from riffle.plans.maintenance import apply_alias_update, name_key
from riffle.sources.lines import parse_name_lines
from riffle.sources.tables import read_table


def test_upsert_batches_any_split_and_idempotent(spark, sf001):
    names = parse_name_lines(read_table(spark, sf001, "artist_lines")).select("artist_id", "name", "line_id")
    once = sorted(map(tuple, upsert_latest(None, names, ["artist_id"], "line_id").collect()))
    a = names.where("line_id % 3 = 0")
    b = names.where("line_id % 3 <> 0")
    split = upsert_latest(upsert_latest(None, b, ["artist_id"], "line_id"), a, ["artist_id"], "line_id")
    assert sorted(map(tuple, split.collect())) == once
    again = upsert_latest(split, a, ["artist_id"], "line_id")
    assert sorted(map(tuple, again.collect())) == once
    batched = maintenance.upsert_artist_names(spark, sf001, n_batches=3)
    assert sorted(map(tuple, batched.collect())) == once


def test_alias_update_equals_rebuild(spark):
    # Made-up lines: artist 5 moves from 6 to 7, artist 8 gains an alias, 9 loses nothing.
    plays = spark.createDataFrame(
        [(0, "1 5 10"), (1, "1 6 1"), (2, "2 5 3"), (3, "2 8 4"), (4, "2 9 2"), (5, "3 7 1"), (6, "bad"),
         (7, "4 5 -2147483648")],
        "line_id long, value string",
    )
    old = spark.createDataFrame([(0, "5\t6"), (1, "9\t9")], "line_id long, value string")
    new = spark.createDataFrame([(0, "5\t6"), (1, "9\t9"), (2, "5\t7"), (3, "8\t6")], "line_id long, value string")
    stored = merge_pairs(canonical_plays(plays, old))
    updated = apply_alias_update(stored, plays, old, new)
    rebuilt = merge_pairs(canonical_plays(plays, new))
    assert sorted(map(tuple, updated.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_name_key_folds_case_space_and_compatibility_forms():
    assert name_key("  The BAND\t\tX ") == "the band x"
    assert name_key("ﬁre") == name_key("FIRE")
    assert name_key("Straße") == name_key("STRASSE")
    assert name_key("Café") != name_key("Cafe")
    assert name_key("The Band") != name_key("Band")


def test_artist_name_collisions_brute_force(spark, sf001):
    got = {r.norm_name: list(r.artist_ids) for r in maintenance.artist_name_collisions(spark, sf001).collect()}
    groups: dict[str, set] = {}
    for r in parse_name_lines(read_table(spark, sf001, "artist_lines")).collect():
        key = " ".join(unicodedata.normalize("NFKC", r.name).casefold().split())
        if key:
            groups.setdefault(key, set()).add(r.artist_id)
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    assert got == expected


def test_alias_candidates_equal_brute_force(spark):
    rng = random.Random(4)
    plays = [(rng.randint(1, 30), rng.randint(1, 12)) for _ in range(260)]
    names = [(a, f"name {a % 3}") for a in range(1, 13)] + [(1, "name 2"), (4, "name 2"), (99, "name 1")]
    listeners = {a: {u for u, b in plays if b == a} for a, _ in names}
    shared = {(a, b) for a, x in names for b, y in names if a < b and x == y and listeners[a] and listeners[b]}
    found = [(a, b, len(listeners[a] & listeners[b])) for a, b in shared]
    found = [(a, b, n, n / min(len(listeners[a]), len(listeners[b]))) for a, b, n in found]
    ordered = sorted((row for row in found if row[3] >= 0.5), key=lambda row: (-row[2], -row[3], row[0], row[1]))
    assert len(ordered) > 5
    rows = maintenance.alias_candidates(
        spark.createDataFrame(plays, "user_id int, artist_id int"),
        spark.createDataFrame([(name, a) for a, name in names], "norm_name string, artist_id int"),
    ).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(i + 1, *row) for i, row in enumerate(ordered)]


def test_alias_candidates_from_plays(spark, sf0001):
    rows = maintenance.alias_candidates_from_plays(spark, sf0001).collect()
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(rows) + 1))
    assert all(r.artist_a < r.artist_b and r.n_shared > 0 and 0.5 <= r.overlap <= 1 for r in rows)


def test_misspelt_names_equal_brute_force(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(4)
    names = ["a", "b", "ab", "abc", "𝄞x", "é", "the beatles", "teh beatles", "beatles"]
    for length in (3, 8, 17, 18, 19, 20, 21, 22, 23, 40, 300):
        for _ in range(4):
            name = "".join(rng.choices("abcé ", k=length)).strip() or "q"
            names.append(name)
            for _ in range(3):  # made-up typing errors, up to three in one name
                at = rng.randrange(len(name))
                name = name[:at] + rng.choice(["", "z", "yy"]) + name[at + rng.randint(0, 1):]
                names.append(name or "q")
    rows = spark.createDataFrame([(n,) for n in names], "norm_name string")
    keys = sorted(set(names))
    for most in (1, 2):
        found = sorted(map(tuple, maintenance.names_within_edits(rows, most).collect()))
        expected = [(a, b, distance(a, b)) for a in keys for b in keys if a < b and distance(a, b) <= most]
        assert found == sorted(expected)


def test_misspelt_name_candidates_list_ids(spark, tmp_path):
    lines = ["7\tThe Beatles", "3\tthe  BEATLES", "9\tTeh Beatles", "9\tthe beatles", "4\tQueen", "x\tThe Beatle", "5\t"]
    spark.createDataFrame(list(enumerate(lines)), "line_id long, value string").write.parquet(
        str(tmp_path / "artist_lines.parquet"))
    found = maintenance.misspelt_name_candidates(spark, str(tmp_path)).collect()
    assert list(map(tuple, found)) == [("teh beatles", "the beatles", 2, [9], [3, 7, 9])]
