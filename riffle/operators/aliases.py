"""Artist alias maps: the latest target per misspelt id, conflicts, and chain closure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.operators.joins import join_small
from riffle.session import cut_lineage
from riffle.sources.lines import parse_alias_lines


def latest_alias_map(alias_lines: DataFrame) -> DataFrame:
    """(bad_id, good_id, line_id, n_lines): one target per bad id, the latest valid line winning.

    "Latest" is the highest ``line_id``. ``max_by`` aggregates partially on the map side, so a
    bad id repeated on many lines never gathers its lines in one task.
    """
    return parse_alias_lines(alias_lines).groupBy("bad_id").agg(
        F.max_by("good_id", "line_id").alias("good_id"),
        F.max("line_id").alias("line_id"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def alias_conflicts(alias_lines: DataFrame) -> DataFrame:
    """Bad ids whose valid lines name two or more distinct targets, with the winning target."""
    return (
        parse_alias_lines(alias_lines)
        .groupBy("bad_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("good_id").alias("n_targets"),
            F.max_by("good_id", "line_id").alias("winner"),
            F.sort_array(F.collect_set("good_id")).alias("targets"),
        )
        .where(F.col("n_targets") >= 2)
    )


def resolve_artists(df: DataFrame, alias_map: DataFrame, artist_col: str = "artist_id",
                    target_col: str = "good_id") -> DataFrame:
    """Replace ``artist_col`` by its alias target where the map has one (one lookup, no chains).

    The row count is unchanged: the map has one row per bad id, joined on the left.
    """
    lookup = alias_map.select(F.col("bad_id").alias(artist_col), F.col(target_col).alias("_target"))
    cols = [
        F.coalesce(F.col("_target"), F.col(artist_col)).alias(artist_col) if c == artist_col else F.col(c)
        for c in df.columns
    ]
    return join_small(df, lookup, artist_col, "left").select(*cols)


def alias_chain_closure(alias_map: DataFrame) -> DataFrame:
    """(bad_id, final_id, hops, in_cycle): every alias chain followed to its end.

    Pointer jumping: each round joins the unresolved pointers with themselves, doubling the
    distance they cover, so a chain of length L resolves in about log2(L) rounds whatever the
    partitioning. A walk that never reaches an id without an entry is on, or runs into, a
    cycle; its final id is the smallest id on that cycle and ``hops`` is null. Self-maps are
    ignored. Every round is checkpointed, so lineage stays short.
    """
    edges = alias_map.where(F.col("bad_id") != F.col("good_id")).select(
        F.col("bad_id").alias("node"), F.col("good_id").alias("next")
    )
    edges = cut_lineage(edges)
    keys = edges.select(F.col("node").alias("next"), F.lit(True).alias("_has_entry"))
    # Pointer state: walking from `node`, `ptr` is reached after `hops` steps.
    state = edges.join(keys, "next", "left").select(
        "node",
        F.col("next").alias("ptr"),
        F.lit(1).alias("hops"),
        F.col("_has_entry").isNull().alias("done"),
    )
    state = cut_lineage(state)
    pending = state.where(~F.col("done")).count()
    while pending > 0:
        target = state.select(
            F.col("node").alias("ptr"),
            F.col("ptr").alias("t_ptr"),
            F.col("hops").alias("t_hops"),
            F.col("done").alias("t_done"),
        )
        stepped = state.join(target, "ptr", "left")
        moving = ~F.col("done") & F.col("t_ptr").isNotNull()
        state = cut_lineage(
            stepped.select(
                "node",
                F.when(moving, F.col("t_ptr")).otherwise(F.col("ptr")).alias("ptr"),
                F.when(moving, F.col("hops") + F.col("t_hops")).otherwise(F.col("hops")).alias("hops"),
                (F.col("done") | (moving & F.col("t_done"))).alias("done"),
            )
        )
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still

    resolved = state.where("done").select(
        F.col("node").alias("bad_id"), F.col("ptr").alias("final_id"), "hops", F.lit(False).alias("in_cycle")
    )
    if pending == 0:
        return resolved
    return resolved.unionByName(_cycle_targets(edges, state.where(~F.col("done")).select("node"), pending))


def _cycle_targets(edges: DataFrame, cyclic: DataFrame, n_cyclic: int) -> DataFrame:
    """For nodes whose walk never ends: the smallest id on the cycle the walk runs into.

    With p_k = the node 2^k steps ahead and m_k = the smallest id among the 2^k nodes from
    here, p_{k+1} = p_k(p_k) and m_{k+1} = min(m_k, m_k(p_k)). Once 2^k covers the tail and the
    cycle (at most ``n_cyclic`` nodes), p_k lies on the cycle and m_k(p_k) is its minimum.
    """
    sub = edges.join(cyclic, "node", "left_semi")
    state = cut_lineage(
        sub.select("node", F.col("next").alias("ptr"), F.least("node", "next").alias("low"))
    )
    steps = 1
    while steps < n_cyclic:
        ahead = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("a_ptr"), F.col("low").alias("a_low"))
        state = cut_lineage(
            state.join(ahead, "ptr").select(
                "node", F.col("a_ptr").alias("ptr"), F.least("low", "a_low").alias("low")
            )
        )
        steps *= 2
    on_cycle = state.select(F.col("node").alias("ptr"), F.col("low").alias("cycle_min"))
    return state.join(on_cycle, "ptr").select(
        F.col("node").alias("bad_id"),
        F.col("cycle_min").alias("final_id"),
        F.lit(None).cast("int").alias("hops"),
        F.lit(True).alias("in_cycle"),
    )
