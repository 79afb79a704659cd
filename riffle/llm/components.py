"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.session import cut_lineage


def _nearest(links: DataFrame) -> DataFrame:
    """(u, m): for every ``u`` the smaller of itself and its smallest linked node."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (u, v): the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    the smallest node it knows, then its smaller ones. The number of rounds grows with the
    logarithm of the longest chain, links never grow in number, and a node with very many
    links is only ever reduced by ``min`` (combined before the shuffle) and joined, so no
    task or machine has to hold a component. Null ends and links of a node to itself add
    nothing beyond the node.
    """
    ends = links.select(F.col("u").cast("long"), F.col("v").cast("long")).where("u IS NOT NULL AND v IS NOT NULL")
    # Each link is kept once, from its larger end u to its smaller end v.
    state = cut_lineage(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        print_of = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if tuple(print_of) == seen:
            break
        seen = tuple(print_of)
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_nearest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(state.where("u = v")).distinct()
        )
        near = _nearest(large)
        small = large.join(near, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        state = cut_lineage(small.unionByName(near.select("u", F.col("m").alias("v"))).distinct())
    stars = state.groupBy("u").agg(F.min("v").alias("v"))
    roots = stars.select(F.col("v").alias("u"), "v").distinct()
    return stars.unionByName(roots).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
