"""Turning trees of replies into chat conversations for training.

Messages point to the message they answer. Self-joins that double their reach each time
find every message's depth and score up to the root, so a thread of a thousand replies takes
ten joins. Leaves are ranked by the mean score of their path, and each chosen path from root
to leaf becomes one conversation.

The template is ``<|im_start|>role``, line feed, text, ``<|im_end|>``, line feed. Inside
roles and texts every ``<`` that is followed by backslashes and ``|`` gets one backslash more, so a
text can not open or close a turn; taking one away restores it. Line feeds in a role are
turned into spaces.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.session import cut_lineage

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def thread_turns(turns: DataFrame) -> DataFrame:
    """Messages of a tree table from rows (conv_id, turn, role, text), where each turn
    answers the one before it. Rows of the same turn follow each other by role and text;
    a null turn comes first. A null conv_id is a conversation of its own."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    name = F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("null")), "_place")
    before = F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("null")), F.col("_place") - 1)
    return turns.select("conv_id", "turn", "role", "text").withColumn("_place", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree_id"), name.alias("message_id"),
        F.when(F.col("_place") > 1, before).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"),
    )


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, branch, place, role, text): the ``branches`` best root-to-leaf paths per tree.

    ``messages`` has (tree_id, message_id, parent_id, role, text, score). ``branch`` numbers a
    tree's paths from 1 by falling mean score (a null score counts as 0), ties to the smaller
    leaf id; ``place`` numbers the messages of a path from 0 at the root. A message whose
    parent is null or missing is a root, and a tree_id may have several. Of rows that repeat a
    message_id the smallest counts. Rows with a null message_id are left out, as are messages
    that answer each other in a circle, which have no root. Other columns are not used.
    """
    body = F.struct("tree_id", "parent_id", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    unique = cut_lineage(
        messages.where("message_id IS NOT NULL").groupBy("message_id").agg(F.min(body).alias("m"))
        .select("message_id", "m.*")
    )
    ids = unique.select(F.col("message_id").alias("up"))
    nodes = unique.join(ids, F.col("parent_id") == F.col("up"), "left").select(
        "message_id", "up", F.when(F.col("up").isNotNull(), 1).otherwise(0).cast("long").alias("depth"),
        F.col("score").alias("total"),
    )
    # After n rounds, ``up`` is the ancestor 2^n steps above, or null past the root.
    jumps = [cut_lineage(nodes)]
    rounds = math.ceil(math.log2(max(2, unique.count()))) + 1
    while len(jumps) <= rounds and not jumps[-1].where("up IS NOT NULL").isEmpty():
        above = jumps[-1].select(F.col("message_id").alias("up"), F.col("up").alias("_up"),
                                 F.col("depth").alias("_depth"), F.col("total").alias("_total"))
        jumps.append(cut_lineage(jumps[-1].join(above, "up", "left").select(
            "message_id", F.col("_up").alias("up"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
        )))
    rooted = jumps[-1].where("up IS NULL")
    leaves = rooted.join(jumps[0].select(F.col("up").alias("message_id")), "message_id", "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc("mean"), "message_id")
    chosen = (
        leaves.join(unique.select("message_id", "tree_id"), "message_id")
        .withColumn("mean", F.col("total") / (F.col("depth") + 1))
        .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
    )
    paths = chosen.select("tree_id", "branch", "message_id", F.col("depth").alias("place"))
    for step, jump in enumerate(jumps[:-1]):
        higher = paths.join(jump.where("up IS NOT NULL").select("message_id", "up"), "message_id").select(
            "tree_id", "branch", F.col("up").alias("message_id"), (F.col("place") - (1 << step)).alias("place")
        )
        paths = cut_lineage(paths.unionByName(higher))
    return paths.join(unique.select("message_id", "role", "text"), "message_id").select(
        "tree_id", "branch", "place", "role", "text"
    )


def format_paths(paths: DataFrame) -> DataFrame:
    """(tree_id, branch, conversation, loss_spans): each path as one formatted text.

    ``loss_spans`` holds the (start, end) code points of what a model is trained on: the text
    of every turn whose role is ``assistant``. A null role or text counts as empty.
    """
    role = F.translate(escape(F.coalesce("role", F.lit(""))), "\n", " ")
    turns = paths.select(
        "tree_id", "branch", "place", F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"), (F.col("role") == "assistant").alias("learn"),
    ).withColumn("length", F.length("head") + F.length("body") + len(END) + 1)
    before = Window.partitionBy("tree_id", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("length").over(before), F.lit(0)) + F.length("head")
    turn = F.struct("place", F.concat("head", "body", F.lit(END + "\n")).alias("turn"), start.alias("start"),
                    (start + F.length("body")).alias("end"), "learn")
    whole = turns.withColumn("turn", turn).groupBy("tree_id", "branch").agg(
        F.array_sort(F.collect_list("turn")).alias("turns")
    )
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["end"]))
    return whole.select(
        "tree_id", "branch", F.array_join(F.col("turns.turn"), "").alias("conversation"), spans.alias("loss_spans")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Per formatted conversation: (tree_id, branch, n_turns, turns, loss_text, n_chars).

    ``turns`` is role, line feed, text, line feed for every turn; ``loss_text`` is the text
    under the loss spans. Both are unescaped, as they were before formatting.
    """
    plain = F.replace(F.replace(F.col("conversation"), F.lit(START), F.lit("")), F.lit(END), F.lit(""))
    learnt = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("conversation"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
    ))
    marks = (F.length("conversation") - F.length(F.replace(F.col("conversation"), F.lit(START), F.lit("")))) / len(START)
    return formatted.select(
        "tree_id", "branch", marks.cast("long").alias("n_turns"), unescape(plain).alias("turns"),
        F.array_join(learnt, "").alias("loss_text"), F.length("conversation").cast("long").alias("n_chars"),
    )
