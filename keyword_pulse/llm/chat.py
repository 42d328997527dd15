"""Reply trees as training conversations, with a mask for the loss.

A conversation is written as one text.  Each turn stands as
``<|turn|>role<|says|>text<|end|>`` and a line feed.  Where a role or text
holds ``<|``, or the same with backslashes between, one more backslash is put
before the bar, so no text can forge a mark and reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyword_pulse.llm.common import checkpointed

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def conversation_trees(turns: DataFrame) -> DataFrame:
    """Rows of ``(conv_id, turn, role, text)`` as reply trees without branches.

    Each row answers the one before it by turn.  Rows of equal turn follow
    each other by role and text; null turns come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
            .select(F.col("conv_id").alias("tree_id"), "message_id",
                    F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                    F.lit(0.0).alias("score"), "role", "text"))


def branch_members(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path of reply trees as rows ``(tree, leaf, height, node)``.

    ``messages`` has ``tree``, ``node`` and ``parent``.  ``height`` counts from the leaf.  The
    known part of all paths doubles with each self-join, so a tree of depth d takes log d joins.
    A message whose parent is missing is a root.  Messages that answer each other in a circle, or
    themselves, lead to no root; they and all answers to them are on no path.
    """
    largest = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    parents = messages.where("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    reached = messages.join(parents, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), F.lit(0).cast("long").alias("height"), "node")
    known = messages.select("tree", F.col("node").alias("above"))
    jumps = checkpointed(messages.select("tree", "node", F.col("parent").alias("above")).join(known, ["tree", "above"])
                         .select("tree", "node", "above"))
    reached, step = checkpointed(reached), 1
    while not jumps.isEmpty():
        if step > largest:
            # Whatever has an ancestor further away than its tree has messages goes in circles.
            return reached.join(jumps.select("tree", F.col("node").alias("leaf")), ["tree", "leaf"], "left_anti")
        further = reached.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", (F.col("height") + step).alias("height"), F.col("above").alias("node"))
        reached = checkpointed(reached.unionByName(further))
        onward = jumps.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        jumps = checkpointed(jumps.join(onward, ["tree", "above"]).select("tree", "node", F.col("top").alias("above")))
        step *= 2
    return reached


def format_trees(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """The best branches of reply trees, each as one formatted conversation.

    ``messages`` has ``tree_id``, ``message_id`` (of several messages with one id in a tree, the
    first by its other columns counts; those without an id are on no branch),
    ``parent_id`` (null for a root), ``score``, ``role`` and ``text``.  A
    branch is a root-to-leaf path; those of a tree rank by the sum of their
    scores, then by length, then by the smaller leaf id, and the first ``branches`` are kept.

    Returns ``tree_id``, ``leaf_id``, ``branch_rank``, ``n_turns``,
    ``formatted`` and ``loss_spans``, the places (``start`` from 0 and
    ``length``, in code points) of the texts whose role is ``learn``.  Null roles and texts
    count as empty and null scores as 0; a null tree id is a tree of its own;
    no messages give no rows; further columns are left out.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("tree_id").cast("string")), F.lit(""))
    said = F.struct(F.col("parent_id").alias("parent"), F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("role", F.lit("")).alias("role"),
                    escape(F.coalesce("text", F.lit(""))).alias("text"))
    rows = checkpointed(messages.groupBy(tree.alias("tree"), F.col("message_id").alias("node")).agg(F.first("tree_id").alias("tree_id"), F.min(said).alias("said"))
                        .select("tree", "tree_id", "node", "said.*"))
    members = branch_members(rows.select("tree", "node", "parent"))
    ranked = (members.join(rows.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf")
              .agg(F.sum("score").alias("total"), F.count("*").alias("n_turns"))
              .withColumn("branch_rank", F.row_number().over(
                  Window.partitionBy("tree").orderBy(F.desc("total"), F.desc("n_turns"), "leaf")))
              .where(F.col("branch_rank") <= branches))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    path = Window.partitionBy("tree", "leaf").orderBy(F.desc("height"))
    placed = (members.join(ranked, ["tree", "leaf"]).join(rows.drop("parent", "score"), ["tree", "node"])
              .withColumn("head", head).withColumn("length", F.length("text").cast("long"))
              .withColumn("end", F.sum(F.length("head") + F.col("length") + len(END)).over(path)))
    turn = F.struct((-F.col("height")).alias("at"), F.concat("head", "text", F.lit(END)).alias("piece"),
                    (F.col("end") - len(END) - F.col("length")).alias("start"), "length", "role")
    return (placed.groupBy("tree", "leaf").agg(
                F.first("tree_id").alias("tree_id"), F.first("branch_rank").alias("branch_rank"),
                F.first("n_turns").alias("n_turns"), F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("tree_id", F.col("leaf").alias("leaf_id"), "branch_rank", "n_turns",
                    F.array_join("turns.piece", "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["role"] == learn),
                                lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``."""
    pieces = F.split(formatted, r"<\|end\|>\n")
    inner = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        parts = F.split(F.substr(piece, F.lit(len(TURN) + 1)), r"<\|says\|>")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(inner, turn)


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
