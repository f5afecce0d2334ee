"""Training conversations from reply trees: every path from a root to a leaf, the best ones formatted.

Messages name the message that they answer. Self-joins over ids alone find the
paths: a first series doubles each message's known stretch of ancestors, so a tree of
depth d takes log2(d) joins, and gives every leaf its root and mean score. The
leaves chosen by score then walk up, joining the stretches from the longest down, which
meets each ancestor exactly once. Texts are joined to the finished paths at the end.

The chat format marks turns with control strings. In texts and roles ``<|`` gains a
second bar, so no control string can occur in them, and :func:`read_conversations`
gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.llm.tables import broadcast_if_small, saved, scratch

START, END, NEWLINE = "<|im_start|>", "<|im_end|>\n", "<|n|>"


def escape(text: Column) -> Column:
    """Lengthen each ``<|`` by a bar, so that the text holds no control string."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def best_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The ``keep`` best root-to-leaf paths of each reply tree.

    ``messages`` has ``id``, ``parent`` and ``score``; ids are of any type with an order. Returns one row per
    path and message: ``path`` (the leaf's id), ``rank`` from 1, ``id`` and ``back``, its distance from the leaf.
    A repeated id counts once, with its smallest parent and highest score.
    Paths are ranked by the mean score of their messages, ties by the smaller leaf. A null score counts as 0; a message
    whose parent is null or missing is a root; messages under a loop have no root and belong to no path.
    """
    with scratch() as keep_until_end:
        nodes = messages.groupBy("id").agg(F.min("parent").alias("parent"), F.max(F.coalesce("score", F.lit(0.0)).cast("double")).alias("total"))
        known = nodes.select(F.col("id").alias("up"))
        # Roots take no part in the join, where all null parents would meet in one task.
        answers = nodes.where("parent is not null").join(known, F.col("parent") == F.col("up"), "left")
        state = keep_until_end(
            answers.union(nodes.where("parent is null").withColumn("up", F.col("parent")))
            .select("id", "up", "total", F.lit(1).cast("long").alias("length"), F.col("id").alias("root")), "replies")
        answered, count, stretches = state.select(F.col("up").alias("answered")), state.count(), []
        while 1 << len(stretches) <= count and state.where("up is not null").limit(1).count():
            open_ends = state.where("up is not null")
            stretches.append(open_ends.select("id", "up"))
            above = state.select(F.col("id").alias("at"), F.col("up").alias("next"), F.col("total").alias("more"),
                                 F.col("length").alias("further"), F.col("root").alias("top"))
            longer = open_ends.join(above, F.col("up") == F.col("at")).select(
                "id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
                (F.col("length") + F.col("further")).alias("length"), F.col("top").alias("root"))
            state = keep_until_end(state.where("up is null").union(longer), "replies")
        leaves = state.where("up is null").join(answered, F.col("id") == F.col("answered"), "left_anti")
        ranked = leaves.withColumn("rank", F.row_number().over(
            Window.partitionBy("root").orderBy((F.col("total") / F.col("length")).desc(), "id"))).where(F.col("rank") <= keep)
        parts = [keep_until_end(ranked.select(F.col("id").alias("path"), "rank", "id", F.lit(0).cast("long").alias("back")), "paths")]
        for k in reversed(range(len(stretches))):
            found = parts[0]
            for part in parts[1:]:
                found = found.union(part)
            parts.append(keep_until_end(
                found.join(stretches[k], "id").select("path", "rank", F.col("up").alias("id"), (F.col("back") + (1 << k)).alias("back")), "paths"))
        found = parts[0]
        for part in parts[1:]:
            found = found.union(part)
        return saved(found, "paths")


def format_conversations(messages: DataFrame, keep: int = 1) -> DataFrame:
    """Each of the ``keep`` best paths of every reply tree as one formatted conversation.

    ``messages`` has ``id``, ``parent``, ``score``, ``role`` and ``text``; see :func:`best_paths` for the first three. Returns
    ``path`` (the leaf's id), ``rank``, ``n_turns``, ``formatted`` and ``loss``, an array of (start, end) in code points: the
    assistant texts to learn from. Where paths share a message, only the best-ranked of them learns from it.
    Null roles and texts are empty; of rows with the same id the first by role and text counts; other columns are ignored; an
    empty table gives no rows. A conversation has to fit into one row.
    """
    paths = best_paths(messages, keep)
    first = paths.groupBy("id").agg(F.min("rank").alias("first_rank")) if keep > 1 else None
    filled = lambda c: F.coalesce(F.col(c), F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(filled("role")), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
    turns = messages.select("id", (filled("role") == "assistant").alias("learn"), head.alias("head"), escape(filled("text")).alias("body"))
    placed = turns.join(broadcast_if_small(paths), "id")
    placed = placed.withColumn("first_rank", F.lit(1)) if first is None else placed.join(first, "id")
    order = Window.partitionBy("path").orderBy(F.col("back").desc(), "head", "body")
    placed = placed.withColumn("before", F.lag("back").over(order)).where("before is null or before <> back")
    start = F.sum(F.length("head") + F.length("body") + len(END)).over(order) - F.length("body") - len(END)
    span = F.when(F.col("learn") & (F.col("rank") == F.col("first_rank")), F.struct(start.alias("start"), (start + F.length("body")).alias("end")))
    return (placed.select("path", "rank", "back", F.concat("head", "body", F.lit(END)).alias("turn"), span.alias("span"))
            .groupBy("path").agg(F.first("rank").alias("rank"), F.sort_array(F.collect_list(F.struct(-F.col("back"), "turn", "span"))).alias("turns"))
            .select("path", "rank", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.turn", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss")))


def read_conversations(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    body = lambda t: F.substring(t, F.lit(len(START) + 1), F.length(t))
    role = lambda t: F.substring_index(t, "\n", 1)
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.struct(
        unescape(F.replace(role(body(t)), F.lit(NEWLINE), F.lit("\n"))).alias("role"),
        unescape(F.substring(body(t), F.length(role(body(t))) + 2, F.length(t))).alias("text")))


def loss_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
