"""A token budget shared out over a tree of groups, and documents drawn to fill it.

The budget goes down the tree level by level. At each node it is shared by
the children's weights; a child that holds too few tokens gives what it lacks to
its siblings first, and only what a whole branch can't use goes to the branches
beside it further up. Each leaf then reads its documents in a seeded random order, epoch after
epoch, up to its share. Only built-in expressions are used, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.llm.tables import broadcast_if_small, saved

WORDS = r"[^\x20\x09-\x0D]+"


def _key(columns: Sequence[Column]) -> Column:
    """A group's path as text; nulls stay distinct from every value."""
    return F.to_json(F.array(*[c.cast("string") for c in columns]), {"ignoreNullFields": "false"})


def _shares(nodes: DataFrame, parent: str, budget: str) -> DataFrame:
    """Fill siblings up to their ``capacity`` in proportion to ``weight``; adds ``share``.

    Sorted by capacity per weight, the k-th sibling would see the level (budget left after
    all before it are full) / (weight left). The highest of these levels is the
    one at which the budget is used up.
    """
    nodes = nodes.where("weight > 0 and capacity > 0")
    by_need = Window.partitionBy(parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col(budget) - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(after)
    top = F.max("level").over(Window.partitionBy(parent))
    return nodes.withColumn("level", level).withColumn("share", F.least("capacity", F.greatest(top * F.col("weight"), F.lit(0.0))))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], budget: float) -> DataFrame:
    """``leaves`` (the level columns and ``capacity``) with ``leaf``, its key, and ``share`` in tokens.

    ``weights`` maps a path, such as ("web",) or ("web", "en"), to its weight
    among its siblings; paths without one weigh 1. Groups of weight 0 get nothing.
    """
    paths = [_key([F.col(c) for c in levels[:k]]) for k in range(len(levels) + 1)]
    spark = leaves.sparkSession
    keyed = leaves.select(F.col("capacity").cast("double"), *[p.alias(f"k{i}") for i, p in enumerate(paths)])
    rows = [(list(p), float(w)) for p, w in weights.items()]
    given = spark.createDataFrame(rows, "path array<string>, given double").select(
        F.to_json("path", {"ignoreNullFields": "false"}).alias("node"), "given")
    above = spark.range(1).select(_key([]).alias("parent"), F.lit(float(budget)).alias("budget"))
    for k in range(1, len(levels) + 1):
        nodes = keyed.groupBy(F.col(f"k{k - 1}").alias("parent"), F.col(f"k{k}").alias("node")).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.join(F.broadcast(given), "node", "left").withColumn("weight", F.coalesce("given", F.lit(1.0))).join(above, "parent")
        above = _shares(nodes, "parent", "budget").select(F.col("node").alias("parent"), F.col("share").alias("budget"))
    return above.select(F.col("parent").alias("leaf"), F.col("budget").alias("share"))


def mix_documents(documents: DataFrame, levels: Mapping[str, str], weights: Mapping[tuple, float],
                  budget_share: float = 1.0, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """Draw documents until each leaf's share of the token budget is used.

    ``levels``: name and SQL expression of each tree level, from the top; ``budget_share``:
    the budget as a part of all tokens (words); ``max_epochs``: how often a document may
    be drawn. Returns the input's columns and ``draw_epoch`` (from 0). A leaf's
    last epoch takes the longest prefix, in that epoch's order, that fits. Null
    level values form a group of their own; documents without words cost nothing and are drawn with their
    leaf; rows with equal doc_id are drawn together; an empty input gives an empty result.
    """
    parts = {n: F.expr(e) for n, e in levels.items()}
    leaf = _key(list(parts.values()))
    slim = saved(documents.select("doc_id", leaf.alias("leaf"), *[c.cast("string").alias(f"level_{n}") for n, c in parts.items()],
                                  F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("tokens")), "tokens")
    names = [f"level_{n}" for n in levels]
    leaves = saved(slim.groupBy("leaf", *names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shares = leaf_budgets(leaves.withColumn("capacity", F.col("tokens") * max_epochs), names, weights, total * budget_share)
    # Whole epochs, then tokens left for the last one. Its documents fall into about as many buckets as a bucket has documents.
    plan = saved(leaves.join(shares, "leaf", "left").select(
        "leaf", F.least(F.floor((F.coalesce("share", F.lit(0.0)) + 1e-6) / F.greatest("tokens", F.lit(1))), F.lit(max_epochs)).alias("whole"),
        F.coalesce("share", F.lit(0.0)).alias("share"), "tokens", F.ceil(F.sqrt("rows")).alias("buckets"))
        .select("leaf", F.when((F.col("tokens") == 0), F.lit(1)).otherwise(F.col("whole")).cast("int").alias("whole"),
                (F.col("share") - F.col("whole") * F.col("tokens")).alias("left"), "buckets"), "plan")
    order_in = lambda whole: F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), F.col(whole)), 1)
    order = order_in("whole")
    bucket = F.floor(order / F.lit(2.0**63) * F.col("buckets"))
    ordered = slim.join(broadcast_if_small(plan), "leaf").where("left >= 1 and whole < %d" % max_epochs).select(
        "leaf", "tokens", "left", order.alias("order"), bucket.alias("bucket"))
    sums = saved(ordered.groupBy("leaf", "bucket").agg(F.sum("tokens").alias("sum"), F.max("left").alias("left")), "buckets")
    along = Window.partitionBy("leaf").orderBy("bucket")
    last = (sums.withColumn("before", F.sum("sum").over(along) - F.col("sum")).where("before <= left")
            .groupBy("leaf").agg(F.max(F.struct("bucket", "before")).alias("m")).select("leaf", "m.*"))
    inside = ordered.join(broadcast_if_small(saved(last, "last")), ["leaf", "bucket"]).withColumn(
        "through", F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf", "bucket").orderBy("order")))
    # The last order value that fits; a leaf whose last bucket takes none ends where that bucket begins.
    cuts = inside.groupBy("leaf").agg(F.coalesce(F.max(F.when(F.col("through") <= F.col("left"), F.col("order"))),
                                                 F.min("order") - 1).alias("cut"))
    # Names that no column of the input is likely to have.
    final = saved(plan.join(cuts, "leaf", "left").select(F.col("leaf").alias("_mix_leaf"), F.col("whole").alias("_mix_whole"), F.col("cut").alias("_mix_cut")), "cuts")
    drawn = documents.withColumn("_mix_leaf", leaf).join(broadcast_if_small(final), "_mix_leaf")
    times = F.col("_mix_whole") + F.coalesce((order_in("_mix_whole") <= F.col("_mix_cut")).cast("int"), F.lit(0))
    kept = [c for c in documents.columns if c != "draw_epoch"]
    return drawn.select(*kept, times.alias("_mix_times")).where("_mix_times > 0").select(
        *kept, F.explode(F.sequence(F.lit(0), F.col("_mix_times") - 1)).alias("draw_epoch"))
