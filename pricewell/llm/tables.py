"""Shared table helpers: saved intermediates, size-checked broadcasts and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.plans.storage import remove_own_folder
from pricewell.session import new_work_dir

#: Rows up to which a side of a join is broadcast; beyond it Spark shuffles both sides.
BROADCAST_ROWS = 200_000


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    The written table cuts the lineage and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only if a count shows that ``df`` (fixed-width columns) is small."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def bucket_of(key, n: int, seed: int = 0):
    """Even bucket from 0 to n - 1 of a column, independent of Spark's shuffle hash."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(n))


def components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge list with the smallest node id it can reach.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops do
    not matter. Returns ``node``, ``component_id`` for each node that has a link.

    Every round merges each node into that neighbour which comes first in a
    seeded random order, so the graph shrinks geometrically whatever its
    shape, long chains included. Each round's table is written to the shared folder.
    """
    rounds = []
    left = saved(edges.where("a <> b").select("a", "b").distinct(), "links")
    first = left
    while left.limit(1).count():
        order = lambda c, k=len(rounds): F.struct(F.xxhash64(F.col(c), F.lit(k)).alias("h"), F.col(c).alias("id"))
        both = left.union(left.select("b", "a"))
        step = saved(
            both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("n"))
            .select("node", F.least("n", order("node"))["id"].alias("parent")), "merge")
        rounds.append(step)
        up = lambda df, c: df.join(step.select(F.col("node").alias(c), F.col("parent").alias(f"p{c}")), c)
        moved = saved(up(left, "a").select("b", "pa"), "links")
        left = saved(up(moved, "b").where("pa <> pb")
                     .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links")
    if not rounds:
        return first.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    roots = rounds[0].select("node", F.col("parent").alias("root"))
    for step in rounds[1:]:
        roots = saved(roots.join(step.withColumnRenamed("node", "root"), "root", "left")
                      .select("node", F.coalesce("parent", "root").alias("root")), "roots")
    least = saved(roots.groupBy("root").agg(F.min(F.least("node", "root")).alias("component_id")), "least")
    return roots.join(least, "root").select("node", "component_id")


@contextmanager
def scratch() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``saved`` whose tables are removed again when the block ends, whatever ends it.

    What outlives the block must have been written with ``saved`` itself.
    """
    made: list[tuple[SparkSession, str]] = []

    def keep(df: DataFrame, label: str) -> DataFrame:
        spark = df.sparkSession
        made.append((spark, new_work_dir(spark, label)))
        df.write.parquet(made[-1][1])
        return spark.read.schema(df.schema).parquet(made[-1][1])

    try:
        yield keep
    finally:
        for spark, path in made:
            remove_own_folder(spark, path)
