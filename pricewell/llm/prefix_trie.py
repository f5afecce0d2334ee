"""The trie of shared conversation beginnings, built in range-partitioned shards.

A turn becomes a 128-bit key of its role and text, a conversation the
sequence of its turns' keys. In sorted order the conversations below any
node of the trie lie side by side, so the sequences are cut into ranges by splitters
taken from a bounded sample. Only a node on the path of a splitter can
reach over a cut. These paths form the skeleton, a small trie that every task
receives. A task builds its shard's part of the trie alone and finishes
every node off the skeleton; of skeleton nodes it returns partial aggregates, which
are reduced per node and then summed up the skeleton.

Equal conversations are one sequence with a count, so groups of copies of any size cost one row.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.tables import broadcast_if_small, saved, scratch

#: Characters of a turn's key; turns that a shard should hold; sampled sequences per shard and at most.
KEY, SHARD_TURNS, SAMPLE_PER_SHARD, MOST_SAMPLED = 32, 200_000, 32, 20_000

NODE = ("skeleton int, conv_id long, depth int, parent_skeleton int, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, words long, ends long")


def _turn_key(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, KEY)


def _shared(a: str, b: str) -> int:
    """Turns that two sequences share from the start."""
    low, high = 0, min(len(a), len(b)) // KEY
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * KEY] == b[:middle * KEY] else (low, middle - 1)
    return low


@dataclass
class Skeleton:
    """The trie of the splitters' paths. ``nodes[i][d]`` is the node at depth d on splitter i's path; node 0 is the root."""

    splitters: list[str]
    nodes: list[list[int]]
    parent: list[int]

    @classmethod
    def of(cls, sample: list[str], shards: int) -> Skeleton:
        """Cut a sorted sample evenly, each cut shortened to the turns that tell it from the one before."""
        splitters, nodes, parent = [], [], [-1]
        for i in range(1, shards):
            path = sample[i * len(sample) // shards]
            before = splitters[-1] if splitters else ""
            shared = _shared(before, path)
            path = path[:(shared + 1) * KEY]
            if path <= before:
                continue
            on_path = nodes[-1][:shared + 1] if nodes else [0]
            while len(on_path) <= len(path) // KEY:
                parent.append(on_path[-1])
                on_path.append(len(parent) - 1)
            splitters.append(path)
            nodes.append(on_path)
        return cls(splitters, nodes, parent)

    def shard(self, path: str) -> int:
        return bisect_right(self.splitters, path)

    def on_path(self, path: str, shard: int) -> list[int]:
        """Skeleton nodes on a path of a shard, from the root down."""
        best = [0]
        for i in (shard - 1, shard):
            if 0 <= i < len(self.splitters):
                best = max(best, self.nodes[i][:_shared(self.splitters[i], path) + 1], key=len)
        return best


def shard_nodes(shard: pd.DataFrame, skeleton: Skeleton) -> pd.DataFrame:
    """All trie nodes over a shard's sequences: finished ones, and partial aggregates of skeleton nodes.

    ``n_leaves`` and ``saved_tokens`` of a skeleton node leave out all skeleton nodes.
    """
    shard = shard.sort_values("path")
    number = int(shard["shard"].iloc[0])
    rows: list[list] = []
    open_nodes: list[int] = []

    def close(depth: int) -> None:
        while len(open_nodes) > depth:
            node = rows[open_nodes.pop()]
            on_skeleton, first, _, above, _, convs, children, leaves, tokens, words, _ = node
            if on_skeleton is None:
                node[7] = leaves = leaves if children else 1
                node[8] = tokens = tokens + (convs - 1) * words
            if above is not None:
                up = rows[above]
                up[1], up[5] = min(up[1], first), up[5] + convs
                if on_skeleton is None:
                    up[6], up[7], up[8] = up[6] + 1, up[7] + leaves, up[8] + tokens

    last = None
    for path, words, first, members in zip(shard["path"], shard["words"], shard["first"], shard["members"]):
        close(0 if last is None else _shared(last, path) + 1)
        if len(open_nodes) <= len(path) // KEY:
            skeleton_nodes = skeleton.on_path(path, number)
            for depth in range(len(open_nodes), len(path) // KEY + 1):
                rows.append([skeleton_nodes[depth] if depth < len(skeleton_nodes) else None, first, depth, open_nodes[-1] if open_nodes else None,
                             None, 0, 0, 0, 0, int(words[depth - 1]) if depth else 0, None])
                open_nodes.append(len(rows) - 1)
        node = rows[open_nodes[-1]]
        node[1], node[5], node[10] = min(node[1], first), node[5] + members, first
        last = path
    close(0)
    for node in rows:
        if node[3] is not None:
            above = rows[node[3]]
            node[3], node[4] = above[0], above[1] if above[0] is None else None
    names = [c.split()[0] for c in NODE.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({c: "Int64" for c in names})


def _sum_up(parts: list, skeleton: Skeleton) -> list[tuple]:
    """Finish the skeleton's nodes from their reduced aggregates, the deepest first."""
    total = {p["skeleton"]: p.asDict() for p in parts}
    for node in sorted(total, key=lambda n: -total[n]["depth"]):
        row = total[node]
        row["n_leaves"] = row["n_leaves"] if row["n_children"] else 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        above = total.get(skeleton.parent[node])
        if above:
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    return [(n, r["conv_id"], r["depth"], total[skeleton.parent[n]]["conv_id"] if n else None, r["n_convs"], r["n_children"],
             r["n_leaves"], r["saved_tokens"], r["ends"]) for n, r in total.items()]


def conversation_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie over ``conversations`` (conv_id long, turns array of role and text), and who ends where.

    Nodes: ``conv_id``, the smallest conversation that starts with the node's turns, and ``depth`` identify a node;
    ``parent_conv_id`` (with depth - 1) names its parent; ``n_convs``, ``n_children``, ``n_leaves`` below it; ``saved_tokens``,
    words below it and in its own last turn that a shared prefix saves; ``ends``, the smallest conversation that ends there, or null.
    Members: ``conv_id`` and ``ends`` of every conversation.

    Null roles and texts are empty, null turns are none. Conversations without turns end at the root. Repeated rows count
    each time, rows without a conv_id are left out, other columns are ignored and an empty table has no nodes.
    """
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    with scratch() as keep:
        paths = keep(conversations.where("conv_id is not null").select(
            "conv_id", F.array_join(F.transform(turns, _turn_key), "").alias("path"),
            F.transform(turns, lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))).alias("words"))
            .withColumn("path_key", F.sha2("path", 256)), "paths")
        sequences = keep(paths.groupBy("path_key").agg(
            F.any_value("path").alias("path"), F.any_value("words").alias("words"), F.min("conv_id").alias("first"),
            F.count("*").alias("members")), "sequences")
        size = sequences.agg(F.sum(F.size("words"))).first()[0] or 0
        shards = size // shard_turns + 1
        sample = sequences.select("path").orderBy("path_key").limit(min(shards * SAMPLE_PER_SHARD, MOST_SAMPLED)) if shards > 1 else None
        skeleton = Skeleton.of(sorted(r["path"] for r in sample.collect()) if sample else [], shards)

        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard = np.array([skeleton.shard(p) for p in batch["path"].to_pylist()], np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)], [*batch.schema.names, "shard"])

        placed = sequences.drop("path_key").mapInArrow(number, "path string, words array<int>, first long, members long, shard int")
        nodes = keep(placed.groupBy("shard").applyInPandas(lambda shard: shard_nodes(shard, skeleton), NODE), "nodes")
        parts = nodes.where("skeleton is not null").groupBy("skeleton").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("words").alias("words"), F.min("ends").alias("ends"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
        columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
        top = spark.createDataFrame(_sum_up(parts.collect(), skeleton), "skeleton int, conv_id long, depth int, parent_conv_id long, "
                                    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends long")
        above = broadcast_if_small(top.select(F.col("skeleton").alias("parent_skeleton"), F.col("conv_id").alias("above")))
        finished = (nodes.where("skeleton is null").join(above, "parent_skeleton", "left")
                    .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
        members = paths.select("conv_id", "path_key").join(sequences.select("path_key", F.col("first").alias("ends")), "path_key")
        return saved(finished.select(*columns).union(top.select(*columns)), "trie"), saved(members.select("conv_id", "ends"), "members")
