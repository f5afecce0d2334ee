"""SimHash near-duplicates found through a Gray-order hierarchical index.

1. Each text's word shingles are hashed; a fingerprint bit is 1 if more than
   half of the hashes have it.
2. Two fingerprints that differ in at most d of 64 bits agree wholly on one of
   d + 1 bit ranges, so each distinct fingerprint goes to d + 1 routes and
   links are searched within a route only. That search is exact.
3. Within a route fingerprints are sorted by Gray rank, where neighbours share
   long bit patterns. Runs of neighbours become leaf groups and runs of groups upper
   nodes; a node keeps the bits that all below it share. A query walks down from the
   top, adding up differences against the shared bits, and drops a whole
   group once they exceed the distance.
4. A crowded route is cut into pieces of bounded size, which meet each other in
   separate tasks, unless their shared bits already rule a link out.

Copies share one fingerprint, so groups of copies never form pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.tables import components, saved

BITS = 64
#: Children of an index node, and the most fingerprints of a route that one task takes as one piece.
FAN_OUT, PIECE = 16, 8192
#: About as many fingerprints of small routes are searched together; pairs compared at once.
TASK_ROWS, MOST_PAIRS = 4096, 1 << 20
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:]
    first = np.concatenate([[0], ends[:len(last) - 1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and ``fp``, the fingerprint as a signed long, of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fp": prints.view(np.int64)})
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


@dataclass
class GrayIndex:
    """Hierarchies over several runs of fingerprints at once, one per run.

    ``levels`` go from the fingerprints up to one root per run; each has a
    pattern and a mask per node, and per run its first node and number of nodes. A node's mask has
    the bits that everything below it shares.
    """

    order: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def gray_index(prints: np.ndarray, run: np.ndarray, n_runs: int) -> GrayIndex:
    """Index ``prints``, each in its ``run`` (0 to ``n_runs`` - 1), sorted by Gray rank within it."""
    order = np.lexsort((gray_rank(prints), run))
    counts = np.bincount(run, minlength=n_runs)
    pattern, mask = prints[order], np.full(len(prints), 2**64 - 1, np.uint64)
    levels = []
    while True:
        levels.append((pattern, mask, np.cumsum(counts) - counts, counts))
        if counts.max(initial=0) <= 1:
            return GrayIndex(order, levels)
        above = -(-counts // FAN_OUT)
        owner = np.repeat(np.arange(n_runs), above)
        at = levels[-1][2][owner] + (np.arange(len(owner)) - (np.cumsum(above) - above)[owner]) * FAN_OUT
        ones, some = np.bitwise_and.reduceat(pattern, at), np.bitwise_or.reduceat(pattern, at)
        mask = np.bitwise_and.reduceat(mask, at) & ~(ones ^ some)
        pattern, counts = ones & mask, above


def within(queries: np.ndarray, run: np.ndarray, index: GrayIndex, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs (query, indexed fingerprint of its run) at most ``distance`` bits apart, in bounded batches."""
    size = index.levels[0][3][run]
    batch = np.cumsum(size) // MOST_PAIRS
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(batch)) + 1).tolist(), len(queries)]):
        query = np.arange(start, end)
        node = np.zeros(len(query), np.int64)
        for k, (pattern, mask, first, count) in enumerate(reversed(index.levels)):
            if k:
                query, node = np.repeat(query, FAN_OUT), (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            there = node < count[run[query]]
            query, node = query[there], node[there]
            at = first[run[query]] + node
            near = np.bitwise_count((queries[query] & mask[at]) ^ pattern[at]) <= distance
            query, node, at = query[near], node[near], at[near]
        yield query, index.order[at]


def _forest(a: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]], b: np.ndarray) -> pd.DataFrame:
    """Links that connect the same fingerprints as all pairs do, fewer than there are fingerprints."""
    nodes, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    at_a, at_b = where[:len(a)], where[len(a):]
    root = np.arange(len(nodes))
    for x, y in pairs:
        x, y = at_a[x], at_b[y]
        while True:
            p, q = root[x], root[y]
            apart = p != q
            if not apart.any():
                break
            x, y, p, q = x[apart], y[apart], p[apart], q[apart]
            np.minimum.at(root, np.maximum(p, q), np.minimum(p, q))
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})


def _routes(prints: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint once per bit range, keyed by the range and its bits there."""
    parts = max(distance, 1) + 1
    cuts = [round(k * BITS / parts) for k in range(parts + 1)]
    keys = [F.struct(F.lit(k).alias("part"), F.expr(f"shiftrightunsigned(fp, {a})").bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
            for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    return prints.select("fp", F.explode(F.array(*keys)).alias("route")).select("fp", "route.part", "route.bits")


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` at most ``distance`` bits apart, directly or through others."""
    routes = _routes(prints, distance)
    sizes = saved(routes.groupBy("part", "bits").count(), "routes")
    crowded = sizes.where(F.col("count") > PIECE).select("part", "bits", F.ceil(F.col("count") / PIECE).alias("cuts"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        prints = group.fp.to_numpy().view(np.uint64)
        route = np.unique(group.part.to_numpy().astype(np.int64) << 58 | group.bits.to_numpy(), return_inverse=True)[1]
        index = gray_index(prints, route, route.max() + 1)
        return _forest(group.fp.to_numpy(), within(prints, route, index, distance), group.fp.to_numpy())

    def search_two(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        left, right = (group.fp[group.side == k].to_numpy() for k in (0, 1))
        right = left if key[2] == key[3] else right
        run = np.zeros(max(len(left), len(right)), np.int64)
        index = gray_index(right.view(np.uint64), run[:len(right)], 1)
        return _forest(left, within(left.view(np.uint64), run[:len(left)], index, distance), right)

    # Routes of ordinary size: many share one task, which a hash of the route picks.
    small = routes.join(crowded, ["part", "bits"], "left_anti")
    groups = math.ceil((sizes.agg(F.sum("count")).first()[0] or 1) / TASK_ROWS)
    links = small.groupBy(F.pmod(F.xxhash64("part", "bits"), F.lit(groups)).alias("task")).applyInPandas(search, "a long, b long")
    if not crowded.limit(1).count():
        return links
    # Crowded routes: each piece meets each other piece once, in a task of its own.
    cut = routes.join(crowded, ["part", "bits"]).withColumn("piece", F.pmod(F.xxhash64("fp"), "cuts"))
    meets = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1))).select(
        "fp", "part", "bits", F.least("piece", "other").alias("i"), F.greatest("piece", "other").alias("j"),
        (F.col("piece") > F.col("other")).cast("int").alias("side"))
    return links.union(meets.groupBy("part", "bits", "i", "j").applyInPandas(search_two, "a long, b long"))


def simhash_groups(documents: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns doc_id, ``fp`` (signed long) and ``component_id``, the smallest
    doc_id of the group; a document without partners is its own group. Words
    are lower-cased (A-Z) and split at ASCII white space; a text with fewer
    words than a shingle is hashed whole, and null or wordless texts have
    fingerprint 0 and link like any other. doc_id can have any type with an order; other columns are ignored.
    """
    prints = saved(simhash(documents, shingle_words), "fingerprints")
    kinds = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "kinds")
    linked = components(fingerprint_links(kinds.select("fp"), distance))
    group = kinds.join(linked, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component_id", "fp").alias("root"))
    group = saved(group, "groups")
    least = saved(group.groupBy("root").agg(F.min("first").alias("component_id")), "least")
    of_print = saved(group.join(least, "root").select("fp", "component_id"), "groups")
    return prints.join(of_print, "fp").select("doc_id", "fp", "component_id")
