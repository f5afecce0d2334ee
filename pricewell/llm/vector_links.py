"""Near-duplicate vectors through randomly rotated binary codes.

Each vector is normalised and rotated by a seeded random rotation; the signs are its
code, and a stored correction factor makes the code's inner product with
another vector an unbiased estimate of their cosine, within a known confidence
bound. Only pairs whose bound reaches the threshold are computed exactly.

Codes and factors are stored once per vector, and only they are sent to every table. They
tell which vectors may have a link there; whole vectors follow for these alone.

Candidates meet in tables, each keyed by a vector's signs along random directions of its
own, so that tables miss a pair independently of each other. Their number
follows from the recall that a pair just at the threshold is to have. A pair
that meets in several tables is counted in the first of them only, so links are
counted without listing pairs; equal vectors are one vector with a weight.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.tables import components, saved

#: Chance that a pair just at the threshold meets in some table; vectors per key aimed at.
RECALL, PER_KEY = 0.98, 512
#: Standard errors that the confidence bound spans; most vectors of a key that one task takes as one piece.
ERRORS, PIECE = 3.5, 4096


def rotation(dims: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def _tables(n: int, dims: int, threshold: float, seed: int) -> np.ndarray:
    """Directions whose signs are each table's key, shape (tables, dims, bits)."""
    agree = 1 - math.acos(threshold) / math.pi
    bits = min(62, max(4, round(math.log2(max(n, 1) / PER_KEY + 1))))
    count = max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - agree**bits))) if agree < 1 else 1
    return np.random.default_rng(seed + 1).normal(size=(count, dims, bits))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _keys(x: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Key of each vector in each table, shape (vectors, tables)."""
    return np.stack([(x @ directions > 0) @ (1 << np.arange(tables.shape[2], dtype=np.int64)) for directions in tables], 1)


def _codes(x: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's rotated components in whole steps from -127 to 127, whose signs are its code; the step; the correction factor."""
    rotated = x @ turn
    step = np.abs(rotated).max(1) / 127
    whole = np.rint(rotated / step[:, None]).astype(np.int8)
    return whole, step, (rotated * np.where(whole > 0, 1, -1)).sum(1) / math.sqrt(x.shape[1])


def _bound(factor: np.ndarray, dims: int) -> np.ndarray:
    """How far a code's estimate can lie below the cosine."""
    return ERRORS * np.sqrt(np.maximum(0, 1 / factor**2 - 1) / max(1, dims - 1))


def _may_link(left: pd.DataFrame, right: pd.DataFrame, same: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of both sides have a partner whose estimated cosine, from stored codes alone, may reach the threshold."""
    whole = lambda side: np.frombuffer(b"".join(side.code), np.int8).reshape(len(side), -1)
    x, y = whole(left) * left.step.to_numpy()[:, None], whole(right)
    factor, dims = right.factor.to_numpy(), y.shape[1]
    # Rounding to whole steps moves an estimate by at most half a step for each component.
    slack, signs = left.step.to_numpy() * math.sqrt(dims) / 2, np.where(y > 0, 1, -1).T / math.sqrt(dims)
    bound = _bound(factor, dims)
    in_left, in_right = np.zeros(len(left), bool), np.zeros(len(right), bool)
    for k in range(0, len(x), 512):
        near = (x[k:k + 512] @ signs + slack[k:k + 512, None]) / factor + bound >= threshold
        if same:
            near[np.arange(len(near)), np.arange(k, k + len(near))] = False
        in_left[k:k + 512] = near.any(1)
        in_right |= near.any(0)
    return in_left, in_right


def _linked(left: pd.DataFrame, right: pd.DataFrame, table: int, same: bool, turn: np.ndarray, tables: np.ndarray, threshold: float) -> pd.DataFrame:
    """Weights of linked vectors (``a``, ``n``) and links that connect them (``a``, ``b``)."""
    x, y = _unit(left.embedding), _unit(right.embedding)
    rx, ry = x @ turn, y @ turn
    root = math.sqrt(x.shape[1])
    factor = np.abs(ry).sum(1) / root  # inner product of each vector with its own code
    bound = _bound(factor, x.shape[1])
    signs = np.where(ry > 0, 1 / root, -1 / root)
    kx, ky = _keys(x, tables[:table]) if table else None, _keys(y, tables[:table]) if table else None
    a, b = left.vec_id.to_numpy(), right.vec_id.to_numpy()
    n_a, n_b = np.zeros(len(a)), np.zeros(len(b))
    links = []
    for k in range(0, len(a), 512):
        near = (rx[k:k + 512] @ signs.T) / factor + bound >= threshold
        i, j = np.nonzero(near)
        i += k
        if same:
            i, j = i[i < j], j[i < j]
        fits = np.einsum("ij,ij->i", x[i], y[j]) >= threshold
        i, j = i[fits], j[fits]
        if table:
            met = (kx[i] == ky[j]).any(1)
            i, j = i[~met], j[~met]
        n_a += np.bincount(i, right.copies.to_numpy()[j], len(a))
        n_b += np.bincount(j, left.copies.to_numpy()[i], len(b))
        links.append(_spanning(a[i], b[j]))
    counts = pd.concat([pd.DataFrame({"a": a, "n": n_a}), pd.DataFrame({"a": b, "n": n_b})])
    counts = counts[counts.n > 0].assign(b=-1)
    return pd.concat([counts, *[pd.DataFrame({"a": p, "b": q, "n": 0}) for p, q in links]])[["a", "b", "n"]].astype("int64")


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = where[:len(a)], where[len(a):]
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        p, q = root[x], root[y]
        np.minimum.at(root, np.maximum(p, q), np.minimum(p, q))
        while (root[root] != root).any():
            root = root[root]
    other = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[other], nodes[root[other]]


def vector_links(vectors: DataFrame, threshold: float = 0.9, seed: int = 0) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    ``vectors`` has vec_id (long, not negative) and ``embedding`` (an array). Returns vec_id, ``n_links``, the other
    vectors linked directly, and ``component_id``, the smallest vec_id reachable by links. No link
    is below the threshold; one just at it is found with probability RECALL, closer ones
    almost surely. Null, empty and zero vectors and those with null or non-finite
    components link with nothing; only vectors of equal length are compared.
    """
    sound = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))
    usable = sound & F.exists("embedding", lambda x: x != 0)
    rows = saved(vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).otherwise(F.col("vec_id")).alias("h1"),
                                F.when(usable, F.xxhash64(F.lit(1), "embedding")).alias("h2")), "vectors")
    kinds = saved(rows.where("h2 is not null").groupBy("h1", "h2").agg(F.min(F.struct("vec_id", "embedding")).alias("v"), F.count("*").alias("copies"))
                  .select("h1", "h2", "v.*", "copies", F.size("v.embedding").alias("dims")), "kinds")
    found = None
    for dims, n in kinds.groupBy("dims").count().collect():
        one = _links_of_length(kinds.where(F.col("dims") == dims).select("vec_id", "embedding", "copies"), dims, n, threshold, seed)
        found = one if found is None else found.union(one)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = saved(found, "found")
    counts = saved(found.where("b < 0").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n")), "counts")
    parts = components(found.where("b >= 0").select("a", "b")).withColumnsRenamed({"node": "first"})
    of_kind = saved(kinds.select("h1", "h2", F.col("vec_id").alias("first"), "copies").join(counts, "first", "left").join(parts, "first", "left").select(
        "h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")), "classes")
    return rows.select("vec_id", "h1", "h2").join(of_kind, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _links_of_length(kinds: DataFrame, dims: int, n: int, threshold: float, seed: int) -> DataFrame:
    turn, tables = rotation(dims, seed), _tables(n, dims, threshold, seed)

    def encode(batches):
        for batch in batches:
            if len(batch):
                x = _unit(batch.embedding)
                whole, step, factor = _codes(x, turn)
                yield pd.DataFrame({"vec_id": batch.vec_id, "code": [w.tobytes() for w in whole], "step": step, "factor": factor, "keys": list(_keys(x, tables))})
    codes = saved(kinds.mapInPandas(encode, "vec_id long, code binary, step double, factor double, keys array<long>"), "codes")
    routed = codes.select("vec_id", "code", "step", "factor", F.posexplode("keys").alias("table", "key"))
    sizes = routed.groupBy("table", "key").count().where("count > 1")
    cuts = saved(sizes.select("table", "key", F.ceil(F.col("count") / PIECE).alias("cuts")), "cuts")
    cut = routed.join(cuts, ["table", "key"]).withColumn("piece", F.pmod(F.xxhash64("vec_id"), "cuts"))
    # Each piece of a crowded key meets each other piece once, in a group of its own.
    meets = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1))).select(
        "vec_id", "code", "step", "factor", "table", "key", F.least("piece", "other").alias("i"), F.greatest("piece", "other").alias("j"),
        (F.col("piece") > F.col("other")).cast("int").alias("side"))

    def choose(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        same = key[2] == key[3]
        left, right = group[group.side == 0], group if same else group[group.side == 1]
        chosen = group[:0]
        if len(left) and len(right):
            in_left, in_right = _may_link(left, right, same, threshold)
            chosen = left[in_left | in_right] if same else pd.concat([left[in_left], right[in_right]])
        return chosen[["vec_id", "table", "key", "i", "j", "side"]]
    groups = ["table", "key", "i", "j"]
    chosen = saved(meets.groupBy(*groups).applyInPandas(choose, "vec_id long, table int, key long, i long, j long, side int"), "chosen")

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        same = key[2] == key[3]
        left, right = group[group.side == 0], group if same else group[group.side == 1]
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        return _linked(left, right, int(key[0]), same, turn, tables, threshold)
    return chosen.join(kinds, "vec_id").groupBy(*groups).applyInPandas(search, "a long, b long, n long")
