"""Exact top-k inner products over a bit-sliced index.

Rows are cut into blocks. In a block each attribute is quantised and stored as
bit slices: one bitmap over the rows per binary digit. A query's score is then
added up for all rows at once with bitmap arithmetic, and the k best are found from the most significant
slice of the sum downward. Quantisation leaves a known margin; rows within it
of the k-th best are scored again exactly, so the result is exact.

Every row is shuffled once, to its block. The queries follow it there and pass by in small parts,
so that a block's index is built once and a task holds no more than one block and one part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.llm.tables import bucket_of, saved

#: Rows of a block and queries scored at once; digits kept of attributes and of query weights.
ROWS, QUERIES = 16384, 256
ROW_DIGITS, WEIGHT_DIGITS = 7, 8


def _slices(values: np.ndarray, digits: int, words: int) -> np.ndarray:
    """Bitmaps of each binary digit: values (rows, attributes) to (attributes, digits, words)."""
    bits = (values.T[:, None, :] >> np.arange(digits)[None, :, None] & 1).astype(np.uint8)
    packed = np.zeros((*bits.shape[:2], words * 8), np.uint8)
    packed[..., :-(-bits.shape[2] // 8)] = np.packbits(bits, axis=2, bitorder="little")
    return packed.view(np.uint64)


def _above(sums: list[np.ndarray], valid: np.ndarray, k: int) -> list[np.ndarray]:
    """Digits of each query's k-th highest sum, from the most significant slice down."""
    sure, tied, digits = np.zeros_like(valid), valid.copy(), []
    for s in reversed(sums):
        ahead = sure | tied & s
        many = (np.bitwise_count(ahead).sum(1, dtype=np.int64) >= k)[:, None]
        tied = np.where(many, tied & s, tied & ~s)
        sure = np.where(many, sure, ahead)
        digits.append(many[:, 0])
    return digits[::-1]


class Block:
    """Rows with their bit slices, built once for all queries."""

    def __init__(self, rows: np.ndarray, row_ids: np.ndarray):
        self.rows, self.row_ids = rows, row_ids
        low = rows.min(0)
        self.shift = max(0, int((rows - low).max(initial=0)).bit_length() - ROW_DIGITS)
        self.words = -(-len(rows) // 64)
        self.index = _slices((rows - low) >> self.shift, ROW_DIGITS, self.words)


def block_top(block: Block, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of one block for each query: (query position, row position, score)."""
    rows, row_ids, shift, words, index = block.rows, block.row_ids, block.shift, block.words, block.index
    weight = np.abs(queries)
    drop = max(0, int(weight.max(initial=0)).bit_length() - WEIGHT_DIGITS)
    kept, top = weight >> drop, (1 << ROW_DIGITS) - 1
    n_sums = max(1, int(kept.sum(1).max(initial=0) * top).bit_length())
    sums = [np.zeros((len(queries), words), np.uint64) for _ in range(n_sums)]
    full = np.uint64(2**64 - 1)
    for d in range(queries.shape[1]):
        flip = np.where(queries[:, d] < 0, full, np.uint64(0))[:, None]
        attribute = [s[None, :] ^ flip for s in index[d]]
        for i in range(WEIGHT_DIGITS):
            has = kept[:, d] >> i & 1
            if not has.any():
                continue
            mask = np.where(has == 1, full, np.uint64(0))[:, None]
            carry = np.zeros_like(sums[0])
            for t in range(i, n_sums):
                s = sums[t]
                if t - i < ROW_DIGITS:
                    a = attribute[t - i] & mask
                    half = s ^ a
                    sums[t] = half ^ carry
                    carry = s & a | half & carry
                else:
                    sums[t] = s ^ carry
                    carry = s & carry
    rest = np.arange(words * 64) < len(rows)
    valid = np.packbits((rest[None, :] & np.pad(query_ids[:, None] != row_ids[None, :], ((0, 0), (0, words * 64 - len(rows))))), axis=1,
                        bitorder="little").view(np.uint64)
    digits = _above(sums, valid, k)
    kth = sum(d.astype(np.int64) << t for t, d in enumerate(digits))
    # What quantising can move a score by, in units of the sums.
    margin = weight.sum(1) * ((1 << shift) - 1) + (weight - (kept << drop)).sum(1) * (top << shift)
    least = np.maximum(0, kth - -(-margin // (1 << shift + drop)) - 1)
    more, equal = np.zeros_like(valid), valid.copy()
    for t in range(n_sums - 1, -1, -1):
        one = (least >> t & 1 == 1)[:, None]
        more = np.where(one, more, more | equal & sums[t])
        equal = equal & np.where(one, sums[t], ~sums[t])
    near = np.unpackbits((more | equal).view(np.uint8), axis=1, bitorder="little")
    found = []
    for q in range(len(queries)):
        r = np.flatnonzero(near[q])
        score = rows[r] @ queries[q]
        first = np.lexsort((row_ids[r], -score))[:k]
        found.append((np.full(len(first), q), r[first], score[first]))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_products(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """For each query row the ``k`` other rows with the highest inner product, exactly.

    ``vectors`` has vec_id and ``values`` (array<long> without nulls); ``is_query`` is a
    condition on it. Only vectors of equal length are compared. Ties go to the smaller
    vec_id; a row is never its own result, nor is one with its vec_id. Returns query_id, ``rank`` from 1, vec_id,
    ``score``; rows without id or values take no part, an empty table gives an empty result. Scores have to fit into a long.
    """
    vectors = saved(vectors.where("vec_id is not null and values is not null").select("vec_id", "values", F.size("values").alias("dims"), is_query.alias("is_query")), "vectors")
    blocks = math.ceil(vectors.count() / ROWS) or 1
    rows = vectors.select("dims", bucket_of("vec_id", blocks).cast("int").alias("block"), F.lit(0).alias("asks"), "vec_id", "values")
    queries = vectors.where("is_query").select("dims", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("asks"), "vec_id", "values")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, block = None, [], None
        for batch in batches:
            kind = np.stack([np.asarray(batch[c]) for c in ("dims", "block", "asks")], 1)
            cuts = [0, *(np.flatnonzero((kind[1:] != kind[:-1]).any(1)) + 1).tolist(), len(kind)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                dims, number, asks = kind[a].tolist()
                if key != (dims, number):
                    key, held, block = (dims, number), [], None
                ids, values = np.asarray(batch["vec_id"][a:b]), np.asarray(batch["values"][a:b].flatten()).reshape(b - a, dims)
                if not asks:
                    held.append((values, ids))
                    continue
                if block is None and held:
                    block = Block(*(np.concatenate(x) for x in zip(*held)))
                for q in range(0, len(ids) if block else 0, QUERIES):
                    asked, row, score = block_top(block, values[q:q + QUERIES], ids[q:q + QUERIES], k)
                    yield pa.record_batch({"query_id": ids[q:q + QUERIES][asked], "vec_id": block.row_ids[row], "score": score})
    # Within a block, its rows come before the queries.
    found = rows.union(queries).repartition("dims", "block").sortWithinPartitions("dims", "block", "asks").mapInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
