"""Documents packed into shards whose bytes, tokens and rows are all balanced.

Every group (equal texts) is a vector of bytes, tokens and rows. Vectors
are placed from the largest to the smallest, each on the shard whose residual capacity
has the highest dot product with it. A group larger than a whole shard is cut into
pieces first; groups too small to matter singly are placed together, as parcels.
The number of vectors is thus bounded by the number of shards, not by the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.llm.mixing import WORDS
from pricewell.llm.tables import bucket_of, saved

#: A group is placed alone if it holds over 1/ALONE of a shard by any measure, and cut into quarters
#: of a shard above a whole one. Parcels per shard for all others.
ALONE, PARCELS = 200, 400
#: Extra bytes that each stored row costs.
ROW_BYTES = 16
#: How much bytes, tokens and rows count in the dot product; bytes are to come out nearly equal.
WEIGHTS = (20.0, 1.0, 1.0)


def pack_vectors(vectors: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each row of ``vectors``; columns are bytes, tokens and rows."""
    total = vectors.sum(0)
    share = vectors / np.where(total > 0, total / n_shards, 1)
    weighted = share * WEIGHTS
    left, shard = np.ones((n_shards, vectors.shape[1])), np.zeros(len(vectors), np.int64)
    for k in np.argsort(-weighted.sum(1), kind="stable"):
        best = int(np.argmax(left @ weighted[k]))
        shard[k] = best
        left[best] -= share[k]
    return shard


def shard_documents(documents: DataFrame, n_shards: int) -> DataFrame:
    """doc_id, ``size`` (UTF-8 bytes of the text and ROW_BYTES), ``text_crc32``, ``shard`` and ``slot``.

    Equal texts share a shard unless their group was cut, null and empty texts
    count as equal, and ``slot`` numbers each shard's rows from 0 without gaps. Repeated
    rows are rows of their own; an empty input gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    slim = saved(documents.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_group"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("tokens")), "sizes")
    measures = ["size", "tokens", "rows"]
    groups = saved(slim.groupBy("text_group").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")), "groups")
    total = groups.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures]).first()
    part = F.greatest(*[F.col(m) / max(total[m] / n_shards, 1) for m in measures])
    heavy = saved(groups.where(part > 1 / ALONE).withColumn("cuts", F.when(part > 1, F.ceil(part * 4)).otherwise(1)), "heavy")
    placed = slim.join(F.broadcast(heavy.select("text_group", "cuts")), "text_group", "left").select(
        *slim.columns, F.when(F.col("cuts").isNull(), 0).otherwise(F.col("text_group")).alias("item_group"),
        F.when(F.col("cuts").isNull(), bucket_of("text_group", PARCELS * n_shards)).otherwise(
            F.pmod(F.xxhash64("doc_id"), "cuts")).alias("item_part"))
    placed = placed.withColumn("alone", F.col("item_group") != 0)
    item = ["alone", "item_group", "item_part"]
    items = placed.groupBy(*item).agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).orderBy(*item).toPandas()
    items["shard"] = pack_vectors(items[measures].to_numpy(float), n_shards)
    kinds = "alone boolean, item_group long, item_part long, shard int"
    lookup = documents.sparkSession.createDataFrame(items[[*item, "shard"]], kinds) if len(items) else documents.sparkSession.createDataFrame([], kinds)
    # Slots: rows are numbered within small chunks of a shard, behind all rows of the chunks before.
    chunks = max(1, int((total["rows"] / n_shards) ** 0.5))
    sharded = saved(placed.join(F.broadcast(lookup), item).select(
        "doc_id", "size", "text_crc32", "shard", bucket_of("doc_id", chunks, 1).alias("chunk")), "sharded")
    before = sharded.groupBy("shard", "chunk").count().withColumn("before", F.sum("count").over(
        Window.partitionBy("shard").orderBy("chunk")) - F.col("count")).drop("count")
    slot = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")) - 1
    return sharded.withColumn("place", slot).join(F.broadcast(saved(before, "chunks")) if chunks * n_shards <= 200_000 else before, ["shard", "chunk"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("before")).alias("slot"))
