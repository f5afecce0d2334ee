"""A corpus made ready for training: filter, deduplicate, redact, mix, encode.

``run`` applies the stages in order. Each stage's result is written to the
session's shared checkpoint folder and read back as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm import jobs, mixing, piece_codec, secrets, simhash, toxicity
from pricewell.llm.tables import broadcast_if_small, read_documents, saved


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the given labels, calls clean."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, jobs.training_labels(spark, sf_dir)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each group of near-copies.

    Rows are told apart by id and text: different texts may share an id or have none, and repeated rows are copies.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", secrets.row_key())
    groups = simhash.simhash_groups(docs.select(row.alias("doc_id"), "text"), shingle_words=4, distance=4)
    keys = saved(groups.select(F.col("doc_id.row_key").alias("row_key"), F.col("component_id.row_key").alias("first")), "groups")
    copies = saved(keys.where("row_key <> first").select("row_key"), "copies")
    repeated = saved(keys.where("row_key = first").groupBy("row_key").count().where("count > 1").select("row_key"), "repeated")
    kept = docs.select("*", secrets.row_key()).join(broadcast_if_small(copies), "row_key", "left_anti")
    if not repeated.limit(1).count():
        return kept.select(*docs.columns)
    repeated = broadcast_if_small(repeated)
    once = kept.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return kept.join(repeated, "row_key", "left_anti").union(once.select(*kept.columns)).select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a placeholder."""
    clean = secrets.redact_secrets(docs, "source", ["source", "lang"])
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix of nine tenths of the tokens, closer to the target weights; no document repeats."""
    mixed = mixing.mix_documents(docs, jobs.MIX_LEVELS, jobs.MIX_WEIGHTS, budget_share=0.9, max_epochs=1, seed=7)
    return mixed.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document in place of its text."""
    model = piece_codec.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return piece_codec.encode_pieces(docs, model)


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("keep one of each near-copy", keep_one_of_each),
    ("redact secrets", redact),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
