"""Ready-to-run corpus jobs ``job(spark, data_dir)`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm import bit_sliced, mixing, page_text, piece_codec, secrets, sharding, simhash, suffix_tree, toxicity, vector_links
from pricewell.llm.tables import read_documents


def _fold(n: int):
    """Fixed fold of a document, from its id's text."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels to learn from; every fifth document's is kept for measuring."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(_fold(5) != 0)


def toxic_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out from learning."""
    documents = read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, training_labels(spark, data_dir)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "passages")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-copies: four-word SimHash fingerprints at most four bits apart."""
    groups = simhash.simhash_groups(read_documents(spark, data_dir), shingle_words=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


#: The tree that `source_mix` shares its budget over: domains, languages, sources.
MIX_LEVELS = {"domain": "if(source = 'src0', 'web', 'curated')", "language": "lang", "source": "source"}
MIX_WEIGHTS = {("web",): 0.4, ("curated",): 0.6,
               **{(d, l): w for d in ("web", "curated") for l, w in (("en", 0.4), ("de", 0.2), ("fr", 0.2), ("es", 0.2))}}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a training mix as large as the corpus to target weights; small groups repeat up to three times."""
    return mixing.mix_documents(read_documents(spark, data_dir), MIX_LEVELS, MIX_WEIGHTS, max_epochs=3, seed=7)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document, with live-looking ones told from widely copied examples."""
    found = secrets.secrets_by_document(read_documents(spark, data_dir), "source", ["source", "lang"])
    base = F.filter("secrets", lambda s: s["kind_order"] < 3)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    return found.select(
        "doc_id", *[of_kind(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        count(lambda s: s["verdict"] == "live").alias("n_live"), count(lambda s: s["verdict"] == "example").alias("n_example"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the vocabulary in $TOKENIZER_DIR, decode it again, and digest both."""
    model = piece_codec.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = piece_codec.decode_pieces(piece_codec.encode_pieces(read_documents(spark, data_dir).select("doc_id", "text"), model), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 40 shards of near-equal bytes, tokens and rows."""
    packed = sharding.shard_documents(read_documents(spark, data_dir), 40)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _finite(vectors: DataFrame) -> DataFrame:
    """Vectors without null, NaN or infinite components."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.coalesce(F.forall("embedding", sound), F.lit(False)))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products, in steps of 1/1024, for every hundredth vector against all."""
    vectors = _finite(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    steps = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("values"))
    return bit_sliced.top_products(steps, F.col("vec_id") % 100 == 0, 10)


def suffix_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a suffix tree learned from six sevenths of them."""
    documents = read_documents(spark, data_dir)
    tree, words = suffix_tree.fit_suffix_tree(documents.where(_fold(7) != 2))
    return suffix_tree.score_texts(documents, tree, words).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more, as link counts and classes; one vector of each class is kept."""
    linked = vector_links.vector_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.9)
    return linked.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
