"""Toxic passages: highest-scoring segments over token log-odds.

1. Training texts are counted per word and per word stem (its first letters).
   A token's log-odds compare toxic with clean training texts under Dirichlet
   priors: stems start from the whole training vocabulary, words from their
   stem, so a new inflection of a toxic stem is still recognised.
2. Along a text every toxic token adds its log-odds and every other token
   subtracts a small drift. One linear scan finds all maximal-scoring segments.
3. The best scores of clean texts follow an extreme-value law whose location
   grows with the logarithm of the length. A segment is reported only if it is
   unlikely under that law, and the text's score is the probability of being toxic
   given how far its segments exceed what its length explains.

The texts behind the model are a bounded sample of the labelled ones
(``max_labelled`` per class, chosen by hash); all texts are scored, whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.tables import saved
from pricewell.llm.words import Words, find_words, pieces

STEM_BYTES = 4
#: Prior weight, in tokens, of the vocabulary behind a stem and of a stem behind a word.
PRIOR_TOKENS = 2.0
#: A token counts as toxic from this many standard errors and this log-odds on.
MIN_Z, MIN_LOG_ODDS = 2.5, 1.5
#: What each token without toxic log-odds takes off a running segment.
DRIFT = 0.05
#: Segments whose chance in a clean text is above this are not reported.
MAX_CHANCE = 0.05

PASSAGES = "array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted token hashes with their log-odds, the extreme-value law (scale and
    length-corrected location) and the logistic curve over the excess."""

    tokens: np.ndarray
    log_odds: np.ndarray
    scale: float = 1.0
    location: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def excess(self, score: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Standardised distance above the location that the length explains."""
        return (score - self.location) / self.scale - np.log(np.maximum(n_tokens, 1))

    def probability(self, total: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * total + self.offset, -500, 500)))


def segments(at: list[int], score: list[float], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a token sequence, in time linear in the toxic tokens.

    ``at``: rising positions of the tokens that score, ``score``: their gains;
    each other token costs ``drift``. Returns (first token, last token, total)
    of disjoint segments, none of which can be extended or split to score more.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before it, sum through it
    lower: list[int] = []  # for each segment, the last one before it with a lower sum before it, or -1
    total, previous = 0.0, -1
    for t, gain in zip(at, score):
        before = total - drift * (t - previous - 1)
        total, previous = before + gain, t
        first, low, k = t, before, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= low:
                k = lower[k]
            if k < 0 or found[k][3] >= total:
                found.append((first, t, low, total))
                lower.append(k)
                break
            first, low, next_lower = found[k][0], found[k][2], lower[k]
            del found[k:], lower[k:]
            k = next_lower
    return [(a, b, high - low) for a, b, low, high in found]


def _gains(words: Words, model: ToxicityModel) -> np.ndarray:
    """Each token's log-odds, from its own entry or else its stem's; 0 if neither is toxic."""
    if not len(model.tokens):
        return np.zeros(len(words.hash))
    def entry(h: np.ndarray) -> np.ndarray:
        k = np.minimum(np.searchsorted(model.tokens, h), len(model.tokens) - 1)
        return np.where(model.tokens[k] == h, model.log_odds[k], np.nan)
    own, stem = entry(words.hash), entry(words.prefix_hash(STEM_BYTES))
    return np.nan_to_num(np.where(np.isnan(own), stem, own))


def _scan(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, Words, list[list[tuple[int, int, float]]]]]:
    for row, part in pieces(texts):
        words = find_words(part)
        gains = _gains(words, model)
        hits = np.flatnonzero(gains > 0)
        token = hits - (np.cumsum(words.counts) - words.counts)[words.text[hits]]
        cuts = np.searchsorted(words.text[hits], np.arange(len(part) + 1))
        token, gain = token.tolist(), gains[hits].tolist()
        yield row, words, [segments(token[a:b], gain[a:b]) if b > a else [] for a, b in zip(cuts, cuts[1:])]


def _totals(found: list[list[tuple[int, int, float]]], counts: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Per text: the excess of its best segment plus what further significant segments add."""
    best = np.array([max((s for *_, s in x), default=0.0) for x in found])
    total = model.excess(best, counts)
    for i, x in enumerate(found):
        if len(x) > 1:
            more = model.excess(np.array(sorted(s for *_, s in x)[:-1]), counts[i])
            total[i] += more[more > -math.log(MAX_CHANCE)].sum()
    return np.arcsinh(total)  # keeps a single very long toxic text from setting the slope


def _training_texts(documents: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    chosen = [labels.where(F.col("toxic") == k).select("doc_id", "toxic").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) for k in (0, 1)]
    return saved(documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"), "labelled")


def _token_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch["toxic"].cast(pa.int64())) == 1
            for row, part in pieces(batch["text"]):
                words = find_words(part)
                stem, is_toxic = words.prefix_hash(STEM_BYTES), toxic[row + words.text]
                keys, index = np.unique(words.hash, return_index=True)
                inverse = np.searchsorted(keys, words.hash)
                n, bad = np.bincount(inverse, minlength=len(keys)), np.bincount(inverse, is_toxic, len(keys))
                yield pa.record_batch({"token": keys.view(np.int64), "stem": stem[index].view(np.int64),
                                       "bad": bad.astype(np.int64), "good": n - bad.astype(np.int64)})
    return (texts.select("text", "toxic").mapInArrow(count, "token long, stem long, bad long, good long")
            .groupBy("token", "stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))


def _log_odds(counts: DataFrame) -> DataFrame:
    """Toxic words and stems with their log-odds under the two Dirichlet priors."""
    stems = counts.groupBy("stem").agg(F.sum("bad").alias("s_bad"), F.sum("good").alias("s_good"))
    whole = counts.agg(F.sum("bad").alias("n_bad"), F.sum("good").alias("n_good"))
    a = F.lit(PRIOR_TOKENS)

    def scored(df: DataFrame, key: str, bad, good) -> DataFrame:
        """``bad`` and ``good``: counts with their prior tokens."""
        delta = F.log(bad / (F.col("n_bad") + a)) - F.log(good / (F.col("n_good") + a))
        df = df.select(F.col(key).alias("token"), delta.alias("log_odds"), (delta / F.sqrt(1 / bad + 1 / good)).alias("z"))
        return df.where((F.col("z") >= MIN_Z) & (F.col("log_odds") >= MIN_LOG_ODDS)).select("token", "log_odds")

    share = F.col("n_bad") / (F.col("n_bad") + F.col("n_good"))
    stems = stems.crossJoin(F.broadcast(whole)).withColumns(
        {"s_bad": F.col("s_bad") + a * share, "s_good": F.col("s_good") + a * (1 - share)})
    of_stem = F.col("s_bad") / (F.col("s_bad") + F.col("s_good"))
    words = counts.join(stems, "stem")
    return scored(stems, "stem", F.col("s_bad"), F.col("s_good")).union(
        scored(words, "token", F.col("bad") + a * of_stem, F.col("good") + a * (1 - of_stem)))


def _calibrated(texts: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the extreme-value law on clean training texts, then the logistic curve on all."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, found in _scan(batch["text"], model):
                yield pa.record_batch({
                    "toxic": batch["toxic"].slice(row, len(found)).cast(pa.int32()), "n": words.counts,
                    "scores": pa.array([[s for *_, s in x] for x in found], pa.list_(pa.float64()))})
    rows = texts.select("text", "toxic").mapInArrow(best, "toxic int, n long, scores array<double>").toPandas()
    if rows.toxic.nunique() < 2:
        return ToxicityModel(model.tokens, model.log_odds, offset=-20.0 if not rows.toxic.any() else 20.0, slope=0.0)
    toxic, n = rows.toxic.to_numpy() == 1, rows.n.to_numpy()
    top = np.array([max(s, default=0.0) for s in rows.scores])
    clean = top[~toxic]
    scale = max(0.3, clean.std() * math.sqrt(6) / math.pi)
    location = clean.mean() - scale * (np.euler_gamma + np.log(np.maximum(n[~toxic], 1)).mean())
    model = ToxicityModel(model.tokens, model.log_odds, scale, location)
    x = _totals([[(0, 0, v) for v in s] for s in rows.scores], n, model)
    spread, middle = x.std() or 1.0, x.mean()
    design, weights = np.stack([(x - middle) / spread, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):  # Newton steps of a slightly penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        weights = weights + np.linalg.solve(hessian, design.T @ (toxic - p) - 0.1 * weights)
    return ToxicityModel(model.tokens, model.log_odds, scale, location, weights[0] / spread,
                         weights[1] - weights[0] * middle / spread)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = 10_000) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and their texts in ``documents``.

    At most ``max_labelled`` texts of each class are read, chosen by the hash of
    their id; this bounds the model, which every task receives. Null labels and
    labels without a document are ignored; with only one class every text gets
    that class.
    """
    texts = _training_texts(documents, labels, max_labelled)
    tokens = _log_odds(saved(_token_counts(texts), "tokens")).toPandas().drop_duplicates("token")
    keys = tokens.token.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return _calibrated(texts, ToxicityModel(keys[order], tokens.log_odds.to_numpy(float)[order]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every whole text: doc_id, ``toxicity`` (0 to 1) and its toxic ``passages``.

    Passages are token ranges (from 0, end exclusive) with their scores, in text
    order. Null and empty texts have no passage and the score of a text without
    toxic tokens. Repeated rows are scored each for itself; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(**shared.value)
        for batch in batches:
            for row, words, found in _scan(batch["text"], model):
                total = _totals(found, words.counts, model)
                chance = [model.excess(np.array([s for *_, s in x]), n) if x else () for x, n in zip(found, words.counts)]
                passages = [[{"start": a, "end": b + 1, "score": s} for (a, b, s), e in zip(x, c) if e > -math.log(MAX_CHANCE)]
                            for x, c in zip(found, chance)]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(row, len(found)), "toxicity": model.probability(total),
                    "passages": pa.array(passages, pa.list_(pa.struct(
                        [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))})
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, toxicity double, passages {PASSAGES}")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``documents`` without the rows whose toxicity reaches ``threshold``; all columns stay and nothing is shuffled."""
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))
    text = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(**shared.value)
        for batch in batches:
            clean = [model.probability(_totals(found, words.counts, model)) < threshold
                     for _, words, found in _scan(batch.column(text), model)]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *clean])))
    return documents.mapInArrow(keep, documents.schema)
