"""Quality scores for documents from positive and unlabelled examples.

Trusted good documents are the positives; any other web text is unlabelled, good
or bad.  A small network minimises the non-negative unbiased risk of Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017), with an
estimated share of good documents among the unlabelled ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.common import as_bytes, hashed_sample, held_out, small_slices

#: Most documents of each kind (trusted, unlabelled) that training looks at.
SAMPLE_SIZE = 12_000
#: Documents scoring at least this much count as good.
GOOD_SCORE = 0.7
HIDDEN_UNITS = 24
STEPS = 2000
BATCH_SIZE = 256


def text_features(text: bytes) -> np.ndarray:
    """Measures of one whole text: its characters, repetition, capitals and lengths."""
    size = max(len(text), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.lower().split()
    n_words = max(len(words), 1)
    by_word = Counter(words)
    triples = len(set(zip(words, words[1:], words[2:])))
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    beyond_ascii = counts[128:].sum()
    shape = [
        beyond_ascii / size,
        capitals / (capitals + small + beyond_ascii / 2 + 1),
        len(by_word) / n_words,
        triples / max(len(words) - 2, 1),
        max(by_word.values(), default=0) / n_words,
        np.log1p(size) / 10,
        np.log1p(n_words) / 10,
        min(size / n_words / 20, 10),
        (counts[10] + 1) / n_words,
    ]
    return np.concatenate([np.sqrt(counts[9:128] / size), shape]).astype(np.float32)


N_FEATURES = len(text_features(b""))


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised text features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    #: False if there were no good documents to learn from, so that scores mean nothing.
    trained: bool = True

    def hidden(self, scaled: np.ndarray) -> np.ndarray:
        return np.maximum(scaled @ self.weights[0] + self.weights[1], 0)

    def margin(self, scaled: np.ndarray) -> np.ndarray:
        return self.hidden(scaled) @ self.weights[2] + self.weights[3][0]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of being good, for each row of features."""
        margin = self.margin((features - self.mean) / self.scale)
        return 1 / (1 + np.exp(-np.clip(margin.astype(float), -40, 40)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 17
) -> QualityModel:
    """Fits the network on feature rows; ``prior`` is the share of good rows among the unlabelled.

    The risk is ``prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive))``
    with logistic losses.  Where the second part turns negative, which no true risk
    can, the step goes the other way and undoes the overfitting.
    """
    rng = np.random.default_rng(seed)
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    positive, unlabelled = (positive - mean) / scale, (unlabelled - mean) / scale
    width = both.shape[1]
    weights = [
        rng.normal(0, width**-0.5, (width, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    ]
    model = QualityModel(mean, scale, weights)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        p = positive[rng.integers(0, len(positive), BATCH_SIZE)]
        u = unlabelled[rng.integers(0, len(unlabelled), BATCH_SIZE)]
        at_p, at_u = model.margin(p), model.margin(u)
        rest = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        if rest >= 0:
            slope_p = prior * (_sigmoid(at_p) - 1) - prior * _sigmoid(at_p)
            slope_u = _sigmoid(at_u)
        else:
            slope_p, slope_u = prior * _sigmoid(at_p), -_sigmoid(at_u)
        rows = np.concatenate([p, u])
        slope = np.concatenate([slope_p, slope_u]) / BATCH_SIZE
        hidden = model.hidden(rows)
        back = np.outer(slope, weights[2]) * (hidden > 0)
        gradients = [rows.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]
        rate = 0.005 * (1 - step / (STEPS + 1))
        for w, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        rows = [text_features(text).tobytes() for text in as_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["good", "features"])


def train_quality_model(documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> QualityModel:
    """Learns from ``labels.quality`` of the documents outside the held-out fold.

    documents: doc_id, text.  labels: doc_id, quality (1 good, 0 not, null unknown).
    The class prior is the share of good ones among the labelled training rows.
    Training sees at most ``sample_size`` trusted and as many unlabelled documents;
    only their feature rows reach the driver.  With no trusted document at all,
    every text scores 0.5 and the model's ``trained`` is False.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    good, total = known.agg(F.count(F.when(F.col("quality") == 1, 1)), F.count(F.lit(1))).first()
    trusted = hashed_sample(known.where(F.col("quality") == 1), "doc_id", sample_size)
    anyone = hashed_sample(documents.where(~held_out(F.col("doc_id"))), "doc_id", sample_size)
    # Both samples hold at most sample_size ids, so they are safe to broadcast.
    chosen = trusted.withColumn("good", F.lit(True)).unionByName(anyone.withColumn("good", F.lit(False)))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")
    rows = texts.mapInArrow(_features_of, "good boolean, features binary").collect()
    features = np.frombuffer(b"".join(row.features for row in rows), np.float32).reshape(-1, N_FEATURES)
    is_good = np.array([row.good for row in rows], bool)
    if not is_good.any():
        blank = [np.zeros((N_FEATURES, 1)), np.zeros(1), np.zeros(1), np.zeros(1)]
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), blank, trained=False)
    prior = (good + 1) / (total + 2)
    return fit_positive_unlabelled(features[is_good], features[~is_good], prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of each whole text, 0 to 1, higher is better; a null text scores like an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = [text_features(text) for text in as_bytes(texts)]
        return pa.array(model.score(np.stack(features)) if features else np.zeros(0))

    return score(text)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of every document, from a model trained outside the held-out fold."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_quality_model(documents, labels)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
