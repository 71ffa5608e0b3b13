"""Document quality classifier: a linear support vector machine (SVM) on naive Bayes features.

N-gram indicators are scaled by their log-count ratio between the classes (Wang and Manning,
"Baselines and Bigrams", 2012), and the hinge loss is minimised by dual coordinate descent (Hsieh
et al., 2008). A sigmoid fitted to cross-validated margins converts margins to probabilities. The
model is fitted on a bounded sample of labelled documents; scoring is one pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, size, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from storelens.llm.workers import map_texts

FEATURE_BITS = 20
NUM_FEATURES = 2**FEATURE_BITS
CALIBRATION_FOLDS = 3

# 2**64 divided by the golden ratio, the usual multiplier for mixing hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Word shapes map A-Z to "A", digits to "0", and a-z and non-ASCII bytes to "a".
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualityModel:
    """Linear model with ``NUM_FEATURES`` hashed n-gram weights and a bias."""

    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        """Return the decision value for the L2-normalised indicator vector of ``features``."""
        return float(self.weights[features].sum() * _l2_scale(features) + self.bias)


def ngram_features(text: bytes) -> np.ndarray:
    """Return the distinct hashed unigrams and bigrams of the text's words and word shapes.

    Shapes such as ``AAAA!!`` let the model generalise to words not seen in training. A word that
    repeats the previous word gets a separate shape hash.
    """
    word_hashes, shape_hashes = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, variant.split()), np.uint64)
        for variant in (text, text.translate(_CHAR_SHAPE_TABLE))
    )
    shape_hashes[1:] ^= (word_hashes[1:] == word_hashes[:-1]) * _HASH_MULTIPLIER
    bigrams = [
        tokens[:-1] * _HASH_MULTIPLIER + tokens[1:]
        for tokens in (word_hashes, shape_hashes)
    ]
    hashes = np.concatenate([word_hashes, shape_hashes, *bigrams]) >> np.uint64(
        64 - FEATURE_BITS
    )
    sorted_ids = np.sort(hashes.astype(np.int32))
    return np.concatenate(
        [sorted_ids[:1], sorted_ids[1:][sorted_ids[1:] != sorted_ids[:-1]]]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 10_000,
    max_indicators: int = 20_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Fit the model on a hash-based sample of the documents labelled 0 or 1 in ``labels``.

    The sample is capped at ``max_examples`` full documents and ``max_indicators`` total features,
    which bounds the data collected to the driver. Null keys and labels are ignored. Duplicate keys
    become one example with the majority label (ties resolve to 1). With fewer than two classes,
    every score is the smoothed fraction of positive examples.
    """
    hash_order = [xxhash64("key"), col("key")]
    sampled_labels = (
        labels.select(col(key).alias("key"), col(label).cast("int").alias("label"))
        .dropna()
        .groupBy("key")
        .agg((avg("label") >= 0.5).alias("good"))
        .orderBy(*hash_order)
        .limit(max_examples)
    )
    features = map_texts(
        docs.sparkSession, ngram_features, ArrayType(IntegerType()), col("text")
    )
    sample = (
        docs.select(col(key).alias("key"), col(text).alias("text"))
        .join(broadcast(sampled_labels), "key")
        .select("key", "good", features.alias("features"))
        .groupBy("key", "good")
        .agg(F.max("features").alias("features"))
        .withColumn("so_far", F.sum(size("features")).over(Window.orderBy(*hash_order)))
        .filter(col("so_far") <= max_indicators)
        .orderBy(*hash_order)
        .toArrow()
    )
    examples = [row.values.to_numpy() for row in sample["features"]]
    return fit_calibrated(examples, np.array(sample["good"].to_pylist(), bool), cost)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and ``predicted`` (0 or 1).

    Scores depend only on the text, so duplicates get identical scores. Null or empty text is scored
    by the bias alone. ``threshold`` is inclusive. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_probability(data: bytes) -> float:
        return float(_sigmoid(broadcast_model.value.margin(ngram_features(data))))

    score = map_texts(docs.sparkSession, predict_probability, DoubleType(), col(text))
    predicted = (col("score") >= threshold).cast("int")
    return docs.withColumn("score", score).withColumn("predicted", predicted)


def fit_calibrated(
    examples: Sequence[np.ndarray], good: np.ndarray, cost: float
) -> QualityModel:
    """Fit a linear SVM and calibrate it so that its margins are log odds."""
    if good.all() or not good.any():
        odds = (good.sum() + 1) / ((~good).sum() + 1)
        return QualityModel(np.zeros(NUM_FEATURES, np.float32), float(np.log(odds)))
    folds = np.where(good, good.cumsum(), (~good).cumsum()) % CALIBRATION_FOLDS
    margins = np.zeros(len(good))
    for fold in range(CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        model = fit_linear_svm(
            [examples[i] for i in train_indices], good[train_indices], cost
        )
        for i in np.flatnonzero(folds == fold):
            margins[i] = model.margin(examples[i])
    slope, intercept = _fit_sigmoid(margins, good)
    model = fit_linear_svm(examples, good, cost)
    return QualityModel(
        (slope * model.weights).astype(np.float32), slope * model.bias + intercept
    )


def log_count_ratios(examples: Sequence[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in positive vs negative examples.

    Two pseudo-counts are split between the classes in proportion to their size, so an unseen
    feature has a log ratio of zero regardless of class imbalance.
    """
    counts = np.zeros((2, NUM_FEATURES))
    for features, is_good in zip(examples, good, strict=True):
        counts[int(is_good), features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freq, positive_freq = counts / totals + 2 / totals.sum()
    return np.log(positive_freq / negative_freq)


def fit_linear_svm(
    examples: Sequence[np.ndarray],
    good: np.ndarray,
    cost: float,
    tolerance: float = 0.1,
    max_passes: int = 100,
) -> QualityModel:
    """Minimise |w|² / 2 + cost × hinge loss by dual coordinate descent with exact steps.

    Stops when no projected gradient exceeds ``tolerance``, or after ``max_passes`` passes.
    """
    ratios = log_count_ratios(examples, good)
    vectors = [
        (ratios[example] * _l2_scale(example)).astype(np.float32)
        for example in examples
    ]
    signs = np.where(good, 1.0, -1.0).tolist()
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features = examples[i]
            vector = vectors[i]
            sign = signs[i]
            dual = duals[i]
            gradient = sign * (float(weights.take(features) @ vector) + bias) - 1
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                continue
            max_gradient = max(max_gradient, abs(gradient))
            duals[i] = min(max(dual - gradient / (float(vector @ vector) + 1), 0), cost)
            step = (duals[i] - dual) * sign
            weights[features] += step * vector
            bias += step
        if max_gradient <= tolerance:
            break
    return QualityModel(weights * ratios, bias)


def _fit_sigmoid(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept (margins to log odds), regularised towards (1, 0)."""
    targets = np.where(
        good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian so that updates cannot overshoot.
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    params = prior.copy()
    for _ in range(2000):
        params -= inv_hessian_bound @ (
            design.T @ (_sigmoid(design @ params) - targets) + params - prior
        )
    return float(params[0]), float(params[1])


def _sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def _l2_scale(features: np.ndarray) -> float:
    return max(len(features), 1) ** -0.5
