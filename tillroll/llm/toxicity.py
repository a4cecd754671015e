"""Toxicity filter using logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Per-feature learning rates let it learn a rare insult from a few examples, and L1
regularization zeroes almost all weights, so the model is small enough to ship with scoring tasks.

Null texts are treated as empty, and a text without words is scored by the bias alone. A model
trained without labels scores everything 0.5. Rows are deduplicated for training, not for scoring.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    hash_combine,
    sum_per_list,
    sigmoid,
    sizes_to_parent_indices,
    count_values_per_list,
)
from tillroll.llm.tables import sample_labelled_docs
from tillroll.llm.texts import (
    decode_characters,
    is_alphanumeric,
    map_texts,
    text_chunk_slices,
    extract_words,
)
from tillroll.storage import materialize

THRESHOLD = 0.7

# Unigrams and word pairs are hashed into separate ranges of this many bits. The bias index is last.
_BITS = 22
_PAIRS = 1 << _BITS
_BIAS = 2 * _PAIRS

# Word pairs are bigrams, plus skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)

# Pairs are down-weighted, so L1 keeps a pair only when its unigrams don't explain the label.
_PAIR_VALUE = 0.25

# Length normalization: unigrams have value 1 in a text with this many features, less in longer ones.
_TYPICAL_FEATURE_COUNT = 400


@dataclass
class ToxicityModel:
    """Sparse model of feature indices and their weights. The hash range bounds its size."""

    features: np.ndarray
    weights: np.ndarray

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a text scoring function that builds the dense weights on a task's first call."""
        dense_weights = None

        def score(texts: pa.Array) -> pa.Array:
            nonlocal dense_weights
            if dense_weights is None:
                dense_weights = np.zeros(_BIAS + 1, np.float32)
                dense_weights[self.features] = self.weights
            features, offsets = hashed_features(texts)
            terms = dense_weights[features] * _feature_values(
                features, np.diff(offsets)
            )
            return pa.array(
                sigmoid(
                    sum_per_list(terms.astype(np.float64), offsets)
                    + dense_weights[_BIAS]
                )
            )

        return score


class FtrlParams(NamedTuple):
    """FTRL hyperparameters, named as in the paper."""

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.001
    epochs: int = 6

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from adjusted gradient sums ``z`` and sums of squared gradients ``n``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    sample_size: int = 40_000,
    shard_bytes: int = 32 << 20,
    optimizer: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Fit a model to at most ``sample_size`` of the ``docs`` that have ``labels``.

    The sample is hash-partitioned into shards of about ``shard_bytes`` of text. Each shard is
    fitted in a task, and Spark averages the resulting sparse weights.
    """
    sample = sample_labelled_docs(docs, labels, label, sample_size).select(
        "text", "label"
    )
    sample = materialize(sample.distinct())
    num_examples, total_bytes = sample.selectExpr(
        "count(*)", "sum(octet_length(text) + 1)"
    ).first()
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)

    def fit_shard(shard: pa.Table) -> pa.Table:
        features, weights = _fit_shard(shard, optimizer)
        scaled_weights = weights.astype(np.float64) * len(shard) / num_examples
        return pa.table({"feature": features, "weight": scaled_weights})

    averaged = (
        sample.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight double")
        .groupBy("feature")
        .agg(F.sum("weight").cast("float").alias("weight"))
        .toArrow()
        .sort_by("feature")
    )
    return ToxicityModel(averaged["feature"].to_numpy(), averaged["weight"].to_numpy())


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Return the probability that ``text`` as a whole is toxic."""
    return map_texts(model.scorer(), text, "double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_score(model) < threshold)


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct unigram and word-pair feature indices, and their offsets."""
    words = extract_words(decode_characters(texts), is_alphanumeric)
    hashes = words.hashes
    text_indices = sizes_to_parent_indices(np.diff(words.offsets))
    unigrams = (hashes >> (64 - _BITS)).astype(np.int32)
    features = np.tile(unigrams, (1 + len(_PAIR_DISTANCES), 1))
    for row, gap in zip(features[1:], _PAIR_DISTANCES):
        pairs = _PAIRS + (
            hash_combine(hashes[:-gap] + gap, hashes[gap:]) >> (64 - _BITS)
        )
        np.copyto(
            row[:-gap],
            pairs.astype(np.int32),
            where=text_indices[:-gap] == text_indices[gap:],
        )
    distinct, _, offsets = count_values_per_list(
        features.T.ravel(), words.offsets * len(features)
    )
    return distinct, offsets


def _feature_values(features: np.ndarray, feature_counts: np.ndarray) -> np.ndarray:
    scales = (_TYPICAL_FEATURE_COUNT / np.maximum(feature_counts, 1)) ** 0.25
    values = np.where(features < _PAIRS, np.float32(1), np.float32(_PAIR_VALUE))
    return values * np.repeat(scales.astype(np.float32), feature_counts)


def _fit_shard(shard: pa.Table, optimizer: FtrlParams) -> tuple[np.ndarray, np.ndarray]:
    """Fit one shard and return its active features and weights, independent of row order."""
    labels, examples = shard["label"].to_pylist(), []
    for texts in shard["text"].chunks:
        for chunk_slice in text_chunk_slices(texts):
            features, offsets = hashed_features(texts[chunk_slice])
            examples += np.split(features, offsets[1:-1])
    sorted_indices = pc.sort_indices(
        shard, [("text", "ascending"), ("label", "ascending")]
    ).to_numpy()

    z, n = np.zeros((2, _BIAS + 1), np.float32)
    for epoch in range(optimizer.epochs):
        for i in np.random.default_rng(epoch).permutation(sorted_indices):
            text_features = examples[i]
            features = np.append(text_features, _BIAS)
            values = np.append(
                _feature_values(text_features, np.array([len(text_features)])),
                np.float32(1),
            )
            old_z, old_n = z[features], n[features]
            weights = optimizer.weights(old_z, old_n)
            gradient = np.float32(sigmoid(weights @ values) - labels[i]) * values
            n[features] = new_n = old_n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / optimizer.alpha
            z[features] = old_z + gradient - sigma * weights

    active = np.flatnonzero((z > optimizer.l1) | (z < -optimizer.l1))
    return active, optimizer.weights(z[active], n[active])
