"""Logistic regression on hashed text features, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). The labelled sample is partitioned into shards of
bounded size, one task trains a model on each shard, and Spark averages the weights. Scoring is a
sparse dot product on each executor and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import tokens
from tripmart.operators.frames import broadcast_if_small, cut_lineage

FEATURE_BITS = 20
FEATURE_COUNT = 1 << FEATURE_BITS

# Maximum number of labelled documents used to train a classifier.
SAMPLE_LIMIT = 20_000

_SHARD_ROWS = 2_500
_SHARD_BYTES = 16 << 20
_BIAS_INDEX = FEATURE_COUNT


class SparseRows(NamedTuple):
    """A sparse feature matrix in COO format, sorted by row, with unique (row, feature) pairs."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


Featuriser = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters.

    The per-feature learning rate is `alpha` / (`beta` + the L2 norm of its past gradients).
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int = 8


@dataclass(frozen=True)
class Classifier:
    """A featuriser and its trained weights. The last weight is the bias."""

    featurise: Featuriser
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Null text is treated as empty."""

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            margins = [np.zeros(0)]
            for chunk in tokens.chunks(texts):
                rows, features, values = self.featurise(chunk)
                margins.append(
                    np.bincount(rows, self.weights[features] * values, len(chunk))
                )
            return pa.array(
                _sigmoid(np.concatenate(margins) + self.weights[_BIAS_INDEX])
            )

        return scores(text)


def count_features(rows: np.ndarray, features: np.ndarray) -> SparseRows:
    """Count the occurrences of each feature in each row.

    Pairs are packed into uint32 keys. One chunk's row indices fit in the bits above `FEATURE_BITS`.
    """
    packed = rows.astype(np.uint32) << np.uint32(FEATURE_BITS) | features.astype(
        np.uint32
    )
    keys, counts = np.unique(packed, return_counts=True)
    return SparseRows(keys >> FEATURE_BITS, keys & (FEATURE_COUNT - 1), counts)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_LIMIT
) -> DataFrame:
    """Sample up to `limit` labelled documents, returning `text`, `label` and a hash-based `order`.

    Sampling is deterministic. Rows of `labels` with a null `doc_id` or `label` are dropped, and
    multiple labels for one id are averaged. If an id has multiple texts, the minimum is used.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sampled = (
        mean_labels.withColumn("order", F.xxhash64("doc_id"))
        .orderBy("order")
        .limit(limit)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(cut_lineage(sampled)), "doc_id"
    )
    return cut_lineage(texts.groupBy("order", "label").agg(F.min("text").alias("text")))


def fit(sample: DataFrame, featurise: Featuriser, params: FtrlParams) -> Classifier:
    """Train a classifier on a `labelled_sample`. If the sample is empty, every text scores 0.5."""
    row_count, total_bytes = sample.select(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_shards = math.ceil(
        max(row_count / _SHARD_ROWS, (total_bytes or 0) / _SHARD_BYTES, 1)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = _train_ftrl(shard.sort_by("order"), featurise, params)
        nonzero = np.flatnonzero(weights)
        return pa.table({"feature": nonzero, "weight": weights[nonzero] / num_shards})

    shards = sample.withColumn("shard", F.pmod("order", F.lit(num_shards))).groupBy(
        "shard"
    )
    shard_weights = shards.applyInArrow(train_shard, "feature long, weight double")
    mean_weights = (
        shard_weights.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(FEATURE_COUNT + 1, np.float32)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return Classifier(featurise, weights)


def _build_examples(
    texts: pa.ChunkedArray, featurise: Featuriser
) -> list[tuple[np.ndarray, np.ndarray]]:
    examples = []
    for chunk in tokens.chunks(texts):
        rows, features, values = featurise(chunk)
        row_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        examples += [
            (
                np.append(features[start:end], _BIAS_INDEX),
                np.append(values[start:end], 1.0),
            )
            for start, end in zip(row_offsets, row_offsets[1:])
        ]
    return examples


def _train_ftrl(
    shard: pa.Table, featurise: Featuriser, params: FtrlParams
) -> np.ndarray:
    def compute_weights(z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - params.l1, 0)
        return -soft_thresholded / ((params.beta + norm) / params.alpha + params.l2)

    examples = list(
        zip(_build_examples(shard["text"], featurise), shard["label"].to_numpy())
    )
    z_accumulators, gradient_norms = np.zeros((2, FEATURE_COUNT + 1))
    for _ in range(params.epochs):
        for (features, values), label in examples:
            z, norm = z_accumulators[features], gradient_norms[features]
            weights = compute_weights(z, norm)
            gradient = (_sigmoid(weights @ values) - label) * values
            new_norm = np.sqrt(norm * norm + gradient * gradient)
            z_accumulators[features] = (
                z + gradient - (new_norm - norm) / params.alpha * weights
            )
            gradient_norms[features] = new_norm
    return compute_weights(z_accumulators, gradient_norms)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
