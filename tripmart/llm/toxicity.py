"""A toxicity classifier on character n-grams, scaled as in Wang and Manning (2012).

Each feature is an n-gram's naive Bayes log-count ratio times a term-frequency weight. The weight
has a constant presence term, so that an insult counts even in a very long text, plus a term that
grows with the n-gram's rate, which distinguishes repeated from incidental use.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import linear, tokens

NGRAM_SIZES = range(4, 9)
FTRL = linear.FtrlParams(alpha=0.1, beta=1.0, l1=1.0, l2=1.0)

# Minimum G statistic for an n-gram to be selected as a feature (a p-value of about 0.0001).
MIN_EVIDENCE = 15.0

_PRESENCE_WEIGHT = 0.3
# Rates are per `_RATE_UNIT` characters. Lengths are padded to avoid huge rates in very short texts.
_RATE_UNIT = 2000
_PADDING = 300

_MULTIPLIER = np.uint32(0x9E3779B1)


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: int = linear.SAMPLE_LIMIT,
    min_evidence: float = MIN_EVIDENCE,
) -> linear.Classifier:
    """Train on at most `sample_limit` of the labels (`doc_id`, `label`), where 1 is toxic.

    Features come from the text only and are case-insensitive. Null or empty text is scored by the
    bias alone. See `linear.labelled_sample` for how null and duplicate labels are handled.
    """
    sample = linear.labelled_sample(docs, labels, sample_limit)
    ratios = log_count_ratios(sample, min_evidence)
    return linear.fit(sample, partial(scaled_ngrams, ratios=ratios), FTRL)


def log_count_ratios(
    sample: DataFrame, min_evidence: float = MIN_EVIDENCE
) -> np.ndarray:
    """Return each feature's log-count ratio between toxic and clean texts.

    Features with a G statistic below `min_evidence` get 0: a long text contains thousands of rare
    n-grams, whose noisy ratios would together outweigh the real signal.
    """
    ratios = np.zeros(linear.FEATURE_COUNT, np.float32)
    total_toxic, total_clean = sample.select(
        F.sum("label"), F.sum(1 - F.col("label"))
    ).first()
    if not total_toxic or not total_clean:
        return ratios
    counts = sample.mapInArrow(
        _count_document_frequencies, "feature long, toxic double, clean double"
    )
    counts = counts.groupBy("feature").agg(
        *(F.sum(c).alias(c) for c in ("toxic", "clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    # Additive smoothing with one pseudocount, split according to the class priors.
    toxic_prior = total_toxic / (total_toxic + total_clean)
    ratio = F.log(
        ((toxic + toxic_prior) / total_toxic)
        / ((clean + 1 - toxic_prior) / total_clean)
    )
    absence_deviance = _deviance(total_toxic - toxic, total_clean - clean, toxic_prior)
    g_statistic = _deviance(toxic, clean, toxic_prior) + absence_deviance
    selected = (
        counts.filter(g_statistic >= min_evidence)
        .select("feature", ratio.alias("ratio"))
        .toArrow()
    )
    ratios[selected["feature"].to_numpy()] = selected["ratio"].to_numpy()
    return ratios


def scaled_ngrams(texts: pa.Array, ratios: np.ndarray) -> linear.SparseRows:
    rows, features, counts = _ngrams(texts, is_used=ratios != 0)
    rates = counts * _RATE_UNIT / (pc.utf8_length(texts).to_numpy()[rows] + _PADDING)
    return linear.SparseRows(
        rows, features, ratios[features] * (_PRESENCE_WEIGHT + np.log1p(rates))
    )


def _ngrams(texts: pa.Array, is_used: np.ndarray) -> linear.SparseRows:
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_by_offset = np.repeat(
        np.arange(len(padded), dtype=np.uint32), [len(text) for text in padded]
    )
    rows, features = [], []
    hashes = (code_points + np.uint32(1)) * _MULTIPLIER
    for size in range(2, NGRAM_SIZES.stop):
        hashes = hashes[:-1]
        hashes = (
            (hashes ^ (hashes >> np.uint32(15))) + code_points[size - 1 :]
        ) * _MULTIPLIER
        if size in NGRAM_SIZES:
            feature_ids = hashes >> np.uint32(32 - linear.FEATURE_BITS)
            starts = np.flatnonzero(is_used.take(feature_ids))
            starts = starts[row_by_offset[starts] == row_by_offset[starts + size - 1]]
            rows.append(row_by_offset[starts])
            features.append(feature_ids[starts])
    return linear.count_features(np.concatenate(rows), np.concatenate(features))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    toxic_counts, doc_counts = np.zeros((2, linear.FEATURE_COUNT))
    all_features_mask = np.ones(linear.FEATURE_COUNT, bool)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for chunk in tokens.chunks(batch["text"]):
            rows, features, _ = _ngrams(chunk, all_features_mask)
            np.add.at(toxic_counts, features, labels[rows])
            np.add.at(doc_counts, features, 1.0)
            labels = labels[len(chunk) :]
    seen = np.flatnonzero(doc_counts)
    yield pa.record_batch(
        {
            "feature": seen,
            "toxic": toxic_counts[seen],
            "clean": (doc_counts - toxic_counts)[seen],
        }
    )


def _deviance(toxic: Column, clean: Column, share: float) -> Column:
    """Return one row's contribution to the G statistic of a 2x2 contingency table."""

    def cell_term(observed: Column, expected_share: float) -> Column:
        expected = (toxic + clean) * expected_share
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    return 2 * (cell_term(toxic, share) + cell_term(clean, 1 - share))
