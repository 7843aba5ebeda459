"""A quality classifier: logistic regression on hashed word unigrams and bigrams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm import linear, tokens

FTRL = linear.FtrlParams(alpha=10.0, beta=0.1, l1=0.2, l2=0.001)

# Sentinel hash for a word that repeats the previous one, so all such repeats share one feature.
_REPEAT = np.uint64(0x5BD1E9955BD1E995)


def train(
    docs: DataFrame, labels: DataFrame, sample_limit: int = linear.SAMPLE_LIMIT
) -> linear.Classifier:
    """Train on at most `sample_limit` labels (`doc_id`, `label`), where 1 means good quality.

    Features come from the text only. A text that is null or has no words is scored by the bias
    alone. See `linear.labelled_sample` for how null and duplicate labels are handled.
    """
    return linear.fit(
        linear.labelled_sample(docs, labels, sample_limit), word_features, FTRL
    )


def word_features(texts: pa.Array) -> linear.SparseRows:
    """Return the square root of each n-gram's relative frequency in its text.

    Relative frequencies keep length alone from affecting the score. Case is preserved and
    punctuation is tokenised, because both are strong signals of low-quality text.
    """
    rows, words = tokens.words(texts, split_symbols=True)
    words[1:][(words[1:] == words[:-1]) & (rows[1:] == rows[:-1])] = _REPEAT
    bigram_rows, bigrams = tokens.ngrams(rows, words, 2)
    all_rows = np.concatenate([rows, bigram_rows])
    feature_ids = np.concatenate([words, bigrams]) >> np.uint64(
        64 - linear.FEATURE_BITS
    )
    counts = linear.count_features(all_rows, feature_ids)
    return counts._replace(
        values=np.sqrt(counts.values / np.bincount(all_rows)[counts.rows])
    )
