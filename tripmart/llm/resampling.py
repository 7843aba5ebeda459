"""Select documents similar to a target dataset using importance resampling (Xie et al., 2023).

The corpus and the target are each modelled as a distribution over hashed word n-grams. A document's
weight is its log-likelihood ratio under the two. Adding Gumbel noise and taking the top scores
samples documents in proportion to the likelihood ratio, without replacement. Log values are stored
as integer thousandths, so sums do not depend on aggregation order.

Texts are scanned twice, for counts and then weights, and are never shuffled. N-gram strings are
never materialised: each checksum is computed incrementally from that of the (n-1)-gram prefix.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, repeat
from operator import mod
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.ordering import add_row_index
from tripmart.operators.frames import cut_lineage

_LOG_SCALE = 1000

# Words consist of digits, letters and non-ASCII bytes. All other bytes are treated as spaces.
_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

# Longer texts are split into words one chunk at a time to bound memory usage.
CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class Settings:
    """Resampling settings.

    The sample size is `share` of the documents with at least `least_words` words, rounded down.
    """

    share: Fraction = Fraction(5, 100)
    least_words: int = 20
    longest_ngram: int = 3
    buckets: int = 10_000
    seed: int = 42


def resample(
    docs: DataFrame, target: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` for each document.

    Sampled documents are ranked from 1 by descending score, with ties broken by ascending id. All
    others have a null rank. Null or empty text has no features and weight 0; long text is not
    truncated. Duplicate rows are counted separately and get consecutive ranks. Rows with a null id
    have a null score and are excluded from sampling. An empty target is treated as the uniform
    distribution, and empty `docs` produce no rows. Other columns are ignored.
    """
    log_ratios = bucket_log_ratios(
        bucket_counts(docs, settings), bucket_counts(target, settings)
    )
    score = F.col("weight") + _gumbel_noise(settings.seed)
    scored = cut_lineage(
        compute_importance_weights(docs, log_ratios, settings).withColumn(
            "score", score
        )
    )

    is_eligible = (F.col("n_words") >= settings.least_words) & F.col(
        "doc_id"
    ).isNotNull()
    ranked, n_eligible = add_row_index(
        scored.filter(is_eligible), "rank", F.desc("score"), "doc_id"
    )
    rank = F.when(
        F.col("rank") < math.floor(settings.share * n_eligible), F.col("rank") + 1
    )
    ineligible = scored.filter(~is_eligible)
    return ranked.withColumn("rank", rank).unionByName(
        ineligible, allowMissingColumns=True
    )


def sample_documents(
    docs: DataFrame, target: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Filter `docs` to the ids sampled by `resample`, preserving all columns."""
    sampled = resample(docs, target, settings).dropna(subset="rank")
    return docs.join(sampled.select("doc_id"), "doc_id", "semi")


def bucket_counts(texts: DataFrame, settings: Settings = Settings()) -> list[int]:
    """Count features per hash bucket across all texts. Each task emits one row per bucket seen."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                for _, buckets in _extract_features(text.as_py(), settings):
                    counts.update(buckets)
        columns = (
            pa.array(values, pa.int64()) for values in (counts.keys(), counts.values())
        )
        yield pa.record_batch(list(columns), names=["bucket", "features"])

    partial_counts = texts.select(_utf8()).mapInArrow(
        count_partition, "bucket long, features long"
    )
    totals = dict(partial_counts.groupBy("bucket").sum("features").collect())
    return [totals.get(bucket, 0) for bucket in range(settings.buckets)]


def bucket_log_ratios(corpus: Sequence[int], target: Sequence[int]) -> list[int]:
    """Return each bucket's scaled target-to-corpus log ratio, with add-one smoothing."""
    corpus_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (corpus, target)
    )
    return [
        math.floor(
            _LOG_SCALE
            * math.log((n_target + 1) * corpus_total / ((n_corpus + 1) * target_total))
        )
        for n_corpus, n_target in zip(corpus, target, strict=True)
    ]


def compute_importance_weights(
    docs: DataFrame, log_ratios: Sequence[int], settings: Settings = Settings()
) -> DataFrame:
    """Return each document's `n_words`, `n_features` and `weight` (sum of feature log ratios)."""

    def compute_text_stats(text: bytes | None) -> tuple[int, int, int]:
        n_words = n_features = weight = 0
        for n_chunk_words, buckets in _extract_features(text, settings):
            n_words += n_chunk_words
            n_features += len(buckets)
            weight += sum(map(log_ratios.__getitem__, buckets))
        return n_words, n_features, weight

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = zip(*(compute_text_stats(text.as_py()) for text in batch["text"]))
            arrays = [
                batch["doc_id"],
                *(pa.array(values, pa.int64()) for values in columns),
            ]
            yield pa.record_batch(
                arrays, names=["doc_id", "n_words", "n_features", "weight"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), _utf8())
    return texts.mapInArrow(
        compute_weights, "doc_id long, n_words long, n_features long, weight long"
    )


def _utf8() -> Column:
    return F.col("text").cast("binary").alias("text")


def _extract_features(
    text: bytes | None, settings: Settings
) -> Iterator[tuple[int, list[int]]]:
    """Yield each chunk's word count and the hash buckets of the n-grams that end in it."""
    # Checksums of the last 1, 2, ... words before the current chunk, where that many words exist.
    carryover: list[list[int]] = [[] for _ in range(settings.longest_ngram - 1)]
    for words in _iter_word_chunks((text or b"").translate(_NORMALISATION_TABLE)):
        space_prefixed = [b" " + word for word in words]
        ngram_hashes = [list(map(crc32, words))]
        for i, previous_hashes in enumerate(carryover):
            prefix_hashes = previous_hashes + ngram_hashes[-1]
            seeds, carryover[i] = prefix_hashes[:-1], prefix_hashes[-1:]
            ngram_hashes.append(
                list(map(crc32, space_prefixed[len(words) - len(seeds) :], seeds))
            )
        yield len(words), list(map(mod, chain(*ngram_hashes), repeat(settings.buckets)))


def _iter_word_chunks(normalised_text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(normalised_text):
        end = normalised_text.find(b" ", start + CHUNK_BYTES) + 1 or len(
            normalised_text
        )
        yield normalised_text[start:end].split()
        start = end


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and `doc_id` only, so that sampling is reproducible."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_LOG_SCALE * F.log(-F.log(uniform)))
