"""Queries that run each corpus operator on a full table with production settings.

The data directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality, toxic) for a subset of them, `embeddings` (vec_id, embedding), `pages` (page_id, url, html)
and `benchmark` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    embedding_duplicates,
    linear,
    main_text,
    mixing,
    near_duplicates,
    page_layouts,
    personal_data,
    pieces,
    quality,
    resampling,
    sanitisation,
    sharding,
    topics,
    toxicity,
)
from tripmart.llm.columns import text_or_empty
from tripmart.llm.piece_model import PieceModel
from tripmart.operators.frames import cut_lineage
from tripmart.sources.datasets import read_table
from tripmart.sources.filesystem import create_scratch_folder

SHARD_COUNT = 40

# Documents scoring at or above this threshold are assigned label 1.
SCORE_THRESHOLD = 0.3

MIX_TOKEN_SHARE = 0.6
MIX_LANGUAGES = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12, mixing.OTHER: 0.02}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def mixture_features(docs: DataFrame, learned_topics: DataFrame) -> DataFrame:
    """Return the per-document features needed for data mixing, without the text."""
    n_tokens = mixing.word_count().alias("n_tokens")
    uniform_draw = mixing.uniform_draw().alias("lot")
    features = docs.select(
        "doc_id", "source", "lang", n_tokens, uniform_draw, topics.text_key()
    )
    return cut_lineage(topics.with_topics(features, learned_topics, F.col("text_key")))


def fit_training_mixture(features: DataFrame) -> mixing.Mixture:
    """Fit a mixture with fixed language shares, equal source shares and a mild rare-topic boost."""
    margins = [
        mixing.Margin(F.col("topic"), exponent=0.9),
        mixing.Margin(F.col("lang"), weights=MIX_LANGUAGES),
        mixing.Margin(F.col("source"), exponent=0.0),
    ]
    return mixing.calibrate(features, margins, MIX_TOKEN_SHARE, F.col("n_tokens"))


def train_quality_classifier(spark: SparkSession, data_dir: str) -> linear.Classifier:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = _training_labels(spark, data_dir, "quality", _is_quality_holdout())
    return quality.train(documents(spark, data_dir), labels)


def tokenise_documents(docs: DataFrame) -> DataFrame:
    """Return each document's `token_ids` and whether they decode back to the original text."""
    encoded = pieces.encode(
        docs.select("doc_id", "text"), PieceModel.load(), verify=True
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "round_trips")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every document with SentencePiece and verify the round trip."""
    return tokenise_documents(documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards of near-equal byte size, and a `slot` within it."""
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs = documents(spark, data_dir).select("doc_id", "text", checksum)
    return sharding.shard_documents(
        docs, SHARD_COUNT, create_scratch_folder(spark)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data by kind, along with the terms that could reveal it.

    `base_sha256` hashes only the detector spans; `spans` also includes the revealing terms.
    """
    annotated = sanitisation.with_spans(
        documents(spark, data_dir).select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = [detector.kind for detector in personal_data.DETECTORS]
    return annotated.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(sanitisation.TERM_KIND)).cast("long").alias("n_term"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability and whether it is sampled into the mixture."""
    docs = documents(spark, data_dir)
    features = mixture_features(docs, topics.learn_topics(docs))
    annotated = fit_training_mixture(features).annotate(features, lot=F.col("lot"))
    return annotated.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical copy."""
    clusters = near_duplicates.with_duplicate_classes(
        documents(spark, data_dir).select("doc_id", "text")
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("class_id"))
    return clusters.select("doc_id", "class_id", is_canonical.alias("kept"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, with a 20% holdout."""
    classifier = train_quality_classifier(spark, data_dir)
    return _score_documents(
        documents(spark, data_dir), classifier, _is_quality_holdout()
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95 and its connected component."""
    return embedding_duplicates.link_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, with a 25% holdout."""
    docs = documents(spark, data_dir)
    is_holdout = _is_in_fold(2, of=4)
    classifier = toxicity.train(
        docs, _training_labels(spark, data_dir, "toxic", is_holdout)
    )
    return _score_documents(docs, classifier, is_holdout)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark texts and rank the sampled 5%."""
    target = read_table(spark, data_dir, "benchmark")
    ranked = resampling.resample(documents(spark, data_dir), target)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page using an extractor trained on synthetic layouts."""
    extractor = main_text.train(page_layouts.generate_synthetic_pages(spark))
    pages = main_text.with_main_text(read_table(spark, data_dir, "pages"), extractor)
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _is_in_fold(0, of=5)


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~is_holdout)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _score_documents(
    docs: DataFrame, classifier: linear.Classifier, is_holdout: Column
) -> DataFrame:
    score = classifier.score(F.col("text")).alias("score")
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
