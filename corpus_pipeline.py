"""Five-stage pipeline that converts raw documents into token ids for a training corpus.

Each stage takes (spark, docs, data directory) and processes the full output of the previous stage.
Empty input produces empty output, and texts are never truncated. Every stage except the last
preserves its input columns. Extra columns pass through unchanged, even if their names collide with
intermediate columns; only the last stage drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import near_duplicates, queries, sanitisation, topics
from tripmart.sources.filesystem import create_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    Null text is scored as an empty string, and duplicate rows get the same result.
    """
    score = queries.train_quality_classifier(spark, sf_dir).score(F.col("text"))
    return docs.filter(score >= queries.SCORE_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster, breaking ties by hash.

    Identical rows share a cluster. Null and blank texts together form a single cluster.
    """
    return near_duplicates.deduplicate(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. No rows are dropped, and null text stays null."""
    masked_df = sanitisation.sanitise(docs)
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target proportions of sources, languages and topics learned from `docs`.

    A null source or language is its own category, as are texts with no topic (including null and
    empty texts). Duplicate rows are either all kept or all dropped.
    """
    topic_model = topics.learn_topics(docs)
    mixture = queries.fit_training_mixture(queries.mixture_features(docs, topic_model))
    packed_df = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("row")
    )
    return mixture.sample(topics.with_topics(packed_df, topic_model)).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, even duplicates, and verify by decoding. Null/empty text has no tokens."""
    return queries.tokenise_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each output to shared scratch storage."""
    scratch_dir = create_scratch_folder(spark)
    docs = queries.documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{stage_name}")
        docs = spark.read.parquet(f"{scratch_dir}/{stage_name}")
    return docs
