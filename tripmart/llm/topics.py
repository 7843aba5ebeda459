"""Unsupervised topic clustering for an unlabelled corpus.

Each text is vectorised by signed feature hashing of its distinct long words. Vectors are
mean-centred per language, as the clusters would otherwise just be the languages, then clustered
with spherical k-means. All row processing runs in the JVM, and the texts are scanned once. The
vectors hold integers, so their sums and the resulting topics do not depend on partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import collection_literal, dot, let, unique_column_name
from tripmart.operators.frames import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    cut_lineage,
)

_AXES = 48
_SCALE = 1000

# Shorter words are mostly stop words, in any language.
_LONG_WORD = r"\p{L}{5,}+"


def text_key() -> Column:
    """Return the join key between documents and topics: a hash of `text` and `lang`."""
    return F.xxhash64("text", "lang").alias("text_key")


def learn_topics(docs: DataFrame, count: int = 6, passes: int = 6) -> DataFrame:
    """Cluster the documents and return a `topic` in [0, `count`) for each distinct `text_key`.

    Texts are used in full, and duplicates count once. Texts with no long word, including null and
    empty ones, are omitted. A null language forms its own group. Ties go to the lowest topic id.
    """
    vectors = _vectorise_documents(docs)
    topic = F.pmod("text_key", F.lit(count)).cast("int")
    for _ in range(passes):
        components = vectors.withColumn("topic", topic).select(
            "topic", F.posexplode("vector")
        )
        cluster_sums = np.zeros((count, _AXES))
        for topic_id, dim, total in (
            components.groupBy("topic", "pos").sum("col").collect()
        ):
            cluster_sums[topic_id, dim] = total
        if cluster_sums.any():
            topic = _nearest(cluster_sums[cluster_sums.any(axis=1)])
    return cut_lineage(vectors.select("text_key", topic.alias("topic")))


def with_topics(
    df: DataFrame, topics: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Left join the `topic` from `learn_topics` onto `df`. `join_key` defaults to `text_key()`."""
    key_column = unique_column_name(df, "topic_key")
    topic_lookup = broadcast_if_small(topics.withColumnRenamed("text_key", key_column))
    join_condition = (text_key() if join_key is None else join_key) == F.col(key_column)
    return df.drop("topic").join(topic_lookup, join_condition, "left").drop(key_column)


def _vectorise_documents(docs: DataFrame) -> DataFrame:
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_LONG_WORD), 0)
    )
    keyed_docs = docs.select(text_key(), F.xxhash64("lang").alias("language"), "text")
    doc_words = keyed_docs.select(
        "text_key", "language", F.explode(words).alias("word")
    )
    doc_words = doc_words.withColumn("hash", F.xxhash64("word")).selectExpr(
        "text_key",
        "language",
        f"pmod(hash, {_AXES}) AS axis",
        "if(hash < 0, -1, 1) AS sign",
    )
    sums_sql = ", ".join(f"sum(if(axis = {dim}, sign, 0))" for dim in range(_AXES))
    raw_vectors = doc_words.groupBy("text_key", "language").agg(
        F.expr(f"array({sums_sql}) AS vector")
    )
    vector = F.col("vector")
    scale = _SCALE / F.sqrt(F.greatest(dot(vector, vector), F.lit(1)))
    normalised = let(
        scale,
        lambda factor: F.transform(vector, lambda value: (value * factor).cast("int")),
    )
    normalised_vectors = cut_lineage(raw_vectors.withColumn("vector", normalised))

    components = normalised_vectors.select("language", F.posexplode(vector)).groupBy(
        "language", "pos"
    )
    components = components.agg(F.expr("int(sum(col) div count(*)) AS mean"))
    mean_vector = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
        "mean"
    )
    language_means = cut_lineage(components.groupBy("language").agg(mean_vector))
    if language_means.count() * _AXES <= BROADCAST_ROW_LIMIT:
        language_means = F.broadcast(language_means)
    centred = F.zip_with(vector, "mean", lambda value, mean: value - mean).alias(
        "vector"
    )
    return cut_lineage(
        normalised_vectors.join(language_means, "language").select("text_key", centred)
    )


def _nearest(centroids: np.ndarray) -> Column:
    """Return the index of the centroid with the highest cosine similarity to `vector`."""
    unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    similarities = F.transform(
        collection_literal(unit_centroids.tolist(), "array<array<double>>"),
        lambda centroid: dot(F.col("vector"), centroid),
    )
    return let(
        similarities,
        lambda scores: F.array_position(scores, F.array_max(scores)).cast("int") - 1,
    )
