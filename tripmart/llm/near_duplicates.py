"""Near-duplicate document detection using weighted Jaccard similarity of word shingles.

Exact duplicates are collapsed first. The BagMinHash signatures of the distinct texts are split
into LSH bands, and texts that share a bucket are verified against their full shingle bags. Only
those candidate texts are shuffled. A bucket with many dissimilar texts is first split by their
rarest shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import bag_minhash, linking, rare_shingles, tokens
from tripmart.llm.columns import unique_column_name, text_or_empty
from tripmart.operators.frames import broadcast_if_small, cut_lineage

# Shorter texts are counted as this many bytes, which bounds the number of rows per tile.
_MIN_SIZE = 8192


@dataclass(frozen=True)
class Settings:
    """LSH settings. The default bands miss about 1 in 20,000 pairs exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    block_size: int = linking.BLOCK_SIZE


def with_duplicate_classes(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Add `class_id`, the minimum document id in each connected component of near duplicates.

    Matching ignores case and whitespace. Null, empty and blank texts form one class, and a text
    shorter than a shingle only matches texts with the same words. Duplicate rows share a class.
    A row with a null id gets its class's id, which is null only if every id in the class is null.
    """
    key_col = unique_column_name(docs, "digest")
    min_id_col = unique_column_name(docs, "least_id")
    classes = broadcast_if_small(
        _find_duplicate_classes(docs, settings)
        .select("digest", "class_id")
        .toDF(key_col, min_id_col)
    )
    joined = docs.join(classes, _digest() == F.col(key_col), "left")
    return joined.withColumn("class_id", F.coalesce(min_id_col, "doc_id")).drop(
        key_col, min_id_col
    )


def deduplicate(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep exactly one row per duplicate class, choosing the lowest id and preserving all columns.

    See `with_duplicate_classes` for how classes are defined.
    """
    classes = _find_duplicate_classes(docs, settings)
    rows = docs.select(_digest().alias("digest"), F.struct("*").alias("row"))
    singletons = rows.join(
        broadcast_if_small(classes.select("digest")), "digest", "anti"
    )
    leaders = broadcast_if_small(
        classes.filter("is_leader").select("digest", "class_id")
    )
    leader_rows = rows.join(leaders, "digest").filter(
        F.col("row.doc_id").eqNullSafe(F.col("class_id"))
    )
    # Break ties on id and text by row hash, since some column types, such as maps, are not orderable.
    deduped = leader_rows.groupBy("digest").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return singletons.select("row.*").union(deduped.select("row.*"))


def _digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def _find_duplicate_classes(docs: DataFrame, settings: Settings) -> DataFrame:
    """Return `digest`, `class_id` and `is_leader` for each distinct text in a multi-row class."""
    rows = docs.select(
        "doc_id", _digest().alias("digest"), text_or_empty().alias("text")
    )
    signatures = rows.mapInArrow(
        partial(_compute_signatures, settings=settings),
        "doc_id long, digest binary, buckets array<long>, sketch binary",
    )
    distinct_texts = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("buckets", "sketch")),
    )
    texts = cut_lineage(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )

    def load_contents(nodes: DataFrame) -> DataFrame:
        requested = cut_lineage(
            texts.select("node", "digest", "sketch").join(nodes, "node")
        )
        matched = rows.join(
            broadcast_if_small(requested.select("digest")), "digest", "semi"
        )
        deduped = matched.groupBy("digest").agg(F.first("text").alias("text"))
        size = F.greatest(F.octet_length("text"), F.lit(_MIN_SIZE)).alias("size")
        return deduped.join(requested, "digest").select("node", size, "sketch", "text")

    buckets = texts.select("node", F.explode("buckets").alias("bucket"))
    matcher = partial(_BagMatcher, settings=settings)
    split_bucket = partial(
        rare_shingles.parts,
        shingle_words=settings.shingle_words,
        threshold=settings.threshold,
    )
    components = linking.link_buckets(
        buckets, load_contents, matcher, settings.block_size, split_bucket
    )
    members = cut_lineage(
        texts.select("node", "digest", "doc_id", "copies")
        .join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    leader = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias(
        "first"
    )
    leaders = members.groupBy("component").agg(leader, F.sum("copies").alias("rows"))
    leaders = linking.prepare_group_lookup(leaders.filter("rows > 1"))
    return cut_lineage(
        members.join(leaders, "component").select(
            "digest",
            F.col("first.doc_id").alias("class_id"),
            (F.col("digest") == F.col("first.digest")).alias("is_leader"),
        )
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], settings: Settings
) -> Iterator[pa.RecordBatch]:
    """Compute one LSH bucket per band and a sketch with one byte per signature component."""
    num_hashes = settings.bands * settings.band_rows
    for batch in batches:
        signatures = np.concatenate(
            [
                bag_minhash.compute_signatures(
                    bag_minhash.build_shingle_bags(chunk, settings.shingle_words),
                    num_hashes,
                )
                for chunk in tokens.chunks(batch["text"])
            ]
        )
        # Hash values never repeat across components, so the sum also distinguishes between bands.
        band_hashes = (
            signatures.reshape(len(batch), settings.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "digest": batch["digest"],
                "buckets": pa.array(list(band_hashes), pa.list_(pa.int64())),
                "sketch": pa.array(
                    [row.tobytes() for row in signatures.astype(np.uint8)]
                ),
            }
        )


class _BagMatcher:
    """Prefilters candidates by sketch, then verifies them against their full shingle bags.

    The prefilter cutoff is five standard errors below the similarity threshold.
    """

    def __init__(self, tile: pa.Table, settings: Settings):
        self._tile, self._settings = tile, settings
        sketches = b"".join(tile["sketch"].to_pylist())
        self._sketches = np.frombuffer(sketches, np.uint8).reshape(len(tile), -1)
        size = self._sketches.shape[1]
        threshold = settings.threshold
        self._least_agreement = size * threshold - 5 * math.sqrt(
            size * threshold * (1 - threshold)
        )

    @cached_property
    def _bags(self) -> list[bag_minhash.Bag]:
        chunks = tokens.chunks(self._tile["text"])
        width = self._settings.shingle_words
        return [
            bag
            for chunk in chunks
            for bag in bag_minhash.build_shingle_bags(chunk, width).split()
        ]

    def screen(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        match_counts = (self._sketches[candidates] == self._sketches[probe]).sum(axis=1)
        order = np.argsort(-match_counts, kind="stable")
        return candidates[order[match_counts[order] >= self._least_agreement]]

    def confirm(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        bags = [self._bags[candidate] for candidate in candidates]
        similarities = bag_minhash.weighted_jaccard(self._bags[probe], bags)
        return candidates[similarities >= self._settings.threshold]
