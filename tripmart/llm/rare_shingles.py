"""Exact prefix filtering for texts that overlap heavily but do not match, such as templated pages.

Shingles are ordered globally by frequency, rarest first. The overlap of two bags is bounded by the
size of either suffix starting at their first common shingle. If they meet the threshold, that
shingle must therefore be in a short prefix of the larger bag and an even shorter prefix of the
smaller (Xiao et al., 2008). Template shingles sort last, so they never appear in the prefix of a
page with enough unique text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm import bag_minhash, linking, tokens
from tripmart.operators.frames import cut_lineage

# Prevents floating-point rounding from dropping a pair that is exactly at the threshold.
_EPSILON = 1e-9


def parts(texts: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Assign texts to candidate groups, returning `node`, `part` (the group id) and `is_anchor`.

    Any two matching texts share a group in which one of them is an anchor. A text is an anchor for
    the shingles in its shorter prefix. Shingles with the same smallest anchor form one group, whose
    members are the texts with any of those shingles in their longer prefix. A text therefore
    belongs to few groups regardless of its length, and to none if it cannot match another text.
    """

    def can_match(other_total: Column) -> Column:
        min_overlap = threshold / (1 + threshold) * (F.col("total") + other_total)
        return F.col("remaining") >= min_overlap * (1 - _EPSILON)

    shingles = texts.select("node", "text").mapInArrow(
        partial(_shingles, width=shingle_words),
        "node long, shingle long, weight int, total int",
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    suffix_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    suffix_weights = shingles.join(
        linking.prepare_group_lookup(shared_shingles), "shingle"
    ).select(
        "node",
        "shingle",
        "total",
        F.sum("weight").over(suffix_window).alias("remaining"),
    )
    prefixes = suffix_weights.filter(can_match(threshold * F.col("total")))
    prefixes = cut_lineage(prefixes.withColumn("is_anchor", can_match(F.col("total"))))

    smallest_anchor = F.min_by(
        "node", F.col("total") * 2.0**32 + F.hash("node")
    ).alias("part")
    anchors = prefixes.filter("is_anchor").groupBy("shingle")
    anchors = anchors.agg(smallest_anchor, F.min("total").alias("least_total"))
    candidates = prefixes.join(linking.prepare_group_lookup(anchors), "shingle")
    candidates = candidates.filter(can_match(F.col("least_total")))
    return candidates.groupBy("node", "part").agg(
        F.bool_or("is_anchor").alias("is_anchor")
    )


def _shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for chunk in tokens.chunks(batch["text"]):
            rows, shingles, weights = bag_minhash.build_shingle_bags(chunk, width)
            yield pa.record_batch(
                {
                    "node": nodes[rows],
                    "shingle": shingles.view(np.int64),
                    "weight": weights.astype(np.int32),
                    "total": np.bincount(rows, weights).astype(np.int32)[rows],
                }
            )
            nodes = nodes[len(chunk) :]
