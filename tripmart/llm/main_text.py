"""Extract the main text from web pages, removing boilerplate such as menus, ads and comments.

Boosted trees predict the log-odds that each DOM node contains main text. Classifying nodes
independently can give inconsistent results, such as a selected paragraph inside a dropped comment
section, or a selected section with no selected children. Each page is therefore decoded jointly to
find the most likely consistent selection of nodes.

Pages are parsed, scored and decoded in a single map-side pass, with no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import boosting, tokens
from tripmart.llm.dom import Forest
from tripmart.llm.dom_features import extract_node_features

# Maximum number of labelled nodes used to fit the trees, at roughly 300 bytes per node.
SAMPLE_LIMIT = 100_000

# Maximum number of attribute tokens to score; the most frequent are kept.
VOCABULARY_LIMIT = 20_000

# An attribute token is scored only if it occurs almost exclusively in one class.
_MIN_TOKEN_SCORE = 0.75


@dataclass(frozen=True)
class Extractor:
    token_scores: Mapping[str, float]
    trees: boosting.TreeEnsemble

    def main_text(self, html: Column) -> Column:
        """Extract a page's main text blocks in order, collapsing whitespace to single spaces.

        Character references are decoded. Null or empty pages, and pages without main text, yield an
        empty string. Malformed HTML is parsed on a best-effort basis, with no length or depth limit.
        The result never depends on other rows, so duplicate pages yield the same text.
        """

        @F.arrow_udf("string")
        def extract_text(pages: pa.Array) -> pa.Array:
            chunks = (self.texts(chunk.to_pylist()) for chunk in tokens.chunks(pages))
            return pa.chunked_array(chunks, pa.string()).combine_chunks()

        return extract_text(html)

    def texts(self, pages: list[str | None]) -> list[str]:
        """Extract the main text from one chunk of pages, as described in `main_text`."""
        forest = Forest(pages)
        log_odds = self.trees.log_odds(extract_node_features(forest, self.token_scores))
        # Wrappers are selected with their content. Zero their scores so they cannot outweigh it.
        is_selected = decode(forest, log_odds * ~forest.is_wrapper())
        selected_texts = [
            text if keep else "" for text, keep in zip(forest.texts, is_selected)
        ]
        return [
            " ".join(filter(None, selected_texts[root : forest.end[root]]))
            for root in forest.roots
        ]


def with_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add a `text` column extracted from `html`, replacing any existing column of that name."""
    return pages.withColumn("text", extractor.main_text(F.col("html")))


def train(labelled_pages: DataFrame, sample_limit: int = SAMPLE_LIMIT) -> Extractor:
    """Train an extractor on pages whose `html` marks the main text with `dom.LABEL_ATTRIBUTE`.

    Attribute tokens are counted across all pages. The trees are fitted on up to `sample_limit`
    nodes, sampled by hash. Null and empty pages are ignored. Raises ValueError if no sampled node
    is labelled as main text.
    """
    pages = labelled_pages.select("html").filter(F.col("html") != "")
    token_scores = _token_scores(pages)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["seed"].to_numpy().view(np.uint64)
            for chunk in tokens.chunks(batch["html"]):
                forest = Forest(chunk.to_pylist())
                node_offsets = (
                    np.arange(len(forest)) - forest.roots[forest.page]
                ).astype(np.uint64)
                sample_keys = tokens.splitmix64(
                    tokens.extend_hashes(seeds[forest.page], node_offsets)
                ).view(np.int64)
                features = [
                    row.tobytes()
                    for row in extract_node_features(forest, token_scores).T
                ]
                yield pa.record_batch(
                    {"lot": sample_keys, "label": forest.labels(), "features": features}
                )
                seeds = seeds[len(chunk) :]

    seeded_pages = pages.select("html", F.xxhash64("html").alias("seed"))
    nodes = seeded_pages.mapInArrow(
        featurize, "lot long, label boolean, features binary"
    )
    sample = nodes.orderBy("lot").limit(sample_limit).toArrow()
    labels = sample["label"].to_numpy()
    if not labels.any():
        raise ValueError("The pages have no text that is labelled as main")
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
    return Extractor(
        token_scores, boosting.fit(features.reshape(len(labels), -1).T.copy(), labels)
    )


def decode(forest: Forest, log_odds: np.ndarray) -> list[bool]:
    """Return a mask of the consistent node selection with the highest total log-odds.

    A selection is consistent when an element is selected if and only if any of its children is. A
    bottom-up pass computes each subtree's best score, assuming its root is selected. A top-down pass
    then selects the positive-scoring children of each selected node, or its best child if there are
    none. A tie between selecting and dropping a node drops it.
    """
    parents = forest.parent.tolist()
    num_nodes = len(forest)
    gains = log_odds.tolist()
    positive_child_gains = [0.0] * num_nodes
    best_child: list[int | None] = [None] * num_nodes
    for node in reversed(range(num_nodes)):
        if (child := best_child[node]) is not None:
            gains[node] += positive_child_gains[node] or gains[child]
        elif not forest.texts[node]:
            gains[node] = -np.inf
        if (parent := parents[node]) != node:
            positive_child_gains[parent] += max(gains[node], 0.0)
            if best_child[parent] is None or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node

    is_selected = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        is_selected[node] = is_selected[parent] and (
            is_selected[node] or best_child[parent] == node
        )
    return is_selected


def _token_scores(pages: DataFrame) -> dict[str, float]:
    """Score each discriminative token as its share of main-text nodes minus its share of others."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in tokens.chunks(batch["html"]):
                forest = Forest(chunk.to_pylist())
                has_text = forest.subtree_sums(list(map(len, forest.texts))) > 0
                signs = (np.where(forest.labels(), 1, -1) * has_text).tolist()
                signed_tokens = zip(forest.tokens, signs)
                counts = Counter(
                    (token, sign)
                    for node_tokens, sign in signed_tokens
                    for token in node_tokens
                )
                if counts:
                    columns = [*zip(*counts), counts.values()]
                    yield pa.record_batch(
                        list(map(list, columns)), ["token", "sign", "nodes"]
                    )

    token_counts = pages.mapInArrow(count_tokens, "token string, sign long, nodes long")
    token_counts = token_counts.filter(F.col("sign") != 0).groupBy("token")
    scores = token_counts.agg(
        F.expr("sum(sign * nodes) / (sum(nodes) + 1) AS score"), F.sum("nodes")
    )
    discriminative_tokens = scores.filter(F.abs("score") >= _MIN_TOKEN_SCORE)
    vocabulary = discriminative_tokens.orderBy(F.desc("sum(nodes)"), "token").limit(
        VOCABULARY_LIMIT
    )
    return dict(vocabulary.select("token", "score").collect())
