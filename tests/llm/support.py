"""Synthetic documents and helpers for the tests."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "node",
    "block",
    "label",
    "score",
    "text_hash",
    "record_hash",
    "order",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text of alphabetic pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocab_size) for _ in range(num_words))
    return " ".join(
        "".join("bakelimonu"[int(digit)] for digit in str(n)) + "t" for n in word_ids
    )


# Nulls, empty and very long texts, a duplicate row, a duplicate id and non-BMP characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, generate_text(4, 40_000)),
    (5, "x" * 100_000),
    (6, generate_text(6, 50)),
    (6, generate_text(6, 50)),
    (6, generate_text(7, 50)),
    (None, generate_text(8, 50)),
    (None, None),
    (9, "naïve 😀 梦 ﻿\x00 end"),
]


def create_documents_df(spark, rows, with_clashes: bool = False):
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    return (
        docs.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))
        if with_clashes
        else docs
    )


def assert_conflicting_columns_preserved(rows) -> None:
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)


def label_components(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels
