import hashlib
import math
import re
import zlib
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan, rows
from tripmart.llm import queries, resampling
from tripmart.llm.ordering import add_row_index
from tripmart.llm.resampling import Settings
from tripmart.sources.datasets import read_table

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def hash_ngrams(text, max_n=3):
    words = tokenize(text)
    spans = ((i, i + n) for n in range(1, max_n + 1) for i in range(len(words) - n + 1))
    return [
        zlib.crc32(" ".join(words[start:end]).encode()) % 10_000 for start, end in spans
    ]


def reference_resample(docs, targets, percent=5):
    """Compute expected scores and ranks by materialising every n-gram and sorting globally."""
    corpus_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    totals = corpus_counts.total() + 10_000, target_counts.total() + 10_000
    scored = []
    for doc_id, text in docs:
        buckets = hash_ngrams(text)
        ratios = [
            (target_counts[b] + 1) * totals[0] / ((corpus_counts[b] + 1) * totals[1])
            for b in buckets
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        id_hash = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append(
            [doc_id, len(ratios), weight, None if doc_id is None else score, None]
        )
    eligible = [
        row
        for row, (doc_id, text) in zip(scored, docs)
        if doc_id is not None and tokenize(text)[19:]
    ]
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return map(tuple, scored)


def test_corpus_importance_sample_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = rows(queries.documents(spark, data_dir), "doc_id", "text")
    targets = [
        text for (text,) in rows(read_table(spark, data_dir, "benchmark"), "text")
    ]
    result = queries.importance_sample(spark, data_dir)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert_same_rows(rows(result), reference_resample(docs, targets))
    assert "SinglePartition" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "targets", [[], [None, "", "ÉCOLE école", generate_text(6, 50)]]
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, targets):
    records = [
        *EDGE_CASE_ROWS,
        (10, "A_b`C{d ÉCOLE x y 1,2"),
        (11, "a " * 19),
        (12, "a " * 20),
    ]
    docs = create_documents_df(spark, records, with_clashes=True).selectExpr(
        "*", "'own' AS rank"
    )
    target_df = create_documents_df(spark, list(enumerate(targets)))
    settings = Settings(share=Fraction(4, 5))
    result = resampling.resample(docs, target_df, settings)
    assert_same_rows(
        rows(result, *COLUMNS), reference_resample(records, targets, percent=80)
    )
    assert_conflicting_columns_preserved(
        resampling.sample_documents(docs, target_df, settings).collect()
    )


def test_handles_empty_input(spark):
    assert resampling.resample(
        create_documents_df(spark, []), create_documents_df(spark, [(1, "a")])
    ).isEmpty()


@pytest.mark.parametrize("longest", [1, 3, 4])
def test_ngrams_span_chunk_boundaries_in_long_text(spark, longest):
    gap = " " * 2 * resampling.CHUNK_BYTES
    long_word = "x" * resampling.CHUNK_BYTES
    text = (
        f"{gap}one{gap}two {long_word} {long_word} {generate_text(1, 90_000)}{gap}end"
    )
    docs = create_documents_df(spark, [(1, text)])
    counts = resampling.bucket_counts(docs, Settings(longest_ngram=longest))
    assert +Counter(dict(enumerate(counts))) == Counter(hash_ngrams(text, longest))


def test_samples_documents_similar_to_target(spark):
    records = [
        (i, generate_text(i, 60, 30 if i % 20 == 0 else 5000)) for i in range(200)
    ]
    target_df = create_documents_df(
        spark, [(i, generate_text(-i, 200, 30)) for i in range(1, 30)]
    )
    sampled_df = resampling.sample_documents(
        create_documents_df(spark, records), target_df
    )
    assert rows(sampled_df) == records[::20]


def test_row_index_is_contiguous_across_range_partitions_and_ties(spark):
    tied_df = spark.range(5000).selectExpr(
        "id", "least(id * 7919 % 5000, 3000) AS score"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed_df, count = add_row_index(tied_df, "place", "score", "id")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [index for *_, index in rows(indexed_df, "score", "id", "place")] == list(
        range(count)
    )
    assert count == 5000
