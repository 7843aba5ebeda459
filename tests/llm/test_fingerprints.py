import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows
from tripmart.llm import fingerprints
from tripmart.llm.fingerprints import fingerprint, cosine_similarity


def reference_fingerprint(text):
    digests = [
        hashlib.sha512(line.encode()).hexdigest()
        for line in (text or "").split("\n")
        if line
    ]
    lanes = (sum(2 * int(digest[i], 16) - 15 for digest in digests) for i in range(128))
    return "".join(f"{lane % 65536:04x}" for lane in lanes)


def make_paragraphs(seeds):
    return F.lit("\n".join(generate_text(seed, 6) for seed in seeds))


def test_fingerprints_match_reference_for_edge_cases_and_lane_overflow(spark):
    docs = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (10, "again\n" * 9000), (11, "a\n\nb\n")],
        with_clashes=True,
    )
    result = fingerprints.with_fingerprints(docs).withColumn(
        "hex", fingerprints.to_hex(F.col("fingerprint"))
    )
    result = result.collect()
    assert [row.hex for row in result] == [
        reference_fingerprint(row.text) for row in result
    ]
    assert_conflicting_columns_preserved(result)
    assert fingerprints.with_fingerprints(create_documents_df(spark, [])).isEmpty()


def test_fingerprint_ignores_order_counts_duplicates_and_updates_incrementally(spark):
    base = fingerprint(make_paragraphs([1, 2, 3]))
    checks_df = spark.range(1).select(
        base == fingerprint(make_paragraphs([3, 1, 2])),
        base != fingerprint(make_paragraphs([1, 2, 3, 3])),
        base
        == fingerprints.add_paragraphs(
            fingerprint(make_paragraphs([2])), make_paragraphs([1, 3])
        ),
        base
        == fingerprints.delete(
            fingerprint(make_paragraphs([1, 4, 2, 3])), make_paragraphs([4])
        ),
    )
    assert all(checks_df.first())


def test_similarity_approximates_paragraph_overlap(spark):
    base = fingerprint(make_paragraphs(range(40)))
    empty = fingerprint(F.lit(""))
    others = [
        fingerprint(make_paragraphs(range(offset, offset + 40)))
        for offset in (0, 4, 20, 40)
    ]
    row = (
        spark.range(1)
        .select(
            *(cosine_similarity(base, other) for other in others),
            cosine_similarity(base, empty),
            cosine_similarity(empty, empty),
        )
        .first()
    )
    assert (row[0], row[4], row[5]) == (1, 0, 1)
    assert row[1:4] == pytest.approx((0.9, 0.5, 0.0), abs=0.2)


def reference_similarity(*texts):
    a, b = (
        np.frombuffer(bytes.fromhex(reference_fingerprint(text)), ">i2").astype(float)
        for text in texts
    )
    return (
        1.0 if (a == b).all() else max(a @ b / (np.sqrt((a @ a) * (b @ b)) or 1), 0.0)
    )


def test_compare_edits_matches_reference_for_edge_cases(spark):
    sorted_rows = sorted(
        (doc_id is None, doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    expected = []
    for (_, doc_id, text), (*_, next_text) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1]
    ):
        edited = f"{text}\n{next_text}"
        digests = (
            hashlib.sha256(edited.encode()).hexdigest(),
            reference_fingerprint(text),
            reference_fingerprint(edited),
        )
        similarities = (
            float(reference_similarity(text, other)) for other in (edited, next_text)
        )
        expected.append((doc_id, len(text), *digests, *similarities))

    def append_text(text, next_text):
        return F.concat_ws("\n", text, next_text)

    actual_df = fingerprints.compare_edits(
        create_documents_df(spark, EDGE_CASE_ROWS, with_clashes=True), append_text
    )
    assert_same_rows(map(tuple, actual_df.collect()), expected)
    assert fingerprints.compare_edits(
        create_documents_df(spark, []), append_text
    ).isEmpty()
