import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tripmart.llm import linear, quality, queries, tokens, toxicity

LABEL_SCHEMA = "doc_id long, label int"


def scores(classifier, docs):
    return [row[0] for row in docs.select(classifier.score(F.col("text"))).collect()]


def train_reference_scorer(examples, ftrl):
    """Train a scorer with the published FTRL-Proximal algorithm on dicts of unhashed features."""
    z, n = defaultdict(float), defaultdict(float)

    def weight(feature):
        if abs(z[feature]) <= ftrl.l1:
            return 0.0
        denominator = (ftrl.beta + math.sqrt(n[feature])) / ftrl.alpha + ftrl.l2
        return (math.copysign(ftrl.l1, z[feature]) - z[feature]) / denominator

    def score(features):
        margin = weight(None) + sum(
            weight(feature) * value for feature, value in features.items()
        )
        return 1 / (1 + math.exp(-margin))

    for features, label in examples * ftrl.epochs:
        error = score(features) - label
        for feature, value in {**features, None: 1.0}.items():
            gradient = error * value
            sigma = (
                math.sqrt(n[feature] + gradient**2) - math.sqrt(n[feature])
            ) / ftrl.alpha
            z[feature] += gradient - sigma * weight(feature)
            n[feature] += gradient**2
    return score


def plain_word_features(sample):
    def extract_features(text):
        words = re.findall(r"[a-zA-Z]+|[!,.]+", text)
        words = [
            "(again)" if word == prev else word for prev, word in pairwise(["", *words])
        ]
        counts = Counter([*words, *pairwise(words)])
        return {
            feature: math.sqrt(count / counts.total())
            for feature, count in counts.items()
        }

    return extract_features


def plain_character_features(sample):
    def count_ngrams(text):
        padded = f" {text.lower()} "
        spans = (
            (i, i + size) for size in range(4, 9) for i in range(len(padded) - size + 1)
        )
        return Counter(padded[start:end] for start, end in spans)

    def extract_features(text):
        term_freqs = {
            gram: count * 2000 / (len(text) + 300)
            for gram, count in count_ngrams(text).items()
        }
        return {
            gram: ratios.get(gram, 0) * (0.3 + math.log1p(term_freqs[gram]))
            for gram in term_freqs
        }

    positive_rate = sum(label for _, label in sample) / len(sample)
    doc_freqs = Counter(
        (gram, label) for text, label in sample for gram in count_ngrams(text)
    )
    ratios = {
        gram: math.log(
            (doc_freqs[gram, 1] / positive_rate + 1)
            / (doc_freqs[gram, 0] / (1 - positive_rate) + 1)
        )
        for gram, _ in doc_freqs
    }
    return extract_features


@pytest.mark.parametrize(
    "operator, plain_features, options",
    [
        (quality, plain_word_features, {}),
        (toxicity, plain_character_features, {"min_evidence": -1}),
    ],
)
def test_scores_match_reference_implementation(
    spark, operator, plain_features, options
):
    texts = [generate_text(i, 3 + i % 9, 3) + " Ugh!" * (i % 3 == 0) for i in range(80)]
    docs = create_documents_df(spark, list(enumerate(texts)))
    label_rows = [(i, int(i % 3 == 0 or i % 11 == 0)) for i in range(60)]
    labels_df = spark.createDataFrame(label_rows, LABEL_SCHEMA)
    sorted_rows = linear.labelled_sample(docs, labels_df).orderBy("order").collect()
    sample = [(row.text, row.label) for row in sorted_rows]
    extract_features = plain_features(sample)
    score = train_reference_scorer(
        [(extract_features(text), label) for text, label in sample], operator.FTRL
    )
    expected = pytest.approx(
        [score(extract_features(text)) for text in texts], abs=1e-4
    )
    assert scores(operator.train(docs, labels_df, **options), docs) == expected


def test_word_hashes_are_position_independent():
    texts = ["a bé  a\n", "", "bé, a!!", "a"]
    row_indices, hashes = tokens.words(
        pa.array(["skipped", *texts])[1:], split_symbols=True
    )
    assert row_indices.tolist() == [0, 0, 0, 2, 2, 2, 2, 3]
    assert [hashes.tolist().index(word_hash) for word_hash in hashes] == [
        0,
        1,
        0,
        1,
        4,
        0,
        6,
        0,
    ]
    assert tokens.ngrams(row_indices, hashes, 3)[0].tolist() == [0, 2, 2]


@pytest.mark.parametrize(
    "query, name, least_recall",
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.85),
    ],
)
def test_held_out_accuracy(spark, data_root, query, name, least_recall):
    sf_dir = data_root / "sf0.1"
    labels_df = spark.read.parquet(str(sf_dir / "labels.parquet"))
    held_out = (
        query(spark, str(sf_dir)).where("held_out").join(labels_df, "doc_id").toPandas()
    )
    assert (held_out.predicted == held_out[name]).groupby(
        held_out[name]
    ).mean().min() >= least_recall
    assert (held_out.predicted == held_out[name]).mean() >= 0.97


def test_detects_toxic_word_at_end_of_long_text(spark):
    # "grumblefax" is a made-up insult.
    rows = [
        (i, generate_text(i, 20 + i * 3, 50) + " grumblefax" * (i % 4 == 0))
        for i in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(200)], LABEL_SCHEMA
    )
    classifier = toxicity.train(create_documents_df(spark, rows), labels_df)
    long_text = generate_text(999, 5000, 50)
    clean_score, toxic_score = scores(
        classifier,
        create_documents_df(spark, [(0, long_text), (1, f"{long_text} GRUMBLEFAX")]),
    )
    assert clean_score < queries.SCORE_THRESHOLD < toxic_score


def test_log_count_ratios_match_manual_calculation(spark):
    rows = (
        [("abcd", 1.0)] * 3
        + [("abcd abcd", 0.0)]
        + [("wxyz", 0.0)] * 5
        + [("wxyz", 1.0)]
    )
    ratios = toxicity.log_count_ratios(
        spark.createDataFrame(rows, "text string, label double"), 0
    )
    features = toxicity.scaled_ngrams(pa.array(["abcd"]), ratios).features
    assert ratios[features] == pytest.approx([np.log((3.4 / 4) / (1.6 / 6))] * 6)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = create_documents_df(spark, [(i, generate_text(i, 5)) for i in range(100)])
    labels_df = spark.createDataFrame([(i, i % 2) for i in range(100)], LABEL_SCHEMA)
    sample = linear.labelled_sample(docs, labels_df, 30).collect()
    repartitioned_sample = linear.labelled_sample(
        docs.repartition(5), labels_df.repartition(3), 30
    ).collect()
    assert len(sample) == 30 and sorted(sample) == sorted(repartitioned_sample)


@pytest.mark.parametrize("operator", [quality, toxicity])
def test_handles_edge_case_rows_and_labels_and_empty_input(spark, operator):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, with_clashes=True)
    label_rows = [(1, 0), (2, None), (None, 1), (4, 1), (6, 0), (6, 1), (9, 0), (77, 1)]
    actual = scores(
        operator.train(docs, spark.createDataFrame(label_rows, LABEL_SCHEMA)), docs
    )
    assert all(0 <= score <= 1 for score in actual)
    assert actual[0] == actual[1] and actual[5] == actual[6]
    untrained = operator.train(
        create_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert set(scores(untrained, docs)) == {0.5}
    assert scores(untrained, create_documents_df(spark, [])) == []
