import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
)
from tripmart.llm import mixing, queries
from tripmart.llm.mixing import OTHER, Margin


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a skewed corpus with one dominant source that is mostly in one language."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 7) AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(pmod(hash(id), 10) < if(id % 10 < 6, 8, 4), 'en', 'de') AS lang",
        "if(pmod(hash(id, 1), 4) = 0, 'law', 'life') AS topic",
    )


def count_tokens_by(docs, group_col, weight):
    return dict(
        docs.groupBy(group_col).agg(F.sum(mixing.word_count() * weight)).collect()
    )


def test_calibration_satisfies_three_margins_simultaneously(corpus):
    target_shares = {
        "source": {"web": 0.4, "books": 0.45, OTHER: 0.15},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"law": 0.3, "life": 0.7},
    }
    mixture = mixing.calibrate(
        corpus, [Margin(F.col(n), w) for n, w in target_shares.items()], 0.3
    )
    budget = 0.3 * corpus.select(F.sum(mixing.word_count())).first()[0]
    assert mixture.worst_miss < 1e-5
    for name, shares in target_shares.items():
        target = {
            None if category == OTHER else category: share * budget
            for category, share in shares.items()
        }
        assert count_tokens_by(corpus, name, mixture.probability()) == pytest.approx(
            target, rel=1e-4
        )
        assert count_tokens_by(mixture.sample(corpus), name, 1) == pytest.approx(
            target, rel=0.07
        )


def test_probabilities_match_document_level_raking(corpus):
    target_shares = {
        "topic": {"law": 0.4, "life": 0.6},
        "lang": {"en": 0.45, "de": 0.55},
    }
    mixture = mixing.calibrate(
        corpus, [Margin(F.col(n), w) for n, w in target_shares.items()], 0.5
    )
    pdf = mixture.annotate(corpus).toPandas()
    tokens = pdf.text.str.split().str.len()
    factor = pd.Series(1.0, pdf.index)
    for _ in range(200):
        for name, shares in target_shares.items():
            expected = (
                (tokens * factor.clip(upper=1)).groupby(pdf[name]).transform("sum")
            )
            factor *= 0.5 * tokens.sum() * pdf[name].map(shares) / expected
    assert factor.max() > 1
    assert list(pdf.probability) == pytest.approx(list(factor.clip(upper=1)), rel=1e-4)


def test_fully_samples_undersized_category_and_drops_zero_weight_category(corpus):
    available = count_tokens_by(corpus, "source", 1)
    mixture = mixing.calibrate(
        corpus, [Margin(F.col("source"), {"web": 1, "books": 9})], 0.5
    )
    expected = {
        "books": available["books"],
        "web": sum(available.values()) / 2 - available["books"],
    }
    assert count_tokens_by(corpus, "source", mixture.probability()) == pytest.approx(
        {**expected, None: 0}
    )


def test_conflicting_margins_report_calibration_error(corpus):
    margins = [
        Margin(F.col("lang"), {"en": share, "de": 1 - share}) for share in (0.3, 0.7)
    ]
    assert mixing.calibrate(corpus, margins, 0.2).worst_miss == pytest.approx(0.4)


def test_high_cardinality_values_are_pooled_and_sample_is_partition_independent(corpus):
    mixture = mixing.calibrate(corpus, [Margin(F.col("doc_id"), named_values=5)], 0.5)
    assert len(mixture.factors[0]) == 6
    assert sorted(mixture.sample(corpus).collect()) == sorted(
        mixture.sample(corpus.repartition(3)).collect()
    )


def test_token_budget_is_split_equally_across_many_sources(spark):
    docs = spark.range(1500).selectExpr(
        "id AS doc_id",
        "repeat('word ', if(id < 500, 100, 50)) AS text",
        "concat('site', id) AS source",
        "'en' AS lang",
        "0 AS topic",
        "if(id < 500, 100, 50) AS n_tokens",
    )
    mixture = queries.fit_training_mixture(docs)
    expected = count_tokens_by(mixture.annotate(docs), "source", F.col("probability"))
    assert expected == pytest.approx({f"site{i}": 40 for i in range(1500)}, rel=1e-4)
    assert mixture.sample(docs).columns == docs.columns


def test_cells_get_individual_targets_when_collect_limit_is_exceeded(spark):
    docs = spark.range(210_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', array(1, 4, 7)[id % 3]) AS text",
        "id % 3 AS part",
    )
    mixture = mixing.calibrate(docs, [Margin(F.col("doc_id"), exponent=0.0)], 0.75)
    bounds_df = (
        mixture.annotate(docs)
        .groupBy("part")
        .agg(F.min("probability"), F.max("probability"))
    )
    assert [tuple(row[1:]) for row in sorted(bounds_df.collect())] == [
        pytest.approx((probability, probability)) for probability in (1, 1, 4 / 7)
    ]


def test_distributed_fit_matches_in_memory_fit(corpus, monkeypatch):
    margins = [
        Margin(F.col("lang"), {"en": 2, "de": 1}),
        Margin(F.when(F.col("doc_id") % 7 > 0, F.col("doc_id") % 7), exponent=0.5),
    ]
    in_memory = mixing.calibrate(corpus, margins, 0.3)
    monkeypatch.setattr(mixing, "_LOCAL_ROWS", 3)
    distributed = mixing.calibrate(corpus, margins, 0.3)
    assert distributed.worst_miss == pytest.approx(in_memory.worst_miss, abs=1e-9)
    expected = pytest.approx(
        dict(corpus.select("doc_id", in_memory.probability()).collect())
    )
    assert (
        dict(distributed.annotate(corpus).select("doc_id", "probability").collect())
        == expected
    )
    assert (
        dict(corpus.select("doc_id", distributed.probability()).collect()) == expected
    )
    assert sorted(distributed.sample(corpus).collect()) == sorted(
        in_memory.sample(corpus).collect()
    )


def test_training_mixture_matches_target_language_shares(spark, data_root):
    pdf = queries.source_mixture(spark, str(data_root / "sf0.1")).toPandas()
    expected = (pdf.n_tokens * pdf.probability).groupby(
        pdf.lang
    ).sum() / pdf.n_tokens.sum()
    shares = {lang: 0.6 * queries.MIX_LANGUAGES[lang] for lang in expected.index}
    assert expected.to_dict() == pytest.approx(shares, rel=0.01)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, with_clashes=True).selectExpr(
        "*", "'old' AS kept"
    )
    margins = [Margin(F.col("doc_id") % 2)]
    rows = mixing.calibrate(docs, margins, 0.5).annotate(docs).collect()
    assert [row.probability for row in rows] == pytest.approx(
        [0.5] * len(EDGE_CASE_ROWS)
    )
    assert rows[5].kept == rows[6].kept
    assert_conflicting_columns_preserved(rows)
    empty_df = create_documents_df(spark, [])
    assert mixing.calibrate(empty_df, margins, 0.5).sample(empty_df).isEmpty()
