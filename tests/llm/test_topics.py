from collections import Counter

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
)
from tests.support import rows
from tripmart.llm import topics


def words(prefix, seed, count):
    return " ".join(prefix + word for word in generate_text(seed, count, 40).split())


def test_recovers_synthetic_topics_across_languages_regardless_of_partitioning(spark):
    subjects = ("boats", "music", "taxes")
    languages = ("north", "south")
    data = [
        (subject, lang, f"{words(subject, i, 30)} {words(lang, -i, 60)}")
        for i, (subject, lang) in enumerate(zip(subjects * 100, languages * 150))
    ]
    docs = spark.createDataFrame(data, "subject string, lang string, text string")
    topics_df = topics.learn_topics(docs, count=5, passes=4)
    counts = Counter(rows(topics.with_topics(docs, topics_df), "topic", "subject"))
    majority_counts = (
        max(counts[topic, subject] for subject in subjects) for topic in range(5)
    )
    assert sum(majority_counts) >= 0.95 * len(data)
    assert rows(
        topics.learn_topics(docs.union(docs).repartition(3), count=5, passes=4)
    ) == rows(topics_df)


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, with_clashes=True)
    docs = docs.selectExpr(
        "*", "string(null) AS lang", "'old' AS topic", "'own' AS topic_key"
    )
    result_rows = topics.with_topics(
        docs, topics.learn_topics(docs, passes=2)
    ).collect()
    assert len(result_rows) == len(EDGE_CASE_ROWS)
    assert {row.text for row in result_rows if row.topic is None} == {
        None,
        "",
        " \n\t ",
    }
    assert {row.topic_key for row in result_rows} == {"own"}
    assert_conflicting_columns_preserved(result_rows)
    assert topics.learn_topics(docs.limit(0), passes=2).isEmpty()
