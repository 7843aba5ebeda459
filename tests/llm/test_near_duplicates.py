import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    label_components,
    create_documents_df,
    generate_text,
)
from tripmart.llm import bag_minhash, near_duplicates


def bag(text, width=5):
    words = text.lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def weighted_jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "counts",
    [((1, 1, 1), (1, 1, 0)), ((7, 3, 100), (5, 4, 77)), ((1, 0, 0), (3, 0, 0))],
)
def test_signature_match_rate_approximates_weighted_jaccard(counts):
    texts = [
        " ".join(f"w{trial}x{word} " * count for word, count in enumerate(word_counts))
        for trial in range(200)
        for word_counts in counts
    ]
    bags = bag_minhash.build_shingle_bags(pa.array(texts), 1)
    signatures = bag_minhash.compute_signatures(bags, 125)
    expected = sum(map(min, *counts)) / sum(map(max, *counts))
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        expected, abs=0.012
    )
    doc_bags = bags.split()
    assert bag_minhash.weighted_jaccard(doc_bags[0], doc_bags[:3]) == pytest.approx(
        [1, expected, 0]
    )


def test_signature_is_independent_of_other_texts_in_batch():
    standalone, batched = (
        bag_minhash.compute_signatures(
            bag_minhash.build_shingle_bags(pa.array(texts), 5), 125
        )[-1]
        for texts in (
            [generate_text(1, 80)],
            ["one", generate_text(2, 900), generate_text(1, 80)],
        )
    )
    assert standalone.tolist() == batched.tolist()


def test_duplicate_classes_match_brute_force_across_many_tiles(spark):
    edit_chain = list(
        itertools.accumulate(
            range(12),
            lambda t, i: apply_random_edits(t, 2, i),
            initial=generate_text(1, 150),
        )
    )
    variants = [
        apply_random_edits(generate_text(2, 150), 1 + i % 4, i) for i in range(70)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 100)} {generate_text(100 + i, 8 + i)}" for i in range(25)
    ]
    repeats = [" ".join([generate_text(4, 30)] * times) for times in (2, 9, 10)]
    texts = [
        *edit_chain,
        *variants,
        *shared_prefix_texts,
        *repeats,
        variants[0].upper(),
        generate_text(5, 99),
        "a b",
        "b a",
    ]
    random.Random(0).shuffle(texts)
    bags = list(map(bag, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    expected = label_components(
        len(texts),
        [
            (a, b)
            for a, b in pairs
            if weighted_jaccard_similarity(bags[a], bags[b]) >= 0.8
        ],
    )
    settings = near_duplicates.Settings(block_size=10 * 8192)
    rows = near_duplicates.with_duplicate_classes(
        create_documents_df(spark, list(enumerate(texts))), settings
    ).collect()
    assert {row.doc_id: row.class_id for row in rows} == dict(enumerate(expected))


def test_templated_pages_scale_linearly_without_missing_duplicates(spark, comparisons):
    def verify_and_count_comparisons(num_pages):
        """Check duplicate classes against brute force and return the comparison count.

        Pages have a similarity of about 0.7. Every tenth has a near-duplicate, and a few
        are mostly template text.
        """
        template = generate_text(0, 204)
        texts = [
            f"{template} {generate_text(1 + i, 40 + i % 25)}" for i in range(num_pages)
        ]
        texts += [f"{text} printed" for text in texts[::10]]
        texts += [
            f"{template} {generate_text(5000 + num_words, num_words)}"
            for num_words in (10, 20, 30)
        ]
        bags = [set(bag(text)) for text in texts]
        edges = [
            (a, b)
            for a, b in itertools.combinations(range(len(texts)), 2)
            if 9 * len(bags[a] & bags[b]) >= 4 * (len(bags[a]) + len(bags[b]))
        ]
        comparisons.clear()
        rows = sorted(
            near_duplicates.with_duplicate_classes(
                create_documents_df(spark, [*enumerate(texts)])
            ).collect()
        )
        assert [row.class_id for row in rows] == label_components(len(texts), edges)
        return sum(comparisons)

    small_cost = verify_and_count_comparisons(300)
    large_cost = verify_and_count_comparisons(600)
    assert large_cost < 2.4 * small_cost
    assert large_cost < 30 * 600


def test_deduplicates_edge_case_rows_to_one_doc_id_per_class(spark):
    docs = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (0, apply_random_edits(generate_text(4, 40_000), 50, 0))],
        with_clashes=True,
    )
    docs = docs.selectExpr("*", "map('a', 1) AS unordered")
    classes = near_duplicates.with_duplicate_classes(docs).collect()
    assert Counter(row.class_id for row in classes) == {
        1: 4,
        0: 2,
        5: 1,
        6: 3,
        None: 1,
        9: 1,
    }
    deduplicated = near_duplicates.deduplicate(docs).collect()
    assert Counter(row.doc_id for row in deduplicated) == {
        1: 1,
        0: 1,
        5: 1,
        6: 2,
        None: 1,
        9: 1,
    }
    assert_conflicting_columns_preserved([*classes, *deduplicated])


def test_handles_empty_input(spark):
    assert near_duplicates.deduplicate(create_documents_df(spark, [])).isEmpty()
