"""All addresses, card numbers and phone numbers in this module are synthetic test data."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
)
from tripmart.llm import personal_data, queries, sanitisation


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(sum(divmod(n * (i % 2 + 1), 10)) for i, n in enumerate(digits[::-1])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(extract_digits(v)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def by_hand(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_term_spans(texts, threshold=0.9):
    """Return the spans of identifying terms in each text by checking every entity-term pair."""
    word_pattern = re.compile(r"[^\W_]+")

    def extract_entities(text):
        values = ((kind, text[start:end].lower()) for kind, start, end in by_hand(text))
        return {
            (k, re.sub("[ ().-]", "", v) if k in ("card", "phone") else v)
            for k, v in values
        }

    def is_name(text, word):
        starts_sentence = re.search(
            r"[.!?]\s{1,4}\Z", text[max(word.start() - 5, 0) : word.start()]
        )
        next_chars = text[word.end() : word.end() + 2]
        has_name_context = not starts_sentence or (
            next_chars[:1] == " " and next_chars[1:].isupper()
        )
        return sum(map(str.isdigit, word[0])) > 1 or (
            word[0][0].isupper() and has_name_context
        )

    postings = defaultdict(set)
    names = {}
    sketches = {}
    for doc_id, text in enumerate(texts):
        terms, entities = set(word_pattern.findall(text.lower())), extract_entities(
            text
        )
        for key in terms | entities:
            postings[key].add(doc_id)
        if entities:
            names[text] = {
                w[0].lower() for w in word_pattern.finditer(text) if is_name(text, w)
            }
            sketches[text] = sorted({zlib.crc32(term.encode()) for term in terms})[:32]

    def discloses_entity(term, entity):
        shared_ids = postings[term] & postings[entity]
        entity_texts = {texts[doc_id] for doc_id in postings[entity]}
        prior = len(postings[entity]) / len(texts)
        disclosure = math.log(
            len(shared_ids) / len(postings[term]) / prior
        ) / -math.log(prior)
        counts = Counter(
            checksum for text in entity_texts for checksum in sketches[text]
        ).values()
        overlap = (
            sum(n * (n - 1) for n in counts)
            / sum(counts)
            / max(len(entity_texts) - 1, 1)
        )
        shared_texts = {texts[doc_id] for doc_id in shared_ids}
        effective_sample_size = len(shared_texts) / (
            1 + (len(shared_texts) - 1) * overlap
        )
        uncertainty = 0.05 if any(term in names[text] for text in shared_texts) else 0.2
        return disclosure * (1 - uncertainty**effective_sample_size) >= threshold

    def find_term_spans(text):
        spans = [span[1:] for span in by_hand(text)]
        entities = extract_entities(text)
        return [
            ("term", *word.span())
            for word in word_pattern.finditer(text)
            if any(discloses_entity(word[0].lower(), entity) for entity in entities)
            and not any(
                start <= word.start() and word.end() <= end for start, end in spans
            )
        ]

    return [find_term_spans(text) if text in names else [] for text in texts]


def detect_pii(spark, texts):
    docs = create_documents_df(spark, list(enumerate(texts)))
    return [
        list(map(tuple, row[0]))
        for row in docs.select(personal_data.detect(F.col("text"))).collect()
    ]


def test_detectors_match_reference_patterns_on_random_fragments(spark):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        ".256",
        "007",
        "4111 1111 1111 1111",
        "+1 (555) ",
        "0100",
    ]
    fragments += [*"@.+- \n9x", "😀", "é", "99999999999"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    assert detect_pii(spark, [None, *texts]) == [[], *map(by_hand, texts)]


def test_detectors_handle_long_runs_and_many_matches(spark):
    texts = [
        "1" * 200_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 50_000,
        "a@b.co " * 20_000,
    ]
    assert [len(spans) for spans in detect_pii(spark, texts)] == [0, 0, 1, 20_000]


def test_corpus_pii_report_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    texts = {
        doc.doc_id: doc.text for doc in queries.documents(spark, data_dir).collect()
    }
    rows = queries.personal_data_spans(spark, data_dir).collect()
    assert len(rows) == len(texts)
    term_spans = dict(zip(texts, reference_term_spans(list(texts.values()))))
    assert sum(row.n_term for row in rows) == sum(map(len, term_spans.values())) > 0
    for row in rows:
        spans = by_hand(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans == ",".join(
            ":".join(map(str, s)) for s in spans + term_spans[row.doc_id]
        )
        assert bool(row.spans) == bool(spans)
        assert row.n_card == sum(kind == "card" for kind, _, _ in spans)


@pytest.fixture(scope="module")
def clinic(spark):
    """Return documents where two terms occur only with one email and 'the clinic' occurs in all."""
    mentions = [
        f"the clinic {generate_text(i, 2)} Zorblat of ward 77 at pat@example.com"
        for i in range(4)
    ]
    clean_texts = [
        f"the clinic of a ward at {generate_text(100 + i, 9)}" for i in range(96)
    ]
    return create_documents_df(
        spark, list(enumerate([*mentions, mentions[0], *clean_texts]))
    )


def test_disclosure_is_pmi_normalised_by_entity_information_content(clinic):
    disclosures = {
        row.term: row.disclosure
        for row in sanitisation.compute_disclosures(clinic).collect()
    }
    assert (
        disclosures["zorblat"],
        disclosures["77"],
        disclosures["clinic"],
    ) == pytest.approx((1, 1, 0))
    extended_df = clinic.union(
        create_documents_df(clinic.sparkSession, [(200, "Zorblat alone")] * 5)
    )
    disclosures = {
        row.term: row.disclosure
        for row in sanitisation.compute_disclosures(extended_df).collect()
    }
    assert disclosures["zorblat"] == pytest.approx(
        math.log((5 / 10) / (5 / 106)) / math.log(106 / 5)
    )


def test_redacts_entity_and_identifying_terms_and_preserves_clean_documents(clinic):
    original = dict(clinic.collect())
    sanitised = dict(sanitisation.sanitise(clinic).collect())
    assert (
        sanitised[1]
        == f"the clinic {generate_text(1, 2)} [NAME] of ward [NUMBER] at [EMAIL]"
    )
    assert (
        sanitised[0]
        == sanitised[4]
        == f"the clinic {generate_text(0, 2)} [NAME] of ward [NUMBER] at [EMAIL]"
    )
    assert all(sanitised[doc_id] == original[doc_id] for doc_id in range(5, 101))
    suppressed = dict(
        sanitisation.sanitise(clinic, sanitisation.Policy(generalise=False)).collect()
    )
    assert suppressed[1] == f"the clinic {generate_text(1, 2)}  of ward  at [EMAIL]"


@pytest.mark.parametrize("gaps", [(300, 300), (1, 1, 300)])
def test_term_far_from_entity_mention_is_counted_and_masked(spark, gaps):
    # Synthetic letters with a name in the heading and an email address in the signature.
    bodies = [f"note{i} " + "and " * gap for i, gap in enumerate(gaps)]
    letters = [f"Zorblat {body}pat@example.com" for body in bodies]
    clean_texts = [f"and {generate_text(i, 9)}" for i in range(50)]
    docs = create_documents_df(spark, list(enumerate([*letters, *clean_texts])))
    disclosures = {
        row.term: row for row in sanitisation.compute_disclosures(docs).collect()
    }
    assert (disclosures["zorblat"].texts, disclosures["zorblat"].disclosure) == (
        len(gaps),
        pytest.approx(1),
    )
    sanitised = [text for _, text in sorted(sanitisation.sanitise(docs).collect())]
    assert sanitised == [*(f"[NAME] {body}[EMAIL]" for body in bodies), *clean_texts]


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_term_spans_match_brute_force_reference(spark, threshold):
    # Synthetic texts. Each name usually co-occurs with that person's address; some have two addresses.
    rng = random.Random(1)
    texts = [generate_text(i, 60, 400) for i in range(200)]
    for person in range(25):
        address = f"p{person}@example.com" + f" 10.0.0.{person}" * (person % 3 == 0)
        for i in rng.sample(range(200), 1 + person % 5):
            texts[i] = f"{rng.choice('PPPQ')}{person} {texts[i]} {address}"
        texts[rng.randrange(200)] += f" P{person}" * (person % 2)
    texts += texts[:30]
    texts += [f"Member{i} m{i}@example.com" for i in range(150)]
    texts.append(" ".join(texts[-150:]))

    docs = create_documents_df(spark, list(enumerate(texts)))
    term_spans = reference_term_spans(texts, threshold)
    rows = sorted(
        sanitisation.with_spans(docs, sanitisation.Policy(threshold)).collect()
    )
    assert any(term_spans)
    assert [list(map(tuple, row.spans)) for row in rows] == [
        by_hand(text) + spans for text, spans in zip(texts, term_spans)
    ]


def test_masking_requires_one_text_for_names_but_dissimilar_texts_for_other_terms(
    spark,
):
    letter = "do write about the seaside holiday and its odd little harbour to kim@example.com"
    dissimilar_texts = [
        f"{generate_text(i, 40, 300)} snookums lee@example.com" for i in range(2)
    ]
    near_duplicates = [letter, f"{letter} ", f"{letter} soon"]
    texts = [
        "Zebulon Quux lives here zq@example.org",
        *near_duplicates,
        *dissimilar_texts,
    ]
    clean_texts = [generate_text(100 + i, 40, 300) for i in range(200)]
    sanitised = dict(
        sanitisation.sanitise(
            create_documents_df(spark, list(enumerate(texts + clean_texts)))
        ).collect()
    )
    assert [sanitised[doc_id] for doc_id in range(len(texts))] == [
        "[NAME] [NAME] lives here [EMAIL]",
        *(text.replace("kim@example.com", "[EMAIL]") for text in near_duplicates),
        *(
            text.replace("snookums lee@example.com", "[TERM] [EMAIL]")
            for text in dissimilar_texts
        ),
    ]


def test_handles_edge_case_rows_overlapping_spans_and_empty_input(spark):
    overlapping = (20, "😀﻿ 10.0.0.1@example.com﻿, then +1 555 0100 199.")
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, overlapping], with_clashes=True
    ).selectExpr("*", "1 AS spans")
    rows = sanitisation.sanitise(docs).collect()
    expected = [*EDGE_CASE_ROWS, (20, "😀﻿ [EMAIL]﻿, then [PHONE].")]
    assert sorted(repr(row[:2]) for row in rows) == sorted(map(repr, expected))
    assert_conflicting_columns_preserved(rows)
    assert_conflicting_columns_preserved(sanitisation.with_spans(docs).collect())
    assert sanitisation.sanitise(create_documents_df(spark, [])).isEmpty()
