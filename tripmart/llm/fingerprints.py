"""Column expressions for homomorphic fingerprints of a text's paragraphs.

Each paragraph is hashed with SHA-512 into a vector of 128 small odd integers. A fingerprint is the
sum of those vectors modulo 2^16, so it ignores paragraph order, counts duplicates, and can be
updated incrementally from an edit. Because the values are zero-centred, the cosine similarity of
two fingerprints also estimates the paragraph overlap between the texts.

A paragraph is a non-empty line. Null or empty text has an all-zero fingerprint.
Paragraph counts also wrap modulo 2^16, and fingerprints are not secure against deliberate forgery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import dot, let, text_or_empty
from tripmart.llm.ordering import with_next_document

DIMENSIONS = 128
MODULUS = 1 << 16

# The digest is parsed in words of eight hex digits, and each digit maps to one dimension.
_DIGITS_PER_WORD = 8


def fingerprint(text: Column) -> Column:
    """Return the fingerprint of a text as an array of signed 16-bit integers."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    digests = F.transform(
        paragraphs, lambda paragraph: let(F.sha2(paragraph, 512), _words)
    )
    return let(digests, _dimension_sums)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column. Rows are processed independently, without a shuffle."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def add_paragraphs(vector: Column, paragraphs: Column) -> Column:
    """Return the updated fingerprint after inserting the given paragraphs at any position."""
    return F.zip_with(
        vector, fingerprint(paragraphs), lambda a, b: _wrap_to_int16(a.cast("long") + b)
    )


def delete(vector: Column, paragraphs: Column) -> Column:
    """Return the updated fingerprint after removing the given paragraphs."""
    return F.zip_with(
        vector, fingerprint(paragraphs), lambda a, b: _wrap_to_int16(a.cast("long") - b)
    )


def cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, clamped to [0, 1].

    The standard error is 0.09. Equal fingerprints score exactly 1. Empty text scores 0 against
    any non-empty text.
    """
    cosine = F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def compare_edits(
    docs: DataFrame, edit: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compute each document's similarity to its edited version and to the next document.

    A useful similarity threshold must lie between the two. `edit` builds the new text from a
    document's text and that of the next by id; see `ordering.with_next_document`. Every row is
    compared in full, including duplicates, and null text is treated as empty. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    edited = with_next_document(with_fingerprints(texts), "text", "fingerprint").select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        edit(F.col("text"), F.col("next.text")).alias("text"),
        F.col("fingerprint").alias("original"),
        F.col("next.fingerprint").alias("following"),
    )
    original = F.col("original")
    after_edit = F.col("fingerprint")
    return with_fingerprints(edited).select(
        "doc_id",
        "n_chars",
        F.sha2("text", 256).alias("edited_sha256"),
        to_hex(original).alias("fingerprint"),
        to_hex(after_edit).alias("edited_fingerprint"),
        cosine_similarity(original, after_edit).alias("near_edited"),
        cosine_similarity(original, F.col("following")).alias("near_next"),
    )


def to_hex(vector: Column) -> Column:
    """Encode a fingerprint as a string with four lowercase hex digits per dimension."""
    digits = F.transform(
        vector, lambda value: F.substring(F.hex(value + 3 * MODULUS), -4, 4)
    )
    return F.lower(F.array_join(digits, ""))


def _words(digest: Column) -> Column:
    starts = F.sequence(F.lit(1), F.lit(DIMENSIONS), F.lit(_DIGITS_PER_WORD))
    return F.transform(
        starts,
        lambda pos: F.conv(F.substring(digest, pos, _DIGITS_PER_WORD), 16, 10).cast(
            "long"
        ),
    )


def _dimension_sums(digests: Column) -> Column:
    """Sum the digests per dimension, mapping hex digit d to 2d - 15 (odd, from -15 to 15)."""

    def sum_word_digits(words: Column) -> Column:
        def sum_dimension(shift: Column) -> Column:
            def add_digit(acc: Column, word: Column) -> Column:
                return acc + F.call_function("shiftright", word, shift).bitwiseAND(15)

            return _wrap_to_int16(
                2 * F.aggregate(words, F.lit(0).cast("long"), add_digit)
                - 15 * F.size(words)
            )

        return F.transform(
            F.sequence(F.lit(4 * _DIGITS_PER_WORD - 4), F.lit(0), F.lit(-4)),
            sum_dimension,
        )

    def get_words_at(index: Column) -> Column:
        return F.transform(digests, lambda words: words[index])

    word_indices = F.sequence(F.lit(0), F.lit(DIMENSIONS // _DIGITS_PER_WORD - 1))
    return F.flatten(
        F.transform(F.transform(word_indices, get_words_at), sum_word_digits)
    )


def _wrap_to_int16(value: Column) -> Column:
    return (F.pmod(value + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast("short")
