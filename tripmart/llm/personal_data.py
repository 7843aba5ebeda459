"""Regex-based detection and masking of personal data (PII) in text.

A span is a struct of `kind`, `start` and `end`. Offsets are zero-based code point positions, and
`end` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.llm.columns import between, code_points, let, prefix_scan

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


class Detector(NamedTuple):
    """A rule for one kind of PII. `pattern` only runs on text that matches the `hint` prefilter."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (index_from_right % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_digits(value)).between(16, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# in time and prevent stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    Detector("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    Detector("phone", "[+]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)


def detect(text: Column) -> Column:
    """Return all PII spans, ordered by detector and then by start. Null text yields no spans.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
    without trying shorter matches inside it.
    """
    empty_spans = F.array().cast(SPANS_TYPE)
    detected_spans = [
        F.when(text.rlike(hint), find(text, kind, pattern, is_valid)).otherwise(
            empty_spans
        )
        for kind, hint, pattern, is_valid in DETECTORS
    ]
    any_hint = "|".join(dict.fromkeys(detector.hint for detector in DETECTORS))
    return F.when(text.rlike(any_hint), F.concat(*detected_spans)).otherwise(
        empty_spans
    )


def find(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return spans for matches that satisfy `predicate`. `pattern` must not yield empty matches."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )

        def to_span(value: Column, end: Column) -> Column:
            return F.when(
                predicate(value), F.struct(F.lit(kind), end - F.length(value), end)
            )

        return F.array_compact(F.zip_with(matches, ends, to_span)).cast(SPANS_TYPE)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def mask(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with `replacement(kind, value)`.

    Overlapping spans are merged and use the replacement for the earliest span, with ties going to
    the longest. Text without spans is returned unchanged.
    """

    def replace_spans(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            label = replacement(
                span["kind"], between(chars, span["start"], span["end"])
            )
            prefix = between(chars, prev_end, span["start"])
            return F.when(span["start"] >= prev_end, F.concat(prefix, label))

        tail = between(chars, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), tail
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            F.struct(code_points(text).alias("points"), max_ends.alias("covered")),
            lambda bindings: replace_spans(
                bindings["points"], sorted_spans, bindings["covered"]
            ),
        )

    def compare_spans(a: Column, b: Column) -> Column:
        return F.coalesce(
            F.nullif(a["start"] - b["start"], F.lit(0)), b["end"] - a["end"]
        )

    masked = let(F.array_sort(spans, compare_spans), mask_sorted_spans)
    return F.when(F.size(spans) > 0, masked).otherwise(text)
