"""Render canonical turns as ChatML training text with a loss mask, and parse that text back.

A turn is rendered as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. To prevent
special token injection through a role or text, the first character of each control string is
escaped as an HTML entity.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import between, code_points, let, prefix_scan, text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Special tokens used by this template and by other common templates and tokenizers.
CONTROL_STRINGS = (
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "<<SYS>>",
    "<</SYS>>",
    "[INST]",
    "[/INST]",
)

_ENTITIES = {"<": "&lt;", "[": "&#91;", "\n": "&#10;"}


def escape(text: Column) -> Column:
    """Escape all control strings in the text. `unescape` restores the original exactly."""
    escaped = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for prefix in sorted({token[0] for token in CONTROL_STRINGS}):
        suffixes = "|".join(
            re.escape(token[1:]) for token in CONTROL_STRINGS if token[0] == prefix
        )
        escaped = F.regexp_replace(
            escaped, f"{re.escape(prefix)}(?={suffixes})", _ENTITIES[prefix]
        )
    return escaped


def unescape(text: Column) -> Column:
    for character, entity in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def render(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int | None = 1024
) -> DataFrame:
    """Render the `formatted` text and its `loss_spans` for each `conv_id` and `part`.

    Spans are end-exclusive code point offsets that cover exactly the texts of `loss_role`.
    Conversations are split into parts by turn number range to distribute very large ones across
    tasks; concatenating the parts in order gives the full text. Ties on turn number are broken by
    role and text, duplicates are kept, and turns with a null number come last, in a null part.
    Null roles and texts become empty strings, and turns with a null `conv_id` form one
    conversation. If `turns_per_part` is None, each conversation is one part and must fit in a row.
    """
    message_cols = text_or_empty("role").alias("role"), text_or_empty().alias("text")
    turn = F.struct(F.col("turn").isNull(), "turn", *message_cols)
    part = (
        F.floor(F.col("turn") / turns_per_part) if turns_per_part else F.lit(0)
    ).alias("part")
    grouped = turns.select("conv_id", part, turn.alias("turn")).groupBy(
        "conv_id", "part"
    )
    sorted_turns = grouped.agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def build_segment(turn: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_ENTITIES["\n"]))
        return F.struct(
            F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"),
            escape(turn["text"]).alias("body"),
            (turn["role"] == loss_role).alias("has_loss"),
        )

    def render_segment(segment: Column) -> Column:
        return F.concat(segment["head"], segment["body"], F.lit(TURN_END))

    def get_loss_span(segment: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        start = end - F.length(segment["body"])
        return F.when(
            segment["has_loss"], F.struct(start.alias("start"), end.alias("end"))
        )

    turn_ends = prefix_scan(
        F.transform("pieces", lambda segment: F.length(render_segment(segment)))
    )
    return sorted_turns.withColumn(
        "pieces", F.transform("turns", build_segment)
    ).select(
        "conv_id",
        "part",
        F.array_join(F.transform("pieces", render_segment), "").alias("formatted"),
        F.array_compact(F.zip_with("pieces", turn_ends, get_loss_span)).alias(
            "loss_spans"
        ),
    )


def parse(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with a `role` and `text`."""

    def to_turn(fields: Column) -> Column:
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    raw_turns = F.regexp_extract_all(formatted, F.lit(pattern), 1)
    return F.transform(
        raw_turns, lambda raw_turn: let(F.split(raw_turn, "\n", 2), to_turn)
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span, in order."""

    def extract_spans(encoded: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: unescape(between(encoded, span["start"], span["end"])),
        )

    return let(code_points(formatted), extract_spans)


def summarize_rendered(rendered: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests for each `render` part, to reconcile with its source.

    `turns_sha256` covers the role and text of each turn, each followed by a newline, and
    `loss_sha256` covers the concatenated loss span texts. Both are computed on unescaped text.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    formatted = F.col("formatted")
    parsed = rendered.select(
        "conv_id",
        "part",
        parse(formatted).alias("turns"),
        F.array_join(extract_loss_texts(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    return parsed.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
