"""Normalize chat records with different layouts into canonical turns, using schema fingerprints.

Chat data comes as prompts and completions, instructions and outputs, lists of messages, or one
row per turn, often mixed in one table. A record's fingerprint hashes which nested field paths are
present and which are populated, considering only paths that some layout reads. Each fingerprint
maps to a declarative `Layout`. In a flat table every row has every column, so only the populated
paths distinguish its records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import collection_literal
from tripmart.operators.frames import broadcast_if_small, cut_lineage

_TURNS_TYPE = "array<struct<turn:bigint,role:string,text:string>>"


@dataclass(frozen=True)
class Turn:
    """A turn with a fixed role, whose text is the given fields joined by a blank line.

    An optional turn is omitted if its text is empty.
    """

    role: str
    text: Sequence[str]
    is_optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.is_optional else {self.text[0]}

    def content_paths(self) -> set[str]:
        return set() if self.is_optional else set(self.text)

    def read(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *(F.nullif(_get_field(record, path), F.lit("")) for path in self.text),
        )
        turns = F.array(F.struct(F.lit(None), F.lit(self.role), text)).cast(_TURNS_TYPE)
        return F.filter(
            turns, lambda turn: F.lit(not self.is_optional) | (turn["text"] != "")
        )


@dataclass(frozen=True)
class Messages:
    """A list of messages at `path`. `roles` maps source speaker names to canonical roles."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        return {f"{self.path}[0].{self.role}", f"{self.path}[0].{self.text}"}

    def content_paths(self) -> set[str]:
        return {f"{self.path}[0]", *self.required_paths()}

    def read(self, record: Column) -> Column:
        role_map = collection_literal(self.roles, "map<string,string>")

        def to_turn(message: Column) -> Column:
            role = _get_field(message, self.role)
            canonical_role = F.coalesce(F.try_element_at(role_map, role), role)
            return F.struct(F.lit(None), canonical_role, _get_field(message, self.text))

        return F.transform(
            _get_field(record, self.path, "array<variant>"), to_turn
        ).cast(_TURNS_TYPE)


@dataclass(frozen=True)
class NumberedTurn:
    """A single-turn record that includes its turn number within the conversation."""

    number: str
    role: str
    text: str

    def required_paths(self) -> set[str]:
        return {self.number, self.role, self.text}

    def content_paths(self) -> set[str]:
        return self.required_paths()

    def read(self, record: Column) -> Column:
        turn_number = _get_field(record, self.number, "bigint")
        turn = F.struct(
            turn_number, _get_field(record, self.role), _get_field(record, self.text)
        )
        return F.array(turn).cast(_TURNS_TYPE)


@dataclass(frozen=True)
class Layout:
    """A mapping from record fields to turns. Matches records that have all required paths."""

    name: str
    parts: Sequence[Turn | Messages | NumberedTurn]

    def required_paths(self) -> set[str]:
        return set().union(*(part.required_paths() for part in self.parts))

    def content_paths(self) -> set[str]:
        """Return the paths that, when populated, indicate that a record uses this layout."""
        return set().union(*(part.content_paths() for part in self.parts))

    def is_single_turn(self) -> bool:
        return any(isinstance(part, NumberedTurn) for part in self.parts)

    def read(self, record: Column) -> Column:
        turns = F.concat(*(part.read(record) for part in self.parts))
        if self.is_single_turn():
            return turns
        return F.transform(
            turns, lambda turn, i: turn.withField("turn", i.cast("long"))
        )


_SYSTEM_TURN = Turn("system", ["system"], is_optional=True)

# Common layouts of public chat datasets. If several match equally well, the first is used.
LAYOUTS = (
    Layout("messages", [_SYSTEM_TURN, Messages("messages", "role", "content")]),
    Layout(
        "speakers",
        [
            _SYSTEM_TURN,
            Messages(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    Layout("turn_rows", [NumberedTurn("turn", "role", "text")]),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", ["instruction", "input"]),
            Turn("assistant", ["output"]),
        ],
    ),
    Layout(
        "completion",
        [_SYSTEM_TURN, Turn("user", ["prompt"]), Turn("assistant", ["completion"])],
    ),
    Layout(
        "question",
        [_SYSTEM_TURN, Turn("user", ["question"]), Turn("assistant", ["answer"])],
    ),
)


def parse_json_records(df: DataFrame, json_col: str) -> DataFrame:
    """Return `conv_id` and a `record` parsed from JSON. Malformed JSON yields a null record."""
    return df.select("conv_id", F.try_parse_json(json_col).alias("record"))


def rows_to_records(df: DataFrame) -> DataFrame:
    """Return `conv_id` and a variant `record` containing all columns, including nested ones."""
    return df.select("conv_id", F.to_variant_object(F.struct("*")).alias("record"))


def profile_schemas(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the `paths`, `filled` paths, `records` count and selected `layout` per `fingerprint`.

    Selects the matching layout that reads the most populated paths. Layouts that would read none
    are excluded, except that a blank row in a one-row-per-turn table still counts as a turn.
    """

    def count_matches(paths: set[str], paths_col: str) -> Column:
        return F.size(F.array_intersect(F.lit(sorted(paths)), paths_col))

    def score_layout(layout: Layout, index: int) -> Column:
        required = layout.required_paths()
        num_filled = count_matches(layout.content_paths(), "filled")
        is_blank_turn = F.lit(layout.is_single_turn()) & (
            F.size("paths") == len(required)
        )
        is_match = (count_matches(required, "paths") == len(required)) & (
            (num_filled > 0) | is_blank_turn
        )
        return F.when(
            is_match,
            F.struct(num_filled, F.lit(-index), F.lit(layout.name).alias("name")),
        )

    best_match = F.array_max(
        F.array(*(score_layout(layout, i) for i, layout in enumerate(layouts)))
    )
    schema_counts = records.groupBy(*_detect_paths(layouts)).count()
    return schema_counts.select(
        _schema_fingerprint("paths", "filled"),
        "paths",
        "filled",
        F.col("count").alias("records"),
        best_match["name"].alias("layout"),
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one row per turn, with `conv_id`, `turn`, `role`, `text` and the source `layout`.

    Null roles and texts become empty strings. Records with no matching layout, including null
    records, produce no turns; `find_unmapped_records` returns them. Turns are not deduplicated.
    """
    labelled = _with_layout(records, layouts)
    turns = F.coalesce(
        *(
            F.when(F.col("layout") == layout.name, layout.read(F.col("record")))
            for layout in layouts
        )
    )
    exploded = labelled.select("conv_id", "layout", F.inline(turns))
    return exploded.select("conv_id", "turn", "role", "text", "layout").fillna(
        "", ["role", "text"]
    )


def find_unmapped_records(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return records that match no layout, or have no content for a matching layout to read."""
    return (
        _with_layout(records, layouts).filter(F.col("layout").isNull()).drop("layout")
    )


def _with_layout(records: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    layout_lookup = cut_lineage(
        profile_schemas(records, layouts).select("fingerprint", "layout")
    )
    keyed = records.select(
        "conv_id", "record", _schema_fingerprint(*_detect_paths(layouts))
    )
    return keyed.join(broadcast_if_small(layout_lookup), "fingerprint", "left").drop(
        "fingerprint"
    )


def _detect_paths(layouts: Sequence[Layout]) -> tuple[Column, Column]:
    """Return a record's present required `paths` and its `filled` (non-null, non-empty) paths."""
    record = F.col("record")
    required = sorted(set().union(*(layout.required_paths() for layout in layouts)))
    content = sorted(set().union(*(layout.content_paths() for layout in layouts)))
    present = F.array(
        *(
            F.when(_get_field(record, path, "variant").isNotNull(), path)
            for path in required
        )
    )
    filled = F.array(
        *(F.when(_get_field(record, path) != "", path) for path in content)
    )
    return F.array_compact(present).alias("paths"), F.array_compact(filled).alias(
        "filled"
    )


def _schema_fingerprint(paths: Column | str, filled: Column | str) -> Column:
    return F.xxhash64(paths, F.size(paths), filled).alias("fingerprint")


def _get_field(record: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(record, f"$.{path}", data_type)
