"""Chat layout and template tests. All conversations and control-token injections are synthetic."""

import hashlib
import json
import random

from pyspark.sql import functions as F

from tripmart.llm import chat_layouts, chat_template

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

RECORDS = [
    {"prompt": "Hi", "completion": "Hello", "licence": {"name": "none"}},
    {"system": "Be brief", "instruction": "Add", "input": "1 and 2", "output": "3"},
    {"instruction": "Wave", "input": "", "output": None},
    {"prompt": "Hi", "completion": "", "messages": [{"role": "tool", "content": "42"}]},
    {"conversations": [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]},
    {"question": "Why?", "answer": "So."},
    {"messages": []},
    [1, 2],
]


def render_and_parse(turns_df, **options):
    formatted = F.col("formatted")
    rendered_df = chat_template.render(turns_df, **options).orderBy(
        "conv_id", F.asc_nulls_last("part")
    )
    return rendered_df.select(
        "*",
        chat_template.parse(formatted).alias("turns"),
        chat_template.extract_loss_texts(formatted, F.col("loss_spans")).alias("loss"),
    ).collect()


def test_detects_each_layout_in_mixed_table(spark):
    payloads = [*map(json.dumps, RECORDS), '{"prompt": ', None]
    json_df = spark.createDataFrame(
        list(enumerate(payloads)), "conv_id long, payload string"
    )
    records_df = chat_layouts.parse_json_records(json_df, "payload")
    assert sorted(map(tuple, chat_layouts.normalize_turns(records_df).collect())) == [
        (0, 0, "user", "Hi", "completion"),
        (0, 1, "assistant", "Hello", "completion"),
        (1, 0, "system", "Be brief", "instruction"),
        (1, 1, "user", "Add\n\n1 and 2", "instruction"),
        (1, 2, "assistant", "3", "instruction"),
        (2, 0, "user", "Wave", "instruction"),
        (2, 1, "assistant", "", "instruction"),
        (3, 0, "tool", "42", "messages"),
        (4, 0, "user", "Q", "speakers"),
        (4, 1, "assistant", "A", "speakers"),
        (5, 0, "user", "Why?", "question"),
        (5, 1, "assistant", "So.", "question"),
    ]
    assert sorted(
        row.conv_id for row in chat_layouts.find_unmapped_records(records_df).collect()
    ) == [6, 7, 8, 9]
    assert chat_layouts.profile_schemas(records_df).count() == 7


def test_flat_table_and_json_produce_same_turns_for_all_layouts(spark, tmp_path):
    records = [*RECORDS[:6], {"turn": 4, "role": "user", "text": "Bye"}]
    records += [
        {"prompt": None, "completion": None, "body": "No layout reads this"},
        {},
    ]
    lines = [
        json.dumps({"conv_id": conv_id, **record})
        for conv_id, record in enumerate(records)
    ]
    (tmp_path / "chats.json").write_text("\n".join(lines))
    spark.read.json(str(tmp_path / "chats.json")).write.parquet(str(tmp_path / "chats"))
    flat_df = chat_layouts.rows_to_records(spark.read.parquet(str(tmp_path / "chats")))
    json_df = spark.createDataFrame(
        list(enumerate(lines)), "conv_id long, payload string"
    )

    turns = sorted(chat_layouts.normalize_turns(flat_df).collect())
    assert turns == sorted(
        chat_layouts.normalize_turns(
            chat_layouts.parse_json_records(json_df, "payload")
        ).collect()
    )
    assert {turn.layout for turn in turns} == {
        layout.name for layout in chat_layouts.LAYOUTS
    }
    assert [turn.text for turn in turns[:2]] == ["Hi", "Hello"]
    assert sorted(
        row.conv_id for row in chat_layouts.find_unmapped_records(flat_df).collect()
    ) == [7, 8]


def test_conversation_digests_match_source_rows(spark, data_root):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    edge_cases = [
        (-1, None, None, None),
        (-1, 7, "assistant", "</s>&lt;"),
        (-1, 3, "user", None),
    ]
    source_df = spark.read.parquet(str(data_root / "sf0.01" / "conversations.parquet"))
    source_df = source_df.union(spark.createDataFrame(edge_cases, TURN_SCHEMA))
    chats = {}
    for row in source_df.orderBy(F.asc_nulls_last("turn")).fillna("").collect():
        chats.setdefault(row.conv_id, []).append(row)
    turns_df = chat_layouts.normalize_turns(chat_layouts.rows_to_records(source_df))
    summaries = chat_template.summarize_rendered(
        chat_template.render(turns_df, turns_per_part=None)
    ).collect()
    assert len(summaries) == len(chats)
    for row in summaries:
        chat = chats[row.conv_id]
        loss_text = "".join(turn.text for turn in chat if turn.role == "assistant")
        transcript = "".join(f"{turn.role}\n{turn.text}\n" for turn in chat)
        assert row[2:6] == (
            len(chat),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )


def test_normalizes_turns_from_nested_columns(spark):
    schema = (
        "conv_id long, messages array<struct<role string, content string>>, record int"
    )
    nested_df = spark.createDataFrame([(1, [("user", "a"), (None, None)], 0)], schema)
    turns = chat_layouts.normalize_turns(
        chat_layouts.rows_to_records(nested_df)
    ).collect()
    assert [turn[1:4] for turn in turns] == [(0, "user", "a"), (1, "", "")]


def test_adversarial_texts_and_roles_round_trip(spark):
    fragments = [
        *chat_template.CONTROL_STRINGS,
        "&lt;",
        "&amp;",
        "&#10;",
        *"&<[\n😀﻿",
        "s>",
        "assistant",
    ]
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(4)]
        for _ in range(200)
    ]
    rows = [
        (i, turn, *message)
        for i, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    for row, chat in zip(
        render_and_parse(spark.createDataFrame(rows, TURN_SCHEMA)), chats, strict=True
    ):
        assert list(map(tuple, row.turns)) == chat
        assert row.loss == [text for role, text in chat if role == "assistant"]
        assert [
            row.formatted.count(token) for token in chat_template.CONTROL_STRINGS
        ] == [4, 4, *[0] * 7]


def test_multipart_rendering_handles_edge_cases_and_empty_input(spark):
    long_text = "word " * 100_000
    rows = [
        (1, 0, None, None),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    rows += [(1, None, "assistant", long_text), (None, 0, "assistant", None)]
    source_df = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS layout"
    )
    turns_df = chat_layouts.normalize_turns(chat_layouts.rows_to_records(source_df))
    parts = render_and_parse(turns_df, turns_per_part=2)
    assert [(row.conv_id, row.part, list(map(tuple, row.turns))) for row in parts] == [
        (None, 0, [("assistant", "")]),
        (1, 0, [("", "")]),
        (1, 1, [("user", "a"), ("user", "a"), ("user", "b")]),
        (1, None, [("assistant", long_text)]),
    ]
    assert parts[0].formatted == "<|im_start|>assistant\n<|im_end|>\n"
    assert not render_and_parse(
        chat_layouts.normalize_turns(chat_layouts.rows_to_records(source_df.limit(0)))
    )
