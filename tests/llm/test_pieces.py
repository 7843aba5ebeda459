import random
import struct

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
)
from tests.support import get_physical_plan
from tripmart.llm import piece_lattice, pieces, queries
from tripmart.llm.piece_model import PieceModel


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def load_reference_processor(model):
    return SentencePieceProcessor(model_proto=model.serialised)


def build_synthetic_model(scores, is_bpe):
    """Serialise a SentencePiece model with the given pieces, an unknown piece and byte fallback."""

    def serialise_piece(piece, score, piece_type):
        body = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + b"\x15"
            + struct.pack("<f", score)
        )
        return bytes([0x0A, len(body) + 2]) + body + bytes([0x18, piece_type])

    entries = [
        serialise_piece("<unk>", 0, 2),
        *(serialise_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    entries += [serialise_piece(piece, score, 1) for piece, score in scores.items()]
    trainer_spec = bytes([0x12, 5, 0x18, 1 + is_bpe, 0x98, 0x02, 1])
    return b"".join(entries) + trainer_spec + b"\x1a\x02\x20\x00"


def generate_random_texts(fragments, count, fragment_limit):
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def assert_matches_sentencepiece(spark, texts, model):
    encoded_df = pieces.encode(
        create_documents_df(spark, list(enumerate(texts))),
        model,
        block_bytes=16_000,
        common_words=30,
    )
    rows = encoded_df.withColumn(
        "decoded", pieces.decode(F.col("token_ids"), model)
    ).collect()
    processor = load_reference_processor(model)
    assert {row.doc_id: row.token_ids for row in rows} == dict(
        enumerate(processor.encode(texts))
    )
    assert all(row.decoded == row.text.replace("▁", " ") for row in rows)


def test_corpus_token_ids_match_sentencepiece_without_shuffling_text(
    spark, data_root, model
):
    data_dir = str(data_root / "sf0.001")
    result = queries.document_tokens(spark, data_dir)
    texts = {
        doc.doc_id: doc.text for doc in queries.documents(spark, data_dir).collect()
    }
    rows = result.collect()
    processor = load_reference_processor(model)
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: processor.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trips for row in rows)
    assert "hashpartitioning(block" not in get_physical_plan(result)


def test_encodes_whitespace_control_symbols_and_unknown_characters(spark, model):
    fragments = [
        " ",
        " " * 7,
        "\n",
        "the",
        "ing",
        "aaa",
        "==",
        "...",
        "é",
        "梦",
        "𝔘",
        "▁",
        "</s>",
        "12",
        "है",
    ]
    assert_matches_sentencepiece(
        spark, generate_random_texts(fragments, 1500, 14), model
    )


def test_lattice_segments_words_of_any_length(spark, model):
    words = [
        " tokenisation",
        " " * 19,
        " 𝔘n",
        "a" * 26,
        " tokenisation",
        "a" * 27,
        " " * 32,
    ]
    words += [
        " Rindfleischetikettierungsüberwachungsaufgaben𝔘bertragungsgesetz",
        "=" * 79,
    ]
    words += [" " * 20_001 + "x", "".join(random.Random(0).choices("acgt", k=20_000))]
    words_df = spark.createDataFrame(list(enumerate(words)), "tag int, word string")
    actual = {
        row.tag: row.ids
        for row in piece_lattice.segment(words_df, "tag", model).collect()
    }
    # The appended bytes disable add_dummy_prefix, which prepends a space to each text.
    no_prefix_processor = SentencePieceProcessor(
        model_proto=model.serialised + b"\x1a\x02\x18\x00"
    )
    assert actual == dict(enumerate(no_prefix_processor.encode(words)))


def test_block_size_is_bounded_in_bytes(spark):
    docs = spark.range(400, numPartitions=1).selectExpr(
        "repeat('a ', if(id < 50, 15000, 1)) text"
    )
    blocks = pieces._write_bucketed_blocks(
        docs, block_bytes=100_000, buckets=4
    ).groupBy("block")
    sizes = [size for _, size in blocks.agg(F.sum(F.length("row.text"))).collect()]
    assert max(sizes) <= 130_000 and sum(sizes) == 50 * 30_000 + 350 * 2


@pytest.mark.parametrize("is_bpe", [False, True])
def test_synthetic_models_with_tied_scores_and_irregular_ranks(spark, is_bpe):
    rng = random.Random(1)
    vocabulary = sorted(
        {
            *"▁abc",
            "▁a",
            "▁ab",
            "c▁a",
            *filter(None, generate_random_texts("abc", 60, 5)),
        }
    )
    scores = {piece: -rng.randrange(8, 60) / 4 for piece in vocabulary}
    model = PieceModel.parse(build_synthetic_model(scores, is_bpe))
    texts = generate_random_texts("aabbcc é", 600, 30) + generate_random_texts(
        "abc" * 30 + "é", 60, 400
    )
    assert_matches_sentencepiece(spark, texts, model)


def test_rejects_model_with_lossy_normalisation():
    with pytest.raises(ValueError, match="normalises"):
        PieceModel.parse(
            build_synthetic_model({"a": -1.0}, False) + b"\x1a\x02\x20\x01"
        )


def test_handles_edge_case_rows_special_or_invalid_ids_and_empty_input(spark, model):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, with_clashes=True).selectExpr(
        "*", "'old' AS token_ids"
    )
    rows = pieces.encode(docs, model).collect()
    processor = load_reference_processor(model)
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row.token_ids == processor.encode(row.text or "") for row in rows)
    assert_conflicting_columns_preserved(rows)
    assert pieces.encode(create_documents_df(spark, []), model).isEmpty()

    id_lists = [
        None,
        [],
        [1, *processor.encode("hi"), 2],
        [model.first_byte_id + 0xFF],
        [-1, None],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [
        row[0] for row in ids_df.select(pieces.decode(F.col("ids"), model)).collect()
    ]
    assert decoded == [None, "", "hi", "�", "⁇  ⁇ "]
