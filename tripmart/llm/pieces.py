"""Encode and decode documents, producing the same token ids as the SentencePiece library.

A *word* here is a span of text whose boundaries no piece can cross. Words repeat, so the lattice is
built once per distinct word in the corpus. Documents are stored in blocks and never shuffled: each
block shuffles only its distinct words, then reassembles the resulting ids in document order. A
bounded number of common words are segmented up front and shipped to every task instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from tripmart.llm import piece_lattice, tokens
from tripmart.llm.piece_model import SPACE, PieceModel
from tripmart.sources.filesystem import create_scratch_folder

# A task holds one block in memory: at most this many bytes of text, plus one more document. Larger
# blocks shuffle fewer words.
BLOCK_BYTES = 20 << 20

# Fixed per-row overhead, which bounds the row count of a block of short texts.
_ROW_BYTES = 128

# Maximum number of words shipped to every task. The choice of words does not affect the result.
MAX_COMMON_WORDS = 1 << 18

# Each word expands into many edges, so building the lattice uses smaller tasks than reading text.
_LATTICE_TASKS_PER_BLOCK = 4

# Spark's default maximum number of buckets per table.
_BUCKET_LIMIT = 100_000

_DECODE_BATCH_SIZE = 256


def encode(
    docs: DataFrame,
    model: PieceModel,
    verify: bool = False,
    block_bytes: int = BLOCK_BYTES,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Add the `token_ids` of each document's full text, without BOS or EOS tokens.

    With `verify`, also add `round_trips`, which is true if decoding reproduces the text. Null or
    empty text has no tokens. Control token strings are treated as plain text. Document ids are not
    used, so they may be null or duplicated. There is no limit on text or word length.
    """
    new_columns: dict[str, DataType] = {"token_ids": ArrayType(IntegerType())}
    if verify:
        new_columns["round_trips"] = BooleanType()
    n_blocks = (docs.select(F.sum(_row_size())).first()[0] or 0) // block_bytes + 1
    texts = _write_bucketed_blocks(
        docs.drop(*new_columns), block_bytes, buckets=min(2 * n_blocks, _BUCKET_LIMIT)
    )
    split_words = partial(
        _words, inseparable=model.inseparable_bytes(), adds_prefix=model.adds_prefix
    )
    sample = texts.select("row.text").sample(1 / n_blocks, seed=0)
    common_lookup = _encode_common_words(sample, split_words, model, common_words)

    def extract_uncommon_words(block: pa.Table) -> pa.Table:
        distinct = pc.unique(split_words(block["text"]).words)
        words = distinct.filter(
            pc.invert(pc.is_in(distinct, common_lookup["word"].combine_chunks()))
        )
        return pa.table(
            {"home": pa.repeat(block["block"][0], len(words)), "word": words}
        )

    def encode_block(block: pa.Table, block_lookup: pa.Table) -> pa.Table:
        raw_texts = pc.struct_field(block["row"], "text").fill_null("")
        lookup = pa.concat_tables(
            [
                common_lookup,
                block_lookup.select(common_lookup.column_names).cast(
                    common_lookup.schema
                ),
            ]
        )
        result = {
            "row": block["row"],
            "token_ids": _token_ids(split_words(raw_texts), lookup),
        }
        tokens.release_memory()
        if verify:
            result["round_trips"] = pc.equal(
                _decode_texts(result["token_ids"], model), raw_texts
            )
        return pa.table(result)

    by_block = texts.select("block", "row.text").groupBy(F.col("block"))
    uncommon_words = by_block.applyInArrow(
        extract_uncommon_words, "home long, word string"
    )
    uncommon_words = uncommon_words.repartition(
        _LATTICE_TASKS_PER_BLOCK * n_blocks, "word"
    )
    block_lookups = piece_lattice.segment(uncommon_words, "home", model).groupBy(
        F.col("home")
    )
    schema = StructType(
        [texts.schema["row"], *(StructField(*field) for field in new_columns.items())]
    )
    encoded = (
        texts.groupBy(F.col("block"))
        .cogroup(block_lookups)
        .applyInArrow(encode_block, schema)
    )
    return encoded.select("row.*", *new_columns)


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    The result matches the original text, except that the model's space marker, U+2581, decodes to
    a space. Control tokens are dropped. Null and out-of-vocabulary ids are treated as the unknown
    piece, and invalid UTF-8 bytes become U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_texts(id_lists, model).combine_chunks()

    return decode_udf(token_ids)


def _decode_texts(id_lists: pa.Array, model: PieceModel) -> pa.ChunkedArray:
    surfaces = pa.array(model.surfaces())
    prefix = b" " if model.adds_prefix else b""

    def decode_batch(batch: pa.Array) -> list[str | None]:
        ids = batch.flatten().fill_null(model.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, model.unknown_id)
        offsets = _offsets(pc.list_value_length(batch).fill_null(0).to_numpy())
        token_bytes = pa.ListArray.from_arrays(
            offsets, surfaces.take(ids), mask=batch.is_null()
        )
        return [
            None if raw is None else raw.removeprefix(prefix).decode(errors="replace")
            for raw in pc.binary_join(token_bytes, b"").to_pylist()
        ]

    batches = (
        id_lists.slice(i, _DECODE_BATCH_SIZE)
        for i in range(0, len(id_lists), _DECODE_BATCH_SIZE)
    )
    return pa.chunked_array(
        [pa.array(decode_batch(batch), pa.string()) for batch in batches], pa.string()
    )


class _WordBatch(NamedTuple):
    """The flattened words of a batch of texts, and the word count of each text."""

    words: pa.ChunkedArray
    counts: np.ndarray


def _words(
    texts: pa.Array | pa.ChunkedArray, inseparable: np.ndarray, adds_prefix: bool
) -> _WordBatch:
    words, counts = [], [np.zeros(0, int)]
    for chunk in tokens.chunks(texts):
        unescaped = pc.replace_substring(chunk, SPACE, " ")
        prefix = pc.if_else(pc.equal(unescaped, ""), "", " " if adds_prefix else "")
        prefixed = pc.binary_join_element_wise(prefix, unescaped, "")
        text_offsets = _offsets(pc.binary_length(prefixed).to_numpy())
        data = np.frombuffer(prefixed.buffers()[2], np.uint8, count=text_offsets[-1])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~inseparable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words.append(
            pa.StringArray.from_buffers(
                len(word_offsets) - 1, pa.py_buffer(word_offsets), prefixed.buffers()[2]
            )
        )
        counts.append(np.diff(np.searchsorted(word_offsets, text_offsets)))
    return _WordBatch(pa.chunked_array(words, pa.string()), np.concatenate(counts))


def _encode_common_words(
    sample: DataFrame,
    split_words: Callable[[pa.Array], _WordBatch],
    model: PieceModel,
    limit: int,
) -> pa.Table:
    """Return a (`word`, `ids`) lookup table of the `limit` most frequent words in the sample."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(split_words(batch["text"]).words)
            yield pa.record_batch(counts.flatten(), names=["word", "count"])

    partial_counts = sample.mapInArrow(count_words, "word string, count long")
    word_counts = (
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"))
    )
    parallelism = sample.sparkSession.sparkContext.defaultParallelism
    top_words = word_counts.limit(limit).repartition(parallelism, "word")
    segmented = piece_lattice.segment(top_words, "count", model)
    schema = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
    return segmented.select(schema.names).toArrow().cast(schema).combine_chunks()


def _row_size() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES


def _write_bucketed_blocks(
    docs: DataFrame, block_bytes: int, buckets: int
) -> DataFrame:
    """Write `docs` to a bucketed table in the shared folder and read it back as `block` and `row`.

    A block holds consecutive rows of one partition, so the write needs no shuffle. The table is
    dropped from the catalog as soon as its scan is planned.
    """

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_bytes = 0
        for batch in filter(len, batches):
            end_offsets = total_bytes + np.cumsum(batch["size"].to_numpy())
            block_ids = (
                batch["task"].to_numpy().astype(np.int64) << 32
                | end_offsets // block_bytes
            )
            yield pa.record_batch({"block": block_ids, "row": batch["row"]})
            total_bytes = end_offsets[-1]

    spark = docs.sparkSession
    table_name = f"tripmart_blocks_{uuid.uuid4().hex}"
    rows = docs.select(F.spark_partition_id(), _row_size(), F.struct("*")).toDF(
        "task", "size", "row"
    )
    schema = StructType([StructField("block", LongType()), rows.schema["row"]])
    writer = rows.mapInArrow(assign_block_ids, schema).write.format("parquet")
    writer = writer.options(
        path=f"{create_scratch_folder(spark)}/blocks", compression="zstd"
    )
    writer.bucketBy(buckets, "block").saveAsTable(table_name)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _token_ids(batch: _WordBatch, lookup: pa.Table) -> pa.Array:
    """Look up the token ids of each word and concatenate them per text."""
    dict_encoded = batch.words.dictionary_encode().combine_chunks()
    lookup_indices = pc.index_in(
        dict_encoded.dictionary, lookup["word"].combine_chunks()
    )
    if lookup_indices.null_count:
        raise RuntimeError(
            f"The lattice returned no ids for {lookup_indices.null_count} words of a block"
        )
    ids_by_word = (
        lookup["ids"].combine_chunks().take(lookup_indices).take(dict_encoded.indices)
    )
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(_offsets(batch.counts)), ids_by_word.values
    )


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
